"""Matrix operations on the TF-IDF vectors in an Arrow batch.

Tables store each sparse vector as two arrays: ``buckets`` (hash bucket indices) and ``counts``
(term frequency per bucket). IDF weights are applied only here, so Spark aggregates only integers
across tasks and the sums are independent of partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of vectors to densify at a time; small enough for the matrix to fit in the CPU cache.
SLICE_ROWS = 256
# Relative tolerance within which differences count as floating-point error and values are tied.
TIE_TOLERANCE = 1e-12
# Squared distances below this are reported as 0.
DISTANCE_EPSILON = 1e-6


class VectorBatch:
    """A batch of TF-IDF vectors in both sparse (COO) and dense form."""

    def __init__(self, buckets: pa.Array, counts: pa.Array, idf: np.ndarray):
        num_rows = len(buckets)
        self.rows = np.repeat(np.arange(num_rows), buckets.value_lengths().to_numpy())
        self.buckets = buckets.flatten().to_numpy()
        self.counts = counts.flatten().to_numpy()
        weights = self.counts * idf[self.buckets]
        self.squared_norms = np.bincount(self.rows, weights * weights, num_rows)
        self.dense = np.zeros((num_rows, len(idf)))
        self.dense[self.rows, self.buckets] = weights

    def squared_distances(
        self, points: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        """Return squared distances of shape (vectors, points), given the points' squared norms."""
        distances = self.dense @ points.T
        distances *= -2
        distances += squared_norms
        distances += self.squared_norms[:, None]
        return distances

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index (lowest on ties) and squared distance."""
        distances = self.squared_distances(
            centroids, np.einsum("ij,ij->i", centroids, centroids)
        )
        min_distances = np.maximum(distances.min(axis=1), 0)
        tie_thresholds = min_distances + TIE_TOLERANCE * (
            min_distances + self.squared_norms
        )
        return (distances <= tie_thresholds[:, None]).argmax(axis=1), min_distances


def iter_vector_slices(
    buckets: pa.Array, counts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[slice, VectorBatch]]:
    """Yield ``(row_slice, vectors)`` for each chunk of up to ``SLICE_ROWS`` rows in a batch."""
    for start in range(0, len(buckets), SLICE_ROWS):
        row_slice = slice(start, start + SLICE_ROWS)
        yield row_slice, VectorBatch(buckets[row_slice], counts[row_slice], idf)


def to_dense_matrix(table: pa.Table, idf: np.ndarray) -> np.ndarray:
    """Convert the vectors in a small Arrow table to a dense matrix."""
    return VectorBatch(
        table["buckets"].combine_chunks(), table["counts"].combine_chunks(), idf
    ).dense


def find_nearest_centroid(centroids: np.ndarray, idf: np.ndarray) -> Column:
    """Return ``struct(cluster_id, squared_distance)`` for each row's nearest centroid."""

    @F.arrow_udf("cluster_id int, squared_distance double")
    def assign_nearest(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        labels = np.empty(len(buckets), np.int32)
        distances = np.empty(len(buckets))
        for row_slice, vectors in iter_vector_slices(buckets, counts, idf):
            labels[row_slice], distances[row_slice] = vectors.nearest(centroids)
        distances[distances < DISTANCE_EPSILON] = 0
        return pa.StructArray.from_arrays(
            [labels, distances], ["cluster_id", "squared_distance"]
        )

    return assign_nearest("buckets", "counts")


def find_most_similar_centroid(centroids: np.ndarray, idf: np.ndarray) -> Column:
    """Return ``struct(cluster_id, similarity)`` for the centroid with highest cosine similarity.

    Both fields are null if no similarity is positive.
    """
    norms = np.linalg.norm(centroids, axis=1, keepdims=True)
    unit_centroids = centroids / np.where(norms > 0, norms, 1)

    @F.arrow_udf("cluster_id int, similarity double")
    def assign_most_similar(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        labels = np.empty(len(buckets), np.int32)
        similarities = np.empty(len(buckets))
        for row_slice, vectors in iter_vector_slices(buckets, counts, idf):
            projections = vectors.dense @ unit_centroids.T
            max_projections = projections.max(axis=1)
            labels[row_slice] = (
                projections >= max_projections[:, None] * (1 - TIE_TOLERANCE)
            ).argmax(axis=1)
            similarities[row_slice] = max_projections / np.sqrt(
                np.where(max_projections > 0, vectors.squared_norms, 1)
            )
        columns = [
            pa.array(values, mask=similarities <= 0)
            for values in (labels, similarities)
        ]
        return pa.StructArray.from_arrays(columns, ["cluster_id", "similarity"])

    return assign_most_similar("buckets", "counts")

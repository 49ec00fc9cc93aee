"""Euclidean k-means, with one Spark job per iteration.

MLlib's DataFrame estimator doesn't accept initial centres, which refits and stable cluster IDs
need, and its result depends on the partitioning. Here each task sums integer term counts per
cluster, so the same vectors always produce the same centres. Only those ``k x buckets`` totals
leave the executors, so uneven cluster sizes cause no skew. Multiple fits can share the same
passes over the data.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.config import ClusterSettings
from shelfword.errors import UnusableInputError
from shelfword.execution import cached, run_concurrently
from shelfword.functions.centres import fit_weighted_kmeans
from shelfword.functions.vectors import (
    DISTANCE_EPSILON,
    to_dense_matrix,
    find_nearest_centroid,
    iter_vector_slices,
)
from shelfword.model import ClusterModel
from shelfword.operators.features import VECTOR_COLUMNS, Features, aggregate_vectors
from shelfword.schemas import PRODUCT_KEY

log = logging.getLogger(__name__)

# Above this many tasks, partial totals are aggregated with a shuffle before they are collected.
MAX_COLLECTED_TASKS = 64
# Thresholds on the next iteration's relative cost reduction. A seeded fit stops early below the
# first, and logs a convergence warning if it reaches the iteration limit while above the second.
WORTHWHILE_GAIN, SETTLED_GAIN = 0.001, 0.01
# k-means|| initialization: vectors sampled per centre in each pass, and the number of passes.
DRAWS_PER_CENTRE, DRAWING_PASSES = 3, 3


@dataclass(frozen=True, eq=False)
class Assignment:
    """Cluster centres and aggregate statistics of the vectors assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    squared_norms: np.ndarray
    cost: float

    @property
    def clusters_used(self) -> int:
        return int(np.count_nonzero(self.sizes))

    def means(self) -> np.ndarray:
        """Return the next iteration's centres. An empty cluster keeps its current centre."""
        sizes = self.sizes[:, None]
        return np.where(sizes > 0, self.sums / np.maximum(sizes, 1), self.centres)

    def to_model(self, features: Features) -> ClusterModel:
        return ClusterModel(features.stop_words, features.idf, self.centres, self.sizes)

    def cost_of_one_centre(self) -> float:
        """Return the sum of squared distances to the global mean (total sum of squares)."""
        total = self.sums.sum(axis=0)
        return max(
            float(self.squared_norms.sum() - total @ total / self.sizes.sum()), 0.0
        )


def _compute_partition_totals(
    batches: Iterator[pa.RecordBatch],
    idf: np.ndarray,
    centre_sets: Sequence[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's totals as a sparse matrix with one row per centre, across all sets.

    Each row holds the summed counts per bucket, then the cluster size, squared norms and cost.
    """
    num_buckets = len(idf)
    totals = [np.zeros((len(centres), num_buckets + 3)) for centres in centre_sets]
    for batch in batches:
        for _, vectors in iter_vector_slices(batch["buckets"], batch["counts"], idf):
            for centres, total in zip(centre_sets, totals):
                labels, distances = vectors.nearest(centres)
                distances[distances < DISTANCE_EPSILON] = 0
                indices = labels[vectors.rows] * num_buckets + vectors.buckets
                sums = np.bincount(indices, vectors.counts, centres.size)
                total[:, :num_buckets] += sums.reshape(centres.shape)
                for col, values in enumerate(
                    (None, vectors.squared_norms, distances), num_buckets
                ):
                    total[:, col] += np.bincount(labels, values, len(centres))
    flat = np.concatenate(totals).ravel()
    indices = np.flatnonzero(flat)
    yield pa.record_batch(
        {"cells": pa.array([indices]), "totals": pa.array([flat[indices]])}
    )


class VectorSet:
    """TF-IDF vectors to be clustered. ``rows`` is read once per iteration, so cache it."""

    def __init__(self, rows: DataFrame, idf: np.ndarray):
        self.rows = rows.select(*VECTOR_COLUMNS)
        self.idf = idf
        self._many_tasks = self.rows.rdd.getNumPartitions() > MAX_COLLECTED_TASKS

    def assign(self, centre_sets: Sequence[np.ndarray]) -> list[Assignment]:
        """Assign every vector to its nearest centre in each set, in a single pass."""
        idf, num_buckets = self.idf, len(self.idf)
        partials = self.rows.mapInArrow(
            lambda batches: _compute_partition_totals(batches, idf, centre_sets),
            "cells array<bigint>, totals array<double>",
        )
        if self._many_tasks:
            cells = partials.select(F.inline(F.arrays_zip("cells", "totals")))
            summed = cells.groupBy("cells").agg(F.sum("totals").alias("totals"))
            partials = summed.select(F.array("cells"), F.array("totals"))
        cells, values = (
            c.combine_chunks().flatten().to_numpy() for c in partials.toArrow().columns
        )
        ends = np.cumsum([len(centres) for centres in centre_sets])
        totals = np.bincount(cells, values, ends[-1] * (num_buckets + 3)).reshape(
            -1, num_buckets + 3
        )
        return [
            Assignment(
                centres,
                sizes=total[:, num_buckets],
                sums=total[:, :num_buckets] * idf,
                squared_norms=total[:, num_buckets + 1],
                cost=float(total[:, num_buckets + 2].sum()),
            )
            for centres, total in zip(centre_sets, np.split(totals, ends[:-1]))
        ]

    def settle(
        self, initial_centres: Sequence[np.ndarray], moves: int
    ) -> list[Assignment]:
        """Run up to ``moves`` iterations per set of centres, stopping once its cost plateaus."""
        fits = self.assign(initial_centres)
        active = range(len(fits))
        for iteration in range(moves + 1):
            if not (active := [i for i in active if not _has_converged(fits[i])]):
                break
            next_fits = dict(
                zip(active, self.assign([fits[i].means() for i in active]))
            )
            active = []
            for i, next_fit in next_fits.items():
                gain = 1 - next_fit.cost / fits[i].cost if fits[i].cost else 0
                if iteration < moves and gain > WORTHWHILE_GAIN:
                    fits[i] = next_fit
                    active.append(i)
                elif gain > SETTLED_GAIN:
                    log.warning(
                        "A fit hasn't settled: one more move would gain %.1f%%",
                        100 * gain,
                    )
        return fits


def _has_converged(assignment: Assignment) -> bool:
    return np.array_equal(assignment.means(), assignment.centres)


def draw_candidates(rows: DataFrame, idf: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Sample distinct candidates for ``k`` centres using k-means|| (Bahmani et al., 2012).

    The first pass samples uniformly; later passes weight each row by its squared distance to the
    nearest candidate. A row's sampling key is derived from a hash of the seed, the pass and its
    ``identity``, and the lowest keys are selected, so partitioning and retries have no effect.
    """
    candidates, passes = np.empty((0, len(idf))), 0
    while passes < DRAWING_PASSES or len(candidates) < k:
        weight = (
            find_nearest_centroid(candidates, idf)["squared_distance"]
            if passes
            else F.lit(1.0)
        )
        row_hash = F.xxhash64(F.lit(seed), F.lit(passes), "identity")
        sampling_key = F.try_divide(
            -F.log((F.shiftrightunsigned(row_hash, 11) + 1) / 2**53), weight
        )
        keyed_df = rows.select(*VECTOR_COLUMNS, sampling_key.alias("ticket"))
        sampled_df = keyed_df.orderBy(F.asc_nulls_last("ticket")).limit(
            DRAWS_PER_CENTRE * k
        )
        if not (sample := sampled_df.toArrow().drop_null()):
            break
        candidates = np.unique(
            np.vstack([candidates, to_dense_matrix(sample, idf)]), axis=0
        )
        passes += 1
    return candidates


def init_centres_from_categories(
    vectors: DataFrame, idf: np.ndarray, k: int
) -> np.ndarray:
    """Return the mean vectors of the ``k`` largest categories, by descending size, then name."""
    sizes = vectors.groupBy("category").count().orderBy(F.desc("count"), "category")
    top_categories = [row.category for row in sizes.take(k)]
    groups = aggregate_vectors(
        vectors.where(F.col("category").isin(top_categories)), "category"
    )
    totals = groups.toArrow().sort_by(
        [("size", "descending"), ("category", "ascending")]
    )
    return to_dense_matrix(totals, idf) / totals["size"].to_numpy()[:, None]


def _require_vectors(vectors: DataFrame) -> None:
    if vectors.isEmpty():
        raise UnusableInputError("There are no products with a category to cluster")


def fit_many(
    features: Features, trials: Sequence[tuple[int, int]], max_iterations: int
) -> list[Assignment]:
    """Fit k-means for each ``(k, seed)``. Too few distinct vectors result in fewer centres.

    Initial centres come from weighted k-means on the means and sizes of the clusters formed by
    each seed's candidates.
    """
    _require_vectors(features.vectors)
    k_values, seeds = (sorted(set(values)) for values in zip(*trials))
    row_id = F.xxhash64(*PRODUCT_KEY).alias("identity")
    with cached(features.vectors.select(row_id, *VECTOR_COLUMNS)) as rows:
        vectors = VectorSet(rows, features.idf)
        jobs = [
            partial(draw_candidates, rows, features.idf, k_values[-1], seed)
            for seed in seeds
        ]
        clusters = dict(
            zip(seeds, vectors.assign(run_concurrently(rows.sparkSession, *jobs)))
        )
        initial_centres = [
            fit_weighted_kmeans(clusters[seed].means(), clusters[seed].sizes, k, seed)
            for k, seed in trials
        ]
        return vectors.settle(initial_centres, max_iterations)


def fit(
    features: Features, settings: ClusterSettings = ClusterSettings()
) -> Assignment:
    """Fit k-means on all vectors, using seeded k-means|| initialization."""
    return fit_many(features, [(settings.k, settings.seed)], settings.max_iterations)[0]


def fit_from(
    features: Features, centres: np.ndarray, max_iterations: int
) -> Assignment:
    """Run up to ``max_iterations`` iterations from the given centres, preserving cluster IDs."""
    with cached(features.vectors.select(*VECTOR_COLUMNS)) as rows:
        vectors = VectorSet(rows, features.idf)
        (assignment,) = vectors.assign([centres])
        for _ in range(max_iterations):
            if _has_converged(assignment):
                break
            (assignment,) = vectors.assign([assignment.means()])
    return assignment


def fit_from_categories(
    features: Features, settings: ClusterSettings = ClusterSettings()
) -> Assignment:
    """Fit from the means of the largest categories, so cluster IDs follow their size rank."""
    _require_vectors(features.vectors)
    initial_centres = init_centres_from_categories(
        features.vectors, features.idf, settings.k
    )
    return fit_from(features, initial_centres, settings.max_iterations)

"""Near-duplicate clustering: Order MinHash generates candidates and banded alignment verifies them.

Two documents are joined by an edge if they share a sketch bucket and align well enough. Clusters,
identified by ``class_id``, are the connected components of all those edges, although most pairs in
a bucket are never compared:

1. Documents with the same words are linked by digest, and only one of them is processed further.
2. Each member of a bucket is aligned with the bucket's leader, its most central member. A group of
   near-duplicates of any size becomes one cluster with one alignment per document.
3. Buckets that still contain several clusters are pruned of members that can't have any more edges,
   because too few of their shingles occur in another cluster. This removes documents that only
   share a passage, again at linear cost.
4. The remaining members are partitioned into tiles of bounded size. Each tile compares members
   outside the bucket's largest cluster with the others, and returns only edges between clusters.

Counts are aggregated within each task first. Joins on a bucket, leader or shingle read materialized
tables on both sides, which lets adaptive query execution split the skewed partition of a hot key.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfword.execution import Materializer, materialize_as_parquet, workspace
from shelfword.llm.alignment import Aligner, min_match_ratio
from shelfword.llm.batches import (
    apply_to_texts,
    decode_texts,
    to_struct_array,
    text_bytes,
)
from shelfword.llm.components import connected_components
from shelfword.llm.order_minhash import label_occurrences, hash_shingles, compute_sketch
from shelfword.llm.ragged import RaggedArray, counts_to_offsets
from shelfword.llm.texts import hash_words
from shelfword.operators.lookup import Lookup


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    ``similarity`` is the ``alignment`` threshold, over shingles of ``shingle_words`` words. A pair
    at the threshold shares a given bucket with a probability of about ``similarity**samples``, so
    the defaults miss one such pair in 100,000. ``tile_shingles`` affects memory use, not results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 16
    samples: int = 3
    tile_shingles: int = 200_000


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, its cluster's smallest id, and ``kept``.

    Texts shorter than a shingle match only texts with the same words. Texts without words match
    only identical ones, and null is treated as empty. Rows with the same id count as one document
    with the edges of all its texts. Rows with a null id are dropped, and empty input gives an empty
    result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    with workspace(docs.sparkSession) as store:
        sketches = store(_compute_sketches(docs, settings))
        unique_sketches, exact_edges = _split_exact_duplicates(sketches, store)
        members = store(_get_bucket_members(unique_sketches, store))
        candidates = Lookup(members.select("doc_id").distinct(), "doc_id")
        texts = store(candidates.join(docs, "semi").distinct())
        leader_matches = store(_align_with_leaders(members, texts, settings, store))
        unresolved = _find_unresolved_members(
            members, leader_matches, texts, settings, store
        )
        edges = exact_edges.union(leader_matches.select("doc_id", "leader.doc_id"))
        roots = connected_components(
            edges.union(_link_tiles(unresolved, texts, settings)), store
        )
        ids = sketches.select("doc_id").distinct()
        clusters = ids.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        class_id = F.coalesce("root", "doc_id").alias("class_id")
        return materialize_as_parquet(
            clusters.select("doc_id", class_id, F.isnull("root").alias("kept"))
        )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate documents, keeping each cluster's smallest id and all rows with a null id.

    If several rows share a retained id, the one whose text sorts last is kept.
    """
    retained_ids = find_near_duplicates(docs, settings).where("kept").select("doc_id")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    last_row = F.max_by("row", text_bytes("row.text")).alias("row")
    deduplicated = (
        rows.join(retained_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(last_row)
        .select("row.*")
    )
    return deduplicated.union(docs.where(F.isnull("doc_id")))


def _compute_sketches(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute each document's digest, shingle count ``n`` and bucket keys."""

    def sketch_batch(texts: list[str]) -> pa.Array:
        shingles = hash_shingles(hash_words(texts), settings.shingle_words)
        keys = compute_sketch(
            label_occurrences(shingles), settings.sketches, settings.samples
        )
        contents = (
            shingles[row].tobytes() or text.encode() for row, text in enumerate(texts)
        )
        non_empty = shingles.counts > 0
        return to_struct_array(
            digest=pa.array(
                [blake2b(c, digest_size=16).digest() for c in contents], pa.binary()
            ),
            n=shingles.counts,
            buckets=RaggedArray(
                keys[non_empty].ravel(),
                counts_to_offsets(non_empty * settings.sketches),
            ).to_arrow(),
        )

    sketch = apply_to_texts(
        sketch_batch, "digest binary, n bigint, buckets array<bigint>", "text"
    )
    return docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _split_exact_duplicates(
    sketches: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of the smallest id per digest, and edges to that id from its duplicates."""
    first_id = F.min("doc_id").alias("first")
    groups = sketches.groupBy("digest").agg(first_id, F.count("*").alias("rows"))
    joined = sketches.join(store(groups.where(F.col("rows") > 1)), "digest", "left")
    is_first = F.coalesce("first", "doc_id") == F.col("doc_id")
    unique_sketches = joined.where(is_first).select("doc_id", "n", "buckets")
    return store(unique_sketches.distinct()), joined.where(~is_first).select(
        "doc_id", "first"
    )


def _get_bucket_members(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of shared buckets, with the total size of those buckets as centrality."""
    entries = sketches.select("doc_id", "n", F.explode("buckets").alias("bucket"))
    bucket_sizes = store(entries.groupBy("bucket").count().where(F.col("count") > 1))
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return entries.join(bucket_sizes, "bucket").withColumn("centrality", centrality)


def _align_with_leaders(
    members: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    store: Materializer,
) -> DataFrame:
    """Return (``doc_id``, ``leader``) pairs where a document matches one of its bucket leaders."""

    def are_similar(left: list[str], right: list[str]) -> pa.Array:
        indices = {
            text: index for index, text in enumerate(dict.fromkeys(left + right))
        }
        aligner = Aligner(list(indices), settings.shingle_words, settings.similarity)
        results = [
            aligner.are_similar(indices[a], indices[b]) for a, b in zip(left, right)
        ]
        return pa.array(results, pa.bool_())

    sort_key = F.struct(-F.col("centrality"), "doc_id", "n")
    leaders = store(members.groupBy("bucket").agg(F.min(sort_key).alias("leader")))
    length_filter = _may_align(F.least("n", "leader.n"), F.col("leader.n"), settings)
    candidates = members.join(leaders, "bucket").where(
        F.col("doc_id") != F.col("leader.doc_id")
    )
    pairs = (
        candidates.where(length_filter)
        .select("doc_id", "leader")
        .distinct()
        .join(texts, "doc_id")
    )
    leader_texts = texts.toDF("leader_id", "leader_text")
    pairs = pairs.join(leader_texts, F.col("leader.doc_id") == F.col("leader_id"))
    is_match = apply_to_texts(are_similar, "boolean", "text", "leader_text")
    return (
        pairs.withColumn("linked", is_match).where("linked").select("doc_id", "leader")
    )


def _may_align(
    matches: Column, other_length: Column, settings: NearDuplicateSettings
) -> Column:
    return matches >= min_match_ratio(settings.similarity) * (F.col("n") + other_length)


def _find_unresolved_members(
    members: DataFrame,
    leader_matches: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    store: Materializer,
) -> DataFrame:
    """Return the members that may still have an edge to another cluster in their bucket.

    A document's provisional ``class_id`` is the id of the most central leader that it matches.
    """
    clusters = leader_matches.groupBy("doc_id").agg(
        F.min("leader")["doc_id"].alias("class_id")
    )
    clustered = members.where(F.col("count") > 2).join(clusters, "doc_id", "left")
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    mixed = _filter_mixed_buckets(
        store(clustered.select("bucket", "doc_id", "n", class_id)), store
    )
    member_texts = texts.join(mixed.select("doc_id", "class_id").distinct(), "doc_id")
    with_overlap = mixed.join(
        _count_shared_shingles(member_texts, settings, store), "doc_id"
    )
    min_other_length = F.greatest("shortest", F.col("n") * settings.similarity)
    candidates = with_overlap.where(
        _may_align(F.col("shared"), min_other_length, settings)
    )
    return _filter_mixed_buckets(
        store(candidates.select("bucket", "doc_id", "n", "class_id")), store
    )


def _filter_mixed_buckets(members: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of multi-cluster buckets, with the bucket and largest cluster sizes."""
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.sum("n").alias("shingles"), F.min("n").alias("shortest")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max(F.struct("shingles", "class_id")).alias("main"),
        F.sum("shingles").alias("shingles"),
        F.min("shortest").alias("shortest"),
    )
    mixed_buckets = store(
        bucket_stats.where(F.col("main.shingles") < F.col("shingles"))
    )
    return store(members.join(mixed_buckets, "bucket"))


def _count_shared_shingles(
    texts: DataFrame, settings: NearDuplicateSettings, store: Materializer
) -> DataFrame:
    """Count each document's shingles that also occur in another cluster."""

    def get_shingles(batch: list[str]) -> pa.Array:
        hashes = label_occurrences(
            hash_shingles(hash_words(batch), settings.shingle_words)
        )
        return hashes.with_values(hashes.values.view(np.int64)).to_arrow()

    arrays = store(
        texts.withColumn("text", apply_to_texts(get_shingles, "array<bigint>", "text"))
    )
    exploded = arrays.select("doc_id", "class_id", F.explode("text").alias("shingle"))
    is_shared = (F.min("class_id") < F.max("class_id")).alias("is_shared")
    shared = store(
        exploded.groupBy("shingle").agg(is_shared).where("is_shared").select("shingle")
    )
    return (
        exploded.join(shared, "shingle", "semi")
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
    )


def _link_tiles(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find edges between clusters by partitioning each bucket into a grid of tiles.

    Members outside the largest cluster are replicated as probes to all tiles of one row, and every
    member to all tiles of one column, so each probe is paired with every member once.
    """
    num_rows = F.ceil(
        (F.col("shingles") - F.col("main.shingles")) / settings.tile_shingles
    )
    num_cols = F.ceil(F.col("shingles") / settings.tile_shingles)
    row = F.pmod(F.xxhash64("doc_id"), num_rows)
    column = F.pmod(F.hash("doc_id"), num_cols)
    is_outside_main = F.col("class_id") != F.col("main.class_id")
    column_tiles = F.sequence(column, num_rows * num_cols - 1, num_cols)
    row_tiles = F.sequence(row * num_cols, (row + 1) * num_cols - 1)
    tiles = F.when(is_outside_main, F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    replicated = members.join(texts, "doc_id").withColumn("tile", F.explode(tiles))
    is_probe = (is_outside_main & (F.floor(F.col("tile") / num_cols) == row)).alias(
        "probes"
    )
    tiled = replicated.select(
        "bucket", "tile", "class_id", is_probe, text_bytes("text").alias("text")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, settings)

    return tiled.groupBy("bucket", "tile").applyInArrow(
        find_edges, "one bigint, other bigint"
    )


def _link_tile(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    aligner = Aligner(
        decode_texts(tile["text"]), settings.shingle_words, settings.similarity
    )
    old_ids = tile["class_id"].to_numpy()
    new_ids = old_ids.copy()
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        for candidate in aligner.plausible_partners(probe):
            if new_ids[probe] != new_ids[candidate] and aligner.are_similar(
                probe, candidate
            ):
                low, high = sorted(new_ids[[probe, candidate]])
                new_ids[new_ids == high] = low
    return pa.table(
        {"one": old_ids[old_ids != new_ids], "other": new_ids[old_ids != new_ids]}
    )

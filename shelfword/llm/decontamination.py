"""Detect benchmark items in documents, even when their passages have been reordered.

Every tile starts with a seed: an n-gram of ``min_tile`` words shared by the document and the item.
Documents are joined to items on their seeds, and candidate pairs that could reach the threshold are
tiled. The corpus is never shuffled: a bounded-size Bloom filter drops nearly all non-matching seeds
before the join. The benchmark is neither collected to the driver nor assumed to be small.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.execution import Materializer, materialize_as_parquet, workspace
from shelfword.llm.batches import (
    apply_to_texts,
    decode_texts,
    broadcast_model,
    iter_row_slices,
    to_struct_array,
    text_bytes,
)
from shelfword.llm.hashing import buckets, hash_ngrams, count_prior_occurrences
from shelfword.llm.texts import TextBatch, hash_words
from shelfword.llm.tiling import greedy_string_tiling
from shelfword.operators.lookup import Lookup, join_null_safe

TILES_SCHEMA = "array<struct<item_word: int, words: int, start: bigint, end: bigint>>"
TILE_FIELDS = {
    "item_word": pa.int32(),
    "words": pa.int32(),
    "start": pa.int64(),
    "end": pa.int64(),
}
# The Bloom filter has one 64-bit word per seed, capped at 2**21 words (16 MB). Beyond that, only the
# false positive rate grows. Each seed sets the bits indexed by these six-bit fields of its hash.
MAX_FILTER_BITS = 21
FILTER_FIELDS = (0, 6, 12, 18)
# Seeds more frequent than this in the benchmark are boilerplate, such as a question template.
COMMON_SEED_THRESHOLD = 16


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for matching a benchmark item to a document.

    Tiles of at least ``min_tile`` words must cover at least ``min_coverage`` of the item.
    """

    min_tile: int = 4
    min_coverage: float = 0.6


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each item found in a document.

    A tile records its starting word index in the item, its word count, and its character span in
    the document. Matching ignores case and punctuation. Null texts and texts shorter than a tile
    never match. Duplicate rows count once, different texts with the same id are compared
    separately, and null ids are treated like any other id. Columns other than the ids and ``text``
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    with workspace(docs.sparkSession) as materialize:
        items = materialize(_prepare_benchmark_items(benchmark, settings))
        item_seeds = materialize(_select_join_seeds(items, settings, materialize))
        seed_matches = _extract_doc_seeds(
            docs, _build_seed_filter(item_seeds), settings
        ).join(item_seeds, "seed")
        match_counts = seed_matches.groupBy(
            "doc_id", "item_key", "seeds_needed"
        ).count()
        candidate_pairs = materialize(
            match_counts.where(F.col("count") >= F.col("seeds_needed"))
        )
        candidate_docs = Lookup(
            candidate_pairs.select("doc_id").distinct(), "doc_id"
        ).join(docs, "semi")
        pair_texts = join_null_safe(
            candidate_pairs, candidate_docs.distinct(), ["doc_id"], "inner"
        )
        pair_texts = pair_texts.join(items, "item_key")
        tiled = pair_texts.select(
            "doc_id", "item_id", _compute_tiling(settings).alias("tiling")
        )
        overlaps = tiled.where(F.col("tiling.coverage") >= settings.min_coverage)
        return materialize_as_parquet(overlaps.select("doc_id", "item_id", "tiling.*"))


def mark_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage overlap per row.

    Ties go to the smallest ``item_id``. Clean documents have coverage 0, a null item and no tiles.
    """
    best_overlap = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    ).alias("best")
    summary = overlaps.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_overlap
    )
    return (
        Lookup(summary, "doc_id")
        .join(docs.select("doc_id"), "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.tiles", F.array().cast(TILES_SCHEMA)).alias("tiles"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark overlap, preserving all columns."""
    contaminated_ids = (
        find_overlaps(docs, benchmark, settings).select("doc_id").distinct()
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return Lookup(contaminated_ids, "doc_id").join(rows, "anti").select("row.*")


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    def extract_seeds(texts: list[str]) -> pa.Array:
        seeds = hash_ngrams(hash_words(texts), settings.min_tile)
        return seeds.with_values(seeds.values.view(np.int64)).to_arrow()

    items = benchmark.select("item_id", F.col("text").alias("item_text")).distinct()
    return items.withColumns(
        {
            "item_key": F.xxhash64("item_id", "item_text"),
            "seeds": apply_to_texts(extract_seeds, "array<bigint>", "item_text"),
        }
    )


def _select_join_seeds(
    items: DataFrame, settings: OverlapSettings, materialize: Materializer
) -> DataFrame:
    """Return the seeds to use as join keys and the matches required to reach each item's threshold.

    Boilerplate seeds would cause a many-to-many join explosion. They are excluded and assumed to
    match, unless they alone would reach the threshold, so no contaminated pair is missed.
    """
    n_words = F.size("seeds") + settings.min_tile - 1
    words_needed = F.ceil(n_words * settings.min_coverage - 1e-9).alias("words_needed")
    seeds = items.select(
        "item_key", words_needed, F.posexplode("seeds").alias("at", "seed")
    )
    common_seeds = materialize(
        seeds.groupBy("seed").count().where(F.col("count") > COMMON_SEED_THRESHOLD)
    )
    flagged_seeds = materialize(
        seeds.join(common_seeds, "seed", "left").withColumn(
            "is_stock", F.isnotnull("count")
        )
    )
    assumed_coverage = (
        flagged_seeds.where("is_stock")
        .withColumn(
            "word", F.explode(F.sequence("at", F.col("at") + settings.min_tile - 1))
        )
        .groupBy("item_key", "words_needed")
        .agg(F.count_distinct("word").alias("granted"))
        .where(F.col("granted") < F.col("words_needed"))
    )
    remaining_words = F.col("words_needed") - F.coalesce("granted", F.lit(0))
    return (
        flagged_seeds.join(assumed_coverage, ["item_key", "words_needed"], "left")
        .where(~F.col("is_stock") | F.isnull("granted"))
        .select(
            "seed",
            "item_key",
            F.ceil(remaining_words / settings.min_tile).alias("seeds_needed"),
        )
    )


def _build_seed_filter(item_seeds: DataFrame) -> np.ndarray:
    index_bits = min(max(item_seeds.count().bit_length(), 16), MAX_FILTER_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in FILTER_FIELDS
    )
    seeds_by_word = item_seeds.groupBy(
        F.shiftrightunsigned("seed", 64 - index_bits).alias("word")
    )
    word_masks = seeds_by_word.agg(F.bit_or(F.expr(mask_expr)).alias("bits")).toArrow()
    seed_filter = np.zeros(1 << index_bits, np.int64)
    seed_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return seed_filter


def _might_contain(seed_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    filter_words = seed_filter.take(buckets(seeds, len(seed_filter).bit_length() - 1))
    all_bits_set = np.ones(len(seeds), np.int64)
    for shift in FILTER_FIELDS:
        all_bits_set &= filter_words >> (seeds.view(np.int64) >> shift & 63)
    return all_bits_set.astype(bool)


def _extract_doc_seeds(
    docs: DataFrame, seed_filter: np.ndarray, settings: OverlapSettings
) -> DataFrame:
    """Return each document's distinct seeds that pass the Bloom filter."""
    broadcast_filter = broadcast_model(docs.sparkSession, seed_filter)

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_slices(batch["text"]):
                seeds = hash_ngrams(
                    hash_words(decode_texts(batch["text"][rows])), settings.min_tile
                )
                seeds = seeds.where(
                    _might_contain(broadcast_filter.value, seeds.values)
                )
                seeds = seeds.where(count_prior_occurrences(seeds) == 0)
                doc_ids = batch["doc_id"][rows].take(seeds.owners())
                yield pa.record_batch(
                    {"doc_id": doc_ids, "seed": seeds.values.view(np.int64)}
                )

    texts = docs.select("doc_id", text_bytes("text").alias("text"))
    return texts.mapInArrow(extract_seeds, "doc_id bigint, seed bigint")


def _compute_tiling(settings: OverlapSettings) -> Column:
    def tile_pairs(item_texts: list[str], doc_texts: list[str]) -> pa.Array:
        item_hashes = hash_words(item_texts)
        batch = TextBatch(doc_texts)
        doc_words = batch.words()
        spans = []
        n_covered = np.zeros(len(batch))
        for row in range(len(batch)):
            word_slice = slice(*doc_words.hashes.offsets[row : row + 2])
            doc_offset = batch.offsets[row] + 1
            starts, ends = (
                doc_words.starts[word_slice] - doc_offset,
                doc_words.ends[word_slice] - doc_offset,
            )
            tiles = sorted(
                greedy_string_tiling(
                    item_hashes[row], doc_words.hashes[row], settings.min_tile
                )
            )
            spans.append(
                [
                    (item_pos, n, starts[doc_pos], ends[doc_pos + n - 1])
                    for item_pos, doc_pos, n in tiles
                ]
            )
            n_covered[row] = sum(tile.length for tile in tiles)
        tile_array = pa.array(spans, pa.list_(pa.struct(TILE_FIELDS)))
        return to_struct_array(
            coverage=n_covered / item_hashes.counts, tiles=tile_array
        )

    return apply_to_texts(
        tile_pairs, f"coverage double, tiles {TILES_SCHEMA}", "item_text", "text"
    )

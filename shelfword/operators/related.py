"""Exact top-k similarity join on category keyword lists, without comparing all pairs.

Each list is sorted by ascending document frequency, and two categories are compared at the rarest
word they share. Their whole intersection then lies in the suffixes (``tail``) that start at that
word. This allows two kinds of pruning:

* Categories with the same suffix and list length are equivalent at that word, so only the first
  few by name can be in any top k. A common word has few distinct suffixes; equal lists share one.
* The suffix length gives an upper bound on the similarity at its word. Words are processed from
  rare to common, and a category is pruned once its k-th best similarity exceeds that bound.

Suffixes are compared by block matrix multiplication, and each block returns only its top k per row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.execution import materialize
from shelfword.operators.blocks import cogroup_block_pairs
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import top_k

BLOCK_ROWS = 1024
# Each pass raises the maximum document frequency of the words it processes by this factor.
PASS_GROWTH_FACTOR = 32
_PAIRS_SCHEMA = (
    "category string, related_category string, shared_words int, overlap double"
)


def related_categories(
    index: DataFrame, places: int = 5, initial_freq_limit: int = 64
) -> DataFrame:
    """Return the top ``places`` other categories by Jaccard similarity for each indexed category.

    The first pass covers words in at most ``initial_freq_limit`` lists; this affects only speed.
    """
    suffixes = materialize(
        _compute_shared_word_suffixes(
            materialize(index.select("category", "top_keywords"))
        )
    )
    # Keep one extra candidate, since one of them may be a self-match.
    candidates = materialize(
        top_k(suffixes, ["tail", "length"], ["category"], places + 1, "place")
    )
    candidate_counts = candidates.groupBy("word", "lists").agg(
        F.count("*").alias("shown")
    )
    word_stats = Lookup(candidate_counts, "word", "lists")
    max_freq = word_stats.table.agg(F.max("lists")).first()[0] or 0

    top_pairs = index.sparkSession.createDataFrame([], f"{_PAIRS_SCHEMA}, place int")
    processed_freq = 1
    freq_limit = max(initial_freq_limit, 2)
    while processed_freq < max_freq:
        in_pass = F.col("lists").between(processed_freq + 1, freq_limit)
        thresholds = top_pairs.where(F.col("place") == places).select(
            "category", "overlap"
        )
        probes = suffixes.where(in_pass).join(thresholds, "category", "left")
        active_probes = probes.where(
            F.size("tail") / F.col("length") >= F.coalesce("overlap", F.lit(0))
        )
        new_pairs = _compare_candidate_blocks(
            word_stats.join(active_probes.drop("overlap")),
            word_stats.join(candidates.where(in_pass)),
            places,
        )
        top_pairs = materialize(
            _select_top_pairs(new_pairs.unionByName(top_pairs.drop("place")), places)
        )
        processed_freq = freq_limit
        freq_limit = freq_limit * PASS_GROWTH_FACTOR
    return top_pairs.select(
        "category", "related_category", "place", "shared_words", "overlap"
    )


def _compute_shared_word_suffixes(keyword_lists: DataFrame) -> DataFrame:
    """Return document frequency (``lists``) and suffix (``tail``) per category and shared word."""
    length = F.size("top_keywords").alias("length")
    exploded = keyword_lists.select(
        "category", length, F.explode("top_keywords").alias("word")
    )
    doc_freqs = (
        exploded.groupBy("word")
        .agg(F.count("*").alias("lists"))
        .where(F.col("lists") > 1)
    )
    # This collect_list is bounded by the number of keywords in one category.
    rarest_first = F.sort_array(F.collect_list(F.struct("lists", "word"))).alias(
        "words"
    )
    ordered = (
        Lookup(doc_freqs, "word")
        .join(exploded)
        .groupBy("category", "length")
        .agg(rarest_first)
    )
    suffix_starts = ordered.select("*", F.posexplode("words").alias("skipped", "first"))
    suffix = F.slice("words.word", F.col("skipped") + 1, "length")
    return suffix_starts.select("category", "length", "first.*", suffix.alias("tail"))


def _compare_candidate_blocks(
    probes: DataFrame, candidates: DataFrame, places: int
) -> DataFrame:
    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        return _top_matches_in_block(left, right.sort_by("category"), places)

    block_counts = (
        F.ceil(F.col(count_col) / BLOCK_ROWS) for count_col in ("lists", "shown")
    )
    return cogroup_block_pairs(
        probes, candidates, ["word"], *block_counts
    ).applyInArrow(compare_blocks, _PAIRS_SCHEMA)


def _top_matches_in_block(
    probes: pa.Table, candidates: pa.Table, places: int
) -> pa.Table:
    vocabulary = pc.unique(pc.list_flatten(candidates["tail"]))

    def to_incidence_matrix(block: pa.Table) -> np.ndarray:
        columns = pc.index_in(pc.list_flatten(block["tail"]), vocabulary).fill_null(
            len(vocabulary)
        )
        matrix = np.zeros((len(block), len(vocabulary) + 1), np.float32)
        matrix[pc.list_parent_indices(block["tail"]).to_numpy(), columns.to_numpy()] = 1
        return matrix[:, :-1]

    intersection = (
        to_incidence_matrix(probes) @ to_incidence_matrix(candidates).T
    ).astype(np.int32)
    self_idx = pc.index_in(
        probes["category"], candidates["category"].combine_chunks()
    ).fill_null(-1)
    intersection[self_idx.to_numpy()[:, None] == np.arange(len(candidates))] = 0
    jaccard = intersection / (
        probes["length"].to_numpy()[:, None]
        + candidates["length"].to_numpy()
        - intersection
    )
    top_idx = np.argsort(-jaccard, axis=1, kind="stable")[:, :places]
    probe_idx, ranks = np.nonzero(np.take_along_axis(intersection, top_idx, axis=1))
    candidate_idx = top_idx[probe_idx, ranks]
    return pa.table(
        {
            "category": probes["category"].take(probe_idx),
            "related_category": candidates["category"].take(candidate_idx),
            "shared_words": intersection[probe_idx, candidate_idx],
            "overlap": jaccard[probe_idx, candidate_idx],
        }
    )


def _select_top_pairs(pairs: DataFrame, places: int) -> DataFrame:
    """Deduplicate pairs and keep the top ``places`` per category.

    Comparing a pair again at a later word undercounts its overlap, so the maximum is exact.
    """
    max_metrics = (F.max(name).alias(name) for name in ("shared_words", "overlap"))
    deduped = pairs.groupBy("category", "related_category").agg(*max_metrics)
    return top_k(
        deduped, ["category"], [F.desc("overlap"), "related_category"], places, "place"
    )

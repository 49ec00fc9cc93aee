"""Tests that sequence packing places each token exactly once, leaves no gaps and is near-optimal."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfword.errors import UnusableInputError
from shelfword.llm import queries
from shelfword.llm.chunks import resolve_tokenizer_path
from shelfword.llm.configurations import solve_configuration_lp
from shelfword.llm.packing import assemble_sequences, pack_pieces, plan_runs
from shelfword.llm.token_ids import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_dicts


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.PACKING_VOCABULARY)


def compute_expected_chunks(rows, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces.append(
                (doc_id, piece_index, start, ids[start : start + capacity].tobytes())
            )
    return pieces


def count_contiguous_sequences(placements: list[dict], capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    free_per_bin: list[int] = []
    for length in sorted(lengths, reverse=True):
        free = min((free for free in free_per_bin if free >= length), default=capacity)
        if free < capacity:
            free_per_bin.remove(free)
        free_per_bin.append(free - length)
    return sorted(free_per_bin)


def test_configuration_lp_finds_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97.0, 610, 395, 211])
    solution = solve_configuration_lp(sizes, demands, 100)
    assert sum(bins for _, bins in solution) == pytest.approx(452.25)
    assert all(counts @ sizes <= 100 for counts, _ in solution)
    assert sum(counts * bins for counts, bins in solution) == pytest.approx(demands)


def test_plan_uses_fewer_sequences_when_best_fit_is_suboptimal():
    histogram = {400: 60, 300: 120}
    assert len(reference_best_fit(list(Counter(histogram).elements()), 1000)) == 70
    assert sum(run.sequences for run in plan_runs(histogram, 1000)) == 60


def test_plan_matches_best_fit_for_small_pieces():
    lengths = random.Random(1).choices(range(1, 20), k=700)
    free_per_bin = [
        run.room
        for run in plan_runs(Counter(lengths), 100)
        for _ in range(run.sequences)
    ]
    assert free_per_bin == reference_best_fit(lengths, 100)


@pytest.mark.parametrize("seed", range(12))
def test_plan_assigns_each_piece_once_at_any_scale(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 300])
    max_count = rng.choice([1, 20, 10**10])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, max_count) for _ in range(200)
    }
    runs = plan_runs(histogram, capacity, groups=rng.choice([1, 8, 512]))
    planned_counts = Counter()
    for run in runs:
        assert (
            0
            <= run.room
            == capacity - sum(length * n for length, n in run.contents)
            < capacity
        )
        for length, copies in run.contents:
            planned_counts[length] += copies * run.sequences
    assert planned_counts == histogram and len(runs) <= 5 * capacity


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (60, "a " * 255), (61, "a " * 256)]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "length"),
        vocabulary,
        256,
        0,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset", "number", "copies"), 256
    )
    placements = to_dicts(packed)
    count_contiguous_sequences(placements, 256)
    sequences = {
        row["sequence_id"]: row["ids"] for row in to_dicts(assemble_sequences(packed))
    }
    for row in placements:
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
    actual = [
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in placements
    ]
    assert_same_rows(actual, compute_expected_chunks(rows, vocabulary, 256))


def test_packs_skewed_length_distribution(spark):
    length = (
        F.when(F.col("id") % 3 > 0, 4).otherwise(F.col("id") % 16 + 1).alias("length")
    )
    pieces = spark.range(30_000).select(
        F.lit(1).alias("doc_id"), F.lit(0).alias("piece"), length
    )
    placements = to_dicts(pack_pieces(pieces, 16))
    assert len(placements) == 30_000
    assert (
        count_contiguous_sequences(placements, 16)
        <= 1.001 * sum(row["length"] for row in placements) / 16
    )


def test_empty_input_produces_no_sequences(spark):
    assert to_dicts(queries.packing_manifest(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(UnusableInputError, match="no length from 1 to 16"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            16,
        )


def test_corpus_packing_is_within_half_percent_of_lower_bound(
    spark, medium_dir, vocabulary
):
    placements = to_dicts(queries.packed_pieces(spark, medium_dir))
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(medium_dir, "documents")
    ]
    pieces = compute_expected_chunks(rows, vocabulary, 2048)
    expected = [
        (*position, len(ids) // 4, zlib.crc32(ids)) for *position, ids in pieces
    ]
    assert_same_rows([tuple(row.values())[:5] for row in placements], expected)
    lower_bound = math.ceil(sum(row["length"] for row in placements) / 2048)
    assert count_contiguous_sequences(placements, 2048) <= 1.005 * lower_bound

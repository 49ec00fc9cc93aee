"""Bin packing of pieces into sequences by linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large pieces into groups of equal cardinality and round each length up to its group's
   maximum, which leaves few distinct sizes.
2. Solve a linear programme for the number of sequences that use each configuration of sizes.
3. Replace the rounded sizes with actual piece lengths, which frees some capacity.
4. Pack the small pieces, and any large ones left over from rounding down the fractional solution,
   using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, as
runs of sequences with the same layout. The histogram has at most ``capacity`` rows and each length
creates only a few runs, so the plan doesn't grow with the corpus. Spark then assigns row numbers
within each length and derives each piece's sequence and offset from its row number.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.errors import UnusableInputError
from shelfword.execution import materialize_as_parquet
from shelfword.llm.configurations import solve_configuration_lp
from shelfword.operators.ranking import collect_in_rank_order, with_row_numbers

MAX_SIZE_GROUPS = 512
# A piece is large if its length exceeds this fraction of the sequence capacity.
LARGE_PIECE_RATIO = 1 / 4


class Run(NamedTuple):
    """A group of sequences with the same (length, copies) pairs and free capacity (``room``)."""

    room: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def holding(self, length: int, copies: int, num_sequences: int) -> "Run":
        return Run(
            self.room - length * copies,
            num_sequences,
            (*self.contents, (length, copies)),
        )


class Slot(NamedTuple):
    """A range of equal-length pieces assigned to a run, ``copies`` per sequence from ``offset``."""

    length: int
    first_number: int
    last_number: int
    copies: int
    first_sequence: int
    offset: int


def pack_pieces(
    pieces_df: DataFrame, capacity: int, groups: int = MAX_SIZE_GROUPS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces_df`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``UnusableInputError``. Existing ``sequence_id`` and ``offset`` columns are
    replaced and all others are preserved. Duplicate rows and rows with null ids are each packed
    separately. Pieces of equal length are assigned in id order. Empty input returns no rows.
    """
    row_struct = F.struct("*").dropFields("sequence_id", "offset").alias("row")
    staged_df = materialize_as_parquet(
        pieces_df.select(row_struct, F.col("length").cast("bigint"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise UnusableInputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan_df = _create_slot_df(
        pieces_df.sparkSession, plan_runs(histogram, capacity, groups)
    )
    numbered_df = with_row_numbers(
        staged_df, ["length"], ["row.doc_id", "row.piece"], "number"
    )
    in_slot_range = F.col("number").between(plan_df.first_number, plan_df.last_number)
    joined_df = numbered_df.join(
        F.broadcast(plan_df), [numbered_df.length == plan_df.length, in_slot_range]
    )
    return joined_df.select(
        "row.*",
        F.expr("first_sequence + (number - first_number) div copies").alias(
            "sequence_id"
        ),
        (
            plan_df["offset"]
            + F.expr("(number - first_number) % copies") * plan_df.length
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Group packed ``tokenize_into_pieces`` rows into ``sequence_id``, ``ids`` and ``lengths``."""
    ids = F.aggregate(
        collect_in_rank_order("ids", "offset"),
        F.lit(b""),
        lambda acc, x: F.concat(acc, x),
    )
    lengths = collect_in_rank_order("length", "offset")
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), lengths.alias("lengths")
    )


def plan_runs(
    histogram: dict[int, int], capacity: int, groups: int = MAX_SIZE_GROUPS
) -> list[Run]:
    """Plan runs that together contain exactly ``histogram[length]`` pieces of each length."""
    large_counts = {
        length: n
        for length, n in histogram.items()
        if length > LARGE_PIECE_RATIO * capacity
    }
    size_groups = _round_up_lengths(large_counts, groups)
    sizes = np.array(list(size_groups), np.int64)
    demands = np.array(
        [sum(count for _, count in queue) for queue in size_groups.values()], float
    )
    runs = []
    for copies, fractional_count in solve_configuration_lp(sizes, demands, capacity):
        config_runs = (
            [Run(capacity, num_sequences)]
            if (num_sequences := int(fractional_count + 1e-6))
            else []
        )
        for size in np.repeat(sizes, copies).tolist():
            config_runs = [
                part
                for run in config_runs
                for part in _assign_actual_lengths(run, size_groups[size])
            ]
        runs += [run for run in config_runs if run.contents]
    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for queue in size_groups.values():
        for length, count in queue:
            remaining[length] += count
    runs.sort()
    for length, count in sorted(remaining.items(), reverse=True):
        _pack_best_fit(runs, length, count, capacity)
    return runs


def _round_up_lengths(
    histogram: dict[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its original (length, count) pairs, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    size_groups: dict[int, Counter] = defaultdict(Counter)
    size = group_remaining = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not group_remaining:
                size, group_remaining = length, cardinality
            assigned = min(count, group_remaining)
            size_groups[size][length] += assigned
            count = count - assigned
            group_remaining = group_remaining - assigned
    return {size: deque(lengths.items()) for size, lengths in size_groups.items()}


def _assign_actual_lengths(run: Run, queue: deque[tuple[int, int]]) -> Iterator[Run]:
    """Assign the next queued piece to each sequence, splitting ``run`` where the length changes."""
    remaining = run.sequences
    while remaining and queue:
        length, count = queue.popleft()
        if count > remaining:
            queue.appendleft((length, count - remaining))
        yield run.holding(length, 1, min(count, remaining))
        remaining -= min(count, remaining)
    if remaining:
        yield run._replace(sequences=remaining)


def _pack_best_fit(runs: list[Run], length: int, count: int, capacity: int) -> None:
    """Add ``count`` pieces to the sorted ``runs`` in bulk, equivalent to best fit per piece."""
    while count:
        best_index = bisect_left(runs, length, key=lambda run: run.room)
        run = runs.pop(best_index) if best_index < len(runs) else Run(capacity, count)
        copies = min(run.room // length, count)
        used_sequences = min(run.sequences, count // copies)
        insort(runs, run.holding(length, copies, used_sequences))
        if run.contents and used_sequences < run.sequences:
            insort(runs, run._replace(sequences=run.sequences - used_sequences))
        count -= used_sequences * copies


def _create_slot_df(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Build the slot table via Arrow; Python rows would start a second worker pool per executor."""
    schema = pa.schema(dict.fromkeys(Slot._fields, pa.int64()))
    slots = [slot._asdict() for slot in _iter_slots(runs)]
    return spark.createDataFrame(pa.Table.from_pylist(slots, schema))


def _iter_slots(runs: list[Run]) -> Iterator[Slot]:
    assigned_counts, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            first_number = assigned_counts[length] + 1
            assigned_counts[length] += copies * run.sequences
            yield Slot(
                length,
                first_number,
                assigned_counts[length],
                copies,
                first_sequence,
                offset,
            )
            offset += copies * length
        first_sequence += run.sequences

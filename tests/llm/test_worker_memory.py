"""Tests that operators retain little memory in Python workers, which are reused by later jobs."""

import mmap
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from shelfword.execution import session_settings
from shelfword.llm.batches import apply_to_texts
from shelfword.llm.chunks import ChunkCache
from shelfword.llm.packing import pack_pieces
from tests.llm.corpus import generate_words
from tests.support import to_tuples

BLOCK_BYTES, BLOCKS = 1 << 16, 2000


def test_worker_releases_freed_memory_between_batches(spark):
    retained_blocks = []

    def measure_rss_and_fragment_heap(texts: list[str]) -> pa.Array:
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        blocks = [b"x" * BLOCK_BYTES for _ in range(BLOCKS)]
        # Keep a few blocks alive so the allocator can't just trim the top of the heap.
        retained_blocks.extend(blocks[::-100])
        return pa.array([rss_bytes] * len(texts))

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        rss_df = spark.range(2, numPartitions=1).select(
            apply_to_texts(measure_rss_and_fragment_heap, "bigint", "id")
        )
        (before,), (after,) = rss_df.collect()
    assert after - before < BLOCKS * BLOCK_BYTES / 4


def test_chunk_cache_has_low_memory_overhead():
    cache = ChunkCache()
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for seed in range(5):
            cache.results(generate_words(10_000, seed), str.encode)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 50_000 * 40


def test_packing_distributes_plan_without_python_workers(spark, monkeypatch):
    monkeypatch.setattr(
        SparkContext, "parallelize", lambda *_: pytest.fail("Sent Python rows")
    )
    pieces = (
        spark.range(4)
        .toDF("doc_id")
        .withColumns({"piece": F.lit(0), "length": F.lit(8)})
    )
    placements = to_tuples(pack_pieces(pieces, 16).select("sequence_id", "offset"))
    assert sorted(placements) == [(0, 0), (0, 8), (1, 0), (1, 8)]

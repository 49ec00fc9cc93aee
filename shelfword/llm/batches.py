"""Apply vectorised functions to text columns, in slices that fit in a task's memory.

Texts are passed to Python as bytes so that invalid UTF-8 can't fail a job.
"""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def iter_row_slices(*columns: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` bytes of text, not counting each slice's first row.

    Freed memory is returned to the OS before the first slice and after the last.
    """
    row_sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // limit)) + 1
    _release_freed_memory()
    for start, end in pairwise([0, *boundaries.tolist(), len(row_sizes)]):
        yield slice(start, end)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Release freed memory retained by the Arrow allocator and by glibc's, which NumPy uses.

    Workers are reused across jobs, so the memory peaks of unrelated operators would otherwise
    accumulate.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def apply_to_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *text_columns: Column | str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to text columns as an Arrow UDF.

    ``func`` takes one list of strings per column and returns one value per row.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = iter_row_slices(*columns, limit=limit)
        results = [
            func(*(decode_texts(column[rows]) for column in columns))
            for rows in row_slices
        ]
        return pa.concat_arrays(results)

    # Marked nondeterministic only so Catalyst won't re-evaluate the UDF for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        *map(text_bytes, text_columns)
    )


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Wrapper that unpickles as ``model``, even where this package isn't installed."""

    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

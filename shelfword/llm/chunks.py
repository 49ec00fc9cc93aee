"""Tokenise each distinct text chunk once, for tokenizers that never cross chunk boundaries."""

import os
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfword.errors import MissingInputError
from shelfword.llm.ragged import RaggedArray, counts_to_offsets

MEMO_ENTRIES = 250_000
MAX_CACHED_CHUNK_LENGTH = 48


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(folder, filename)


def split_into_chunks(
    texts: Sequence[bytes], can_split: np.ndarray
) -> tuple[RaggedArray, list[str]]:
    """Split UTF-8 texts into chunks, returning each text's chunk ids and the chunk dictionary.

    Texts are split between adjacent bytes ``a`` and ``b`` wherever ``can_split[a, b]`` is true.
    """
    data = b"".join(texts)
    offsets = counts_to_offsets([len(text) for text in texts])
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[
        byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ).dictionary_encode()
    chunk_ids = RaggedArray(
        chunks.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )
    return chunk_ids, chunks.dictionary.to_numpy(zero_copy_only=False).tolist()


class ChunkCache:
    """Bounded two-generation cache of results for recently seen chunks.

    Each generation is an Arrow table, so results must be all numbers, all strings or all bytes.
    Python objects would use several times the memory and inflate the worker's footprint even after
    eviction.
    """

    def __init__(self) -> None:
        self._recent = self._older = _build_cache_entries({})

    def results(self, chunks: list[str], compute: Callable[[str], Any]) -> list:
        """Return the result for each chunk, calling ``compute`` on cache misses."""
        if len(self._recent) > MEMO_ENTRIES:
            self._recent, self._older = _build_cache_entries({}), self._recent
        recent_hits = _lookup_cached_results(self._recent, chunks)
        misses = [chunk for chunk in chunks if chunk not in recent_hits]
        older_hits = _lookup_cached_results(self._older, misses)
        new_entries = {
            chunk: older_hits[chunk] if chunk in older_hits else compute(chunk)
            for chunk in misses
        }
        merged = pa.concat_tables(
            [self._recent, _build_cache_entries(new_entries)], promote_options="default"
        )
        self._recent = merged.combine_chunks()
        return list(map((recent_hits | new_entries).get, chunks))


def _build_cache_entries(results: dict[str, Any]) -> pa.Table:
    """Build a table of chunks and their results, skipping chunks that are too long to cache."""
    cacheable = [chunk for chunk in results if len(chunk) <= MAX_CACHED_CHUNK_LENGTH]
    values = [results[chunk] for chunk in cacheable]
    return pa.table({"chunk": pa.array(cacheable, pa.large_string()), "result": values})


def _lookup_cached_results(entries: pa.Table, chunks: list[str]) -> dict[str, Any]:
    hits = entries.filter(
        pc.is_in(entries["chunk"], pa.array(chunks, pa.large_string()))
    )
    return dict(
        zip(hits["chunk"].to_numpy().tolist(), hits["result"].to_numpy().tolist())
    )

"""Count tokens for a SentencePiece BPE model without producing token ids.

Each text starts as a linked list of characters. A heap holds every adjacent pair that forms a
vocabulary piece, and the lowest-ranked pair is merged until none remain. The token count is the
number of initial symbols minus the number of merges.

A merge can't join two characters that are never adjacent in any piece. Texts are split at those
boundaries into roughly word-sized chunks, and each distinct chunk is merged only once.
"""

from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfword.errors import UnusableInputError
from shelfword.llm.batches import SLICE_BYTES, apply_to_texts, broadcast_model
from shelfword.llm.chunks import ChunkCache, split_into_chunks

# SentencePiece encodes a space as this character, and treats a literal occurrence as a space.
SPACE_MARKER = "▁"
CONTINUATION_BYTES = slice(0x80, 0xC0)
# Any normaliser alters this text, and it contains a character that requires byte fallback.
PROBE_TEXT = " ﬁne  Ａ́\tunbelievably tokenised \U000e0100 "


class BpeTokenCounter:
    """Count tokens from BPE piece ranks; out-of-vocabulary characters count one token per byte."""

    def __init__(self, ranks: dict[str, float], prefix: str = " "):
        self.ranks, self.prefix = ranks, prefix
        self._memo = ChunkCache()
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, CONTINUATION_BYTES] = False
        for pair in {pair for piece in ranks for pair in pairwise(piece.encode())}:
            self._may_cut[pair] = False

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a BPE ``.model`` file, which must use byte fallback and no text normalisation."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ranks = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): -model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        counter = cls(
            ranks, " " if model.normalize("a").startswith(SPACE_MARKER) else ""
        )
        is_unchanged = (
            model.normalize(PROBE_TEXT).replace(SPACE_MARKER, " ")
            == counter.prefix + PROBE_TEXT
        )
        if not is_unchanged or counter.counts([PROBE_TEXT])[0] != len(
            model.encode(PROBE_TEXT)
        ):
            raise UnusableInputError(
                f"{path} is no plain byte-pair model with byte fallback"
            )
        return counter

    def counts(self, texts: list[str]) -> np.ndarray:
        prefixed_texts = [
            text and self.prefix + text.replace(SPACE_MARKER, " ") for text in texts
        ]
        chunk_indices, chunks = split_into_chunks(
            [text.encode() for text in prefixed_texts], self._may_cut
        )
        counts = self._memo.results(chunks, self._count)
        return chunk_indices.with_values(
            np.array(counts, np.int64)[chunk_indices.values]
        ).sums()

    def _count(self, chunk: str) -> int:
        num_symbols = sum(
            [1 if char in self.ranks else len(char.encode()) for char in chunk]
        )
        return num_symbols - self._merges(chunk)

    def _merges(self, chunk: str) -> int:
        """Count BPE merges. Symbols are keyed by start offset; stale pairs are skipped on pop."""
        get_rank, size = self.ranks.get, len(chunk)
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(chunk[left : left + 2])) is not None
        ]
        heapify(heap)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        num_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, -1, left
            num_merges += 1
            if (
                left > 0
                and (rank := get_rank(chunk[prev_start[left] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[left], left, end))
            if (
                end < size
                and (rank := get_rank(chunk[left : next_start[end]])) is not None
            ):
                heappush(heap, (rank, left, end, next_start[end]))
        return num_merges


def count_tokens(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full text, excluding BOS and EOS tokens.

    An existing ``n_tokens`` column is replaced and all others are preserved. Null and empty texts
    count as 0, strings such as ``<s>`` are treated as plain text, and duplicate rows are each
    counted. The model file is only needed on the driver.
    """
    counter_broadcast = broadcast_model(
        docs_df.sparkSession, BpeTokenCounter.from_file(model_path)
    )
    counts = apply_to_texts(
        lambda texts: pa.array(counter_broadcast.value.counts(texts)),
        "bigint",
        "text",
        limit=4 * SLICE_BYTES,
    )
    return docs_df.withColumn("n_tokens", counts)

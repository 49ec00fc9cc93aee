"""Tokenize text with a ``tokenizers`` file and split the ids to fit a training sequence."""

import json
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfword.llm.batches import (
    SLICE_BYTES,
    decode_texts,
    broadcast_model,
    iter_row_slices,
    text_bytes,
)
from shelfword.llm.chunks import ChunkCache, split_into_chunks
from shelfword.llm.ragged import RaggedArray, concat_ranges

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Configuration of tokenizers that lowercase, strip whitespace and mark word ends. They process
# each word independently, so a corpus can be encoded one distinct word at a time.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class Encoder:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    Any tokenizer file is supported, but those that process words independently are much faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _build_word_boundary_table(json.loads(Path(path).read_bytes()))
        self._by_words = bool(self._may_cut.any())
        self._memo = ChunkCache()

    def encode(self, texts: list[str]) -> RaggedArray:
        chunk_indices, chunks = split_into_chunks(
            [text.encode() for text in texts], self._may_cut
        )
        encoded_chunks = pa.array(
            self._memo.results(chunks, self._encode_chunk), pa.large_binary()
        )
        _, byte_offsets, ids = encoded_chunks.take(chunk_indices.values).buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[chunk_indices.offsets]
            // ID_TYPE.itemsize
        )
        return RaggedArray(np.frombuffer(ids, np.uint32, offsets[-1]), offsets)

    def _encode_chunk(self, chunk: str) -> bytes:
        if (
            self._by_words
            and chunk.isascii()
            and (word := chunk.lstrip(" \n")).isalpha()
        ):
            ids = [token.id for token in self._tokenizer.model.tokenize(word.lower())]
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length``, and ``ids`` as
    little-endian uint32. A null or empty text yields a single piece containing ``eos_id``.
    Null document ids and duplicate rows are processed normally; extra columns are ignored.
    """
    encoder_broadcast = broadcast_model(docs.sparkSession, Encoder(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], limit=2 * SLICE_BYTES):
                ids = encoder_broadcast.value.encode(
                    decode_texts(batch["text"][row_slice])
                )
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids, max_length, eos_id
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_bytes("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _build_piece_batch(
    doc_ids: pa.Array, ids: RaggedArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    flat_ids = np.insert(ids.values, ids.offsets[1:], eos_id).astype(
        ID_TYPE, copy=False
    )
    counts = ids.counts // max_length + 1
    rows = np.repeat(np.arange(len(ids)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    piece_offsets = np.append(
        ids.offsets[rows] + rows + piece_indices * max_length, len(flat_ids)
    )
    buffers = [
        None,
        pa.py_buffer(piece_offsets * ID_TYPE.itemsize),
        pa.py_buffer(flat_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
                pa.binary()
            ),
        }
    )


def _build_word_boundary_table(config: dict) -> np.ndarray:
    """Flag byte pairs that split without changing the ids; none unless words are independent."""
    is_boundary = np.zeros((256, 256), bool)
    added_token_chars = {
        character for token in config["added_tokens"] for character in token["content"]
    }
    if (
        config["normalizer"] == {"type": "Sequence", "normalizers": WORD_NORMALISERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": WORD_PRE_TOKENIZERS}
        and not any(map(str.isspace, added_token_chars))
    ):
        punctuation_bytes = [
            ord(char) for char in string.punctuation if char not in added_token_chars
        ]
        is_boundary[np.ix_(list(string.ascii_letters.encode()), punctuation_bytes)] = (
            True
        )
        is_boundary[:, list(b" \n")] = True
    return is_boundary

"""Tests that token counts and IDs match the reference tokenizer libraries."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfword.llm import chunks, queries
from shelfword.llm.chunks import ChunkCache, resolve_tokenizer_path
from shelfword.llm.token_counts import BpeTokenCounter
from shelfword.llm.token_ids import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows
from tests.support import assert_same_rows, to_tuples

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　▁.,!<=_-'’0٣ΣİẞḰ̸\0🔥漢하",
    *("   ", " " * 17, "the", "The", "ing", "aa", "'s", "'LL", "<s>", "<0x41>", "</w>"),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=8
)


@pytest.fixture(scope="module")
def counters():
    path = resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    return BpeTokenCounter.from_file(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(
    scope="module", params=[queries.PACKING_VOCABULARY, "byte_bpe_50k.json"]
)
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS[1:-1])
def test_token_counts_match_reference_tokenizer(counters, texts):
    counter, reference = counters
    assert counter.counts(texts).tolist() == [
        len(reference.encode(text)) for text in texts
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS[1:-1])
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    ids = encoder.encode(texts)
    for index, text in enumerate(texts):
        assert (
            ids[index].tolist() == reference.encode(text, add_special_tokens=False).ids
        )


def test_chunk_cache_keeps_reused_entries_and_evicts_others(monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_ENTRIES", 1)
    cache, misses = ChunkCache(), []
    for batch in (["a", "b"], ["a", "c"], ["a", "d"], ["a", "b"]):
        assert (
            cache.results(batch, lambda chunk: misses.append(chunk) or chunk) == batch
        )
    assert misses == ["a", "b", "c", "d", "b"]


def test_corpus_token_counts_match_reference_tokenizer(spark, medium_dir, counters):
    expected = []
    for row in read_stored_rows(medium_dir, "documents"):
        count = len(counters[1].encode(row["text"]))
        expected.append((row["doc_id"], len(row["text"].encode()), count, count > 4096))
    assert_same_rows(to_tuples(queries.token_counts(spark, medium_dir)), expected)

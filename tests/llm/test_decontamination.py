"""Test greedy string tiling and overlap detection against brute-force references."""

import random
import re
from itertools import product

import numpy as np
import pytest

from shelfword.execution import workspace
from shelfword.llm import decontamination, queries
from shelfword.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from shelfword.llm.hashing import mix64
from shelfword.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_dicts, to_tuples


def reference_tiles(
    item: list, doc: list, min_length: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_pos: int, doc_pos: int) -> int:
        pairs = zip(
            [*item[item_pos:], "end of item"],
            [*doc[doc_pos : doc_pos + len(item)], "end of text"],
        )
        return next(
            length for length, (left, right) in enumerate(pairs) if left != right
        )

    while True:
        positions = product(range(len(item)), range(len(doc)))
        starts = [(i, j) for i, j in positions if item[i] == doc[j]]
        neg_length, item_pos, doc_pos = min(
            ((-match_length(i, j), i, j) for i, j in starts), default=(0, 0, 0)
        )
        if (length := -neg_length) < min_length:
            return tiles
        item[item_pos : item_pos + length] = ["marked in item"] * length
        doc[doc_pos : doc_pos + length] = ["marked in text"] * length
        tiles.append((item_pos, doc_pos, length))


def reference_overlaps(docs, items) -> list[tuple]:
    def tokenize(rows) -> list[tuple]:
        tokenized = [(key, re.findall(r"[^\W_]+", text.lower())) for key, text in rows]
        return [
            (key, tokens, set(zip(tokens, tokens[1:], tokens[2:], tokens[3:])))
            for key, tokens in tokenized
        ]

    overlaps = []
    for (doc_id, doc, doc_ngrams), (item_id, item, item_ngrams) in product(
        tokenize(docs), tokenize(items)
    ):
        covered = (
            sum(tile[2] for tile in reference_tiles(item, doc, 4))
            if doc_ngrams & item_ngrams
            else 0
        )
        overlaps += [(doc_id, item_id, covered / len(item))] * (
            covered / len(item) >= 0.6
        )
    return overlaps


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize("min_length", [1, 3])
def test_tiling_matches_reference_implementation(min_length):
    rng = random.Random(min_length)
    for _ in range(200):
        item, doc = (
            rng.choices(range(1, 4), k=rng.randrange(size)) for size in (25, 50)
        )
        tiles = greedy_string_tiling(
            mix64(np.array(item, int)), mix64(np.array(doc, int)), min_length
        )
        assert tiles == reference_tiles(item, doc, min_length)


def test_hash_collisions_do_not_produce_false_tiles():
    # A Thue-Morse sequence and its complement collide under any polynomial hash modulo 2**64.
    bits = np.bitwise_count(np.arange(1024)) % 2
    item, doc = mix64(1 + bits), mix64(2 - bits)
    assert greedy_string_tiling(item, doc, 4) == [(0, 512, 512), (512, 0, 512)]


def test_reordered_passages_are_found_with_their_spans(spark):
    passages = [" ".join(generate_words(count, count)) for count in (4, 7, 9)]
    text = f"🔥 {passages[2].upper()}! {LONG_TEXT} {passages[0]}, and {passages[1]}."
    docs = create_documents_df(
        spark, [(1, text), (2, f"{passages[2]} and {passages[2]}"), (3, None)]
    )
    items = create_benchmark_df(
        spark, [(8, " ".join(passages)), (7, " ".join(passages))]
    )
    contaminated, *clean = to_dicts(
        mark_contaminated(docs, find_overlaps(docs, items)).orderBy("doc_id")
    )
    assert [
        text[tile["start"] : tile["end"]].lower() for tile in contaminated["tiles"]
    ] == passages
    assert tuple(contaminated.values())[:5] == (1, True, 2, 7, 1.0)
    assert [tuple(row.values())[1:] for row in clean] == [(False, 0, None, 0, [])] * 2


@pytest.mark.usefixtures("no_broadcast")
def test_boilerplate_is_excluded_from_join_keys_without_losing_overlaps(spark):
    rng = random.Random(1)
    boilerplate = "which of the following is the right answer"
    items = [
        (n, " ".join([boilerplate, *generate_words(rng.randint(1, 25), n)]))
        for n in range(40)
    ]
    docs = [(100, boilerplate)]
    for doc_id in range(60):
        words = rng.choice(items)[1].split()
        split_at = rng.randrange(len(words))
        docs.append(
            (
                doc_id,
                " ".join(
                    [*words[split_at + rng.randrange(9) :], "then", *words[:split_at]]
                ),
            )
        )
    overlaps = find_overlaps(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    ).drop("tiles")
    assert_same_rows(to_tuples(overlaps), reference_overlaps(docs, items))

    long_items = create_benchmark_df(
        spark, [item for item in items if len(item[1].split()) > 14]
    )
    with workspace(spark) as store:
        prepared_items = decontamination._prepare_benchmark_items(
            long_items, OverlapSettings()
        )
        seeds = decontamination._select_join_seeds(
            prepared_items, OverlapSettings(), store
        )
        assert seeds.groupBy("seed").count().where("count > 1").isEmpty()


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    leaked_text = generate_prose(20, 5)
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (60, leaked_text), (60, leaked_text)]
        ),
        "item_id",
    )
    items = create_benchmark_df(
        spark, [(None, leaked_text)] * 2 + [(1, None), (2, "a"), (2, "the " * 30)]
    )
    clean_df = drop_contaminated(docs, with_conflicting_columns(items, "doc_id"))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in to_tuples(clean_df)],
        [row for row in EDGE_CASE_ROWS if row[0] != 9],
    )


def test_drops_contaminated_document_with_null_id(spark):
    rows = [(None, generate_prose(20, 5))]
    assert (
        to_tuples(
            drop_contaminated(
                create_documents_df(spark, rows), create_benchmark_df(spark, rows)
            )
        )
        == []
    )


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    rows = [(1, generate_prose(20, 5))]
    assert (
        to_tuples(
            find_overlaps(
                create_documents_df(spark, []), create_benchmark_df(spark, rows)
            )
        )
        == []
    )
    assert (
        to_tuples(
            drop_contaminated(
                create_documents_df(spark, rows), create_benchmark_df(spark, [])
            )
        )
        == rows
    )


def test_corpus_overlaps_match_all_pairs_reference(spark, medium_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(medium_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(medium_dir, "benchmark")
    ]
    rows = to_dicts(queries.benchmark_overlaps(spark, medium_dir))
    overlaps = [
        (r["doc_id"], r["item_id"], r["coverage"]) for r in rows if r["contaminated"]
    ]
    assert len(rows) == len(docs) and overlaps
    assert_same_rows(overlaps, reference_overlaps(docs, items))

"""Tests for text-processing column expressions."""

import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfword.config import STEM_ENDINGS
from shelfword.functions import text
from shelfword.operators.keywords import add_keywords
from tests import by_hand
from tests.support import create_df, to_tuples

ALPHABET = "аяимьЁЙДЛя xZé7.,-%\N{FIRE}\N{SOFT HYPHEN}" + text.WHITESPACE
TEXTS = st.lists(st.text(ALPHABET), min_size=30)


def evaluate_expression(spark, expression, values):
    phrases_df = create_df(spark, "phrases", enumerate(values))
    result_df = phrases_df.select("query_id", expression(F.col("phrase")))
    return [value for _, value in sorted(to_tuples(result_df))]


def collect_keywords(spark, values, stop_words):
    keywords_df = add_keywords(
        create_df(spark, "phrases", enumerate(values)), "phrase", stop_words
    )
    return [row[-1] for row in sorted(to_tuples(keywords_df))]


def test_whitespace_matches_python_isspace():
    all_chars = map(chr, range(sys.maxunicode + 1))
    assert sorted(text.WHITESPACE) == [char for char in all_chars if char.isspace()]


def test_stemming(spark):
    expected = {
        "платье": "плат",
        "платья": "плат",
        "женское": "женск",
        "летнее": "летне",
        "летний": "летн",
        "кроссовки": "кроссовк",
        "сумками": "сумк",
        "ямами": "ямам",
        "злая": "зла",
        "усы": "усы",
        "ремень": "ремен",
        "bolt": "bolt",
        "платье,": "платье,",
        "\N{FIRE}\N{FIRE}а": "\N{FIRE}\N{FIRE}а",
    }
    assert evaluate_expression(spark, text.stem, expected) == list(expected.values())


def test_stem_strips_each_suffix_when_three_characters_remain(spark):
    words = [f"xyz{suffix}" for suffix in STEM_ENDINGS]
    assert set(evaluate_expression(spark, text.stem, words)) == {"xyz"}


def test_stem_matches_custom_suffixes_literally(spark):
    stemmed = evaluate_expression(
        spark, lambda word: text.stem(word, ["s", "."]), ["lamps", "lamp.", "lampa"]
    )
    assert stemmed == ["lamp", "lamp", "lampa"]
    assert evaluate_expression(spark, lambda word: text.stem(word, []), ["лампа"]) == [
        "лампа"
    ]


def test_keywords_preserve_order_duplicates_and_short_words(spark):
    values = ["Бело-синий, ДЛЯ дома\xa0и дома 100% XL", None]
    assert collect_keywords(spark, values, ["для"]) == [
        ["белосиний", "дома", "и", "дома", "xl"],
        [],
    ]


def test_clean_text_preserves_inner_spaces(spark):
    values = [" Платье\tлетнее\xa0", "а\r\nб", " \n", None]
    assert evaluate_expression(spark, text.clean_text, values) == [
        "Платье летнее",
        "а  б",
        None,
        None,
    ]


def test_format_template_inserts_values_literally(spark):
    formatted = evaluate_expression(
        spark,
        lambda value: text.format_template("{a}: 100% {{{a}}}", a=value),
        ["%s {a}"],
    )
    assert formatted == ["%s {a}: 100% {%s {a}}"]


@settings(max_examples=15, deadline=None, database=None)
@given(values=TEXTS)
def test_expressions_match_python_string_methods(spark, values):
    def apply_text_functions(column):
        return F.array(
            text.words(column),
            F.array(text.strip(column), text.to_sentence_case(column)),
        )

    assert evaluate_expression(spark, apply_text_functions, values) == [
        [v.lower().split(), [v.strip(), v.capitalize()]] for v in values
    ]
    stop_words = ["и", "я"]
    expected = [by_hand.extract_keywords([value], stop_words) for value in values]
    assert collect_keywords(spark, values, stop_words) == expected

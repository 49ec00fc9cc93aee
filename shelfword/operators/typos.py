"""Correct typos in phrases using the catalog vocabulary.

Words at edit distance 1 are found by an equi-join on patterns in which a space is a one-character
wildcard. Each pattern is first reduced to its best keyword, so the join cannot fan out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.execution import materialize
from shelfword.functions import text
from shelfword.operators.lookup import Lookup

MIN_WORD_LENGTH = 4
MIN_PRODUCTS = 5
_WILDCARD = " "


def correct_phrases(
    phrases: DataFrame,
    tokenized: DataFrame,
    categories: DataFrame,
    stop_words: Sequence[str],
) -> DataFrame:
    """Return the lowercase ``corrected_phrase`` and ``corrected_words`` count per ``query_id``.

    Short words, stop words and words sharing a stem with a keyword or a name in ``categories`` are
    left unchanged. Any other word is replaced by the keyword at edit distance 1 that occurs in the
    most products (at least five), if there is one. Ties are broken by code point.
    """
    tokens = phrases.select(
        "query_id", F.posexplode_outer(text.words("phrase")).alias("at", "word")
    )
    product_words = tokenized.select(
        F.explode(F.array_distinct("keywords")).alias("word")
    )
    vocabulary = materialize(
        product_words.groupBy("word").agg(F.count("*").alias("products"))
    )
    unknown_words = materialize(
        _find_unknown_words(tokens, vocabulary, categories, stop_words)
    )
    corrections = _find_nearest_keywords(
        unknown_words, vocabulary.where(F.col("products") >= MIN_PRODUCTS)
    )
    corrected_token = F.struct("at", F.coalesce("correction", "word").alias("word"))
    # This collect_list is bounded by the number of words in one phrase.
    return (
        Lookup(corrections, "word")
        .join(tokens, "left")
        .groupBy("query_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(corrected_token))["word"], " "
            ).alias("corrected_phrase"),
            F.count("correction").cast("int").alias("corrected_words"),
        )
    )


def _find_unknown_words(
    tokens: DataFrame,
    vocabulary: DataFrame,
    categories: DataFrame,
    stop_words: Sequence[str],
) -> DataFrame:
    stem = text.stem(F.col("word")).alias("stem")
    known_words = vocabulary.select("word").union(
        categories.select(F.explode(text.words("category")))
    )
    stop_words_df = tokens.sparkSession.createDataFrame(
        [(word,) for word in stop_words], "word string"
    )
    words = tokens.select("word").where(F.length("word") >= MIN_WORD_LENGTH).distinct()
    stemmed = (
        materialize(words).join(stop_words_df, "word", "anti").select("word", stem)
    )
    return stemmed.join(known_words.select(stem).distinct(), "stem", "anti").select(
        "word"
    )


def _find_nearest_keywords(unknown_words: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(word, correction)``, pruning both sides by length before generating patterns."""
    substitutions = _generate_edits(removed=1, put=_WILDCARD)
    keyword_patterns = F.explode(F.array_append(substitutions, F.col("word")))
    query_patterns = F.explode(
        F.concat(
            substitutions,
            _generate_edits(removed=0, put=_WILDCARD),
            _generate_edits(removed=1, put=""),
        )
    )
    sort_key = F.struct(-F.col("products"), "word")
    candidates = _filter_by_matching_length(keywords, unknown_words).withColumn(
        "pattern", keyword_patterns
    )
    best_per_pattern = materialize(
        candidates.groupBy("pattern").agg(F.min(sort_key).alias("best"))
    )
    matches = (
        _filter_by_matching_length(unknown_words, keywords)
        .withColumn("pattern", query_patterns)
        .join(best_per_pattern, "pattern")
    )
    return matches.groupBy("word").agg(F.min("best")["word"].alias("correction"))


def _generate_edits(removed: int, put: str) -> Column:
    """Return edits of ``word``, replacing ``removed`` characters with ``put`` at each position."""

    def edit_at(position: Column) -> Column:
        return F.concat(
            F.left("word", position),
            F.lit(put),
            F.substr("word", position + removed + 1),
        )

    return F.transform(F.sequence(F.lit(0), F.length("word") - removed), edit_at)


def _filter_by_matching_length(words: DataFrame, other_words: DataFrame) -> DataFrame:
    allowed_length = F.explode(
        F.sequence(F.length("word") - 1, F.length("word") + 1)
    ).alias("length")
    lengths = Lookup(other_words.select(allowed_length).distinct(), "length")
    return lengths.join(words.withColumn("length", F.length("word")), "semi")

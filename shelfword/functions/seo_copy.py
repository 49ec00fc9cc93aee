"""Column expressions that build SEO titles and descriptions from keyword lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfword.config import SeoCopySettings
from shelfword.functions.arrays import evaluate_once
from shelfword.functions.text import (
    build_alternation_pattern,
    format_template,
    format_word_list,
    to_sentence_case,
    strip,
)


def format_base_phrase(phrase: Column) -> Column:
    """Trim and sentence-case the seller's phrase for use at the start of the SEO copy."""
    return to_sentence_case(strip(F.coalesce(phrase, F.lit(""))))


def get_candidate_keywords(
    keywords: Column, category: Column, settings: SeoCopySettings
) -> Column:
    """Return the top keywords that are not substrings of the lowercased category name."""

    def exclude_category_words(category_name: Column) -> Column:
        return F.filter(keywords, lambda word: ~F.contains(category_name, word))

    return F.slice(
        evaluate_once(F.lower(category), exclude_category_words), 1, settings.candidates
    )


def find_first_adjective(candidates: Column, settings: SeoCopySettings) -> Column:
    """Return the first candidate with an adjective ending, or null if there is none."""
    pattern = build_alternation_pattern(settings.adjective_endings) + r"\z"
    return F.get(F.filter(candidates, lambda word: word.rlike(pattern)), 0)


def sample_keywords(
    candidates: Column,
    fallback: Column,
    key_columns: Sequence[str],
    settings: SeoCopySettings,
) -> Column:
    """Sample candidates uniformly without replacement, or take the head of ``fallback`` if none.

    Candidates are ordered by a hash of the seed, row key and word, so sampling is independent per
    row and deterministic across task retries and batch replays.
    """

    def add_sort_key(word: Column) -> Column:
        sort_key = F.xxhash64(F.lit(settings.seed), *key_columns, word)
        return F.struct(sort_key.alias("draw"), word.alias("word"))

    shuffled = F.sort_array(F.transform(candidates, add_sort_key))["word"]
    return F.slice(
        F.when(F.size(candidates) > 0, shuffled).otherwise(fallback), 1, settings.picks
    )


def seo_title(
    base_phrase: Column,
    adjective: Column,
    keywords: Column,
    category: Column,
    settings: SeoCopySettings,
) -> Column:
    """Build the title, prefixed with the adjective if there is one."""
    title = format_template(
        settings.title,
        base=base_phrase,
        picks=F.array_join(keywords, " "),
        category=category,
    )
    return F.concat_ws(" ", to_sentence_case(adjective), title)


def seo_description(
    base_phrase: Column,
    category: Column,
    product_count: Column,
    cluster_id: Column,
    keywords: Column,
    settings: SeoCopySettings,
) -> Column:
    """Render the cluster description, or the category description if ``cluster_id`` is null."""

    def render_description(template: str, word_count: int) -> Column:
        return format_template(
            template,
            base=base_phrase,
            category=category,
            product_count=product_count,
            cluster_id=cluster_id,
            words=format_word_list(F.slice(keywords, 1, word_count)),
        )

    with_cluster = render_description(
        settings.cluster_description, settings.cluster_description_words
    )
    without_cluster = render_description(
        settings.category_description, settings.category_description_words
    )
    return F.when(cluster_id.isNotNull(), with_cluster).otherwise(without_cluster)

"""DuckDB reference queries for the exact (non-approximate) ``keywords`` reports."""

from shelfword.queries.shared_sql import (
    FEED_CTES,
    INDEX_CTES,
    build_index_ctes,
    joined,
    keywords,
    stem,
    words,
)


def _missing_words(expected: str, actual: str) -> str:
    return f"list_filter({expected}, lambda w: NOT list_contains(coalesce({actual}, []), w))"


EXTRACT_KEYWORDS = f"""
WITH {INDEX_CTES}
SELECT category, raw_title, sku_id, {joined("keywords", " ")} AS text_keywords,
       len(keywords)::INT AS keyword_count
FROM keyworded
"""

CATEGORY_INDEX = f"""
WITH {INDEX_CTES}
SELECT * REPLACE ({joined("top_keywords")} AS top_keywords) FROM category_lists
"""

TOP_CATEGORIES = f"""
SELECT *, (row_number() OVER (ORDER BY product_count DESC, category))::INT AS place
FROM ({CATEGORY_INDEX}) QUALIFY place <= 5
"""

REFRESH_CATEGORY_INDEX = f"""
WITH {FEED_CTES}, {build_index_ctes(prefix="old_")}, {build_index_ctes("products_and_records")}
SELECT category, {joined("fresh.top_keywords")} AS top_keywords,
       fresh.total_keyword_count, fresh.product_count,
       CASE WHEN stale.category IS NULL THEN 'new' WHEN stale = fresh THEN 'same' ELSE 'changed' END
           AS status,
       {joined(_missing_words("fresh.top_keywords", "stale.top_keywords"))} AS added_keywords,
       {joined(_missing_words("stale.top_keywords", "fresh.top_keywords"))} AS dropped_keywords
FROM category_lists AS fresh LEFT JOIN old_category_lists AS stale USING (category)
"""

INDEX_SUMMARY = f"""
WITH {INDEX_CTES},
counts AS (
    SELECT (SELECT count(*) FROM products) AS rows_read,
           (SELECT count(*) FROM products WHERE coalesce(category, '') = '') AS without_category,
           (SELECT count(*) FROM deduplicated) AS product_count
)
SELECT rows_read, without_category, rows_read - without_category - product_count AS duplicates,
       product_count,
       (SELECT count(*) FROM keyworded WHERE len(keywords) = 0) AS without_keywords,
       (SELECT count(DISTINCT category) FROM deduplicated) AS category_count,
       (SELECT count(*) FROM category_lists) AS indexed_categories
FROM counts
"""

CATEGORY_WORD_COUNTS = f"WITH {INDEX_CTES} SELECT * FROM word_counts"

_WORD_PROFILES_CTE = """
word_profiles AS (
    SELECT word, count(*) AS occurrences, count(DISTINCT [category, raw_title]) AS product_count,
           count(DISTINCT category) AS category_count,
           CASE WHEN product_count < 5 THEN 0
                ELSE ln(((SELECT count(*) FROM deduplicated) + 1) / (product_count + 1)) END AS idf
    FROM product_words GROUP BY word
)"""

KEYWORD_VOCABULARY = f"""
WITH {INDEX_CTES}, {_WORD_PROFILES_CTE},
homes AS (
    SELECT word, category AS main_category FROM product_words GROUP BY word, category
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, category) = 1
),
listings AS (SELECT word, count(*) AS lists FROM word_counts WHERE word_rank <= 10 GROUP BY word)
SELECT word, occurrences, product_count, category_count, main_category,
       coalesce(lists, 0) AS top_list_count, idf
FROM word_profiles JOIN homes USING (word) LEFT JOIN listings USING (word)
"""

LOOKALIKE_KEYWORDS = f"""
WITH {INDEX_CTES},
mixed AS (
    SELECT word, count(*) AS occurrences,
           translate(word, 'abcehkmoptxy', 'авсенкмортху') AS repaired_word
    FROM product_words
    WHERE regexp_full_match(word, '[а-яёabcehkmoptxy]+')
      AND regexp_matches(word, '[а-яё][a-z]|[a-z][а-яё]')
    GROUP BY word
)
SELECT *, (SELECT count(*) FROM product_words WHERE word = repaired_word) AS repaired_occurrences
FROM mixed
"""

STEMMED_CATEGORY_KEYWORDS = f"""
WITH {INDEX_CTES},
folded AS (
    SELECT category, stem, first(word ORDER BY word_rank) AS word,
           sum(occurrences)::BIGINT AS occurrences, count(*) AS form_count
    FROM (SELECT *, {stem("word")} AS stem FROM word_counts) GROUP BY category, stem
)
SELECT category, stem,
       (row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, stem))::INT
           AS stem_rank,
       word, occurrences, form_count
FROM folded QUALIFY stem_rank <= 10
"""

DISTINCTIVE_CATEGORY_KEYWORDS = f"""
WITH {INDEX_CTES}, {_WORD_PROFILES_CTE},
weighted AS (
    SELECT category, word, word_counts.occurrences, word_counts.occurrences * idf AS weight
    FROM word_counts JOIN word_profiles USING (word) WHERE idf > 0
)
SELECT category, word,
       (row_number() OVER (PARTITION BY category ORDER BY weight DESC, word))::INT AS word_rank,
       occurrences, weight
FROM weighted QUALIFY word_rank <= 10
"""

CATEGORY_KEYWORD_PAIRS = f"""
WITH {INDEX_CTES},
neighbours AS (
    SELECT category, unnest(keywords) AS one, unnest(keywords[2:]) AS two FROM keyworded
),
pair_counts AS (
    SELECT category, one || ' ' || two AS word_pair, count(*) AS occurrences
    FROM neighbours WHERE one <> two AND length(one) >= 3 AND length(two) >= 3 GROUP BY ALL
)
SELECT category, word_pair,
       (row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, word_pair))::INT
           AS pair_rank,
       occurrences
FROM pair_counts QUALIFY pair_rank <= 10
"""

BRAND_KEYWORD_INDEX = f"""
WITH {INDEX_CTES},
leaders AS (
    SELECT category, lower(brand) AS maker, word, count(*) AS occurrences
    FROM product_words WHERE length(word) >= 3 GROUP BY category, maker, word
    QUALIFY row_number() OVER (PARTITION BY category, maker ORDER BY count(*) DESC, word) <= 10
),
sizes AS (SELECT category, lower(brand) AS maker, count(*) AS size FROM deduplicated GROUP BY ALL)
SELECT category, maker AS brand,
       string_agg(word, ', ' ORDER BY occurrences DESC, word) AS top_keywords,
       sum(occurrences)::BIGINT AS total_keyword_count, any_value(size) AS product_count
FROM leaders JOIN sizes USING (category, maker) GROUP BY category, maker
"""

RELATED_CATEGORIES = f"""
WITH {INDEX_CTES},
entries AS (
    SELECT category, len(top_keywords) AS size, unnest(top_keywords) AS word FROM category_lists
),
pairs AS (
    SELECT one.category, other.category AS related_category, count(*)::INT AS shared_words,
           count(*) / (any_value(one.size + other.size) - count(*)) AS overlap
    FROM entries AS one JOIN entries AS other USING (word)
    WHERE one.category <> other.category GROUP BY 1, 2
)
SELECT category, related_category,
       (row_number() OVER (PARTITION BY category ORDER BY overlap DESC, related_category))::INT
           AS place,
       shared_words, overlap
FROM pairs QUALIFY place <= 5
"""

TITLE_KEYWORD_GAPS = f"""
WITH {INDEX_CTES},
compared AS (
    SELECT *, {_missing_words("top_keywords", "title_words")} AS lacking
    FROM (SELECT *, {keywords("raw_title")} AS title_words FROM keyworded)
    JOIN category_lists USING (category)
)
SELECT category, raw_title, sku_id, {joined("lacking")} AS missing_in_title,
       {joined(_missing_words("top_keywords", "keywords"))} AS missing_everywhere,
       1 - len(lacking) / len(top_keywords) AS title_coverage
FROM compared
"""

MERGED_CATEGORY_INDEX = f"""
WITH {INDEX_CTES},
spellings AS (
    SELECT category, count(*) AS size, replace({joined(words("category"), " ")}, 'ё', 'е') AS plain
    FROM deduplicated GROUP BY category
),
mains AS (
    SELECT category, first(category) OVER (PARTITION BY plain ORDER BY size DESC, category) AS main
    FROM spellings
),
folded AS (SELECT products.* REPLACE (main AS category) FROM products JOIN mains USING (category)),
{build_index_ctes("folded", "merged_")}
SELECT category, (SELECT count(*) FROM mains WHERE main = lists.category) AS spelling_count,
       {joined("top_keywords")} AS top_keywords, total_keyword_count, product_count
FROM merged_category_lists AS lists
"""

STOP_WORD_IMPACT = f"""
WITH {INDEX_CTES},
stopped AS (SELECT DISTINCT lower(word) AS word FROM stop_words),
tokens AS (
    SELECT category, raw_title,
           unnest({keywords("concat_ws(' ', raw_title, description)")}) AS word
    FROM deduplicated, (SELECT []::VARCHAR[] AS stop_list)
),
uses AS (
    SELECT category, word, count(*) AS occurrences, count(DISTINCT [raw_title]) AS holders
    FROM tokens SEMI JOIN stopped USING (word) GROUP BY ALL
),
placed AS (
    SELECT *, 1 + (
        SELECT count(*) FROM word_counts AS other
        WHERE other.category = uses.category
          AND (-other.occurrences, other.word) < (-uses.occurrences, uses.word)) AS place
    FROM uses
)
SELECT word, coalesce(sum(occurrences), 0)::BIGINT AS occurrences,
       coalesce(sum(holders), 0)::BIGINT AS product_count,
       count(*) FILTER (place <= 10 AND length(word) >= 3) AS top_list_count,
       (min(place) FILTER (place <= 10 AND length(word) >= 3))::INT AS best_rank
FROM stopped LEFT JOIN placed USING (word) GROUP BY word
"""

KEYWORD_PERFORMANCE = f"""
WITH {INDEX_CTES},
titled AS (SELECT *, {keywords("raw_title")} AS title_words FROM keyworded),
paired AS (
    SELECT category, word, word_rank, feedbacks, rating, list_contains(title_words, word) AS has
    FROM word_counts JOIN titled USING (category) WHERE word_rank <= 10
)
SELECT category, word, word_rank,
       count(*) FILTER (has) AS products_with, count(*) FILTER (NOT has) AS products_without,
       median(feedbacks) FILTER (has AND feedbacks >= 0) AS median_feedbacks_with,
       median(feedbacks) FILTER (NOT has AND feedbacks >= 0) AS median_feedbacks_without,
       avg(rating) FILTER (has AND rating BETWEEN 1 AND 5) AS mean_rating_with,
       avg(rating) FILTER (NOT has AND rating BETWEEN 1 AND 5) AS mean_rating_without
FROM paired GROUP BY ALL
"""

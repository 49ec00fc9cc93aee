"""DuckDB SQL equivalents of the exact ``recommendations`` reports, using all-pairs comparison."""

from shelfword.queries.shared_sql import (
    FEED_CTES,
    INDEX_CTES,
    SCORING_CTES,
    build_index_ctes,
    joined,
    build_scoring_ctes,
    stem,
    words,
)

PHRASE_TERMS = f"""
SELECT query_id, word_no::INT AS word_no, word, {stem("word")} AS stem
FROM phrases, unnest({words("phrase")}) WITH ORDINALITY AS _(word, word_no)
"""

BEST_CATEGORY = f"""
WITH {SCORING_CTES} SELECT query_id, category, product_count, score, matched_by FROM best
"""

SCORE_BREAKDOWN = f"""
WITH {SCORING_CTES}
SELECT query_id, category, 10 * first_hits::DOUBLE AS first_word_points,
       3 * word_hits::DOUBLE AS word_points, least(product_count / 1000, 5) AS size_points,
       -name_length / 2 AS length_points, points / 1000 AS score,
       (row_number() OVER (PARTITION BY query_id ORDER BY points DESC, category))::INT AS place
FROM scores WHERE points > 0 QUALIFY place <= 5
"""

CATEGORY_SUGGESTIONS = (
    f"SELECT query_id, place, category, score FROM ({SCORE_BREAKDOWN})"
)

_TITLE_WORD_CTES = f"""
long_words AS (
    SELECT query_id, category, matched_by, word, word_no
    FROM best, unnest({words("phrase")}) WITH ORDINALITY AS _(word, word_no) WHERE length(word) >= 4
),
words_in_titles AS (
    SELECT * FROM long_words JOIN deduplicated USING (category)
    WHERE contains(lower(raw_title), word)
)"""

TITLE_MATCH = f"""
WITH {SCORING_CTES}, {_TITLE_WORD_CTES}
SELECT query_id, category, word AS matched_word, sku_id, raw_title
FROM best LEFT JOIN words_in_titles USING (query_id, category)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY word_no, sku_id, raw_title) = 1
"""

MISSING_SEARCH_TERMS = f"""
WITH {SCORING_CTES}, {_TITLE_WORD_CTES}
SELECT category, word, count(DISTINCT query_id) AS phrase_count
FROM long_words ANTI JOIN words_in_titles USING (category, word)
WHERE matched_by = 'words' GROUP BY ALL
"""

CATEGORY_DEMAND = f"""
WITH {SCORING_CTES}
SELECT category, product_count, count(query_id) AS phrase_count,
       count(*) FILTER (matched_by = 'words') AS matched_count,
       count(DISTINCT {words("phrase")}) FILTER (matched_by = 'words') AS distinct_phrases,
       matched_count / product_count AS demand_per_product
FROM category_lists LEFT JOIN best USING (category, product_count) GROUP BY category, product_count
"""

_SCORED_TITLE_CTES = f"""
{INDEX_CTES},
titles AS (
    SELECT row_number() OVER (ORDER BY category, raw_title) AS query_id,
           raw_title AS phrase, category AS listed, sku_id
    FROM deduplicated SEMI JOIN category_lists USING (category) WHERE raw_title IS NOT NULL
),
{build_scoring_ctes("titles")}"""

CATEGORY_MISMATCH_AUDIT = f"""
WITH {_SCORED_TITLE_CTES}
SELECT listed AS category, phrase AS raw_title, sku_id, points / 1000 AS listed_score,
       best.category AS suggested_category, score AS suggested_score
FROM best JOIN scores ON scores.query_id = best.query_id AND scores.category = listed
WHERE matched_by = 'words' AND score > points / 1000
"""

TUNE_SCORE_WEIGHTS = f"""
WITH {_SCORED_TITLE_CTES},
trials AS (
    FROM (VALUES (0), (10)) AS a(first_weight), (VALUES (1), (3)) AS b(word_weight),
         (VALUES (0), (5)) AS c(size_cap)
),
choices AS (
    SELECT first_weight, word_weight, size_cap, query_id,
           arg_min(category, (-tried, category)) AS choice
    FROM (
        SELECT *, 1000 * (first_weight * first_hits + word_weight * word_hits)
                  + least(product_count, 1000 * size_cap) - 500 * name_length AS tried
        FROM scores, trials WHERE word_hits > 0 OR product_count > 500 * name_length
    ) WHERE tried > 0 GROUP BY ALL
),
results AS (
    SELECT first_weight, word_weight, size_cap, count(query_id) AS title_count,
           count(*) FILTER (listed = coalesce(choice, (FROM largest))) AS correct_count
    FROM trials LEFT JOIN titles ON true
    LEFT JOIN choices USING (first_weight, word_weight, size_cap, query_id) GROUP BY 1, 2, 3
)
SELECT *, correct_count / nullif(title_count, 0) AS accuracy,
       row_number() OVER (
           ORDER BY correct_count DESC, first_weight DESC, word_weight DESC, size_cap DESC
       ) = 1 AS chosen
FROM results
"""

RECOMMENDATION_CHANGES = f"""
WITH {FEED_CTES}, {SCORING_CTES},
{build_index_ctes("products_and_records", "new_")}, {build_scoring_ctes(prefix="new_")}
SELECT query_id, best.category AS old_category, new_best.category AS new_category,
       {joined("best.top_keywords[:5]")} AS old_keywords,
       {joined("new_best.top_keywords[:5]")} AS new_keywords
FROM best JOIN new_best USING (query_id)
WHERE old_category <> new_category OR old_keywords <> new_keywords
"""

CORRECT_PHRASE_SPELLING = f"""
WITH {SCORING_CTES},
held AS (
    SELECT word, count(DISTINCT (category, raw_title)) AS holders FROM product_words GROUP BY word
),
known_stems AS (SELECT {stem("word")} AS stem FROM held UNION SELECT stem FROM name_words),
typed AS (FROM phrases, unnest({words("phrase")}) WITH ORDINALITY AS _(word, word_no)),
unknown AS (
    SELECT DISTINCT word FROM typed
    WHERE length(word) >= 4 AND word NOT IN (SELECT lower(word) FROM stop_words)
      AND {stem("word")} NOT IN (FROM known_stems)
),
nearest AS (
    SELECT one AS word, first(other ORDER BY holders DESC, other) AS correction
    FROM unknown AS _(one), held AS __(other, holders)
    WHERE holders >= 5 AND abs(length(one) - length(other)) <= 1 AND list_bool_or([
        left(one, i) = left(other, i)
        AND substr(one, i + 1 + (length(one) >= length(other))::INT)
            = substr(other, i + 1 + (length(other) >= length(one))::INT)
        FOR i IN range(length(one) + 1)])
    GROUP BY one
),
respelled AS (
    SELECT query_id, count(correction)::INT AS corrected_words,
           coalesce(string_agg(coalesce(correction, word), ' ' ORDER BY word_no), '') AS phrase
    FROM (SELECT query_id FROM phrases)
    LEFT JOIN typed USING (query_id) LEFT JOIN nearest USING (word)
    GROUP BY query_id
),
new_category_lists AS (FROM category_lists),
{build_scoring_ctes("respelled", "new_")}
SELECT query_id, new_best.phrase AS corrected_phrase, corrected_words,
       best.category AS old_category, new_best.category, new_best.matched_by
FROM best JOIN new_best USING (query_id)
"""

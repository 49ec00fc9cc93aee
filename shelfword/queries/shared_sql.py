"""DuckDB SQL expressions and CTEs shared across reports."""

from shelfword import schemas
from shelfword.config import STEM_ENDINGS

SPACE = r"\s\p{Z}\x0b\x1c-\x1f\x85"
PRODUCT_COLUMNS = ", ".join(schemas.PRODUCT_COLUMNS)


def words(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[^{SPACE}]+')"


def stem(word: str) -> str:
    """Build a SQL expression that stems a word by stripping the longest eligible suffix."""
    cases = " ".join(
        f"WHEN length({word}) >= {len(suffix) + 3} AND ends_with({word}, '{suffix}') "
        f"THEN left({word}, -{len(suffix)})"
        for suffix in STEM_ENDINGS
    )
    return f"CASE {cases} ELSE {word} END"


def keywords(text: str) -> str:
    """Build a SQL expression that extracts keywords. Requires a ``stop_list`` column in scope."""
    cleaned_words = (
        rf"list_transform({words(text)}, lambda w: regexp_replace(w, '\PL', '', 'g'))"
    )
    return f"list_filter({cleaned_words}, lambda w: w <> '' AND NOT list_contains(stop_list, w))"


def joined(word_list: str, separator: str = ", ") -> str:
    return f"coalesce(array_to_string({word_list}, '{separator}'), '')"


def nullify_empty_strings(source: str) -> str:
    return f"""
    SELECT sku_id, nullif(category, '') AS category, nullif(raw_title, '') AS raw_title,
           nullif(description, '') AS description, nullif(brand, '') AS brand,
           price, rating, feedbacks, nullif(colors, '') AS colors
    FROM {source}"""


def build_index_ctes(source: str = "products", prefix: str = "") -> str:
    """Build the category index CTEs from product rows; ``prefix`` avoids CTE name collisions."""
    return f"""
{prefix}deduplicated AS (
    SELECT * FROM ({nullify_empty_strings(source)})
    WHERE category IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY category, raw_title
        ORDER BY sku_id, description, brand, price, rating, feedbacks, colors) = 1
),
{prefix}keyworded AS (
    SELECT *, {keywords("concat_ws(' ', raw_title, description)")} AS keywords
    FROM {prefix}deduplicated, (SELECT coalesce(list(lower(word)), []) AS stop_list FROM stop_words)
),
{prefix}product_words AS (
    SELECT category, raw_title, sku_id, brand, unnest(keywords) AS word FROM {prefix}keyworded
),
{prefix}word_counts AS (
    SELECT category, word, count(*) AS occurrences, count(DISTINCT [raw_title]) AS product_count,
           (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word))::INT
               AS word_rank
    FROM {prefix}product_words WHERE length(word) >= 3 GROUP BY category, word
),
{prefix}category_lists AS (
    SELECT category, list(word ORDER BY word_rank) AS top_keywords,
           sum(occurrences)::BIGINT AS total_keyword_count, any_value(size) AS product_count
    FROM {prefix}word_counts
    JOIN (SELECT category, count(*) AS size FROM {prefix}deduplicated GROUP BY 1) USING (category)
    WHERE word_rank <= 10 GROUP BY category
)"""


INDEX_CTES = build_index_ctes()


def _is_blank(value: str) -> str:
    return f"""CASE coalesce(json_type({value}), 'NULL')
        WHEN 'NULL' THEN true
        WHEN 'VARCHAR' THEN ({value} ->> '$') = ''
        WHEN 'ARRAY' THEN json_array_length({value}) = 0
        WHEN 'OBJECT' THEN len(json_keys({value})) = 0
        ELSE try_cast({value} AS DOUBLE) = 0 END"""


def _first_non_blank(primary: str, fallback: str) -> str:
    primary = f"fields['{primary}']"
    fallback = f"fields['{fallback}']"
    return f"CASE WHEN {_is_blank(primary)} THEN {fallback} ELSE {primary} END"


def _normalize_whitespace(text: str) -> str:
    single_line = rf"regexp_replace({text}, '[\t\r\n]', ' ', 'g')"
    return (
        f"nullif(regexp_replace({single_line}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g'), '')"
    )


def _extract_json_text(value: str) -> str:
    return _normalize_whitespace(
        f"CASE WHEN NOT {_is_blank(value)} THEN {value} ->> '$' END"
    )


def parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[-+.0-9eE]+') THEN try_cast({text} AS DOUBLE) END"


def _zero_if_absent(key: str) -> str:
    return f"CASE WHEN map_contains(fields, '{key}') THEN fields['{key}'] ->> '$' ELSE '0' END"


# DuckDB's JSON parser accepts trailing commas, NaN and infinity, so detect those separately.
_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_NON_STANDARD_JSON_PATTERN = r"(?i),\s*[\]}]|nan|inf"

FEED_CTES = f"""
json_lines AS (
    SELECT *, CASE WHEN json_valid(line) AND NOT regexp_matches(
        regexp_replace(line, '{_JSON_STRING_PATTERN}', '0', 'g'), '{_NON_STANDARD_JSON_PATTERN}'
    ) THEN line::JSON END AS parsed
    FROM feed_lines
),
members AS (
    SELECT line_id, shard, member.key AS key_name, member.value AS value, member.type AS type
    FROM json_lines, json_each(CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END) AS member
    QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
),
judged_lines AS (
    SELECT *, CASE
        WHEN parsed IS NULL THEN 'invalid_json'
        WHEN json_type(parsed) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(fields['price_u']) IN ('VARCHAR', 'ARRAY', 'OBJECT')
             AND NOT {_is_blank("fields['price_u']")} THEN 'bad_price'
        WHEN len(list_filter(json_type(fields['colors'], '$[*]'), lambda t: t <> 'VARCHAR')) > 0
             THEN 'bad_colors' END AS reason
    FROM json_lines LEFT JOIN (
        SELECT line_id, map_from_entries(list((key_name, value))) AS fields FROM members GROUP BY 1
    ) USING (line_id)
),
records AS (
    SELECT line_id, shard, fetched_at,
           {parse_integer("(id ->> '$')")} AS sku_id,
           {_extract_json_text("subject")} AS category,
           {_extract_json_text("title")} AS raw_title,
           {_extract_json_text("fields['description']")} AS description,
           {_extract_json_text("maker")} AS brand,
           coalesce(try_cast(fields['price_u'] AS DOUBLE) / 100, 0) AS price,
           {number(_zero_if_absent("rating"))} AS rating,
           {parse_integer(_zero_if_absent("feedbacks"))} AS feedbacks,
           {_normalize_whitespace(joined("fields['colors'] ->> '$[*]'"))} AS colors
    FROM (
        SELECT *, {_first_non_blank("nm_id", "id")} AS id, {_first_non_blank("subj_name", "subjectName")} AS subject,
               {_first_non_blank("imt_name", "name")} AS title, {_first_non_blank("brand_name", "brand")} AS maker
        FROM judged_lines WHERE reason IS NULL
    )
),
products_and_records AS (
    SELECT {PRODUCT_COLUMNS} FROM products UNION ALL SELECT {PRODUCT_COLUMNS} FROM records
),
latest_records AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS version_count
    FROM records WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku_id ORDER BY fetched_at DESC NULLS LAST, line_id DESC) = 1
)"""


def build_scoring_ctes(phrases: str = "phrases", prefix: str = "") -> str:
    """Build CTEs that score each ``(query_id, phrase)`` against all categories and pick the best."""
    return f"""
{prefix}name_words AS (
    SELECT category, word_no, {stem("word")} AS stem
    FROM {prefix}category_lists, unnest({words("category")}) WITH ORDINALITY AS _(word, word_no)
),
{prefix}asked_stems AS (
    SELECT query_id, {stem("word")} AS stem
    FROM (SELECT DISTINCT query_id, word FROM {phrases}, unnest({words("phrase")}) AS _(word))
),
{prefix}hits AS (
    SELECT query_id, category, count(*) FILTER (word_no = 1) AS firsts, count(*) AS matches
    FROM {prefix}asked_stems JOIN {prefix}name_words USING (stem) GROUP BY ALL
),
{prefix}scores AS (
    SELECT query_id, category, product_count, name_length,
           coalesce(firsts, 0) AS first_hits, coalesce(matches, 0) AS word_hits,
           10000 * first_hits + 3000 * word_hits + least(product_count, 5000) - 500 * name_length
               AS points
    FROM (SELECT query_id FROM {phrases})
    CROSS JOIN (
        SELECT category, product_count, len({words("category")}) AS name_length
        FROM {prefix}category_lists)
    LEFT JOIN {prefix}hits USING (query_id, category)
),
{prefix}largest AS (
    SELECT category FROM {prefix}category_lists ORDER BY product_count DESC, category LIMIT 1
),
{prefix}winners AS (
    SELECT query_id, min({{'lost': -points, 'category': category, 'hits': word_hits}}) AS won
    FROM {prefix}scores WHERE points > 0 GROUP BY query_id
),
{prefix}best AS (
    SELECT asked.*, lists.*, -won.lost / 1000 AS score,
           CASE WHEN won.hits > 0 THEN 'words' WHEN won.hits = 0 THEN 'size' ELSE 'fallback' END
               AS matched_by
    FROM {phrases} AS asked
    LEFT JOIN {prefix}winners USING (query_id)
    JOIN {prefix}category_lists AS lists
      ON lists.category = coalesce(won.category, (FROM {prefix}largest))
)"""


SCORING_CTES = f"{INDEX_CTES}, {build_scoring_ctes()}"

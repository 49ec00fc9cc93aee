"""DuckDB reference queries for the ``feed`` reports."""

from shelfword.queries.shared_sql import (
    FEED_CTES,
    PRODUCT_COLUMNS,
    parse_integer,
    number,
    nullify_empty_strings,
)

INGEST_FEED = f"WITH {FEED_CTES} SELECT {PRODUCT_COLUMNS} FROM records"

INGEST_FIRST_RECORDS = f"""
WITH {FEED_CTES}
SELECT line_id, shard, {PRODUCT_COLUMNS} FROM records
QUALIFY row_number() OVER (PARTITION BY shard ORDER BY line_id) <= 100
"""

APPEND_FEED = f"WITH {FEED_CTES} {nullify_empty_strings('products_and_records')}"

UPSERT_PRODUCTS = f"""
WITH {FEED_CTES}
SELECT {PRODUCT_COLUMNS}, 'kept' AS action FROM products ANTI JOIN latest_records USING (sku_id)
UNION ALL
SELECT {PRODUCT_COLUMNS},
       CASE WHEN sku_id IN (SELECT sku_id FROM products) THEN 'updated' ELSE 'inserted' END
FROM latest_records
"""

FEED_QUARANTINE = f"""
WITH {FEED_CTES}
SELECT line_id, shard, reason, line FROM judged_lines WHERE reason IS NOT NULL
"""

SHARD_INGEST_REPORT = f"""
WITH {FEED_CTES},
marked AS (
    SELECT line_id, category, raw_title,
           line_id = min(line_id) OVER (PARTITION BY category, raw_title) AS is_first
    FROM records
)
SELECT shard, count(*) AS line_count,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND category IS NULL) AS without_category,
       count(DISTINCT [category, raw_title]) FILTER (category IS NOT NULL) AS product_count,
       count(category) FILTER (is_first) AS new_products
FROM judged_lines LEFT JOIN marked USING (line_id) GROUP BY shard
"""

FEED_KEY_PROFILE = f"""
WITH {FEED_CTES},
objects AS (
    SELECT shard, count(*) AS total FROM json_lines WHERE json_type(parsed) = 'OBJECT' GROUP BY 1
)
SELECT shard, key_name,
       CASE WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(*) AS line_count, count(*) / any_value(total) AS share
FROM members JOIN objects USING (shard) GROUP BY 1, 2, 3
"""

_TSV_CELLS_CTE = f"""
tsv_cells AS (
    SELECT file_name, list_transform(string_split(line, chr(9)), lambda cell: nullif(
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')) AS cells
    FROM tsv_lines WHERE line NOT IN ('', replace('{PRODUCT_COLUMNS}', ', ', chr(9)))
)"""

LOAD_PRODUCT_TSV = f"""
WITH {_TSV_CELLS_CTE}
SELECT file_name, {parse_integer("cells[1]")} AS sku_id, cells[2] AS category, cells[3] AS raw_title,
       cells[4] AS description, cells[5] AS brand, {number("cells[6]")} AS price,
       {number("cells[7]")} AS rating, {parse_integer("cells[8]")} AS feedbacks, cells[9] AS colors
FROM tsv_cells
"""

INFER_TSV_TYPES = f"""
WITH {_TSV_CELLS_CTE},
counts AS (
    SELECT file_name, column_name, count(cells[place]) AS filled_cells,
           count(*) FILTER (NOT regexp_full_match(cells[place], '-?[0-9]+([.][0-9]+)?'))
               AS text_cells,
           count(*) FILTER (regexp_full_match(cells[place], '-?[0-9]+')) AS integer_cells
    FROM (SELECT DISTINCT file_name FROM tsv_lines)
    LEFT JOIN tsv_cells USING (file_name),
         unnest(string_split('{PRODUCT_COLUMNS}', ', ')) WITH ORDINALITY AS _(column_name, place)
    GROUP BY ALL
)
SELECT file_name, column_name,
       CASE WHEN text_cells > 0 OR filled_cells = 0 THEN 'string'
            WHEN integer_cells = filled_cells THEN 'integer' ELSE 'double' END AS inferred_type,
       filled_cells, text_cells
FROM counts
"""

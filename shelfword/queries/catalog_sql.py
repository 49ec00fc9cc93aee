"""DuckDB reference queries for the exact (non-approximate) ``catalog`` reports."""

from shelfword.queries.shared_sql import (
    INDEX_CTES,
    joined,
    nullify_empty_strings,
    words,
)

DEDUP_PRODUCTS = f"WITH {INDEX_CTES} SELECT * FROM deduplicated"

DUPLICATE_REPORT = f"""
WITH title_groups AS (
    SELECT category, raw_title, count(*) AS size, count(DISTINCT description) AS descriptions
    FROM ({nullify_empty_strings("products")}) WHERE category IS NOT NULL GROUP BY ALL
)
SELECT category, sum(size)::BIGINT AS row_count, count(*) AS product_count,
       max(size) AS largest_group, sum(greatest(descriptions - 1, 0))::BIGINT AS extra_descriptions,
       (row_count - product_count) / row_count AS removed_share
FROM title_groups GROUP BY category
"""

SKU_CONFLICTS = f"""
WITH {INDEX_CTES}
SELECT sku_id, count(*) AS row_count, count(DISTINCT [category, raw_title]) AS product_count,
       count(DISTINCT category) AS category_count,
       (SELECT count(*) FROM deduplicated WHERE sku_id = listed.sku_id) AS indexed_count
FROM ({nullify_empty_strings("products")}) AS listed
WHERE sku_id IS NOT NULL AND category IS NOT NULL
GROUP BY sku_id HAVING product_count > 1
"""

CATEGORY_SPELLINGS = f"""
WITH {INDEX_CTES},
sizes AS (SELECT category, count(*) AS product_count FROM deduplicated GROUP BY category)
SELECT category, product_count, first(category) OVER alike AS main_category,
       first(product_count) OVER alike AS main_product_count
FROM sizes
WINDOW alike AS (
    PARTITION BY replace({joined(words("category"), " ")}, 'ё', 'е')
    ORDER BY product_count DESC, category)
QUALIFY category <> main_category
"""

TITLE_VARIANTS = f"""
WITH {INDEX_CTES}
SELECT category, replace({joined(words("raw_title"), " ")}, 'ё', 'е') AS plain_title,
       count(*) AS variant_count, min(sku_id) AS first_sku_id
FROM deduplicated WHERE raw_title IS NOT NULL GROUP BY 1, 2 HAVING variant_count > 1
"""

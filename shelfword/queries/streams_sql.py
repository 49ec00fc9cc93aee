"""DuckDB batch queries that reproduce the final tables of the ``streams`` jobs."""

from shelfword.queries.shared_sql import (
    FEED_CTES,
    PRODUCT_COLUMNS,
    SCORING_CTES,
    build_index_ctes,
    joined,
)

STREAM_INGEST_FEED = (
    f"WITH {FEED_CTES} SELECT line_id, shard, {PRODUCT_COLUMNS} FROM records"
)

STREAM_UPSERT_PRODUCTS = f"""
WITH {FEED_CTES} SELECT {PRODUCT_COLUMNS}, line_id, version_count FROM latest_records
"""

STREAM_CATEGORY_INDEX = f"""
WITH {FEED_CTES}, {build_index_ctes("records")}
SELECT * REPLACE ({joined("top_keywords")} AS top_keywords) FROM category_lists
"""

STREAM_DAILY_CATEGORY_DEMAND = f"""
WITH {SCORING_CTES}
SELECT make_timestamp(epoch_us(asked_at))::DATE AS ask_date, category, count(*) AS phrase_count,
       count(*) FILTER (matched_by <> 'words') AS unmatched_count
FROM best GROUP BY ALL
"""

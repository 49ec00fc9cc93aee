"""Test that each report with a SQL equivalent returns the same rows as that query."""

import pytest

from shelfword.queries import (
    catalog,
    catalog_sql,
    clustering,
    clustering_sql,
    feed,
    feed_sql,
    keywords,
    keywords_sql,
    recommendations,
    recommendations_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

MODULES = [
    (feed, feed_sql),
    (catalog, catalog_sql),
    (keywords, keywords_sql),
    (clustering, clustering_sql),
    (recommendations, recommendations_sql),
    (streams, streams_sql),
]
SQL_REPORT_CASES = {
    name.lower(): (getattr(report_module, name.lower()), statement)
    for report_module, sql_module in MODULES
    for name, statement in vars(sql_module).items()
    if name.isupper() and hasattr(report_module, name.lower())
}
REPORTS_WITH_LOOKUPS = [
    "upsert_products",
    "feed_key_profile",
    "category_word_counts",
    "distinctive_category_keywords",
    "related_categories",
    "title_keyword_gaps",
    "refresh_category_index",
    "category_outliers",
    "category_suggestions",
    "title_match",
    "missing_search_terms",
    "category_mismatch_audit",
    "keyword_performance",
    "correct_phrase_spelling",
]


@pytest.mark.parametrize("name", SQL_REPORT_CASES)
def test_report_matches_sql(spark, catalog_dir, name):
    report, statement = SQL_REPORT_CASES[name]
    assert_matches_sql(report(spark, catalog_dir), statement, catalog_dir)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", REPORTS_WITH_LOOKUPS)
def test_report_matches_sql_with_broadcast_disabled(spark, awkward_dir, name):
    report, statement = SQL_REPORT_CASES[name]
    assert_matches_sql(report(spark, awkward_dir), statement, awkward_dir)

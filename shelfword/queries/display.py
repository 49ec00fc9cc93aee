"""Helpers for formatting report output as flat columns."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from shelfword.functions.text import format_word_list

RECOMMENDATION_COLUMNS = (
    "query_id",
    "category",
    "product_count",
    "cluster_id",
    "category_keywords",
    "cluster_keywords",
    "candidates",
    "seo_title",
    "seo_description",
)


def join_array_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default) and convert each array column to a delimited string."""
    df = df.select(*columns) if columns else df
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: format_word_list(name) for name in array_columns})

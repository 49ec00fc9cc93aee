"""Explicit schemas for the jobs' input and output tables. Schemas are never inferred on read."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = _build_schema(
    sku_id=LongType(),
    category=StringType(),
    raw_title=StringType(),
    description=StringType(),
    brand=StringType(),
    price=DoubleType(),
    rating=DoubleType(),
    feedbacks=LongType(),
    colors=StringType(),
)
PRODUCT_COLUMNS = tuple(PRODUCTS.names)

# A product's natural key is its category and title, not its SKU.
PRODUCT_KEY = ("category", "raw_title")

FEED_LINES = _build_schema(
    line_id=LongType(),
    shard=StringType(),
    fetched_at=TimestampType(),
    line=StringType(),
)
TSV_LINES = _build_schema(line_id=LongType(), file_name=StringType(), line=StringType())
PHRASES = _build_schema(
    query_id=LongType(), phrase=StringType(), asked_at=TimestampType()
)
STOP_WORDS = _build_schema(word=StringType())

CLUSTERED_PRODUCTS = _build_schema(
    sku_id=LongType(),
    category=StringType(),
    raw_title=StringType(),
    cluster_id=IntegerType(),
)
CLUSTER_KEYWORDS = _build_schema(
    cluster_id=IntegerType(), cluster_keywords=ArrayType(StringType())
)
CATEGORY_KEYWORDS = _build_schema(
    category=StringType(),
    top_keywords=ArrayType(StringType()),
    total_keyword_count=LongType(),
    product_count=LongType(),
)

RECOMMENDATIONS = _build_schema(
    query_id=LongType(),
    phrase=StringType(),
    category=StringType(),
    product_count=LongType(),
    cluster_id=IntegerType(),
    category_keywords=ArrayType(StringType()),
    cluster_keywords=ArrayType(StringType()),
    candidates=ArrayType(StringType()),
    adjective=StringType(),
    picks=ArrayType(StringType()),
    seo_title=StringType(),
    seo_description=StringType(),
)

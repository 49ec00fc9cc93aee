"""Parsing of raw feed lines into product records, and ingestion quality reports."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfword.execution import materialize, materialize_as_parquet
from shelfword.functions.arrays import evaluate_once, append_null
from shelfword.functions.json_values import member_text_or_null, parse_json_lines
from shelfword.functions.numbers import to_double, to_whole_number
from shelfword.functions.text import clean_text, format_word_list
from shelfword.operators.lookup import Lookup
from shelfword.operators.ranking import top_k
from shelfword.schemas import PRODUCT_COLUMNS, PRODUCT_KEY

# Source JSON keys for the product columns. A second key is the fallback if the first is blank.
ID_KEYS = ("nm_id", "id")
TEXT_KEYS = {
    "category": ("subj_name", "subjectName"),
    "raw_title": ("imt_name", "name"),
    "description": ("description",),
    "brand": ("brand_name", "brand"),
}
# Feed prices are in minor currency units (hundredths).
PRICE_KEY = "price_u"
MINOR_UNITS = 100

_KEYS = (
    *ID_KEYS,
    *chain(*TEXT_KEYS.values()),
    PRICE_KEY,
    "rating",
    "feedbacks",
    "colors",
)


def _get_field(key: str) -> Column:
    """Return the parsed JSON field for ``key``; null only if the key is absent."""
    return F.col("record")[key]


def _field_text(key: str) -> Column:
    return _get_field(key)["text"]


def _non_empty_field_text(key: str) -> Column:
    return member_text_or_null(_get_field(key))


def _zero_if_absent(key: str) -> Column:
    return F.when(_get_field(key).isNull(), "0").otherwise(_field_text(key))


def _product_columns() -> list[Column]:
    id_key, fallback_id_key = ID_KEYS
    price = F.when(_field_text(PRICE_KEY) == "true", 1.0).otherwise(
        _field_text(PRICE_KEY).try_cast("double")
    )
    # ``evaluate_once`` also stops codegen from putting these columns in one very long, slow method.
    columns = {
        "sku_id": evaluate_once(
            F.coalesce(_non_empty_field_text(id_key), _field_text(fallback_id_key)),
            to_whole_number,
        ),
        "price": F.coalesce(price / MINOR_UNITS, F.lit(0.0)),
        "rating": to_double(_zero_if_absent("rating")),
        "feedbacks": to_whole_number(_zero_if_absent("feedbacks")),
        "colors": clean_text(format_word_list(_get_field("colors")["strings"])),
    }
    for name, keys in TEXT_KEYS.items():
        columns[name] = clean_text(F.coalesce(*map(_non_empty_field_text, keys)))
    return [columns[name].alias(name) for name in PRODUCT_COLUMNS]


def _get_rejection_reason() -> Column:
    is_non_numeric_price = _get_field(PRICE_KEY)["type"].isin(
        "string", "array", "object"
    )
    colors = _get_field("colors")
    return (
        F.when(~F.col("is_json"), "invalid_json")
        .when(F.col("record").isNull(), "not_object")
        .when(
            is_non_numeric_price & _non_empty_field_text(PRICE_KEY).isNotNull(),
            "bad_price",
        )
        .when((colors["type"] == "array") & colors["strings"].isNull(), "bad_colors")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding the nine product columns and a rejection ``reason``.

    ``reason`` is null for accepted lines. Otherwise it is the first match among ``invalid_json``,
    ``not_object``, ``bad_price`` (a non-empty string, array or object) and ``bad_colors`` (an array
    with a non-string element). Malformed lines never fail the job; values that can't be cast to
    the column type become null.
    """
    records = parse_json_lines(lines, _KEYS)
    return records.select(
        *lines.columns, *_product_columns(), _get_rejection_reason().alias("reason")
    )


def get_accepted_records(lines: DataFrame) -> DataFrame:
    """Return the accepted lines, replacing ``line`` with the product columns."""
    return parse_lines(lines).where(F.col("reason").isNull()).drop("line", "reason")


def parse_feed_products(lines: DataFrame) -> DataFrame:
    """Return the accepted lines as a product table."""
    return get_accepted_records(lines).select(*PRODUCT_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return ``(line_id, shard, reason, line)`` for each rejected line."""
    rejected = parse_lines(lines).where(F.col("reason").isNotNull())
    return rejected.select("line_id", "shard", "reason", "line")


def limit_records_per_shard(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` accepted records of each shard by ``line_id``.

    All lines must be validated, but only their IDs are ranked. This gives a cutoff ID per shard,
    and only lines up to the cutoff are fully parsed and cleaned.
    """
    parsed = parse_json_lines(
        lines.select("shard", "line_id", "line"), [PRICE_KEY, "colors"]
    )
    accepted_ids = materialize_as_parquet(
        parsed.where(_get_rejection_reason().isNull()).select("shard", "line_id")
    )
    selected_ids = top_k(accepted_ids, ["shard"], ["line_id"], limit, "place")
    cutoff_lookup = Lookup(
        selected_ids.groupBy("shard").agg(F.max("line_id").alias("last_id")), "shard"
    )
    return get_accepted_records(
        cutoff_lookup.join(lines).where("line_id <= last_id").drop("last_id")
    )


def build_shard_report(lines: DataFrame) -> DataFrame:
    """Count accepted and rejected lines, distinct products and first-seen products per shard."""
    is_accepted = F.col("reason").isNull()
    is_categorised = is_accepted & F.col("category").isNotNull()
    key_columns = [
        F.when(is_categorised, F.col(name)).alias(name) for name in PRODUCT_KEY
    ]
    shard_product_counts = materialize(
        parse_lines(lines)
        .groupBy("shard", *key_columns)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_accepted).alias("records"),
            F.min("line_id").alias("line_id"),
        )
    )
    uncategorised_count = F.when(
        F.col("category").isNull(), F.col("records")
    ).otherwise(0)
    totals = shard_product_counts.groupBy("shard").agg(
        F.sum("lines").alias("line_count"),
        F.sum("records").alias("accepted"),
        F.sum(F.col("lines") - F.col("records")).alias("rejected"),
        F.sum(uncategorised_count).alias("without_category"),
        F.count("category").alias("product_count"),
    )
    new_product_counts = (
        shard_product_counts.where(F.col("category").isNotNull())
        .groupBy(*PRODUCT_KEY)
        .agg(F.min_by("shard", "line_id").alias("shard"))
        .groupBy("shard")
        .agg(F.count("*").alias("new_products"))
    )
    return totals.join(new_product_counts, "shard", "left").fillna({"new_products": 0})


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count each shard's JSON objects by top-level key and value type."""
    entries = F.explode(append_null(F.map_entries("record"))).alias("entry")
    counts = materialize(
        parse_json_lines(lines)
        .where(F.col("record").isNotNull())
        .select("shard", entries)
        .groupBy(
            "shard",
            F.col("entry.key").alias("key_name"),
            F.col("entry.value.type").alias("json_type"),
        )
        .agg(F.count("*").alias("line_count"))
    )
    is_key = F.col("key_name").isNotNull()
    object_counts = counts.where(~is_key).select(
        "shard", F.col("line_count").alias("objects")
    )
    profile = Lookup(object_counts, "shard").join(counts.where(is_key))
    return profile.withColumn("share", F.col("line_count") / F.col("objects")).drop(
        "objects"
    )

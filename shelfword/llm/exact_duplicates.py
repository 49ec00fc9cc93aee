"""Exact deduplication as a stateful streaming query, using only native Spark expressions.

Two texts are duplicates if they match after removing all ASCII whitespace; null counts as empty.

The stream keeps one RocksDB state entry per digest, with no expiry. It stores the id and locator
(file and row index) of the first document with that digest. Later documents with the same digest
are candidate duplicates. Both texts are fetched by locator and compared in full, so a hash
collision can't merge different texts. Each document's result is written to a ledger, from which
``resolve_duplicates`` selects the row to keep. Texts without a digest match are never shuffled.

The state uses map-side partial aggregation. Both sides of each join on digest or locator are
materialised so that adaptive query execution (AQE) can split the skewed partition of a very common
text.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfword.execution import (
    Materializer,
    create_scratch_dir,
    session_settings,
    materialize_as_parquet,
    workspace,
)
from shelfword.operators.lookup import Lookup
from shelfword.sources import files
from shelfword.streaming import runner

WHITESPACE = " \t\n\v\f\r"
DOCUMENT_SCHEMA = "doc_id bigint, text string"
# ``other_text`` is null unless the normalised text differs from the first one with the same digest.
LEDGER_SCHEMA = (
    "digest string, doc_id bigint, n_chars int, locator struct<file: string, row: bigint>, "
    "seen_at timestamp, first_id bigint, is_copy boolean, other_text string"
)
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state partition preallocates megabytes of disk space, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalise_text(text: str) -> Column:
    """Remove ASCII whitespace from the column ``text`` for comparison, treating null as empty."""
    column = F.coalesce(text, F.lit(""))
    for character in WHITESPACE:
        column = F.replace(column, F.lit(character))
    return column


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def start_deduplication(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Stream Parquet files from ``source_path``, storing the state and ledger in ``output_dir``.

    Without a ``trigger_interval``, the query processes the available data and stops; the next run
    resumes from there. Source files must not be moved or deleted, since the state references them.
    """
    n_chars = F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")
    doc_metadata = F.struct(
        F.current_timestamp().alias("seen_at"), "doc_id", _build_row_locator(), n_chars
    )
    # The incoming rows and the state aggregation reuse this shuffle, so each text is hashed once.
    hashed_docs = (
        runner.read_stream(spark, _to_glob_pattern(source_path), DOCUMENT_SCHEMA)
        .select(
            digest(normalise_text("text")).alias("digest"),
            doc_metadata.alias("sighting"),
        )
        .repartition("digest", "sighting")
    )
    incoming_docs = hashed_docs.select("digest", "sighting.*")
    state = hashed_docs.groupBy("digest").agg(
        F.min("sighting").alias("first"), F.count("*").alias("seen")
    )

    def write_ledger_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(spark) as materialize:
            ledger_rows = _verify_digest_matches(materialize(batch), materialize)
            ledger_rows.write.mode("overwrite").parquet(
                f"{output_dir}/ledger/batch={batch_id}"
            )

    docs_and_state = incoming_docs.unionByName(
        state.where(F.col("seen") > 1), allowMissingColumns=True
    )
    writer = docs_and_state.writeStream.outputMode("update").foreachBatch(
        write_ledger_batch
    )
    with session_settings(spark, STATE_STORE_CONFIG):
        return runner.start(writer, output_dir, trigger_interval)


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read one row per document; ``is_copy`` marks a duplicate of the earlier ``first_id``."""
    if not files.exists(spark, f"{output_dir}/ledger"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return (
        spark.read.schema(LEDGER_SCHEMA).parquet(f"{output_dir}/ledger").drop("batch")
    )


def resolve_duplicates(ledger: DataFrame) -> DataFrame:
    """Select the row to keep in each group of duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per
    document. The longest original text is kept, with ties broken by smallest id (nulls last), then
    file order. Exactly one row per group is kept, even if entire rows are duplicated.
    """
    rows = ledger.withColumn("text_key", F.struct("digest", "other_text"))
    sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "locator")
    groups = rows.groupBy("text_key").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("n")
    )
    joined = rows.join(
        materialize_as_parquet(groups.where(F.col("n") > 1)), "text_key", "left"
    )
    is_unique = F.isnull("n")
    return joined.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("locator") == F.col("best.locator"))).alias("kept"),
        "digest",
        "locator",
    )


def find_exact_duplicates(spark: SparkSession, source_path: str) -> DataFrame:
    """Stream a whole Parquet table and apply ``resolve_duplicates``. Empty input gives no rows."""
    scratch_dir = create_scratch_dir(spark)
    start_deduplication(spark, source_path, scratch_dir).awaitTermination()
    return resolve_duplicates(read_ledger(spark, scratch_dir))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by normalised text, preserving all columns regardless of their names."""
    spark = docs.sparkSession
    staging_path = f"{create_scratch_dir(spark)}/documents"
    other_columns = F.struct("*").dropFields("text").alias("others")
    staged = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), other_columns
    )
    staged.write.parquet(staging_path)
    duplicates = (
        find_exact_duplicates(spark, staging_path)
        .where(~F.col("kept"))
        .select("locator")
    )
    docs_with_locators = (
        spark.read.schema(staged.schema)
        .parquet(staging_path)
        .select("*", _build_row_locator())
    )
    deduped = Lookup(duplicates, "locator").join(docs_with_locators, "anti")
    return deduped.select(
        *[
            name if name == "text" else deduped.others[name].alias(name)
            for name in docs.columns
        ]
    )


def _verify_digest_matches(batch: DataFrame, materialize: Materializer) -> DataFrame:
    """Verify digest matches by comparing the full texts, and return the ledger rows.

    ``batch`` contains both the incoming documents and their matching state entries.
    """
    state_entries = batch.where(F.isnotnull("seen")).select("digest", "first")
    incoming_docs = batch.where(F.isnull("seen")).drop("first", "seen")
    docs_with_state = materialize(incoming_docs.join(state_entries, "digest", "left"))
    is_candidate = F.isnotnull("first") & (F.col("locator") != F.col("first.locator"))
    candidates = docs_with_state.where(is_candidate)
    locators = candidates.select(
        F.explode(F.array("locator", "first.locator")).alias("locator")
    )
    texts = materialize(_fetch_texts(locators.distinct()))
    first_texts = texts.toDF("first_locator", "first_text")
    pairs = candidates.join(texts, "locator").join(
        first_texts, F.expr("first.locator = first_locator")
    )
    is_duplicate = F.col("text") == F.col("first_text")
    verified_docs = pairs.select(
        *incoming_docs.columns,
        F.col("first.doc_id").alias("first_id"),
        is_duplicate.alias("is_copy"),
        F.when(~is_duplicate, F.col("text")).alias("other_text"),
    )
    first_seen_docs = docs_with_state.where(~is_candidate).select(
        *incoming_docs.columns,
        F.col("doc_id").alias("first_id"),
        F.lit(False).alias("is_copy"),
    )
    return verified_docs.unionByName(first_seen_docs, allowMissingColumns=True)


def _fetch_texts(locators: DataFrame) -> DataFrame:
    """Fetch normalised texts by locator. Only referenced files are read; they must still exist."""
    lookup = Lookup(locators, "locator")
    # Safe to collect: at most one path per source file, all already listed on the driver.
    paths = [
        unquote(row.file)
        for row in lookup.table.select("locator.file").distinct().collect()
    ]
    rows = (
        locators.sparkSession.read.schema(DOCUMENT_SCHEMA)
        .parquet(*paths)
        .select("text", _build_row_locator())
    )
    return lookup.join(rows, "semi").select(
        "locator", normalise_text("text").alias("text")
    )


def _build_row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob to support single files; streams only accept directories or globs."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"

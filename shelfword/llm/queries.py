"""Queries that run each operator on a corpus directory with production settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfword.execution import ensure_min_partitions
from shelfword.llm.chunks import resolve_tokenizer_path
from shelfword.llm.decontamination import find_overlaps, mark_contaminated
from shelfword.llm.exact_duplicates import find_exact_duplicates
from shelfword.llm.language import fit_language_model, identify_languages
from shelfword.llm.licenses import fit_license_model, scan_licenses
from shelfword.llm.main_text import extract_main_text
from shelfword.llm.near_duplicates import find_near_duplicates
from shelfword.llm.packing import assemble_sequences, pack_pieces
from shelfword.llm.quality import fit_quality_model, score_quality
from shelfword.llm.token_counts import count_tokens
from shelfword.llm.token_ids import tokenize_into_pieces
from shelfword.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfword.sources.tables import read_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{corpus_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def held_out() -> Column:
    """Flag the 20% of documents that are held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the non-holdout labels."""
    docs_df = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(
        docs_df, read_table(spark, sf_dir, "labels").where(~held_out())
    )
    return score_toxicity(ensure_min_partitions(docs_df), model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages_df = extract_main_text(
        ensure_min_partitions(read_table(spark, sf_dir, "pages"))
    )
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that state it."""
    docs_df = read_table(spark, sf_dir, "documents")
    scanned_df = scan_licenses(
        ensure_min_partitions(docs_df), fit_license_model(docs_df)
    )
    return scanned_df.select(
        "doc_id", "family", "license_id", "probability", "findings"
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched item and its location."""
    docs_df = read_table(spark, sf_dir, "documents")
    return mark_contaminated(
        docs_df, find_overlaps(docs_df, read_table(spark, sf_dir, "benchmark"))
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    duplicates_df = find_exact_duplicates(spark, f"{sf_dir}/documents.parquet")
    return duplicates_df.withColumnRenamed("digest", "text_sha256").drop("locator")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs_df = read_table(spark, sf_dir, "documents")
    predictions_df = identify_languages(
        ensure_min_partitions(docs_df), fit_language_model(docs_df.where(~held_out()))
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality as training data, using weak supervision instead of labels."""
    docs_df = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    return score_quality(docs_df, fit_quality_model(docs_df)).select(
        "doc_id", "score", "keep"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs_df = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    return count_tokens(docs_df, resolve_tokenizer_path(COUNTING_VOCABULARY)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(
        ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the packed training sequences, with their token ids and piece lengths."""
    pieces_df = _tokenize_documents(
        ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    )
    return assemble_sequences(pack_pieces(pieces_df, SEQUENCE_TOKENS))


def packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    return pack_pieces(
        _tokenize_documents(docs_df)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids"),
        SEQUENCE_TOKENS,
    )


def _tokenize_documents(docs_df: DataFrame) -> DataFrame:
    return tokenize_into_pieces(
        docs_df,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )

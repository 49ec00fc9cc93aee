"""Read and write plain or zstd-compressed text files as DataFrames of lines."""

import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfword.operators.lookup import Lookup
from shelfword.sources import files

# Maximum lines collected into one file chunk; the bound holds because line IDs are unique.
LINES_PER_CHUNK = 2048
# Minimum number of unsplittable files per core needed to balance the load.
FILES_PER_CORE = 4
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_COMPRESSED_SUFFIX_PATTERN = r"\.(zst|zstd|gz|deflate|lz4|snappy)\z"
# Header of a zstd skippable frame with a one-byte payload, which decoders ignore.
_ZSTD_SKIPPABLE_FRAME_HEADER = struct.pack("<II", 0x184D2A50, 1)


def read_lines(
    spark: SparkSession, path: str, description: str = "text files"
) -> DataFrame:
    """Recursively read the files at a path or glob as ``(line_id, file_name, line)``.

    ``file_name`` is the file's URI, and ``line_id`` increases in file order. The compression codec
    is inferred from the file extension. Compressed files are unsplittable, so a single task reads
    each one; if a large file would cause skew, the lines are repartitioned across all cores before
    further processing.
    """
    files.require_exists(spark, path, description)
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        line_without_cr.alias("line"),
    )
    num_cores = spark.sparkContext.defaultParallelism
    is_skewed = num_cores > 2 and _largest_unsplittable_fraction(spark, path) > 1 / (
        FILES_PER_CORE * num_cores
    )
    return lines.repartition(num_cores, "line_id") if is_skewed else lines


def _largest_unsplittable_fraction(spark: SparkSession, path: str) -> float:
    """Return the size of the largest unsplittable file as a fraction of the total input size."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    max_size = F.max(
        F.when(F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), F.col("length"))
    )
    return files_df.agg(F.try_divide(max_size, F.sum("length"))).first()[0] or 0.0


def export_lines(
    lines: DataFrame, name_column: str, output_dir: str, compress: bool = False
) -> None:
    """Write lines to a new directory, one file per ``name_column`` value, in ``line_id`` order.

    Each file gets its own subdirectory. Chunks are sorted, joined and compressed in parallel,
    since zstd frames can be concatenated. The task that writes a file only streams the finished
    chunks into it.

    Readers strip a leading byte-order mark (BOM) as an encoding signature. If the first line
    starts with a BOM, an extra one is prepended so that the line round-trips unchanged.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
    chunks = lines.groupBy(
        _safe_subfolder_name(name_column).alias("lines"),
        (F.col("line_id") - F.pmod("line_id", F.lit(LINES_PER_CHUNK))).alias("piece"),
    ).agg(F.array_join(sorted_lines, "\n").alias("content"))
    has_bom = F.col("content").startswith(_BYTE_ORDER_MARK)
    with_extra_bom = F.when(has_bom, F.concat(F.lit(_BYTE_ORDER_MARK), "content"))
    chunks = chunks.withColumn("signed", with_extra_bom)
    if compress:
        compress_udf = F.arrow_udf(_compress_to_zstd_frames, "binary")
        chunks = chunks.withColumns(
            {name: compress_udf(name).cast("string") for name in ("content", "signed")}
        )
    is_first = F.row_number().over(Window.partitionBy("lines").orderBy("piece")) == 1
    chunks = chunks.withColumn(
        "content", F.coalesce(F.when(is_first, F.col("signed")), "content")
    )
    sorted_chunks = chunks.sortWithinPartitions("lines", "piece").select(
        "lines", "content"
    )
    sorted_chunks.write.partitionBy("lines").text(output_dir, "none", lineSep="\n")
    if compress:
        files.add_suffix(lines.sparkSession, f"{output_dir}/lines=*/part-*.txt", ".zst")


def _safe_subfolder_name(name_column: str) -> Column:
    """Build a short, path-safe directory name from a name's sanitized prefix and its hash."""
    sanitized_prefix = F.left(
        F.regexp_replace(name_column, "[^A-Za-z0-9.-]", "_"), F.lit(60)
    )
    return F.concat_ws("-", sanitized_prefix, F.sha2(name_column, 224))


def with_exported_names(df: DataFrame, exported_df: DataFrame) -> DataFrame:
    """Replace each ``file_name`` URI with the original file name from ``exported_df``."""
    names_df = (
        exported_df.select("file_name")
        .distinct()
        .withColumn("_folder", _safe_subfolder_name("file_name"))
    )
    join_key = F.regexp_extract("file_name", "/lines=([^/]*)/[^/]*$", 1)
    keyed_df = df.withColumn("_folder", join_key).drop("file_name")
    return Lookup(names_df, "_folder").join(keyed_df).select(*df.columns)


def _compress_to_zstd_frames(pieces: pa.Array) -> pa.Array:
    """Compress chunks with zstd, which Spark's text writer can't do without native Hadoop libraries.

    The writer appends a newline to each value. A trailing skippable frame header makes decoders
    ignore that byte.
    """
    frames = [
        (
            None
            if chunk is None
            else pa.compress(chunk + b"\n", "zstd", asbytes=True)
            + _ZSTD_SKIPPABLE_FRAME_HEADER
        )
        for chunk in pieces.cast(pa.binary()).to_pylist()
    ]
    return pa.array(frames, pa.binary())

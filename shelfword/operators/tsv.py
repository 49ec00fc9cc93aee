"""Permissive parsing of tab-separated product lines from external systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from shelfword.functions.numbers import to_double, to_long
from shelfword.functions.text import empty_as_null
from shelfword.schemas import PRODUCT_COLUMNS, PRODUCTS

HEADER = "\t".join(PRODUCT_COLUMNS)


def _is_record(line: Column) -> Column:
    return ~line.isin("", HEADER)


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return empty_as_null(F.when(is_quoted, unquoted).otherwise(cell))


def _split_cells(line: Column) -> Column:
    return F.transform(F.split(line, "\t"), _unquote)


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed product columns, keeping ``file_name``.

    Empty lines and headers are skipped anywhere in the file. Missing cells and unparseable numbers
    become null and extra cells are ignored, so a malformed line retains its valid fields.
    """
    parsers = {LongType(): to_long, DoubleType(): to_double}
    columns = []
    for i, field in enumerate(PRODUCTS):
        cell = F.get("cells", i)
        parser = parsers.get(field.dataType)
        columns.append((parser(cell) if parser else cell).alias(field.name))
    records = lines.where(_is_record(F.col("line")))
    return records.withColumn("cells", _split_cells(F.col("line"))).select(
        "file_name", *columns
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type per file and count its non-null and non-numeric cells."""
    line, cell = F.col("line"), F.col("cell")
    columns = [F.get("cells", i).alias(name) for i, name in enumerate(PRODUCT_COLUMNS)]
    counts = (
        lines.withColumn("cells", _split_cells(F.when(_is_record(line), line)))
        .select("file_name", *columns)
        .unpivot("file_name", list(PRODUCT_COLUMNS), "column_name", "cell")
        .groupBy("file_name", "column_name")
        .agg(
            F.count(cell).alias("filled_cells"),
            F.count_if(~cell.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")).alias("text_cells"),
            F.bool_or(cell.contains(".")).alias("has_fraction"),
        )
    )
    inferred_type = (
        F.when((F.col("text_cells") > 0) | (F.col("filled_cells") == 0), "string")
        .when(F.col("has_fraction"), "double")
        .otherwise("integer")
    )
    return counts.select(
        "file_name",
        "column_name",
        inferred_type.alias("inferred_type"),
        "filled_cells",
        "text_cells",
    )

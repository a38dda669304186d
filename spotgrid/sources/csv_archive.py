"""Parse archived wide CSV files, each with its own zone columns, into one long-format table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.numbers import parse_decimal
from spotgrid.operators.tuning import compute_once

SEPARATOR = ";"

_LINE_END_PATTERN = r"\r?\n|\r\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def parse_archive_prices(files_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per numeric cell, with its position in the file, zone, timestamp and unit.

    ``extra_cols`` lists additional columns of ``files_df`` to pass through.
    """
    cells_df = _parse_cells(files_df, *extra_cols).filter("price IS NOT NULL")
    return cells_df.select(
        "file_id", "line_no", "column_no", "zone", "ts", "price", "unit", *extra_cols
    )


def find_archive_rejects(files_df: DataFrame) -> DataFrame:
    """Return the malformed files, lines and cells, each with its ``text`` and a ``reason``.

    ``line_no`` is null for file-level rejects and ``column_no`` for file- and line-level rejects.
    Blank lines and empty cells are not errors.
    """
    file_checks_df = _files(files_df).select("file_id", "text", "reason")
    line_checks_df = _parse_lines(files_df).select(
        "file_id", "line_no", "text", "reason"
    )
    cell_checks_df = _parse_cells(files_df).select(
        "file_id", "line_no", "column_no", "text", "reason"
    )
    return (
        cell_checks_df.unionByName(line_checks_df, allowMissingColumns=True)
        .unionByName(file_checks_df, allowMissingColumns=True)
        .filter("reason IS NOT NULL")
    )


def _files(files_df: DataFrame, *extra_cols: str) -> DataFrame:
    body = F.coalesce("body", F.lit(""))
    text = F.col("text")
    without_bom = F.when(body.startswith("\ufeff"), F.substr(body, F.lit(2))).otherwise(
        body
    )
    reason = F.when(text == "", "empty_file").when(
        ~text.startswith(SEPARATOR), "bad_header"
    )
    text_df = files_df.select("file_id", "unit", *extra_cols, without_bom.alias("text"))
    return text_df.withColumn("reason", reason)


def _parse_lines(files_df: DataFrame, *extra_cols: str) -> DataFrame:
    line = F.posexplode("lines").alias("position", "text")
    time_text = F.substring_index("text", SEPARATOR, 1)
    ts = F.when(time_text.rlike(_TIMESTAMP_PATTERN), time_text.try_cast("timestamp"))
    reason = F.when(F.size("fields") != F.size("header"), "wrong_field_count")
    return (
        _files(files_df, *extra_cols)
        .filter("reason IS NULL")
        .transform(compute_once, lines=F.split("text", _LINE_END_PATTERN))
        .withColumn("header", _split_fields(F.col("lines")[0]))
        .select("file_id", "unit", *extra_cols, "header", line)
        .filter("position > 0 AND text != ''")
        .transform(compute_once, fields=_split_fields(F.col("text")), ts=ts)
        .withColumn("line_no", F.col("position") + 1)
        .withColumn("reason", reason.when(F.isnull("ts"), "bad_time"))
    )


def _parse_cells(files_df: DataFrame, *extra_cols: str) -> DataFrame:
    cell = F.posexplode("fields").alias("column_no", "text")
    return (
        _parse_lines(files_df, *extra_cols)
        .filter("reason IS NULL")
        .select("file_id", "unit", *extra_cols, "header", "line_no", "ts", cell)
        .filter("column_no > 0 AND text != ''")
        .transform(
            compute_once, zone=F.get("header", "column_no"), price=parse_decimal("text")
        )
        .withColumn("reason", F.when(F.isnull("price"), "bad_number"))
    )


def _split_fields(line: Column) -> Column:
    return F.split(line, SEPARATOR)

"""Export prices as wide CSV: one folder per request, one line per period, one column per zone.

Each request has its own columns, so lines are built as strings to let a single job write all
requests. A file looks like this, with an empty cell for a missing price::

    ;NO_1;NO_2
    2023-10-29 02:00:00+01:00;61.2;

Each export has an index table with one row per file. It records which files are current and which
lines they contain, so reading exports back and detecting missing or modified files are both joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import (
    SLOT_MINUTES,
    local_midnight,
    format_local_timestamp,
    slots_between,
)
from spotgrid.functions.windows import preceding_rows
from spotgrid.market import OSLO, Market
from spotgrid.operators.tuning import broadcast_if_few
from spotgrid.sinks.files import VersionedOutput
from spotgrid.sources.csv_archive import SEPARATOR
from spotgrid.workspace import checkpoint

# Denormalized into a price table so that it can be exported to CSV without a join.
EXPORT_COLUMNS = ("save_csv", "start_date", "step_minutes")

# The number of quarter-hours in a leap year.
LINES_PER_FILE = 366 * 96

_INDEX_FOLDER = "_index/files"
_INDEX_SCHEMA = (
    "version string, file string, first_line bigint, lines bigint, first_ts timestamp, "
    "last_ts timestamp, zones array<string>, checksum bigint"
)
_HEADER_CELL_PATTERN = rf'{SEPARATOR}("(?:[^"]|"")*"|[^{SEPARATOR}]*)'


def write_wide_csv(
    periods: DataFrame,
    path: str,
    key: str = "request_id",
    lines_per_file: int | None = LINES_PER_FILE,
    market: Market = OSLO,
) -> None:
    """Write each complete request in a price table to ``<path>/<version>/<key>=<id>/``.

    A request's latest export supersedes its earlier ones; other requests are unaffected.
    Large exports are split into files of ``lines_per_file`` lines, each with a header, that are
    written in parallel and named in chronological order. Pass None for a single file per request.
    """
    elapsed_minutes = (
        slots_between(local_midnight("start_date", market), "ts").cast("long")
        * SLOT_MINUTES
    )
    line = F.col("line")
    file_start = line - line % lines_per_file if lines_per_file else F.lit(0)
    header = F.concat(
        F.lit(SEPARATOR), F.array_join(F.transform("cells.zone", _quote), SEPARATOR)
    )
    prices = F.array_join(F.col("cells.price").cast("array<string>"), SEPARATOR, "")
    data_line = F.concat_ws(SEPARATOR, format_local_timestamp("ts", market), prices)
    output_lines = F.when(line == F.col("file"), F.array(header, data_line)).otherwise(
        F.array(data_line)
    )
    # Set the partition count explicitly to prevent coalescing: file creation costs more than the
    # data size suggests.
    num_partitions = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        periods.withColumn(
            "line", (elapsed_minutes / F.col("step_minutes")).cast("long")
        )
        .select(key, file_start.alias("file"), "line", "ts", "zone", "price")
        .repartitionByRange(num_partitions, key, "file")
        .groupBy(key, "file", "line", "ts")
        .agg(F.sort_array(F.collect_list(F.struct("zone", "price"))).alias("cells"))
        .select(key, "line", F.posexplode(output_lines).alias("turn", "text"))
        .sortWithinPartitions(key, "line", "turn")
        .select(key, "text")
    )
    writer = lines.write.partitionBy(key)
    writer = writer.option(
        "maxRecordsPerFile", lines_per_file + 1 if lines_per_file else 0
    )
    with VersionedOutput(periods.sparkSession, path).new() as folder:
        # Lines are already formatted; a delimiter they never contain stops the writer quoting them.
        writer.csv(
            folder, sep="\x1f", escapeQuotes=False, ignoreTrailingWhiteSpace=False
        )
        index_df = _build_index(_read_lines(periods.sparkSession, [folder]), key)
        index_df.write.parquet(f"{folder}/{_INDEX_FOLDER}")


def export_index(spark: SparkSession, path: str, key: str = "request_id") -> DataFrame:
    """Return one row per file in each request's latest export.

    The columns are the key, ``version``, ``file`` (relative to ``path``), ``first_line`` (numbered
    within the request), ``lines``, ``first_ts``, ``last_ts``, ``zones`` and a ``checksum`` of the
    file's lines.
    """
    folders = [
        f"{folder}/{_INDEX_FOLDER}" for folder in VersionedOutput(spark, path).folders()
    ]
    index_df = spark.read.schema(f"{key} bigint, {_INDEX_SCHEMA}").parquet(*folders)
    latest_version = F.max("version").over(Window.partitionBy(key))
    return (
        index_df.withColumn("newest", latest_version)
        .filter("version = newest")
        .drop("newest")
    )


def read_wide_csv(
    spark: SparkSession,
    path: str,
    key: str = "request_id",
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Read each request's latest export as one row per cell; ``line_no`` continues across files.

    Each version that is still current for any request is scanned once. If ``only`` lists request
    IDs, just their files are opened. Line numbers are derived from the timestamp and the file's
    index entry, so lines need no sort and are shuffled only if the index is too large to broadcast.
    """
    index_df = export_index(spark, path, key)
    index_df = checkpoint(
        index_df if only is None else index_df.filter(F.col(key).isin(list(only)))
    )
    # Estimate the broadcast size in narrow rows: about four per file name and one per zone.
    size_estimate = F.coalesce(F.sum(4 + F.array_size("zones")), F.lit(0))
    scan_paths = F.collect_set("version" if only is None else "file")
    index_size, relative_paths = index_df.agg(size_estimate, scan_paths).first()
    elapsed_slots, total_slots = (
        slots_between("first_ts", end).cast("long") for end in ("ts", "last_ts")
    )
    line_offset = F.coalesce(
        F.try_divide(elapsed_slots * (F.col("lines") - 1), total_slots), F.lit(0)
    )
    return (
        _read_lines(spark, [f"{path}/{name}" for name in relative_paths])
        .filter("time_text IS NOT NULL")
        .join(broadcast_if_few(index_df, index_size), "file")
        .withColumn("line_no", (F.col("first_line") + line_offset).cast("int"))
        .select(
            "*", F.posexplode(F.split("value", SEPARATOR)).alias("column_no", "cell")
        )
        .filter("column_no > 0")
        .select(
            key,
            "line_no",
            "column_no",
            "time_text",
            F.element_at("zones", F.col("column_no")).alias("zone"),
            F.nullif("cell", F.lit("")).cast("double").alias("price"),
        )
    )


def audit_exports(spark: SparkSession, path: str, key: str = "request_id") -> DataFrame:
    """Return the :func:`export_index` with a ``verdict`` on each file's integrity.

    Users may open and re-save exports, and cleanup jobs may delete too much. A file is ``intact``
    if it contains the original lines, in any order and with any line ending. It is ``lost`` if it
    is missing, empty or unreadable, and ``altered`` otherwise. To repair a request's export, write
    it again.
    """
    index_df = checkpoint(export_index(spark, path, key))
    (versions,) = index_df.agg(F.collect_set("version")).first()
    folders = [f"{path}/{version}" for version in versions]
    lines = _read_lines(
        spark, folders, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    actual_df = lines.groupBy("file").agg(
        F.count("*").alias("found"), _checksum().alias("found_sum")
    )
    verdict_sql = """CASE WHEN found IS NULL THEN 'lost'
        WHEN found != lines + 1 OR found_sum != checksum THEN 'altered' ELSE 'intact' END"""
    return index_df.join(actual_df, "file", "left").selectExpr(
        *index_df.columns, f"{verdict_sql} AS verdict"
    )


def _checksum() -> Column:
    return F.bit_xor(F.xxhash64("value"))


def _read_lines(spark: SparkSession, paths: list[str], **options: bool) -> DataFrame:
    """Read every line under ``paths`` as ``(file, time_text, value, ts)``.

    ``time_text`` and ``ts`` are null for header lines.
    """
    file = F.substring_index("_metadata.file_path", "/", -3).alias("file")
    time_text = F.nullif(F.substring_index("value", SEPARATOR, 1), F.lit("")).alias(
        "time_text"
    )
    reader = spark.read.schema("value string").options(**options)
    lines = reader.text(paths, recursiveFileLookup=True)
    return lines.select(
        file, time_text, "value", time_text.cast("timestamp").alias("ts")
    )


def _build_index(lines: DataFrame, key: str) -> DataFrame:
    """Build the index for one export from the actual contents of its files."""
    file_stats_df = lines.groupBy("file").agg(
        F.count("ts").alias("lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.when(F.isnull("ts"), F.col("value"))).alias("header"),
        _checksum().alias("checksum"),
    )
    key_value = F.regexp_extract("file", rf"/{key}=(-?\d+)/", 1).cast("long")
    preceding_lines = F.sum("lines").over(
        preceding_rows(Window.partitionBy(key_value).orderBy("first_ts"))
    )
    return file_stats_df.select(
        key_value.alias(key),
        F.substring_index("file", "/", 1).alias("version"),
        "file",
        (F.coalesce(preceding_lines, F.lit(0)) + 1).alias("first_line"),
        "lines",
        "first_ts",
        "last_ts",
        F.transform(
            F.regexp_extract_all("header", F.lit(_HEADER_CELL_PATTERN)), _unquote
        ).alias("zones"),
        "checksum",
    )


def _quote(name: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.regexp_replace(name, '"', '""'), F.lit('"'))
    return F.when(name.rlike(f'[{SEPARATOR}"]'), quoted).otherwise(name)


def _unquote(cell: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(cell, r'^"(.*)"$', "$1"), '""', '"')

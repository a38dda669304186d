"""Replay a source table as a stream to backfill a streaming job's tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.operators.tuning import broadcast_if_few
from spotgrid.sinks.files import MarkerFolder, VersionedOutput
from spotgrid.sources.tables import Tables
from spotgrid.workspace import checkpoint

DEFAULT_NUM_BATCHES = 3

# Each copy includes a manifest of the source files that existed when it was written.
_SOURCE_FILES_PATH = "_sources/files"
# Approximate size of one file name in narrow rows, used to estimate the broadcast size.
_ROWS_PER_NAME = 4


def replay_as_stream(
    tables: Tables, table: str, folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return a file stream of the table's new rows in about ``num_batches`` micro-batches.

    A file stream cannot split a file across batches, so each run first copies the rows added since
    the last run into evenly sized files under ``folder``, without a shuffle. A folder that receives
    small files continuously needs no replay: pass its ``readStream`` directly to the job.
    """
    source_df = tables.read(table)
    copies = VersionedOutput(tables.spark, f"{folder}/replay/{table}")
    # Paths relative to the table root stay the same if the table is moved.
    relative_path = F.substring_index("_metadata.file_path", f"/{table}.parquet", -1)
    listing = tables.spark.read.load(
        tables.path(table), "binaryFile", recursiveFileLookup=True
    )
    source_files = listing.select(
        relative_path, "length", F.unix_micros("modificationTime")
    )
    source_files = checkpoint(source_files.toDF("name", "size", "modified"))
    new_rows = _get_uncopied_rows(source_df, relative_path, source_files, copies)
    row_count = new_rows.count()
    files_per_batch = math.ceil(
        tables.spark.sparkContext.defaultParallelism / num_batches
    )
    if row_count or not copies.folders():
        rows_per_file = math.ceil(row_count / (num_batches * files_per_batch))
        with copies.new() as copy_path:
            new_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(copy_path)
            source_files.write.parquet(f"{copy_path}/{_SOURCE_FILES_PATH}")
    file_count = tables.spark.read.format("binaryFile").load(copies.latest()).count()
    reader = tables.spark.readStream.option(
        "maxFilesPerTrigger", math.ceil(file_count / num_batches)
    )
    return reader.schema(source_df.schema).parquet(copies.glob())


def _get_uncopied_rows(
    source_df: DataFrame,
    relative_path: Column,
    source_files: DataFrame,
    copies: VersionedOutput,
) -> DataFrame:
    """Return the rows from new files or, if old files were rewritten, all rows not yet copied.

    Incremental reads skip files that are older than the oldest new file.
    """
    if not copies.folders():
        return source_df
    spark = source_df.sparkSession
    if MarkerFolder(spark, copies.latest()).has(_SOURCE_FILES_PATH):
        manifest = spark.read.schema(source_files.schema).parquet(
            f"{copies.latest()}/{_SOURCE_FILES_PATH}"
        )
        if manifest.join(source_files, ["name", "size"], "left_anti").isEmpty():
            new_files = source_files.join(manifest, "name", "left_anti")
            file_count, min_modified = new_files.agg(
                F.count("*"), F.min("modified")
            ).first()
            cutoff = F.timestamp_micros(F.lit(min_modified).cast("long"))
            recent_rows = source_df.filter(
                F.col("_metadata.file_modification_time") >= cutoff
            )
            new_paths = broadcast_if_few(
                new_files.select("name"), _ROWS_PER_NAME * file_count
            )
            return (
                recent_rows.withColumn("name", relative_path)
                .join(new_paths, "name", "left_semi")
                .drop("name")
            )
    return source_df.exceptAll(
        spark.read.schema(source_df.schema).parquet(*copies.folders())
    )

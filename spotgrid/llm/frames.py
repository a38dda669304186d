"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack, closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.operators.tuning import MAX_BROADCAST_ROWS, broadcast_if_few
from spotgrid.workspace import output_folder

_STEP_SETTINGS = {
    # Shuffle files would otherwise remain until garbage collection and accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch of texts is held off-heap twice: by the JVM and by Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Approximate row size assumed by the broadcast row limit.
_NARROW_ROW_BYTES = 32


def written(
    frame: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet table using ``_STEP_SETTINGS``, and read it back."""
    spark = frame.sparkSession
    with ExitStack() as stack:
        for name, value in _STEP_SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        frame.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(folder)


def staged(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage so that it survives executor loss."""
    return written(frame, output_folder(frame.sparkSession))


class StagingArea:
    """Like :func:`staged`, but writes to a new, dedicated folder and can delete its tables."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = output_folder(spark)
        self._tables: list[DataFrame] = []

    def __call__(self, frame: DataFrame) -> DataFrame:
        self._tables.append(written(frame, f"{self._folder}/{len(self._tables)}"))
        return self._tables[-1]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables from this staging area. They must not be read again."""
        for index, table in enumerate(self._tables):
            if any(table is released for released in tables):
                self._remove(f"{self._folder}/{index}")

    def close(self) -> None:
        """Delete all tables in this staging area."""
        self._remove(self._folder)

    def _remove(self, folder: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def scratch_tables(spark: SparkSession) -> AbstractContextManager[StagingArea]:
    """Return a context manager for a :class:`StagingArea` whose tables are deleted on exit."""
    return closing(StagingArea(spark))


def broadcast_if_small(table: DataFrame, row_bytes: Column) -> DataFrame:
    """Hint a broadcast join if the table's measured size allows it, and a shuffle join otherwise.

    ``row_bytes`` is the size of a row's variable-length values.
    """
    equivalent_rows = F.sum(1 + F.coalesce(row_bytes, F.lit(0)) / _NARROW_ROW_BYTES)
    return broadcast_if_few(table, table.agg(equivalent_rows).first()[0] or 0)


def top_count_threshold(counts_df: DataFrame, limit: int) -> float:
    """Return a ``count`` threshold met by at most ``limit`` rows, or zero if all rows fit.

    The threshold comes from a log-scale histogram, which has at most a few hundred bins.
    """
    bins = counts_df.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    threshold = math.inf
    for _, min_count, bin_size in sorted(bins.collect(), reverse=True):
        limit -= bin_size
        if limit < 0:
            return threshold
        threshold = min_count
    return 0


def skew_aware_join(
    df: DataFrame,
    counts_df: DataFrame,
    keys: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to ``counts_df``, which has one row per join key with its frequency in ``count``.

    The most frequent keys are broadcast, so most rows avoid the shuffle and the rest contain no
    hot keys. ``df`` is scanned twice if ``counts_df`` is too large to broadcast in full.
    """
    keys = list(keys)
    threshold = top_count_threshold(counts_df, max_broadcast)
    is_frequent = F.col("count") >= threshold
    frequent_df = F.broadcast(counts_df.filter(is_frequent))
    joined_df = df.join(frequent_df, keys)
    if not threshold:
        return joined_df
    unmatched_df = df.join(frequent_df, keys, "left_anti")
    return joined_df.union(
        unmatched_df.join(counts_df.filter(~is_frequent).hint("merge"), keys)
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the two columns as ``id`` (long) and ``text`` (string)."""
    return docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )


def row_key(
    docs: DataFrame, id_column: str = "id", text_column: str = "text"
) -> Column:
    """Build a document join key that handles null ids and ids shared by different texts.

    Its type is unchanged when read back, so a join casts neither side and can reuse a shuffle.
    """
    digest = F.xxhash64(docs[text_column].cast("string"))
    return F.struct(docs[id_column], digest).cast("struct<id: long, digest: long>")


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {column.lower() for column in frame.columns}
    while name in existing:
        name += "_"
    return name


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_shard_count(spark: SparkSession, records: float, per_shard: int) -> int:
    """Return enough shards for ``per_shard`` records each, at least one per shuffle partition."""
    return max(math.ceil(records / per_shard), get_shuffle_partitions(spark))

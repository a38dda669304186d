"""A table with one row per zone and timestamp, stored as one row of arrays per zone-day.

Per-row overhead dominates the cost of writing, reading and sorting such narrow rows. Merging and
gap filling already operate on zone-day bundles, so storing that format avoids exploding and
repacking the data between batches.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotgrid.functions.dates import Period, period_start
from spotgrid.market import OSLO, Market
from spotgrid.operators.bundles import BundleSpec, estimate_sort_partitions
from spotgrid.operators.points import ZONE_DAY_KEYS, explode_day_bundles, with_day_time
from spotgrid.sinks.batch_table import BatchTable

# Sorting a full zone-day bundle takes about as much memory as sorting this many flat rows.
ROWS_PER_DAY = 40


def repartition_days(bundles_df: DataFrame, bundle_count: int) -> DataFrame:
    """Repartition up to ``bundle_count`` zone-day bundles so each task can sort its partition."""
    return bundles_df.repartition(
        estimate_sort_partitions(bundles_df, bundle_count * ROWS_PER_DAY),
        *ZONE_DAY_KEYS,
    )


class DayTable(BatchTable):
    """A :class:`BatchTable` with ``zone`` and ``ts`` columns, partitioned by delivery period.

    It accepts and returns flat rows. :meth:`days` returns them as bundles, one per zone-day, which
    ``overwrite`` also accepts. Timestamps within a bundle are stored as epoch microseconds.

    Args:
        spark: The Spark session used for reads.
        path: The table's root folder.
        schema: The schema of the flat rows, as a DDL string.
        bundle_spec: A :func:`~spotgrid.operators.points.zone_day_bundle_spec` for the remaining
            columns.
        market: The market whose time zone defines day boundaries.
        period: The partition granularity.
    """

    _DATA_FOLDER = "days"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bundle_spec: BundleSpec,
        market: Market = OSLO,
        period: Period = "month",
    ) -> None:
        self._row_schema = StructType.fromDDL(schema)
        self._bundling = bundle_spec
        self._market = market
        column_types = {
            field.name: field.dataType.simpleString() for field in self._row_schema
        }
        self._timestamps = [
            name for name in bundle_spec.arrays if column_types.get(name) == "timestamp"
        ]
        column_types |= dict.fromkeys(["time", *self._timestamps], "bigint")
        arrays_ddl = ", ".join(
            f"{name} array<{column_types[name]}>" for name in bundle_spec.arrays
        )
        super().__init__(
            spark,
            path,
            f"zone string, delivery_date date, {arrays_ddl}",
            period_start("delivery_date", period),
            sort_by=ZONE_DAY_KEYS,
            layout=f"{market.timezone} {period}",
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition values of the flat rows in ``df``."""
        return list(self._partition_sizes(df))

    def days(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) as one bundle per zone-day."""
        return self._read_days(self.live_folders(partitions))

    def append(
        self,
        df: DataFrame,
        batch_name: str,
        target_partitions: Sequence[str] | None = None,
    ) -> None:
        """Add flat rows, merging new and existing rows per zone and timestamp by the bundle spec.

        The affected partitions are rewritten to keep one bundle per zone-day. They are derived
        from ``df``, so ``target_partitions`` is ignored.
        """
        if batch_name in self.batches():
            return
        row_counts = self._partition_sizes(df)
        spec = self._bundling
        existing_df = self.days(list(row_counts))
        num_tasks = estimate_sort_partitions(
            df, sum(row_counts.values()) + existing_df.count() * ROWS_PER_DAY
        )
        partial_bundles_df = spec.pack(self._entries(df)).unionByName(existing_df)
        self.overwrite(
            spec.merge(spec.shuffle(partial_bundles_df, num_tasks)),
            batch_name,
            list(row_counts),
        )

    def with_previous(
        self, batch_name: str, col_name: str, changed_days_only: bool = False
    ) -> DataFrame:
        """Return the rows a committed batch wrote, with the ``previous`` value of ``col_name``.

        ``previous`` is null for new rows. ``changed_days_only`` excludes zone-days in which the
        column is unchanged.
        """
        _, replaced_folders, written_folders = self._changed_folders(batch_name)
        old_df = self._read_days(replaced_folders).selectExpr(
            *ZONE_DAY_KEYS, "time AS old_time", f"{col_name} AS old"
        )
        # Force a sort-merge join: arrays compress too well for file size to predict broadcast size.
        joined_df = self._read_days(written_folders).join(
            old_df.hint("merge"), ZONE_DAY_KEYS, "left"
        )
        same_times = F.col("time").eqNullSafe(F.col("old_time"))
        if changed_days_only:
            joined_df = joined_df.filter(
                ~(same_times & F.col(col_name).eqNullSafe(F.col("old")))
            )
        aligned_old_values = F.transform(
            "time",
            lambda time: F.get(
                "old", F.array_position("old_time", time).cast("int") - 1
            ),
        )
        previous = F.when(same_times | F.isnull("old"), F.col("old")).otherwise(
            aligned_old_values
        )
        return self._unpacked(joined_df.withColumn("previous", previous), "previous")

    def _partition_sizes(self, df: DataFrame) -> dict[str, int]:
        ts_counts_df = with_day_time(df.groupBy("ts").count(), self._market)
        row_counts = ts_counts_df.groupBy(self._partition_by).sum("count").collect()
        return {str(partition): row_count for partition, row_count in row_counts}

    def _entries(self, df: DataFrame) -> DataFrame:
        micros_cols = {
            name: F.unix_micros(name) for name in self._timestamps if name in df.columns
        }
        return with_day_time(df.withColumns(micros_cols), self._market)

    def _bundled(self, df: DataFrame) -> DataFrame:
        return self._bundling.bundle(self._entries(df), estimate_sort_partitions(df))

    def _unpacked(self, bundles_df: DataFrame, *extra_cols: str) -> DataFrame:
        flat_df = explode_day_bundles(
            replace(self._bundling, rank=[*self._bundling.rank, *extra_cols]),
            bundles_df,
        )
        timestamp_cols = {name: F.timestamp_micros(name) for name in self._timestamps}
        return flat_df.withColumns(timestamp_cols).select(
            *self._row_schema.names, *extra_cols
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self._unpacked(self._read_days(folders))

    def _read_days(self, folders: Sequence[str]) -> DataFrame:
        """Read folders as bundles, converting any flat rows written by a :class:`BatchTable`."""
        bundle_prefix = f"{self._path}/{self._DATA_FOLDER}/"
        bundles_df = super()._read(
            [folder for folder in folders if folder.startswith(bundle_prefix)]
        )
        if flat_folders := [
            folder for folder in folders if not folder.startswith(bundle_prefix)
        ]:
            flat_df = self._spark.read.schema(self._row_schema).parquet(*flat_folders)
            bundles_df = bundles_df.unionByName(self._bundled(flat_df))
        return bundles_df

    def _write(self, df: DataFrame, partitions: Sequence[str] | None) -> dict[str, str]:
        return super()._write(
            self._bundled(df) if "ts" in df.columns else df, partitions
        )

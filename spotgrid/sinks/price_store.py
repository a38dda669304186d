"""Storage for current prices and the hourly table that is incrementally refreshed from them."""

import uuid
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.functions.clock import local_date
from spotgrid.functions.dates import Period, delivery_period_start
from spotgrid.market import OSLO, Market
from spotgrid.operators.curves import bundles_to_curves, build_hourly_bundles
from spotgrid.operators.points import (
    ZONE_DAY_KEYS,
    zone_day_bundle_spec,
    latest_price_bundle_spec,
    usable_points,
)
from spotgrid.operators.tuning import broadcast_if_few
from spotgrid.sinks.batch_table import BatchTable
from spotgrid.sinks.day_table import DayTable, repartition_days
from spotgrid.workspace import materialize

# Smaller changes in an hourly mean are treated as rounding error rather than corrections.
CHANGE_TOLERANCE = 0.000001


def create_series_table(
    spark: SparkSession,
    path: str,
    schema: str,
    market: Market = OSLO,
    period: Period = "month",
) -> BatchTable:
    """Create a table with ``zone`` and ``ts`` columns, partitioned by delivery period."""
    partition_col = delivery_period_start("ts", period, market)
    layout = f"{market.timezone} {period}"
    return BatchTable(
        spark, path, schema, partition_col, sort_by=("zone", "ts"), layout=layout
    )


class PriceStore:
    """One current price per zone and quarter-hour, partitioned by delivery ``period``.

    Merges use the same deduplication rule that selects current prices, so batch order does not
    matter and a late-arriving older download never overwrites a newer price. Unusable rows are
    ignored. A merge rewrites every affected partition, so use ``period="day"`` for frequent small
    batches.
    """

    SCHEMA = (
        "zone string, ts timestamp, price double, fetched_at timestamp, "
        "first_fetched_at timestamp, copies bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        market: Market = OSLO,
        period: Period = "month",
    ) -> None:
        bundle_spec = latest_price_bundle_spec(
            first_fetched_at=np.minimum, copies=np.add
        )
        bundle_spec = replace(
            bundle_spec, defaults={"first_fetched_at": "fetched_at", "copies": 1}
        )
        self.table = DayTable(spark, path, self.SCHEMA, bundle_spec, market, period)

    def load(self, points_df: DataFrame) -> None:
        """Overwrite the entire store with the current prices from ``points_df``."""
        self.table.overwrite(self._entries(points_df), f"load-{uuid.uuid4().hex}")

    def upsert(self, points_df: DataFrame, batch_name: str) -> None:
        """Upsert a named batch of downloaded points."""
        self.table.append(self._entries(points_df), batch_name)

    def outcomes(self, batch_name: str) -> DataFrame:
        """Return the snapshot after a batch, with each row's ``previous_price`` and ``outcome``."""
        unaffected_df = self.table.change(batch_name).kept
        outcome = (
            F.when(F.isnull("previous_price"), "inserted")
            .when(F.col("price") != F.col("previous_price"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.table.with_previous(batch_name, "price")
            .withColumnRenamed("previous", "previous_price")
            .unionByName(unaffected_df.withColumn("previous_price", F.col("price")))
            .select(
                "zone",
                "ts",
                "price",
                "fetched_at",
                "previous_price",
                outcome.alias("outcome"),
            )
        )

    def _entries(self, points_df: DataFrame) -> DataFrame:
        return usable_points(points_df).select("zone", "ts", "price", "fetched_at")


class HourlyStore:
    """Gap-filled hourly prices, refreshed incrementally for the zone-days in each batch.

    Attributes:
        points: The current prices, from which affected zone-days are recomputed.
        hours: The hourly price table.
        changes: A change log of the hours that each published batch inserted or updated.
    """

    HOURS_SCHEMA = (
        "zone string, delivery_date date, ts timestamp, price double, slots int"
    )
    CHANGES_SCHEMA = (
        "batch string, zone string, ts timestamp, old_price double, new_price double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        market: Market = OSLO,
        period: Period = "month",
    ) -> None:
        self.points = PriceStore(spark, f"{folder}/current_prices", market, period)
        hourly_spec = zone_day_bundle_spec("price", "slots")
        self.hours = DayTable(
            spark,
            f"{folder}/hourly_prices",
            self.HOURS_SCHEMA,
            hourly_spec,
            market,
            period,
        )
        self.changes = BatchTable(
            spark, f"{folder}/hourly_changes", self.CHANGES_SCHEMA
        )
        self._market = market

    def tables(self) -> list[BatchTable]:
        """Return the three tables in the order a batch is committed to them."""
        return [self.points.table, self.hours, self.changes]

    def refresh(self, points_df: DataFrame, batch_name: str) -> None:
        """Upsert a named batch of points and recompute hourly prices. Retry to resume a failure."""
        self.points.upsert(points_df, batch_name)
        if batch_name in self.hours.batches():
            return
        partitions = self.points.table.partitions_written(batch_name)
        current_df = self.points.table.days(partitions).select(
            *ZONE_DAY_KEYS, "time", "price"
        )
        if self.hours.live_folders(partitions):
            delivery_date = local_date("ts", self._market).alias("delivery_date")
            affected_keys_df = materialize(
                usable_points(points_df).select("zone", delivery_date).distinct()
            )
            affected_count = affected_keys_df.count()
            existing_df = self.hours.days(partitions)
            affected_keys_df = broadcast_if_few(affected_keys_df, affected_count)
            unaffected_df = repartition_days(
                existing_df.join(affected_keys_df, ZONE_DAY_KEYS, "left_anti"),
                existing_df.count(),
            )
            recomputed_df = self._filled_hours(
                current_df.join(affected_keys_df, ZONE_DAY_KEYS, "left_semi"),
                affected_count,
            )
            hourly_df = recomputed_df.unionByName(unaffected_df)
        else:
            hourly_df = self._filled_hours(current_df, current_df.count())
        self.hours.overwrite(hourly_df, batch_name, partitions)

    def publish_changes(self, batch_name: str) -> DataFrame:
        """Write and return the hours a refresh inserted or updated, with old and new prices."""
        written_df = self.hours.with_previous(
            batch_name, "price", changed_days_only=True
        )
        price_changed = (
            F.abs(F.col("new_price") - F.col("old_price")) > CHANGE_TOLERANCE
        )
        changes_df = (
            written_df.withColumns(
                {"batch": F.lit(batch_name), "new_price": F.col("price")}
            )
            .withColumnRenamed("previous", "old_price")
            .filter(F.isnull("old_price") | price_changed)
        )
        self.changes.append(changes_df, batch_name)
        return self.changes.read().filter(F.col("batch") == batch_name).drop("batch")

    def _filled_hours(self, bundles_df: DataFrame, bundle_count: int) -> DataFrame:
        """Build gap-filled hourly bundles from ``bundle_count`` zone-days of current prices."""
        return build_hourly_bundles(
            bundles_to_curves(repartition_days(bundles_df, bundle_count), self._market)
        )

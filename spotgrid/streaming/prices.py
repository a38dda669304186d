"""Streaming jobs that process fetched price points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid import schemas
from spotgrid.functions.clock import local_date
from spotgrid.functions.dates import Period
from spotgrid.market import OSLO, Market
from spotgrid.operators.bundles import BundleSpec, estimate_sort_partitions
from spotgrid.operators.curves import aggregate_daily_prices, build_price_steps
from spotgrid.operators.points import (
    ZONE_DAY_KEYS,
    invalid_points,
    get_latest_prices,
    explode_day_bundles,
    usable_points,
    filter_valid_points,
    with_day_time,
)
from spotgrid.operators.rates import RateCalendar, convert_prices
from spotgrid.operators.wanted import WantedDays
from spotgrid.operators.zones import Catalog
from spotgrid.sinks.batch_table import BatchTable
from spotgrid.sinks.price_store import HourlyStore, PriceStore, create_series_table
from spotgrid.streaming.job import StreamJob
from spotgrid.workspace import run_concurrently


class PriceStoreJob(StreamJob):
    """Upserts the catalog zones' latest prices into ``store`` and quarantines invalid points."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        market: Market = OSLO,
        period: Period = "month",
    ) -> None:
        super().__init__(folder)
        self.store = PriceStore(spark, f"{folder}/price_store", market, period)
        self.quarantine = BatchTable(
            spark, f"{folder}/invalid_points", f"{schemas.PRICE_POINTS}, reason string"
        )
        self._catalog = catalog

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.quarantine.append(
                invalid_points(batch_df, self._catalog), batch_id
            ),
            lambda: self.store.upsert(
                filter_valid_points(batch_df, self._catalog), batch_id
            ),
        )


class HourlyPricesJob(StreamJob):
    """Maintains gap-filled hourly prices in ``store``; a late point updates the rest of its day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        market: Market = OSLO,
        period: Period = "month",
    ) -> None:
        super().__init__(folder)
        self.store = HourlyStore(spark, folder, market, period)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self.store.refresh(batch_df, batch_id)


class NokFeedJob(StreamJob):
    """Converts previously unseen prices to NOK/kWh and appends them to ``feed``.

    The feed doubles as the deduplication state, so duplicates are detected however late they are.
    Each batch reads only its own zone-days from the feed, so its cost is independent of feed size.
    """

    SCHEMA = "zone string, ts timestamp, price_eur_mwh double, rate_date date, price_nok_kwh double"

    def __init__(
        self, spark: SparkSession, folder: str, rates: DataFrame, market: Market = OSLO
    ) -> None:
        super().__init__(folder)
        self.feed = create_series_table(
            spark, f"{folder}/nok_feed", self.SCHEMA, market
        )
        self._rates = rates
        self._market = market

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        partitions = self.feed.partitions_of(usable_points(batch_df))
        self.feed.append(self.unseen_prices(batch_df), batch_id, partitions)

    def unseen_prices(self, points: DataFrame) -> DataFrame:
        """Return the distinct prices that are not yet in the feed, converted to NOK/kWh."""
        incoming = usable_points(points).select("zone", "ts", "price")
        dated_points = incoming.withColumn(
            "delivery_date", local_date("ts", self._market)
        )
        affected_days = WantedDays(dated_points, self._market)
        existing = affected_days.prune(
            self.feed.read(self.feed.partitions_of(incoming))
        )
        existing = existing.selectExpr(
            "zone", "ts", "price_eur_mwh AS price", "true AS was_sent"
        )
        # Adding zero normalizes -0.0 to 0.0.
        combined = existing.union(
            incoming.selectExpr("zone", "ts", "price + 0", "false")
        )
        combined = with_day_time(combined, self._market)
        # A zone-day can have any number of distinct prices, so salt the oversized ones.
        salted = WantedDays(combined, self._market).with_lane(combined, "time", "price")
        dedup_spec = BundleSpec(
            [*ZONE_DAY_KEYS, "lane"], ["time", "price"], ["was_sent"]
        )
        day_bundles = dedup_spec.bundle(salted, estimate_sort_partitions(combined))
        new_prices = (
            explode_day_bundles(dedup_spec, day_bundles)
            .filter("NOT was_sent")
            .select(incoming.columns)
        )
        return convert_prices(new_prices, RateCalendar(self._rates), self._market)


class LatestDaySummaryJob(StreamJob):
    """Publishes price statistics for each zone's latest delivery day to ``board``.

    The state between batches holds only the latest prices for those days: at most 100 per zone.
    """

    POINTS_SCHEMA = "zone string, ts timestamp, price double, fetched_at timestamp"
    BOARD_SCHEMA = (
        "zone string, delivery_date date, slots int, min_price double, max_price double, "
        "mean_price double"
    )

    def __init__(self, spark: SparkSession, folder: str, market: Market = OSLO) -> None:
        super().__init__(folder)
        self.board = BatchTable(spark, f"{folder}/board", self.BOARD_SCHEMA)
        self._points = BatchTable(
            spark, f"{folder}/last_day_prices", self.POINTS_SCHEMA
        )
        self._market = market

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self._points.merge(usable_points(batch_df), batch_id, self._keep_last_days)
        self.board.overwrite(
            aggregate_daily_prices(
                build_price_steps(self._points.read(), self._market)
            ),
            batch_id,
        )

    def _keep_last_days(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        points = existing.unionByName(incoming.select(existing.columns))
        latest_date = local_date(F.max("ts"), self._market).alias("delivery_date")
        dated_points = points.withColumn(
            "delivery_date", local_date("ts", self._market)
        )
        return get_latest_prices(
            dated_points.join(points.groupBy("zone").agg(latest_date), ZONE_DAY_KEYS)
        )

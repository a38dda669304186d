"""Prune scans to the zone-days that orders request, and partition the work on them evenly."""

import functools
import math
import operator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.clock import local_date, local_midnight
from spotgrid.market import OSLO, Market
from spotgrid.operators.points import ZONE_DAY_KEYS
from spotgrid.operators.tuning import MAX_BROADCAST_ROWS, broadcast_if_few

# Each order-day explodes into up to 100 rows, so this gives about two million rows per task.
ORDER_DAYS_PER_TASK = 20_000

# Maximum number of zones and of disjoint date ranges to push down as filters on the points scan.
MAX_PUSHDOWN_ZONES = 100
MAX_PUSHDOWN_PERIODS = 16


class WantedDays:
    """Collects order-day statistics in one small job and uses them to plan pruning and joins.

    Attributes:
        zone_days: The distinct ``(zone, delivery_date)`` pairs.
        days: The range from the first requested day to the last, in days since the Unix epoch.
    """

    def __init__(
        self,
        order_days: DataFrame,
        market: Market = OSLO,
        max_broadcast: int = MAX_BROADCAST_ROWS,
        days_per_task: int = ORDER_DAYS_PER_TASK,
    ) -> None:
        self.zone_days = order_days.select(*ZONE_DAY_KEYS).distinct()
        self._order_zones = order_days.select("zone")
        self._market = market
        self._max_broadcast = max_broadcast
        self._days_per_task = days_per_task
        self._counts = order_days.groupBy(*ZONE_DAY_KEYS).count()
        self._size = self._counts.selectExpr(
            "count(*) AS zone_days",
            "coalesce(sum(count), 0) AS order_days",
            f"count_if(count > {days_per_task}) AS hot_days",
            "coalesce(unix_date(min(delivery_date)), 0) AS first_day",
            "coalesce(unix_date(max(delivery_date)) + 1, 0) AS end_day",
            "hll_sketch_estimate(hll_sketch_agg(zone)) AS zones",
            "collect_set(array(unix_date(trunc(delivery_date, 'month')),"
            " unix_date(last_day(delivery_date)) + 1)) AS months",
        ).first()
        self.days = range(self._size.first_day, self._size.end_day)

    def prune(self, points: DataFrame) -> DataFrame:
        """Filter out unrequested points where that is possible without a shuffle.

        The requested date ranges, and the zones if there are few, are pushed down to the scan. If
        the zone-days are small enough to broadcast, a semi join removes the remaining unrequested
        points; otherwise a later join drops them, after deduplication.
        """
        pruned_df = points.filter(
            functools.reduce(operator.or_, map(self._during, self._periods()))
        )
        if self._size.zones <= MAX_PUSHDOWN_ZONES:
            zones = [zone for (zone,) in self._order_zones.distinct().collect()]
            pruned_df = pruned_df.filter(F.col("zone").isin(zones))
            if len(zones) * len(self.days) == self._size.zone_days:
                return pruned_df
        if self._size.zone_days > self._max_broadcast:
            return pruned_df
        dated_df = pruned_df.withColumn("delivery_date", local_date("ts", self._market))
        return dated_df.join(
            F.broadcast(self.zone_days), ZONE_DAY_KEYS, "left_semi"
        ).select(points.columns)

    def join(
        self, order_days: DataFrame, zone_day_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join order-days to ``zone_day_df`` by zone-day, using an inner or left join.

        Spark sizes tasks, splits skewed partitions and chooses broadcasts from byte sizes, which
        reflect neither the days exploded from ranges nor the periods exploded later. The partition
        count is therefore set explicitly, and a zone-day too large for one task is salted across
        as many as it needs.
        """
        num_partitions = math.ceil(self._size.order_days / self._days_per_task)
        join_keys = ZONE_DAY_KEYS
        if self._size.hot_days:
            join_keys = [*ZONE_DAY_KEYS, "lane"]
            all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
            order_days = self.with_lane(order_days, *order_days.columns)
            zone_day_df = (
                self._with_lanes(zone_day_df)
                .withColumn("lane", all_salts)
                .drop("lanes")
            )
        if num_partitions > 1:
            order_days = order_days.repartition(num_partitions, *join_keys)
        return order_days.join(zone_day_df.hint("merge"), join_keys, how).drop("lane")

    def with_lane(self, df: DataFrame, *hash_columns: str) -> DataFrame:
        """Add ``lane``, a deterministic salt from ``hash_columns`` that splits skewed zone-days."""
        if not self._size.hot_days:
            return df.withColumn("lane", F.lit(0))
        salt = F.pmod(F.xxhash64(*hash_columns), "lanes")
        return self._with_lanes(df).withColumn("lane", salt).drop("lanes")

    def _periods(self) -> list[range]:
        """Split ``days`` into ranges that exclude the longest gaps of unrequested months."""
        gaps = [
            range(end, start)
            for (_, end), (start, _) in pairwise(sorted(self._size.months))
        ]
        longest_gaps = sorted(filter(None, gaps), key=len, reverse=True)[
            : MAX_PUSHDOWN_PERIODS - 1
        ]
        starts = sorted([self.days.start, *(gap.stop for gap in longest_gaps)])
        ends = sorted([self.days.stop, *(gap.start for gap in longest_gaps)])
        return list(map(range, starts, ends))

    def _during(self, days: range) -> Column:
        start, end = (
            F.date_from_unix_date(F.lit(day)) for day in (days.start, days.stop)
        )
        ts, market = F.col("ts"), self._market
        return (ts >= local_midnight(start, market)) & (
            ts < local_midnight(end, market)
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        num_salts = F.ceil(F.col("count") / self._days_per_task).alias("lanes")
        hot_keys_df = self._counts.select(*ZONE_DAY_KEYS, num_salts).filter("lanes > 1")
        hot_keys_df = broadcast_if_few(hot_keys_df, self._size.hot_days)
        return df.join(hot_keys_df, ZONE_DAY_KEYS, "left").fillna(1, "lanes")

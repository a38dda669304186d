"""The cheap, dear and unusual stretches of each zone's prices, and what they are worth."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import SLOTS_PER_HOUR, SLOT_MINUTES
from spotgrid.functions.dates import month_start
from spotgrid.functions.numbers import (
    array_sum,
    round_for_comparison,
    sorted_quantile,
    total,
)
from spotgrid.operators.bundles import BundleSpec
from spotgrid.operators.curves import explode_slots, trim_leading_nulls
from spotgrid.operators.points import ZONE_DAY_KEYS
from spotgrid.operators.spans import merge_spans_by_block

# A month whose prices scatter less than this is flat, and has no scale to measure a spike by.
MIN_DEVIATION = 0.000001


def find_negative_price_runs(steps: DataFrame) -> DataFrame:
    """Every unbroken spell of prices below zero, with its length and depth."""
    negative = steps.filter("price < 0").withColumns(
        {"min_price": F.col("price"), "price_sum": F.col("price") * F.col("slots")}
    )
    measures = {"slots": F.sum, "price_sum": F.sum, "min_price": F.min}
    return merge_spans_by_block(negative, ["zone"], "delivery_date", measures).select(
        "zone",
        F.col("valid_from").alias("start_ts"),
        F.col("valid_to").alias("end_ts"),
        (F.col("slots") * SLOT_MINUTES).alias("length_minutes"),
        "min_price",
        (F.col("price_sum") / F.col("slots")).alias("mean_price"),
    )


def find_cheapest_windows(curves: DataFrame, hours: int = 3) -> DataFrame:
    """Each zone-day's cheapest stretch of ``hours`` priced hours, the earliest on ties."""
    width = hours * SLOTS_PER_HOUR
    slot = F.col("slot")
    first = F.col("point_slots")[0]
    length = F.size("prices")
    mean = total(F.get("prices", slot + offset) for offset in range(width)) / width
    # The start adds less than the sixth decimal is worth, so it settles only ties. One number,
    # unlike a struct, keeps the aggregate a hash aggregate.
    rank = round_for_comparison("mean") - F.col("lowest") + slot * 1e-8
    return (
        curves.filter(length - first >= width)
        .withColumn("day_price", array_sum(trim_leading_nulls()) / (length - first))
        .withColumn("lowest", round_for_comparison(F.array_min("prices")))
        .transform(explode_slots, first, length - width)
        .withColumn("mean", mean)
        .groupBy(*ZONE_DAY_KEYS)
        .agg(
            F.min_by("ts", rank).alias("start_ts"),
            F.min_by("mean", rank).alias("window_price"),
            F.first("day_price").alias("day_price"),
        )
    )


def top_priced_hours_by_month(hourly: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` most expensive hours of every zone and month, the earlier first on ties."""
    by_price = Window.partitionBy("zone", "month_start").orderBy(
        round_for_comparison("price").desc(), "ts"
    )
    return (
        hourly.withColumn("month_start", month_start("delivery_date"))
        .select(
            "zone",
            "month_start",
            F.row_number().over(by_price).alias("place"),
            "ts",
            "price",
        )
        .filter(F.col("place") <= count)
    )


def detect_price_spikes(hourly: DataFrame, threshold: float = 7.0) -> DataFrame:
    """The hours further than ``threshold`` median absolute deviations from their month's median."""
    deviations = F.transform(
        "prices", lambda price: F.abs(price - F.col("median_price"))
    )
    return (
        _collect_monthly_prices(hourly)
        .withColumn("ranked", F.sort_array("prices"))
        .withColumn("median_price", sorted_quantile("ranked", 0.5))
        .withColumn("ranked", F.sort_array(deviations))
        .withColumn("mad", sorted_quantile("ranked", 0.5))
        .select("*", F.posexplode("hours").alias("place", "ts"))
        .select(
            "zone", "ts", F.get("prices", "place").alias("price"), "median_price", "mad"
        )
        .withColumn(
            "score",
            F.expr(f"if(mad >= {MIN_DEVIATION}, (price - median_price) / mad, 0)"),
        )
        .filter(round_for_comparison(F.abs("score")) > threshold)
    )


def compute_max_battery_profit(
    hourly: DataFrame, capacity: int = 4, efficiency: float = 0.9
) -> DataFrame:
    """The most that a battery could have earned per zone and month, knowing all prices.

    Each hour it buys 1 MWh, sells 1 MWh for ``efficiency`` times the price, or idles. It starts and
    ends the month empty. The fold keeps the best cash balance for every level of charge.
    """

    def trade(cash: Column, price: Column) -> Column:
        best = []
        for level in range(capacity + 1):
            options = [cash[level]]
            if level > 0:
                options.append(cash[level - 1] - price)
            if level < capacity:
                options.append(cash[level + 1] + efficiency * price)
            best.append(F.greatest(*options))
        return F.array(*best)

    empty = F.lit([0.0] + [-math.inf] * capacity)
    return _collect_monthly_prices(hourly).select(
        "zone",
        "month_start",
        F.size("hours").cast("long").alias("hours"),
        F.aggregate("prices", empty, trade)[0].alias("profit_eur"),
    )


def _collect_monthly_prices(hourly: DataFrame) -> DataFrame:
    """One row per zone and month with at most 745 priced ``hours`` in order, and ``prices``."""
    months = BundleSpec(["zone", "month_start"], ["hours"], ["prices"])
    named = hourly.withColumnsRenamed({"ts": "hours", "price": "prices"})
    return months.bundle(named.withColumn("month_start", month_start("delivery_date")))

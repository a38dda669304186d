"""Time-weighted price summaries per zone over calendar periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import (
    SLOTS_PER_HOUR,
    local_hour,
    local_instant,
    slots_between,
)
from spotgrid.functions.dates import is_weekend, month_start
from spotgrid.functions.numbers import total, weighted_mean
from spotgrid.functions.prices import to_nok_kwh
from spotgrid.market import OSLO, Market
from spotgrid.operators.curves import aggregate_daily_prices
from spotgrid.operators.points import ZONE_DAY_KEYS
from spotgrid.operators.rates import RateCalendar

# Peak load runs from 08:00 to 20:00 local time, Monday to Friday.
PEAK_HOURS = (8, 20)


def compute_base_and_peak(steps: DataFrame, market: Market = OSLO) -> DataFrame:
    """Compute the minimum, maximum and mean base, peak and off-peak prices for each zone-day."""
    peak_start, peak_end = (
        local_instant("delivery_date", hour, market) for hour in PEAK_HOURS
    )
    overlap = slots_between(
        F.greatest("valid_from", peak_start), F.least("valid_to", peak_end)
    )
    peak_slots = F.when(is_weekend("delivery_date"), 0).otherwise(
        F.greatest(overlap, F.lit(0))
    )
    return aggregate_daily_prices(
        steps.withColumn("peak_slots", peak_slots),
        weighted_mean("price", "peak_slots").alias("peak_price"),
        weighted_mean("price", F.col("slots") - F.col("peak_slots")).alias(
            "off_peak_price"
        ),
    ).withColumnRenamed("mean_price", "base_price")


def compute_monthly_means(daily_prices: DataFrame, calendar: RateCalendar) -> DataFrame:
    """Compute monthly EUR and NOK means, using daily rates, and the month-over-month NOK change."""
    previous_month_window = (
        Window.partitionBy("zone")
        .orderBy(F.year("month_start") * 12 + F.month("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        calendar.with_rate(daily_prices, "delivery_date")
        .groupBy("zone", month_start("delivery_date").alias("month_start"))
        .agg(
            F.sum("slots").alias("slots"),
            weighted_mean("mean_price", "slots").alias("mean_eur_mwh"),
            weighted_mean(to_nok_kwh("mean_price", "rate"), "slots").alias(
                "mean_nok_kwh"
            ),
        )
        .withColumn(
            "nok_change",
            F.col("mean_nok_kwh") - F.max("mean_nok_kwh").over(previous_month_window),
        )
    )


def compute_calendar_rollup(daily_prices: DataFrame) -> DataFrame:
    """Roll up the minimum, maximum and time-weighted mean price by day, week, month and year."""
    periods_expr = """stack(4,
        'DAY', delivery_date,
        'WEEK', trunc(delivery_date, 'week'),
        'MONTH', trunc(delivery_date, 'month'),
        'YEAR', trunc(delivery_date, 'year')
    ) AS (grain, period_start)"""
    return (
        daily_prices.selectExpr("*", periods_expr)
        .groupBy("zone", "grain", "period_start")
        .agg(
            F.sum("slots").alias("slots"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            weighted_mean("mean_price", "slots").alias("mean_price"),
        )
    )


def compute_trend_and_volatility(daily_prices: DataFrame) -> DataFrame:
    """Compute the daily price change, 7-day and year-to-date means, and 30-day volatility.

    The windows are range-based over calendar days, so missing days reduce the number of rows in a
    window rather than extending it further back.
    """
    epoch_day = F.unix_date("delivery_date")
    day_window = Window.partitionBy("zone").orderBy(epoch_day)
    ytd_window = Window.partitionBy("zone", F.year("delivery_date")).orderBy(epoch_day)
    return (
        daily_prices.select(*ZONE_DAY_KEYS, F.col("mean_price").alias("price"))
        .withColumn(
            "day_change",
            F.col("price") - F.max("price").over(day_window.rangeBetween(-1, -1)),
        )
        .select(
            "*",
            F.avg("price").over(day_window.rangeBetween(-6, 0)).alias("mean_7d"),
            F.avg("price").over(ytd_window).alias("mean_ytd"),
            F.stddev_samp("day_change")
            .over(day_window.rangeBetween(-29, 0))
            .alias("volatility_30d"),
        )
    )


def compute_weekly_profile(
    hourly_prices: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Compute each zone's mean price by local weekday and hour, and the premium over its mean."""
    zone_window = Window.partitionBy("zone")
    zone_mean = F.sum(F.col("mean_price") * F.col("hours")).over(zone_window) / F.sum(
        "hours"
    ).over(zone_window)
    weekday_no = (F.weekday("delivery_date") + 1).alias("weekday_no")
    return (
        hourly_prices.groupBy(
            "zone", weekday_no, local_hour("ts", market).alias("local_hour")
        )
        .agg(F.count("*").alias("hours"), F.avg("price").alias("mean_price"))
        .withColumn("premium", F.col("mean_price") - zone_mean)
    )


def compute_intra_hour_deviation(hourly_prices: DataFrame) -> DataFrame:
    """Compute the deviation of quarter-hour prices from their hourly means, per zone and month."""
    slot_prices = (F.col("quarters")[index] for index in range(SLOTS_PER_HOUR))
    abs_diffs = (F.abs(slot_price - F.col("price")) for slot_price in slot_prices)
    total_deviation = total(F.coalesce(diff, F.lit(0.0)) for diff in abs_diffs)
    return (
        hourly_prices.withColumn(
            "swing", F.array_max("quarters") - F.array_min("quarters")
        )
        .groupBy("zone", month_start("delivery_date").alias("month_start"))
        .agg(
            F.count("*").alias("hours"),
            F.count_if(F.col("swing") > 0).alias("varying_hours"),
            (F.sum(total_deviation) / F.sum("slots")).alias("mean_deviation"),
            F.max("swing").alias("max_swing"),
        )
    )

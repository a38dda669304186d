"""Request and download statistics for planning downloads and measuring redundant ones.

Date ranges are never exploded into days here. They are aggregated to start and end counts per zone
and date, then processed with a running sum (a sweep line).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import local_date, utc_date
from spotgrid.functions.prices import (
    is_filled,
    is_supported_resolution,
    resolution_or_default,
    step_minutes,
)
from spotgrid.market import OSLO, Market
from spotgrid.operators.orders import filter_valid_ranges
from spotgrid.workspace import checkpoint

# 2^14 registers: a standard error of about 0.8% in at most 16 kB per day.
HLL_LG_CONFIG_K = 14


def summarize_resolution_usage(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each resolution value in use with its properties and its request and call counts."""
    resolution = resolution_or_default("resolution").alias("resolution")
    request_usage = requests.select(resolution, F.lit(True).alias("typed"))
    return (
        request_usage.unionByName(calls.select(resolution, F.lit(False).alias("typed")))
        .groupBy("resolution")
        .agg(
            step_minutes("resolution").alias("step_minutes"),
            is_filled("resolution").alias("filled"),
            is_supported_resolution("resolution").alias("supported"),
            F.count_if("typed").alias("request_count"),
            F.count_if(~F.col("typed")).alias("call_count"),
        )
    )


def compute_zone_overlap(orders: DataFrame) -> DataFrame:
    """Return each zone's total and distinct requested days and its most requested date."""
    busiest_date = F.min(F.struct(-F.col("open_orders"), "day"))["day"]
    return (
        _sweep_ranges(orders=orders)
        .filter("open_orders > 0")
        .withColumn("days", F.datediff("next_day", "day"))
        .groupBy("zone")
        .agg(
            F.max("started_orders").alias("request_count"),
            F.sum(F.col("days") * F.col("open_orders")).alias("asked_days"),
            F.sum("days").alias("distinct_days"),
            busiest_date.alias("busiest_date"),
            F.max("open_orders").alias("busiest_requests"),
        )
    )


def find_missing_ranges(orders: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find each zone's maximal date ranges that were ordered but never successfully fetched.

    ``calls`` counts the orders overlapping a range: those that start before it ends, minus those
    that end before it starts. This avoids joining orders to ranges.
    """
    is_missing = F.expr("open_orders > 0 AND open_fetches = 0")
    run_id = F.count_if(~is_missing).over(Window.partitionBy("zone").orderBy("day"))
    ended_orders = F.col("started_orders") - F.col("open_orders")
    return (
        _sweep_ranges(orders=orders, fetches=fetches.filter("status = 200"))
        .withColumn("run", run_id)
        .filter(is_missing)
        .groupBy("zone", "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("next_day").alias("end_date"),
            F.datediff(F.max("next_day"), F.min("day")).alias("day_count"),
            (F.max("started_orders") - F.min(ended_orders)).alias("calls"),
        )
        .drop("run")
    )


def estimate_distinct_points(points: DataFrame) -> DataFrame:
    """Count rows and estimate daily and cumulative distinct points per UTC download date.

    Points are aggregated into one HyperLogLog sketch per date, so only sketches are shuffled. The
    running union is computed within each year and merged with the union of all prior years.
    """
    daily_sketches = checkpoint(
        points.groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg(F.xxhash64("zone", "ts"), HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("year", F.year("fetch_date"))
    )
    max_year = daily_sketches.agg(F.max("year")).scalar()
    prior_year_sketches = (
        daily_sketches.groupBy("year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("last_year", max_year)
        .filter("year < last_year")
        .select(
            F.explode(F.sequence(F.col("year") + 1, "last_year")).alias("year"),
            "sketch",
        )
    )
    ytd_window = Window.partitionBy("year").orderBy(F.asc_nulls_first("fetch_date"))
    return (
        daily_sketches.unionByName(prior_year_sketches, allowMissingColumns=True)
        .select(
            "fetch_date",
            "raw_rows",
            F.hll_sketch_estimate("sketch").alias("day_points"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(ytd_window)).alias(
                "total_points"
            ),
        )
        .filter("fetch_date IS NOT NULL")
    )


def hot_days(
    points: DataFrame, share_denominator: int = 2500, market: Market = OSLO
) -> DataFrame:
    """Return zone-days that account for at least ``1 / share_denominator`` of all downloaded rows.

    Counts are exact. A download's rows are co-located, so partial aggregation keeps the shuffle
    small and a heavy-hitter sketch would save very little.
    """
    return (
        points.groupBy("zone", local_date("ts", market).alias("delivery_date"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", points.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") * share_denominator >= F.col("total_rows"))
    )


def _sweep_ranges(**ranges_by_kind: DataFrame) -> DataFrame:
    """Split each zone's timeline into intervals at every range start and end.

    Each row covers ``[day, next_day)``. For each kind of range, ``started_<kind>`` is the
    cumulative number of ranges started and ``open_<kind>`` is the number currently active.
    """
    events = None
    for kind, ranges in ranges_by_kind.items():
        boundaries = filter_valid_ranges(ranges).selectExpr(
            "zone",
            f"'{kind}' AS kind",
            "stack(2, start_date, 1, end_date, -1) AS (day, change)",
        )
        events = boundaries if events is None else events.unionByName(boundaries)
    deltas = {}
    for kind in ranges_by_kind:
        delta = F.when(F.col("kind") == kind, F.col("change")).otherwise(0)
        deltas[f"started_{kind}"] = F.count_if(delta > 0)
        deltas[f"open_{kind}"] = F.sum(delta)
    zone_window = Window.partitionBy("zone").orderBy("day")
    return (
        events.groupBy("zone", "day")
        .agg(*(delta.alias(name) for name, delta in deltas.items()))
        .withColumns({name: F.sum(name).over(zone_window) for name in deltas})
        .withColumn("next_day", F.lead("day").over(zone_window))
    )

"""Data quality metrics for downloaded prices: completeness, timeliness and consistency.

Most metrics need one value per zone-day rather than every current price, so they aggregate raw rows
directly to days and shuffle only the aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import (
    HOUR_SECONDS,
    SLOTS_PER_HOUR,
    SLOT_SECONDS,
    day_slots,
    local_date,
    local_instant,
    local_midnight,
    is_slot_aligned,
    slots_between,
)
from spotgrid.functions.dates import month_start
from spotgrid.functions.numbers import is_finite, mean_ignoring_nulls, total
from spotgrid.functions.prices import EUR_MWH
from spotgrid.market import OSLO, Market
from spotgrid.operators.curves import build_day_curves, quarter_hour_prices
from spotgrid.operators.points import usable_points
from spotgrid.operators.wanted import WantedDays
from spotgrid.workspace import materialize

ARCHIVE_TOLERANCE = 0.001
CELLS_PER_TASK = 2_000_000


def compute_zone_bounds(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Return each zone's first and last quarter-hour with a row, and the last's price, if any."""
    latest_priced = F.max(
        F.when(is_finite("price"), F.struct("ts", "fetched_at", "price"))
    )
    return (
        points.filter(is_slot_aligned("ts"))
        .groupBy("zone")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            latest_priced.alias("newest"),
        )
        .select(
            "zone",
            "first_ts",
            "last_ts",
            local_date("first_ts", market).alias("first_date"),
            local_date("last_ts", market).alias("last_date"),
            F.expr("if(newest.ts = last_ts, newest.price, NULL)").alias("last_price"),
            F.col("newest.ts").alias("last_priced_ts"),
        )
    )


def profile_zone_days(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Compute raw and invalid row counts and price coverage per zone-day."""
    usable_ts = F.when(is_slot_aligned("ts") & is_finite("price"), F.col("ts"))
    day_end = local_midnight(F.date_add("delivery_date", 1), market)
    return (
        points.groupBy("zone", local_date("ts", market).alias("delivery_date"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~is_slot_aligned("ts")).alias("off_grid_rows"),
            F.count_if(~is_finite("price")).alias("blank_rows"),
            _count_distinct_slots(usable_ts).alias("points"),
            F.min(usable_ts).alias("first_priced"),
        )
        .withColumn(
            "priced_slots", F.coalesce(slots_between("first_priced", day_end), F.lit(0))
        )
        .withColumn("day_slots", day_slots("delivery_date", market))
        .withColumn("complete", F.col("priced_slots") == F.col("day_slots"))
        .drop("first_priced")
    )


def find_resolution_runs(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Find each zone's runs of priced days with the same resolution, hourly or quarter-hourly."""
    is_sub_hourly = F.bool_or(F.unix_seconds("ts") % HOUR_SECONDS != 0)
    zone_window = Window.partitionBy("zone").orderBy("delivery_date")
    step_changed = (
        ~F.lag("step_minutes").over(zone_window).eqNullSafe(F.col("step_minutes"))
    )
    return (
        _aggregate_priced_days(
            points,
            market,
            F.when(is_sub_hourly, 15).otherwise(60).alias("step_minutes"),
            _count_distinct_slots(F.col("ts")).alias("points"),
        )
        .withColumn("switched", step_changed)
        .withColumn("run", F.count_if("switched").over(zone_window))
        .groupBy("zone", "run")
        .agg(
            F.min("delivery_date").alias("first_date"),
            F.max("delivery_date").alias("last_date"),
            F.max("step_minutes").alias("step_minutes"),
            F.count("*").alias("priced_days"),
            F.sum("points").alias("points"),
        )
        .drop("run")
    )


def find_price_gaps(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Find gaps between priced days, with the prices immediately before and after each gap."""
    open_price = F.max(F.struct(-F.unix_seconds("ts"), "fetched_at", "price"))["price"]
    close_price = F.max(F.struct("ts", "fetched_at", "price"))["price"]
    zone_window = Window.partitionBy("zone").orderBy("delivery_date")
    gap_start = F.date_add(F.lag("delivery_date").over(zone_window), 1)
    return (
        _aggregate_priced_days(
            points, market, open_price.alias("next_price"), close_price.alias("closing")
        )
        .select(
            "zone",
            gap_start.alias("first_date"),
            F.date_sub("delivery_date", 1).alias("last_date"),
            F.datediff("delivery_date", gap_start).alias("day_count"),
            F.lag("closing").over(zone_window).alias("carried_price"),
            "next_price",
        )
        .filter("day_count > 0")
    )


def compute_arrival_delays(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Summarize the minutes from each day's auction cutoff to its first download per zone-month."""
    cutoff = local_instant(F.date_sub("delivery_date", 1), market.auction_hour, market)
    return (
        _aggregate_priced_days(points, market, F.min("fetched_at").alias("arrived_at"))
        .withColumn(
            "delay", (F.unix_micros("arrived_at") - F.unix_micros(cutoff)) / 60e6
        )
        .groupBy("zone", month_start("delivery_date").alias("month_start"))
        .agg(
            F.count("*").alias("priced_days"),
            F.count_if(F.col("delay") > 0).alias("late_days"),
            F.median("delay").alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def count_points_by_fetch(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Count rows per fetch and delivery date, including duplicates and invalid rows."""
    return points.groupBy(
        "fetch_id", local_date("ts", market).alias("delivery_date")
    ).agg(
        F.count("*").alias("point_rows"),
        F.count_if(~is_finite("price")).alias("blank_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def reconcile_fetches(
    fetches: DataFrame, points: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Reconcile the fetch log with the downloaded points and classify every fetch in either."""
    fetch_log = fetches.select(
        "fetch_id", "start_date", "end_date", "status"
    ).distinct()
    row_count = F.coalesce("point_rows", F.lit(0))
    in_range = F.expr("delivery_date >= start_date AND delivery_date < end_date")
    succeeded = F.col("status").eqNullSafe(200)
    has_rows = F.col("point_rows") > 0
    verdict = (
        F.when(~F.col("logged"), "unlogged")
        .when(succeeded & has_rows, "ok")
        .when(succeeded, "empty")
        .when(has_rows, "partial")
        .otherwise("failed")
    )
    return (
        fetch_log.join(count_points_by_fetch(points, market), "fetch_id", "full")
        .groupBy("fetch_id", "status", F.isnotnull("start_date").alias("logged"))
        .agg(
            F.sum(row_count).alias("point_rows"),
            F.sum(F.when(in_range, 0).when(F.isnotnull("start_date"), row_count)).alias(
                "outside_rows"
            ),
        )
        .select("fetch_id", "point_rows", "outside_rows", verdict.alias("verdict"))
    )


def reconcile_archive(
    cells: DataFrame, points: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Count the cells that match or differ from current prices, per archived EUR file and zone.

    Files do not record their resolution, so a cell matches if it is within tolerance of either the
    quarter-hour price or the hourly price starting at its timestamp.
    """
    eur_cells = cells.filter(F.col("unit") == EUR_MWH).select(
        "file_id", "zone", "ts", "price"
    )
    dated_cells = materialize(
        eur_cells.withColumn("delivery_date", local_date("ts", market))
    )
    wanted_days = WantedDays(dated_cells, market, days_per_task=CELLS_PER_TASK)
    curves = build_day_curves(usable_points(wanted_days.prune(points)), market)
    slot = F.when(is_slot_aligned("ts"), slots_between("day_start", "ts"))
    slot_prices = quarter_hour_prices()
    hourly_price = F.when(
        F.col("slot") % SLOTS_PER_HOUR == 0, mean_ignoring_nulls(slot_prices)
    )
    abs_diff = F.least(
        F.abs(F.col("price") - slot_prices[0]), F.abs(F.col("price") - hourly_price)
    )
    is_mismatch = F.col("gap") > ARCHIVE_TOLERANCE
    return (
        wanted_days.join(dated_cells, curves, "left")
        .withColumn("slot", slot)
        .withColumn("gap", abs_diff)
        .groupBy("file_id", "zone")
        .agg(
            F.count_if(~is_mismatch).alias("matching"),
            F.count_if(is_mismatch).alias("differing"),
            F.count_if(F.isnull("gap")).alias("unknown_cells"),
            F.min(F.when(is_mismatch, F.col("ts"))).alias("first_differing_ts"),
        )
    )


def _aggregate_priced_days(
    points: DataFrame, market: Market, *aggregations: Column
) -> DataFrame:
    delivery_date = local_date("ts", market).alias("delivery_date")
    return usable_points(points).groupBy("zone", delivery_date).agg(*aggregations)


def _count_distinct_slots(ts: Column) -> Column:
    """Return an aggregate expression for the exact number of distinct quarter-hours in one day.

    A day has at most 100 consecutive slots, so each maps to its own bit in a bitmap of two 64-bit
    words. Unlike a distinct count, this avoids shuffling the timestamps.
    """
    bit_index = F.pmod(F.floor(F.unix_seconds(ts) / SLOT_SECONDS), 128).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    return total(
        F.bit_count(F.bit_or(F.when(in_word, bit_mask).otherwise(0)))
        for in_word in (bit_index < 64, bit_index >= 64)
    )

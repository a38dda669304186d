"""Forward-fill and resample the latest prices within each delivery day.

A price is valid until the zone's next price or local midnight, so the unit of work is a zone-day.
Each has at most 100 prices, which keeps zones with long histories from causing skew. A zone-day has
two representations:

* *steps*: one row per price with its validity interval, for time-weighted aggregates;
* a *curve*: one row per zone-day with an array of quarter-hour prices, for positional access and
  for joins, which then shuffle one row instead of the 96 in a time grid.
"""

import operator
import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions import ColumnOrName, to_column
from spotgrid.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    SLOT_SECONDS,
    SLOTS_PER_HOUR,
    add_slots,
    day_slots,
    format_local_time,
    local_midnight,
    offset_minutes,
    slots_between,
)
from spotgrid.functions.numbers import mean_ignoring_nulls, total, weighted_mean
from spotgrid.market import OSLO, Market
from spotgrid.operators.bundles import ENTRIES_PER_BATCH, list_lengths, slice_by_size
from spotgrid.operators.points import (
    ZONE_DAY_KEYS,
    day_points,
    day_offset_micros,
    instant,
)
from spotgrid.operators.tuning import compute_once

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CURVE_COLUMNS = ("day_start", "prices", "point_slots")
_SLOT_MICROS = SLOT_SECONDS * 1_000_000
_HOUR_MICROS = HOUR_SECONDS * 1_000_000
_HOURLY_DAYS_SCHEMA = "zone string, delivery_date date, time array<bigint>, price array<double>, slots array<int>"


def with_day_bounds(days: DataFrame, market: Market = OSLO) -> DataFrame:
    """Add the start timestamp (``day_start``) and slot count (``day_slots``) of ``delivery_date``."""
    return days.withColumns(
        {
            "day_start": local_midnight("delivery_date", market),
            "day_slots": day_slots("delivery_date", market),
        }
    )


def explode_slots(
    days: DataFrame, first: Column | int, last: Column, stride: Column | int = 1
) -> DataFrame:
    """Explode into one row per ``slot`` from ``first`` to ``last``, with its timestamp ``ts``."""
    slots = F.sequence(F.lit(first), last, F.lit(stride))
    exploded = days.withColumn("slot", F.explode(slots))
    return exploded.withColumn("ts", add_slots("day_start", F.col("slot")))


def build_time_grid(days: DataFrame, market: Market = OSLO) -> DataFrame:
    """Return one row per quarter-hour of each ``delivery_date``, with slot number and local time."""
    grid = explode_slots(with_day_bounds(days, market), 0, F.col("day_slots") - 1)
    return grid.select(
        *days.columns,
        "ts",
        (F.col("slot") + 1).alias("slot_no"),
        "day_slots",
        format_local_time("ts", market).alias("local_start"),
        offset_minutes("ts", market).alias("offset_minutes"),
    )


def build_price_steps(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Return ``(zone, delivery_date, valid_from, valid_to, price, slots)`` for each latest price.

    ``points`` must already be validated, but may contain duplicates and superseded prices.
    """
    day_end = local_midnight(F.date_add("delivery_date", 1), market)
    next_price_ts = instant(F.get("time", F.col("place") + 1))
    return (
        compute_once(day_points(points, market), day_end=day_end)
        .select("*", F.posexplode("time").alias("place", "start"))
        .select(
            *ZONE_DAY_KEYS,
            instant("start").alias("valid_from"),
            F.get("price", "place").alias("price"),
            F.coalesce(next_price_ts, "day_end").alias("valid_to"),
        )
        .withColumn("slots", slots_between("valid_from", "valid_to"))
    )


def aggregate_daily_prices(steps: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each zone-day's priced ``slots``, min, max and time-weighted mean, plus ``extra_aggs``."""
    return steps.groupBy(*ZONE_DAY_KEYS).agg(
        F.sum("slots").cast("int").alias("slots"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        weighted_mean("price", "slots").alias("mean_price"),
        *extra_aggs,
    )


def build_day_curves(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Build one curve per zone-day from the latest prices in the validated ``points``.

    ``prices`` has one element per quarter-hour of the day, null before the day's first price.
    ``point_slots`` lists the positions whose price was published rather than forward-filled.
    """
    return bundles_to_curves(day_points(points, market), market)


def bundles_to_curves(days: DataFrame, market: Market = OSLO) -> DataFrame:
    """Build curves as in :func:`build_day_curves` from prices already bundled by zone-day."""
    start_slots = F.transform(
        "time", lambda time: ((time - F.col("start")) / _SLOT_MICROS).cast("int")
    )
    end_slots = F.concat(
        F.slice("point_slots", 2, F.size("point_slots")), F.array("day_slots")
    )
    filled_runs = F.zip_with(
        "price", F.zip_with(end_slots, "point_slots", operator.sub), F.array_repeat
    )
    leading_nulls = F.array_repeat(F.lit(None).cast("double"), F.col("point_slots")[0])
    prices_if_complete = F.when(F.size("price") == F.col("day_slots"), F.col("price"))
    return (
        with_day_bounds(days, market)
        .withColumn("start", day_offset_micros("day_start"))
        .transform(compute_once, point_slots=start_slots)
        # A plain projection uses codegen; inside the generator this expression would be interpreted.
        .withColumn(
            "prices",
            prices_if_complete.otherwise(
                F.concat(leading_nulls, F.flatten(filled_runs))
            ),
        )
        .transform(compute_once, prices=F.col("prices"))
        .select(*ZONE_DAY_KEYS, *_CURVE_COLUMNS)
    )


def trim_leading_nulls() -> Column:
    """Return a curve's prices without the leading nulls."""
    return F.slice("prices", F.col("point_slots")[0] + 1, F.size("prices"))


def quarter_hour_prices(slot: ColumnOrName = "slot") -> list[Column]:
    """Return a curve's four quarter-hour prices for the hour starting at ``slot``."""
    return [
        F.get("prices", to_column(slot) + quarter) for quarter in range(SLOTS_PER_HOUR)
    ]


def hourly_means() -> Column:
    """Return a curve's hourly means as in :func:`hourly_prices`, null before the first priced hour."""
    hour_starts = F.sequence(F.lit(0), F.size("prices") - 1, F.lit(SLOTS_PER_HOUR))
    return F.transform(
        hour_starts, lambda slot: mean_ignoring_nulls(quarter_hour_prices(slot))
    )


def hourly_prices(curves: DataFrame) -> DataFrame:
    """Resample curves to one row per priced hour, averaging after the forward fill.

    ``price`` is the mean of the hour's non-null quarter-hours, ``slots`` is their count, ``points``
    is how many of them were published, and ``quarters`` holds the four quarter-hour prices.
    """
    slot = F.col("slot")
    first_priced_slot = F.col("point_slots")[0]
    first_hour_slot = first_priced_slot - first_priced_slot % SLOTS_PER_HOUR
    published_flags = (
        F.array_contains("point_slots", slot + quarter)
        for quarter in range(SLOTS_PER_HOUR)
    )
    quarters = quarter_hour_prices()
    return (
        explode_slots(curves, first_hour_slot, F.size("prices") - 1, SLOTS_PER_HOUR)
        .withColumns(
            {
                "price": mean_ignoring_nulls(quarters),
                "slots": slot + SLOTS_PER_HOUR - F.greatest(slot, first_priced_slot),
                "points": total(flag.cast("int") for flag in published_flags),
                "quarters": F.array(*quarters),
            }
        )
        .drop(*_CURVE_COLUMNS, "slot")
    )


def build_hourly_bundles(curves: DataFrame) -> DataFrame:
    """Return the ``time``, ``price`` and ``slots`` of :func:`hourly_prices`, bundled by zone-day."""
    curves = curves.select(
        *ZONE_DAY_KEYS, day_offset_micros("day_start").alias("start"), "prices"
    )
    return curves.mapInArrow(_iter_hourly_bundles, _HOURLY_DAYS_SCHEMA)


def price_days_ago(days: int) -> Column:
    """Return the zone's hourly price exactly ``days`` * 24 hours earlier, or null if it is missing."""
    epoch_seconds = F.unix_seconds("ts")
    time_of_day_window = Window.partitionBy(
        "zone", F.pmod(epoch_seconds, DAY_SECONDS)
    ).orderBy(epoch_seconds)
    return F.max("price").over(
        time_of_day_window.rangeBetween(-days * DAY_SECONDS, -days * DAY_SECONDS)
    )


def _iter_hourly_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(
            _average_by_hour,
            slice_by_size(batch, list_lengths(batch["prices"]), ENTRIES_PER_BATCH),
        )


def _average_by_hour(curves: pa.RecordBatch) -> pa.RecordBatch:
    """Average each curve's priced hours, summing in the same order as :func:`quarter_hour_prices`."""
    curve_lengths = list_lengths(curves["prices"])
    padded_width = curve_lengths.max() + -curve_lengths.max() % SLOTS_PER_HOUR
    grid = np.full((len(curves), padded_width), np.nan)
    grid[np.arange(padded_width) < curve_lengths[:, None]] = curves["prices"].flatten()
    quarters = [grid[:, quarter::SLOTS_PER_HOUR] for quarter in range(SLOTS_PER_HOUR)]
    slot_counts = sum(~np.isnan(prices) for prices in quarters).astype(np.int32)
    totals = reduce(
        np.add, (np.where(np.isnan(prices), 0.0, prices) for prices in quarters)
    )
    times = (
        curves["start"].to_numpy()[:, None]
        + np.arange(slot_counts.shape[1]) * _HOUR_MICROS
    )
    has_price = slot_counts > 0
    offsets = np.append(0, np.cumsum(has_price.sum(axis=1))).astype(np.int32)
    bundles = curves.select(ZONE_DAY_KEYS)
    for name, values in {
        "time": times,
        "price": totals / slot_counts.clip(1),
        "slots": slot_counts,
    }.items():
        bundles = bundles.append_column(
            name, pa.ListArray.from_arrays(offsets, values[has_price])
        )
    return bundles

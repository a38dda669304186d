"""Price any number of orders in one query plan: align, forward-fill, average, then convert.

Orders overlap heavily, so prices are not filled per order. The curve, exchange rate and last earlier
price are computed once per requested zone-day. The only order-specific rule is that a carried price
applies only if it comes from within the order's own date range. Orders are joined to these rows by
zone-day, and periods are exploded after the last shuffle, so the result is never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import SLOT_MINUTES, add_slots, day_slots, local_midnight
from spotgrid.functions.numbers import mean_ignoring_nulls
from spotgrid.functions.prices import is_filled, step_minutes, to_nok_kwh, unit_name
from spotgrid.functions.windows import preceding_rows
from spotgrid.market import OSLO, Market
from spotgrid.operators.curves import (
    build_day_curves,
    explode_slots,
    quarter_hour_prices,
    with_day_bounds,
)
from spotgrid.operators.orders import order_days
from spotgrid.operators.points import ZONE_DAY_KEYS, usable_points
from spotgrid.operators.rates import RateCalendar, is_converted
from spotgrid.operators.wanted import WantedDays
from spotgrid.workspace import run_concurrently

PRICE_COLUMNS = ("zone", "ts", "price", "unit")

_WORKING_COLUMNS = (
    "prices",
    "point_slots",
    "carried",
    "day_start",
    "day_slots",
    "slot",
)


def build_order_days(
    orders: DataFrame, points: DataFrame, rates: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Return one row per order and delivery day, with all inputs needed to price its periods.

    Pass the result to :func:`build_price_table` or :func:`step_series`. The order columns are
    preserved, and ``delivery_date``, ``step_minutes``, ``unit`` and ``rate`` are added. The rate is
    null on every row of an order that did not request conversion or has no seed rate.

    ``orders`` is evaluated eagerly to collect statistics for pruning the points, and is read again
    later; checkpoint it if it is expensive to compute.
    """
    wanted_days, calendar = run_concurrently(
        orders.sparkSession,
        lambda: WantedDays(order_days(orders), market),
        lambda: RateCalendar(rates),
    )
    zone_day_inputs = _build_zone_day_inputs(wanted_days, points, calendar, market)
    days = wanted_days.join(
        order_days(calendar.with_seed(orders, market)), zone_day_inputs
    )
    converted = is_converted()
    return days.withColumns(
        {
            "carried": F.when(
                F.col("carried.day") >= F.col("start_date"), F.col("carried")
            ),
            "rate": F.when(converted, F.col("rate")),
            "unit": unit_name(converted),
            "step_minutes": step_minutes("resolution"),
            "filled": is_filled("resolution"),
        }
    ).drop("anchor_date", "seed_date", "seed_rate")


def build_price_table(days: DataFrame) -> DataFrame:
    """Return one row per order and period start ``ts``, including periods without a price."""
    published_price = F.when(
        F.array_contains("point_slots", F.col("slot")), F.get("prices", "slot")
    )
    return (
        explode_slots(days, 0, F.col("day_slots") - 1, _slots_per_period())
        .withColumn(
            "price", F.when(F.col("filled"), _filled_price()).otherwise(published_price)
        )
        .withColumn("price", _convert_price(F.col("rate")))
        .drop(*_WORKING_COLUMNS)
    )


def step_series(days: DataFrame) -> DataFrame:
    """Return the price table for a step chart: forward-filled, with ``valid_to`` and a closing row.

    The closing row is at the end of the range, repeats the last price and has a null ``valid_to``.
    An unfilled order is forward-filled here after conversion, so a price carried over midnight
    keeps the exchange rate of its source day.
    """
    slot = F.col("slot")
    slot_count = F.col("day_slots")
    stride = _slots_per_period()
    last_slot = F.when(is_last_day(), slot_count).otherwise(slot_count - 1)
    uses_carried_rate = ~F.col("filled") & F.get("prices", slot).isNull()
    rate = F.when(uses_carried_rate, F.col("carried.rate")).otherwise(F.col("rate"))
    return (
        explode_slots(days, 0, last_slot, stride)
        .withColumn("valid_to", F.when(slot < slot_count, add_slots("ts", stride)))
        .withColumn("slot", F.least(slot, slot_count - stride))
        .withColumn("price", _filled_price())
        .withColumn("price", _convert_price(rate))
        .drop(*_WORKING_COLUMNS, "rate")
    )


def build_period_grid(days: DataFrame, market: Market = OSLO) -> DataFrame:
    """Return one row per order-day and period start ``ts``, with ``step_minutes``. Reads no prices."""
    days = with_day_bounds(
        days.withColumn("step_minutes", step_minutes("resolution")), market
    )
    return explode_slots(days, 0, F.col("day_slots") - 1, _slots_per_period()).drop(
        *_WORKING_COLUMNS
    )


def with_period_bounds(ranges: DataFrame, market: Market = OSLO) -> DataFrame:
    """Add ``step_minutes``, the start of the first period, and the start and end of the last."""
    last_day = F.date_sub("end_date", 1)
    last_slot = day_slots(last_day, market) - 1
    last_ts = add_slots(
        local_midnight(last_day, market), last_slot - last_slot % _slots_per_period()
    )
    return (
        ranges.withColumn("step_minutes", step_minutes("resolution"))
        .withColumns(
            {"first_ts": local_midnight("start_date", market), "last_ts": last_ts}
        )
        .withColumn("end_ts", add_slots("last_ts", _slots_per_period()))
    )


def is_last_day() -> Column:
    """Return whether a row falls on the last delivery day of its order."""
    return F.col("delivery_date") == F.date_sub("end_date", 1)


def _build_zone_day_inputs(
    wanted_days: WantedDays, points: DataFrame, calendar: RateCalendar, market: Market
) -> DataFrame:
    """Return each requested zone-day with its curve (if any), rate and ``carried`` earlier price.

    Every day of a range is requested, so the last earlier price within the range always falls on a
    requested day. The window processes one row per zone-day, not one per price or per order.
    """
    curves = build_day_curves(usable_points(wanted_days.prune(points)), market)
    days = wanted_days.zone_days.join(
        curves.drop("day_start").hint("merge"), ZONE_DAY_KEYS, "left"
    )
    days = calendar.with_rate(days, "delivery_date").drop("source_date")
    day_close = F.struct(
        F.element_at("prices", -1).alias("price"),
        F.col("delivery_date").alias("day"),
        "rate",
    )
    prior_window = preceding_rows(Window.partitionBy("zone").orderBy("delivery_date"))
    carried = F.last(F.when(F.isnotnull("prices"), day_close), ignorenulls=True).over(
        prior_window
    )
    return with_day_bounds(days.withColumn("carried", carried), market)


def _slots_per_period() -> Column:
    return (F.col("step_minutes") / SLOT_MINUTES).cast("int")


def _filled_price() -> Column:
    quarters = [
        F.coalesce(quarter, F.col("carried.price")) for quarter in quarter_hour_prices()
    ]
    return F.when(F.col("step_minutes") == SLOT_MINUTES, quarters[0]).otherwise(
        mean_ignoring_nulls(quarters)
    )


def _convert_price(rate: Column) -> Column:
    """Convert ``price`` to NOK/kWh at ``rate`` for converted orders; otherwise leave it unchanged."""
    return F.when(F.isnull("rate"), F.col("price")).otherwise(to_nok_kwh("price", rate))

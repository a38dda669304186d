"""Aggregate and pivot a price table for reporting.

``periods`` is the result of :func:`spotgrid.operators.pricing.build_price_table`, and ``id_col``
names its id column, ``request_id`` or ``call_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.clock import SLOT_MINUTES, add_slots, format_delivery_period
from spotgrid.functions.prices import padded_range
from spotgrid.market import OSLO, Market
from spotgrid.operators.pricing import is_last_day


def build_last_day_report(
    periods: DataFrame, id_col: str, market: Market = OSLO
) -> DataFrame:
    """Return the periods of each order's last calendar day, with their delivery ``label``."""
    label = format_delivery_period("ts", "step_minutes", market).alias("label")
    last_day_df = periods.filter(is_last_day())
    return last_day_df.select(
        id_col, "zone", "ts", "delivery_date", label, "price", "unit"
    )


def compute_zone_statistics(periods: DataFrame, id_col: str) -> DataFrame:
    """Compute each order's min, max and unweighted mean price over all of its priced periods."""
    return periods.groupBy(id_col, "zone", "unit").agg(
        F.min("delivery_date").alias("first_date"),
        F.max("delivery_date").alias("last_date"),
        F.count("*").alias("periods"),
        F.count("price").alias("priced_periods"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )


def chart_range(periods: DataFrame, id_col: str) -> DataFrame:
    """Compute time bounds, price bounds and a padded y-axis range per request or call, across zones."""
    bounds_df = periods.groupBy(id_col, "unit", "step_minutes").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    low, high = padded_range("min_price", "max_price")
    return bounds_df.select(
        id_col,
        "unit",
        "first_ts",
        "last_ts",
        "step_minutes",
        add_slots("last_ts", F.col("step_minutes") / SLOT_MINUTES).alias("end_ts"),
        "min_price",
        "max_price",
        low.alias("range_low"),
        high.alias("range_high"),
    )


def pivot_zones(prices: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Pivot ``(zone, ts, price)`` into one row per ``ts`` and one column per listed zone."""
    zone, price = F.col("zone"), F.col("price")
    zone_columns = (F.max(F.when(zone == name, price)).alias(name) for name in zones)
    return prices.filter(zone.isin(*zones)).groupBy("ts").agg(*zone_columns)

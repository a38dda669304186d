"""Validate requests and calls, and normalize them into orders or rejections.

A *request* is user input with zone keywords and date references. A *call* is programmatic input
with literal zones and dates. Both become *orders*: one row per request or call and zone, with
``zone, start_date, end_date, resolution, convert_to_nok``. The end date is exclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.dates import (
    LAST_AUCTION,
    TODAY,
    date_range_exclusive,
    range_error,
    resolve_reference,
)
from spotgrid.market import OSLO, Market
from spotgrid.operators.tuning import compute_once
from spotgrid.operators.zones import Catalog, expand_zones

ORDER_PARAM_COLUMNS = ("start_date", "end_date", "resolution", "convert_to_nok")


def date_references() -> Column:
    """Return a request's start and end references as an array, with defaults applied."""
    start = F.coalesce("start_ref", F.lit(TODAY))
    end = F.coalesce("end_ref", F.lit(LAST_AUCTION))
    return F.array(start, end)


def resolve_dates(requests: DataFrame, market: Market = OSLO) -> DataFrame:
    """Add ``start_date``, ``end_date`` and ``error``, which is null for a valid range.

    Relative references are resolved against each request's ``as_of``, never the system clock.
    """
    dates = F.transform(
        date_references(),
        lambda reference: resolve_reference(reference, "as_of", market),
    )
    start, end = F.col("dates")[0], F.col("dates")[1]
    resolved_columns = {
        "start_date": start,
        "end_date": end,
        "error": range_error(start, end),
    }
    return (
        compute_once(requests, dates=dates).withColumns(resolved_columns).drop("dates")
    )


def filter_valid_ranges(df: DataFrame) -> DataFrame:
    """Keep the rows whose date range contains at least one day."""
    return df.filter("start_date < end_date")


def request_orders(
    requests: DataFrame, catalog: Catalog, market: Market = OSLO
) -> DataFrame:
    """Expand accepted requests into orders, keeping ``request_id`` and any extra columns."""
    valid_requests = filter_valid_ranges(resolve_dates(requests, market))
    return expand_zones(
        valid_requests.drop("start_ref", "end_ref", "as_of", "error"), catalog
    )


def find_rejected_requests(
    requests: DataFrame, catalog: Catalog, market: Market = OSLO
) -> DataFrame:
    """Return the requests that produce no orders, with their first error and raw input."""
    requests_with_zones = expand_zones(requests.select("request_id", "zones"), catalog)
    requests_with_zones = (
        requests_with_zones.select("request_id")
        .distinct()
        .withColumn("has_zone", F.lit(True))
    )
    return (
        resolve_dates(requests, market)
        .join(requests_with_zones, "request_id", "left")
        .withColumn(
            "error", F.coalesce("error", F.when(F.isnull("has_zone"), "no_valid_zone"))
        )
        .filter("error IS NOT NULL")
        .select("request_id", "error", "zones", "start_ref", "end_ref")
    )


def calls_to_orders(calls: DataFrame) -> DataFrame:
    """Expand calls with a valid date range into orders, keeping ``call_id`` and ``called_at``."""
    zone = F.explode(F.array_distinct("zones")).alias("zone")
    orders = filter_valid_ranges(calls).select(
        "call_id", "called_at", zone, *ORDER_PARAM_COLUMNS
    )
    return orders.filter("zone IS NOT NULL")


def validate_calls(calls: DataFrame) -> DataFrame:
    """Return each call's date range with its ``error``, which is null for a valid range."""
    error = range_error("start_date", "end_date").alias("error")
    return calls.select("call_id", "start_date", "end_date", error)


def order_days(orders: DataFrame) -> DataFrame:
    """Explode each order into one row per ``delivery_date`` in its range."""
    return orders.withColumn(
        "delivery_date", F.explode(date_range_exclusive("start_date", "end_date"))
    )

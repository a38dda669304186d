"""Build warnings for extraction results that deviate from what was requested."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.clock import local_date
from spotgrid.functions.dates import date_range_inclusive
from spotgrid.functions.prices import is_supported_resolution
from spotgrid.market import OSLO, Market
from spotgrid.operators.orders import ORDER_PARAM_COLUMNS, order_days
from spotgrid.operators.points import ZONE_DAY_KEYS, usable_points
from spotgrid.operators.rates import RateCalendar
from spotgrid.operators.wanted import WantedDays

STAYED_IN_EUR = "stayed_in_eur"
RATE_CARRIED = "rate_carried"
UNSUPPORTED_RESOLUTION = "unsupported_resolution"
NO_PRICES = "no_prices"
RATE_DOWNLOAD_FAILED = "rate_download_failed"


def request_warnings(
    orders: DataFrame, points: DataFrame, rates: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Return ``(request_id, warning, subject, source_date)`` for the orders of accepted requests.

    Includes the warnings from :func:`build_rate_warnings`, ``unsupported_resolution`` with the
    resolution as its subject, and ``no_prices`` for each zone with no price in the requested range.
    """
    return _build_all_warnings(
        orders, _find_unpriced_zones(orders, points, market), rates, market
    )


def build_price_table_warnings(
    orders: DataFrame, prices: DataFrame, rates: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Compute :func:`request_warnings` from an existing price table, without reading the points."""
    zone_counts = prices.groupBy("request_id", "zone").agg(
        F.count("price").alias("priced_periods")
    )
    return _build_all_warnings(
        orders, zone_counts.filter("priced_periods = 0"), rates, market
    )


def build_failed_year_warnings(missing_rates: DataFrame) -> DataFrame:
    """Return warnings for each ``(request_id, start_date, fetch_year)`` whose rate download failed.

    Each request gets one ``stayed_in_eur``, plus a ``rate_download_failed`` with each year as subject.
    """
    eur_warnings = _to_warning_rows(
        missing_rates, STAYED_IN_EUR, "start_date"
    ).distinct()
    return eur_warnings.union(
        _to_warning_rows(missing_rates, RATE_DOWNLOAD_FAILED, "fetch_year")
    )


def build_rate_warnings(
    orders: DataFrame, rates: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Return exchange rate warnings for the requests that ask for conversion to NOK.

    ``stayed_in_eur`` has the start date as its subject. ``rate_carried`` is emitted for each day from
    start to end date, inclusive, whose rate was forward-filled from an earlier ``source_date``.
    """
    nok_ranges = orders.filter("convert_to_nok").select(
        "request_id", *ORDER_PARAM_COLUMNS
    )
    calendar = RateCalendar(rates)
    seeded_ranges = calendar.with_seed(nok_ranges.distinct(), market)
    days = seeded_ranges.filter("seed_date IS NOT NULL").select(
        "request_id",
        F.explode(date_range_inclusive("start_date", "end_date")).alias("day"),
    )
    forward_filled_days = calendar.with_rate(days, "day").filter("source_date < day")
    eur_warnings = _to_warning_rows(
        seeded_ranges.filter("seed_date IS NULL"), STAYED_IN_EUR, "start_date"
    )
    return eur_warnings.union(
        _to_warning_rows(forward_filled_days, RATE_CARRIED, "day", "source_date")
    )


def _build_all_warnings(
    orders: DataFrame, unpriced_zones: DataFrame, rates: DataFrame, market: Market
) -> DataFrame:
    unsupported = orders.filter(~is_supported_resolution("resolution")).select(
        "request_id", "resolution"
    )
    warning_dfs = [
        build_rate_warnings(orders, rates, market),
        _to_warning_rows(unsupported.distinct(), UNSUPPORTED_RESOLUTION, "resolution"),
        _to_warning_rows(unpriced_zones, NO_PRICES, "zone"),
    ]
    return reduce(DataFrame.union, warning_dfs)


def _find_unpriced_zones(
    orders: DataFrame, points: DataFrame, market: Market
) -> DataFrame:
    requested_days = order_days(orders).select("request_id", *ZONE_DAY_KEYS)
    day_filter = WantedDays(requested_days, market)
    delivery_date = local_date("ts", market).alias("delivery_date")
    point_counts = (
        usable_points(day_filter.prune(points)).groupBy("zone", delivery_date).count()
    )
    by_zone = day_filter.join(requested_days, point_counts, "left").groupBy(
        "request_id", "zone"
    )
    return by_zone.agg(F.count("count").alias("priced_days")).filter("priced_days = 0")


def _to_warning_rows(
    df: DataFrame, warning: str, subject_col: str, source_date_expr: str = "NULL"
) -> DataFrame:
    return df.select(
        "request_id",
        F.lit(warning).alias("warning"),
        F.col(subject_col).cast("string").alias("subject"),
        F.expr(source_date_expr).cast("date").alias("source_date"),
    )

"""Public API: get prices for a table of requests, a table of calls, or a single request."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid import schemas
from spotgrid.functions.dates import LAST_AUCTION, TODAY
from spotgrid.functions.prices import NATIVE_RESOLUTION, SUPPORTED_RESOLUTIONS
from spotgrid.market import OSLO, Market
from spotgrid.operators.notices import RATE_CARRIED, build_rate_warnings
from spotgrid.operators.orders import (
    calls_to_orders,
    find_rejected_requests,
    request_orders,
)
from spotgrid.operators.pricing import build_order_days, build_price_table, step_series
from spotgrid.operators.rates import RateCalendar, daily_rates
from spotgrid.operators.zones import DEFAULT_GROUP, Catalog
from spotgrid.sources import downloads
from spotgrid.workspace import checkpoint, run_concurrently, create_small_df

logger = logging.getLogger(__name__)


class RequestError(ValueError):
    """A single request failed validation. ``error`` is the code a batch job would record for it."""

    EXPLANATIONS = {
        "invalid_date": "a date is not yyyy[-mm[-dd]], LAST_SDAC, or an anchor such as WEEK-2D",
        "invalid_range": "the start must lie at least one day before the end",
        "no_valid_zone": "none of the zones is in the catalog",
    }

    def __init__(self, error: str, zones: Sequence[str], start: str, end: str) -> None:
        request_summary = f"zones {list(zones)} from {start!r} to {end!r}"
        super().__init__(f"{error}: {self.EXPLANATIONS[error]} ({request_summary})")
        self.error = error


def prices_for_requests(
    requests: DataFrame,
    points: DataFrame,
    rates: DataFrame,
    catalog: Catalog,
    market: Market = OSLO,
) -> DataFrame:
    """Return the price table for user-entered requests, skipping invalid ones without raising."""
    orders = checkpoint(request_orders(requests, catalog, market))
    return build_price_table(build_order_days(orders, points, rates, market))


def chart_series_for_requests(
    requests: DataFrame,
    points: DataFrame,
    rates: DataFrame,
    catalog: Catalog,
    market: Market = OSLO,
) -> DataFrame:
    """Return forward-filled step series for user-entered requests, each with an extra end point."""
    orders = checkpoint(request_orders(requests, catalog, market))
    return step_series(build_order_days(orders, points, rates, market))


def prices_for_calls(
    calls: DataFrame, points: DataFrame, rates: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Return the price table for calls with literal zones and dates."""
    return build_price_table(
        build_order_days(calls_to_orders(calls), points, rates, market)
    )


def get_prices(
    points: DataFrame,
    rates: DataFrame,
    zones: str | Sequence[str] = DEFAULT_GROUP,
    start: str = TODAY,
    end: str = LAST_AUCTION,
    resolution: str = NATIVE_RESOLUTION,
    convert_to_nok: bool = False,
    *,
    as_of: datetime.datetime | None = None,
    catalog: Catalog | None = None,
    market: Market = OSLO,
) -> DataFrame:
    """Return the price table for a single request, with ``request_id`` set to 0.

    Args:
        points: Downloaded prices, ``(zone, ts, price, fetched_at)``.
        rates: EUR/NOK rates, ``(rate_date, rate)``.
        zones: Zone codes, shorthand or group names. A string is treated as a single-item list.
        start: The first delivery day, as an absolute or relative reference.
        end: The day after the last delivery day.
        resolution: ``SDAC_MTU`` for the points as published, or ``15min`` or ``60min``.
        convert_to_nok: Convert prices to NOK/kWh. Without a seed rate, ``unit`` stays EUR/MWh.
            A warning is logged for that fallback and for days with a forward-filled rate.
        as_of: The timestamp that relative references are resolved against. Defaults to now.
        catalog: The zone catalog. Defaults to the 22 standard zones.
        market: The market's calendar rules.

    Raises:
        RequestError: If a date cannot be parsed, the range is empty or reversed, or no zone is
            in the catalog.
    """
    request_params = (zones, start, end, resolution, convert_to_nok)
    orders = order_prices(
        points.sparkSession,
        *request_params,
        as_of=as_of,
        catalog=catalog,
        market=market,
    )
    if not convert_to_nok:
        return build_price_table(build_order_days(orders, points, rates, market))
    return get_prices_for_orders(orders, points, rates, market)


def get_rates(
    rates: DataFrame, start: datetime.date, end: datetime.date, market: Market = OSLO
) -> DataFrame:
    """Return forward-filled daily rates for an inclusive range; empty if there is no seed rate."""
    schema = "call_id bigint, start_date date, end_date date"
    call_df = create_small_df(rates.sparkSession, schema, [(0, start, end)])
    calendar = RateCalendar(rates)
    return daily_rates(calendar.with_seed(call_df, market), calendar).drop("call_id")


def order_prices(
    spark: SparkSession,
    zones: str | Sequence[str] = DEFAULT_GROUP,
    start: str = TODAY,
    end: str = LAST_AUCTION,
    resolution: str = NATIVE_RESOLUTION,
    convert_to_nok: bool = False,
    *,
    as_of: datetime.datetime | None = None,
    catalog: Catalog | None = None,
    market: Market = OSLO,
) -> DataFrame:
    """Validate a request and return its orders. See :func:`get_prices` for arguments and errors."""
    zones = [zones] if isinstance(zones, str) else list(zones)
    catalog = catalog or Catalog.standard(spark)
    as_of = (as_of or datetime.datetime.now()).astimezone(datetime.UTC)
    request_row = (0, zones, start, end, resolution, convert_to_nok, as_of, False)
    request_df = create_small_df(spark, schemas.REQUESTS, [request_row])
    orders = checkpoint(request_orders(request_df, catalog, market))
    if orders.isEmpty():
        error = find_rejected_requests(request_df, catalog, market).first()["error"]
        raise RequestError(error, zones, start, end)
    if resolution not in SUPPORTED_RESOLUTIONS:
        logger.warning("Unknown resolution %r: giving filled quarter-hours", resolution)
    return orders


def download_prices(
    orders: DataFrame,
    output_dir: str,
    price_fetcher: downloads.PriceFetcher,
    rate_fetcher: downloads.RateFetcher,
    market: Market = OSLO,
    refresh: str | None = None,
) -> DataFrame:
    """Download missing inputs and return the orders' price table. See :func:`download_inputs`."""
    points, rates = download_inputs(
        orders, output_dir, price_fetcher, rate_fetcher, market, refresh
    )
    return get_prices_for_orders(orders, points, rates, market)


def download_inputs(
    orders: DataFrame,
    output_dir: str,
    price_fetcher: downloads.PriceFetcher,
    rate_fetcher: downloads.RateFetcher,
    market: Market = OSLO,
    refresh: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the points and rates for the orders, downloading any missing from ``output_dir``.

    Passing a new ``refresh`` name also re-downloads existing data to pick up late corrections.

    Raises:
        ConnectionError: If a price or rate download failed, to avoid returning results based on
            stale data. Successful downloads are kept for the next attempt.
    """
    price_downloads = downloads.PriceDownloads(
        orders.sparkSession, f"{output_dir}/price_downloads"
    )
    rate_downloads = downloads.RateDownloads(
        orders.sparkSession, f"{output_dir}/rate_downloads"
    )
    zone_months = downloads.get_required_zone_months(orders)
    report = price_downloads.download(
        zone_months, price_fetcher, with_status=True, refresh=refresh
    )
    downloads.raise_if_failed(report)
    rate_years = downloads.get_required_rate_years(orders, market)
    downloads.raise_if_failed(
        rate_downloads.download(rate_years, rate_fetcher, again=refresh is not None)
    )
    return price_downloads.points(zone_months), checkpoint(
        rate_downloads.daily_quotes()
    )


def get_prices_for_orders(
    orders: DataFrame, points: DataFrame, rates: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Return the price table for validated orders, logging fallbacks to EUR/MWh or older rates."""
    prices, _ = run_concurrently(
        orders.sparkSession,
        lambda: build_price_table(build_order_days(orders, points, rates, market)),
        lambda: _log_rate_warnings(orders, rates, market),
    )
    return prices


def _log_rate_warnings(orders: DataFrame, rates: DataFrame, market: Market) -> None:
    """Log the orders' exchange rate fallbacks. Collects at most two rows per calendar day."""
    single_request_orders = orders.withColumn("request_id", F.lit(0))
    forward_filled_days = []
    for row in sorted(
        build_rate_warnings(single_request_orders, rates, market).distinct().collect()
    ):
        if row.warning == RATE_CARRIED:
            forward_filled_days.append(f"{row.subject} (from {row.source_date})")
        else:
            logger.warning(
                "No exchange rate to start from on %s: giving EUR/MWh", row.subject
            )
    if forward_filled_days:
        logger.warning(
            "Days that take an earlier exchange rate: %s",
            ", ".join(forward_filled_days),
        )

"""Process a table of requests directly from the price and rate services, downloading on demand.

Downloads are shared between requests, but a failure affects only the requests that depend on it. A
request missing a month of prices is held back, because forward-filling would carry a stale price
across the gap. A request missing a year of exchange rates falls back to EUR/MWh. A request's result
is therefore independent of the other requests in its batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.market import OSLO, Market
from spotgrid.operators import notices
from spotgrid.operators.orders import find_rejected_requests, request_orders
from spotgrid.operators.pricing import (
    PRICE_COLUMNS,
    build_order_days,
    build_price_table,
)
from spotgrid.operators.zones import Catalog
from spotgrid.sinks.files import write_table
from spotgrid.sinks.wide_csv import EXPORT_COLUMNS, write_wide_csv
from spotgrid.sources import downloads
from spotgrid.sources.services import Services
from spotgrid.workspace import checkpoint, run_concurrently


def extract_from_services(
    requests: DataFrame,
    services: Services,
    output_dir: str,
    catalog: Catalog | None = None,
    market: Market = OSLO,
    refresh: str | None = None,
) -> DataFrame:
    """Download any required data missing from ``output_dir``, then write and return the prices.

    Each request ends up in exactly one of the tables ``prices``, ``held_back`` and ``rejects``. Also
    writes a wide CSV under ``csv`` for each priced request that asks for one, a report per download
    type, and ``request_warnings``, which includes the requests that fell back to EUR.

    Rerun on the same directory to retry failures. Completed downloads are skipped, and every table
    is rewritten as a new version. To pick up late corrections, pass a new ``refresh`` name, which
    repeats completed downloads. Reusing that name resumes an interrupted refresh.
    """
    spark = requests.sparkSession
    catalog = catalog or Catalog.standard(spark)
    orders = checkpoint(request_orders(requests, catalog, market))
    (points, held_back), (rates, missing_rates), _ = run_concurrently(
        spark,
        lambda: _fetch_prices(orders, services, output_dir, refresh),
        lambda: _fetch_rates(
            orders, services, output_dir, market, again=refresh is not None
        ),
        lambda: write_table(
            find_rejected_requests(requests, catalog, market), f"{output_dir}/rejects"
        ),
    )
    missing_rates = missing_rates.join(held_back, "request_id", "left_anti")
    eur_fallbacks = missing_rates.groupBy("request_id").agg(
        F.count("*").alias("failed_years")
    )
    ready_orders = checkpoint(
        orders.join(held_back, "request_id", "left_anti")
        .join(eur_fallbacks, "request_id", "left")
        .withColumn(
            "convert_to_nok", F.col("convert_to_nok") & F.isnull("failed_years")
        )
    )

    periods = build_price_table(build_order_days(ready_orders, points, rates, market))
    periods = periods.select("request_id", *PRICE_COLUMNS, *EXPORT_COLUMNS)
    prices = write_table(periods, f"{output_dir}/prices")

    def write_warnings() -> None:
        warnings = notices.build_price_table_warnings(
            ready_orders, prices, rates, market
        )
        warnings = warnings.union(notices.build_failed_year_warnings(missing_rates))
        write_table(warnings, f"{output_dir}/request_warnings")

    run_concurrently(
        spark,
        write_warnings,
        lambda: write_wide_csv(prices.filter("save_csv"), f"{output_dir}/csv"),
    )
    return prices.drop(*EXPORT_COLUMNS)


def _fetch_prices(
    orders: DataFrame, services: Services, output_dir: str, refresh: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the downloaded points, and one row per request and required zone-month that failed."""
    price_downloads = downloads.PriceDownloads(
        orders.sparkSession, f"{output_dir}/price_downloads"
    )
    zone_months = downloads.get_required_zone_months(orders)
    report = price_downloads.download(
        zone_months, services.prices, services.wave_size, refresh=refresh
    )
    failed = write_table(report, f"{output_dir}/price_download_report").filter(
        "outcome = 'failed'"
    )
    request_months = orders.select(
        "request_id", "zone", downloads.explode_required_months()
    )
    held_back = request_months.join(
        failed, downloads.ZONE_MONTH_KEY, "left_semi"
    ).selectExpr(
        "request_id", "'price_download_failed' AS reason", *downloads.ZONE_MONTH_KEY
    )
    return price_downloads.points(zone_months), write_table(
        held_back, f"{output_dir}/held_back"
    )


def _fetch_rates(
    orders: DataFrame, services: Services, output_dir: str, market: Market, again: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the downloaded rates, and one row per request and required year that failed."""
    rate_downloads = downloads.RateDownloads(
        orders.sparkSession, f"{output_dir}/rate_downloads"
    )
    report = rate_downloads.download(
        downloads.get_required_rate_years(orders, market), services.rates, again
    )
    failed = write_table(report, f"{output_dir}/rate_download_report").filter(
        "outcome = 'failed'"
    )
    nok_orders = orders.filter("convert_to_nok")
    request_years = nok_orders.select(
        "request_id", "start_date", downloads.explode_required_years(market)
    )
    missing_rates = request_years.join(failed, "fetch_year", "left_semi").distinct()
    return checkpoint(rate_downloads.daily_quotes()), checkpoint(missing_rates)

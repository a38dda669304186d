"""Jobs that produce prices, reports, chart data and CSV exports for requests and calls."""

import datetime
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spotgrid import api
from spotgrid.online import extract_from_services
from spotgrid.operators import notices, reports
from spotgrid.operators.orders import (
    validate_calls,
    find_rejected_requests,
    request_orders,
)
from spotgrid.operators.pricing import (
    PRICE_COLUMNS,
    build_order_days,
    build_price_table,
)
from spotgrid.operators.rates import resolve_seed_rates, get_latest_rates
from spotgrid.operators.zones import Catalog
from spotgrid.sinks.files import MarkerFolder, read_table, write_table
from spotgrid.sinks.wide_csv import (
    EXPORT_COLUMNS,
    LINES_PER_FILE,
    audit_exports,
    export_index,
    read_wide_csv,
    write_wide_csv,
)
from spotgrid.sources.sdmx import decode_rates, rejected_payloads
from spotgrid.sources.services import Services
from spotgrid.sources.tables import Tables
from spotgrid.workspace import checkpoint, output_folder, run_concurrently


def price_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the end-to-end extraction from raw requests, price points and FX payloads.

    Writes ``prices``, ``rejects``, ``payload_quarantine``, a wide CSV under ``csv`` for each
    request with ``save_csv`` set, and ``request_warnings``, which lists the requests that fell back
    to EUR and the days that used an earlier rate. Each output is written as a complete new version,
    so reruns never drop or duplicate a request. Restarting with the same ``run_id`` also skips
    completed outputs.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    requests = tables.read("requests")
    payloads = tables.read("fx_payloads")
    catalog = tables.catalog()
    points = tables.read("price_points")
    success_markers = MarkerFolder(spark, f"{folder}/runs/{run_id or uuid.uuid4().hex}")

    def write_once(
        name: str, build: Callable[[], DataFrame], write: Callable = write_table
    ) -> None:
        if not success_markers.has(name):
            write(build(), f"{folder}/{name}")
            success_markers.write(name)

    orders, rates, *_ = run_concurrently(
        spark,
        lambda: checkpoint(request_orders(requests, catalog)),
        lambda: checkpoint(get_latest_rates(decode_rates(payloads))),
        lambda: write_once(
            "rejects", lambda: find_rejected_requests(requests, catalog)
        ),
        lambda: write_once("payload_quarantine", lambda: rejected_payloads(payloads)),
    )

    def build_prices() -> DataFrame:
        periods = build_price_table(build_order_days(orders, points, rates))
        return periods.select("request_id", *PRICE_COLUMNS, "rate", *EXPORT_COLUMNS)

    write_once("prices", build_prices)
    prices = read_table(spark, f"{folder}/prices")

    def build_warnings() -> DataFrame:
        return notices.build_price_table_warnings(orders, prices, rates)

    run_concurrently(
        spark,
        lambda: write_once("request_warnings", build_warnings),
        lambda: write_once("csv", lambda: prices.filter("save_csv"), write_wide_csv),
    )
    return prices.drop(*EXPORT_COLUMNS)


def service_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    token_variable: str | None = None,
    refresh: str | None = None,
) -> DataFrame:
    """Fetch the data that the requests need, then run the end-to-end extraction.

    Queries the live services if ``token_variable`` is set, and otherwise uses the responses recorded
    in ``data_dir``. See :func:`spotgrid.online.extract_from_services` for the outputs.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    if token_variable:
        services = Services.live(token_variable, tables.read("zone_areas"))
    else:
        services = tables.recorded_services()
    requests = tables.read("requests")
    return extract_from_services(
        requests, services, folder, tables.catalog(), refresh=refresh
    )


def request_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ``request_warnings`` of an extraction, without pricing the requests."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    orders = checkpoint(request_orders(tables.read("requests"), tables.catalog()))
    rates = get_latest_rates(decode_rates(tables.read("fx_payloads")))
    warnings = notices.request_warnings(orders, tables.read("price_points"), rates)
    return write_table(warnings, f"{folder}/request_warnings")


def day_ahead_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned, filled, resampled and converted prices for each valid request."""
    return _get_request_prices(spark, data_dir).select("request_id", *PRICE_COLUMNS)


def call_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the prices for each call, and write ``rejected_calls`` and ``unconverted_calls``."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    calls = tables.read("price_calls")
    rates = tables.read("fx_rates")
    rejected_calls = validate_calls(calls).filter("error IS NOT NULL")

    def find_unconverted_calls() -> DataFrame:
        return resolve_seed_rates(*tables.calls_and_rates()).filter("seed_date IS NULL")

    prices, *_ = run_concurrently(
        spark,
        lambda: api.prices_for_calls(calls, tables.read("price_points"), rates),
        lambda: write_table(rejected_calls, f"{folder}/rejected_calls"),
        lambda: write_table(find_unconverted_calls(), f"{folder}/unconverted_calls"),
    )
    return prices.select("call_id", *PRICE_COLUMNS)


def single_request_prices(
    spark: SparkSession,
    data_dir: str,
    zones: str | Sequence[str] = "norway",
    start: str = "2024-01",
    end: str = "2024-01-31",
    resolution: str = "60min",
    convert_to_nok: bool = True,
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Price one request over the standard zones (default: Norway, January 2024, in NOK/kWh)."""
    tables = Tables(spark, data_dir)
    points = tables.read("price_points")
    rates = tables.read("fx_rates")
    catalog = Catalog(tables.read("zone_groups"))
    prices = api.get_prices(
        points,
        rates,
        zones,
        start,
        end,
        resolution,
        convert_to_nok,
        as_of=as_of,
        catalog=catalog,
    )
    return prices.select(*PRICE_COLUMNS)


def csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write a wide CSV under ``csv`` for each ``save_csv`` request, and read the values back."""
    path = f"{output_folder(spark, output_dir)}/csv"
    prices = _get_request_prices(spark, data_dir, "save_csv")
    write_wide_csv(prices, path, lines_per_file=None if single_file else LINES_PER_FILE)
    return read_wide_csv(spark, path)


def csv_export_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-export only the ``save_csv`` requests whose export under ``csv`` is missing or corrupt.

    Writes the audit results to ``csv_audit``, and returns one row per current file after the repair.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    requests, points, rates = map(tables.read, ("requests", "price_points", "fx_rates"))
    audit = write_table(audit_exports(spark, f"{folder}/csv"), f"{folder}/csv_audit")
    valid_exports = audit.join(
        audit.filter("verdict != 'intact'"), "request_id", "left_anti"
    )
    pending_requests = checkpoint(
        requests.filter("save_csv").join(valid_exports, "request_id", "left_anti")
    )
    orders = checkpoint(request_orders(pending_requests, tables.catalog()))
    if not orders.isEmpty():
        write_wide_csv(
            build_price_table(build_order_days(orders, points, rates)), f"{folder}/csv"
        )
    return export_index(spark, f"{folder}/csv").drop("version", "file", "checksum")


def price_report_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's prices on its last delivery day, with delivery-period labels."""
    return reports.build_last_day_report(
        _get_request_prices(spark, data_dir), "request_id"
    )


def price_report_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean price per request and zone over the full period."""
    return reports.compute_zone_statistics(
        _get_request_prices(spark, data_dir), "request_id"
    )


def step_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's prices as a filled step series, with an extra closing point."""
    tables = Tables(spark, data_dir)
    inputs = map(tables.read, ("requests", "price_points", "fx_rates"))
    series = api.chart_series_for_requests(*inputs, tables.catalog())
    return series.select("request_id", "zone", "ts", "valid_to", "price", "unit")


def step_series_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time bounds, step, min/max price and padded value range of each request's chart."""
    return reports.chart_range(_get_request_prices(spark, data_dir), "request_id")


def _get_request_prices(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    tables = Tables(spark, data_dir)
    requests, points, rates = map(tables.read, ("requests", "price_points", "fx_rates"))
    return api.prices_for_requests(
        requests.filter(condition), points, rates, tables.catalog()
    )

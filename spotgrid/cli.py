"""Entry point for ``spark-submit`` and ``python -m spotgrid``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spotgrid import api, plans
from spotgrid.functions.dates import LAST_AUCTION, TODAY
from spotgrid.functions.prices import NATIVE_RESOLUTION
from spotgrid.operators import reports
from spotgrid.operators.pricing import build_order_days, step_series
from spotgrid.operators.zones import DEFAULT_GROUP
from spotgrid.session import get_cluster_session
from spotgrid.sinks.files import write_table
from spotgrid.sinks.wide_csv import LINES_PER_FILE, write_wide_csv
from spotgrid.sources.services import PRICE_ENDPOINT, Services
from spotgrid.sources.tables import Tables


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a batch job or a single price query."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.command(get_cluster_session(), options)
    except api.RequestError as error:
        parser.error(str(error))
    except ConnectionError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spotgrid", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser("run", help="run a job and write its result")
    run_parser.add_argument(
        "job", choices=sorted(plans.get_jobs()), metavar="JOB", help="%(choices)s"
    )
    run_parser.add_argument(
        "--run-id", help="lets a restarted extraction skip its finished outputs"
    )
    run_parser.add_argument(
        "--token-variable", help="lets service_extract ask the live services"
    )
    run_parser.set_defaults(command=_run_job)

    prices_parser = subparsers.add_parser(
        "prices", help="answer a single request from landed tables"
    )
    prices_parser.set_defaults(command=_query_tables)

    fetch_parser = subparsers.add_parser(
        "fetch", help="answer a single request from the live services"
    )
    fetch_parser.add_argument(
        "--endpoint", default=PRICE_ENDPOINT, help="the price service's address"
    )
    fetch_parser.add_argument(
        "--token-variable", required=True, help="the variable that holds its token"
    )
    fetch_parser.set_defaults(command=_query_services)

    for subparser in (run_parser, prices_parser):
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
    for subparser in (run_parser, fetch_parser):
        subparser.add_argument(
            "--refresh", metavar="NAME", help="repeat finished downloads, once"
        )
    for subparser in (run_parser, prices_parser, fetch_parser):
        subparser.add_argument(
            "--output", required=True, help="the folder to write tables under"
        )
    for subparser in (prices_parser, fetch_parser):
        subparser.add_argument(
            "--zones", nargs="+", default=DEFAULT_GROUP, help="codes or groups"
        )
        subparser.add_argument(
            "--start", default=TODAY, help="the first day, like 2024-02 or DAY-2D"
        )
        subparser.add_argument(
            "--end", default=LAST_AUCTION, help="the day after the last"
        )
        subparser.add_argument(
            "--resolution", default=NATIVE_RESOLUTION, help="SDAC_MTU, 15min or 60min"
        )
        subparser.add_argument(
            "--nok", action="store_true", help="give NOK/kWh in place of EUR/MWh"
        )
        subparser.add_argument(
            "--chart", action="store_true", help="also write a chart's tables"
        )
        subparser.add_argument(
            "--single-file", action="store_true", help="never split the CSV"
        )
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = plans.get_jobs()[options.job]
    cli_kwargs = {
        "output_dir": options.output,
        "run_id": options.run_id,
        "token_variable": options.token_variable,
        "refresh": options.refresh,
    }
    job_kwargs = {
        name: cli_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in cli_kwargs
    }
    write_table(
        job(spark, options.data, **job_kwargs),
        f"{options.output}/results/{options.job}",
    )


def _query_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Tables(spark, options.data)
    orders = api.order_prices(
        spark, *_get_request_params(options), catalog=tables.catalog()
    )
    _write_outputs(
        orders, tables.read("price_points"), tables.read("fx_rates"), options
    )


def _query_services(spark: SparkSession, options: argparse.Namespace) -> None:
    services = Services.live(options.token_variable, endpoint=options.endpoint)
    orders = api.order_prices(spark, *_get_request_params(options))
    points, rates = api.download_inputs(
        orders, options.output, services.prices, services.rates, refresh=options.refresh
    )
    _write_outputs(orders, points, rates, options)


def _get_request_params(options: argparse.Namespace) -> tuple:
    return options.zones, options.start, options.end, options.resolution, options.nok


def _write_outputs(
    orders: DataFrame, points: DataFrame, rates: DataFrame, options: argparse.Namespace
) -> None:
    """Write a request's prices, CSV and reports, and show its statistics."""
    output_dir = options.output
    prices = write_table(
        api.get_prices_for_orders(orders, points, rates), f"{output_dir}/prices"
    )
    lines_per_file = None if options.single_file else LINES_PER_FILE
    write_wide_csv(prices, f"{output_dir}/csv", lines_per_file=lines_per_file)
    write_table(
        reports.build_last_day_report(prices, "request_id"), f"{output_dir}/last_day"
    )
    if options.chart:
        steps = step_series(build_order_days(orders, points, rates))
        steps = steps.select("request_id", "zone", "ts", "valid_to", "price", "unit")
        write_table(steps, f"{output_dir}/chart_steps")
        write_table(
            reports.chart_range(prices, "request_id"), f"{output_dir}/chart_range"
        )
    statistics = reports.compute_zone_statistics(prices, "request_id").drop(
        "request_id"
    )
    statistics = write_table(statistics, f"{output_dir}/statistics")
    statistics.orderBy("zone").show(statistics.count())

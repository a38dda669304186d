"""Jobs that parse and validate requests and calls, and summarize their aggregate demand."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.analytics import demand
from spotgrid.operators import curves, orders, zones
from spotgrid.sinks.files import write_table
from spotgrid.sources.tables import Tables
from spotgrid.workspace import output_folder


def resolve_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's free-form zone input to a sorted list of catalog zones."""
    tables = Tables(spark, data_dir)
    return zones.resolve_zones(tables.read("requests"), tables.catalog())


def resolve_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's date references to a validated range of local dates."""
    resolved = orders.resolve_dates(Tables(spark, data_dir).read("requests"))
    return resolved.select("request_id", "start_date", "end_date", "error")


def request_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``rejects``: the invalid requests with their rejection reasons."""
    tables = Tables(spark, data_dir)
    rejects = orders.find_rejected_requests(tables.read("requests"), tables.catalog())
    return write_table(rejects, f"{output_folder(spark, output_dir)}/rejects")


def zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each zone group, with the keyword ``all`` expanded."""
    return zones.list_group_members(Tables(spark, data_dir).catalog())


def zone_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each input zone token was resolved, including silently dropped tokens."""
    tables = Tables(spark, data_dir)
    return zones.audit_tokens(tables.read("requests"), tables.catalog())


def resolution_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resolution aliases in use, with their step, fill rule and support status."""
    tables = Tables(spark, data_dir)
    return demand.summarize_resolution_usage(
        tables.read("requests"), tables.read("price_calls")
    )


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each call's quarter-hour time grid, with local dates, slot numbers and UTC offsets."""
    days = orders.order_days(Tables(spark, data_dir).read("price_calls"))
    grid = curves.build_time_grid(days.select("call_id", "delivery_date"))
    return grid.select(
        "call_id",
        "ts",
        "delivery_date",
        "slot_no",
        "day_slots",
        "local_start",
        "offset_minutes",
    )


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure request overlap per zone, which shows how much downloading a shared store avoids."""
    tables = Tables(spark, data_dir)
    return demand.compute_zone_overlap(
        orders.request_orders(tables.read("requests"), tables.catalog())
    )

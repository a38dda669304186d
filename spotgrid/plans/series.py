"""Jobs that reshape each zone's full price history for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spotgrid.analytics import history, revisions
from spotgrid.operators.curves import build_day_curves, hourly_prices
from spotgrid.operators.points import current_prices, get_latest_prices
from spotgrid.operators.reports import pivot_zones
from spotgrid.operators.zones import STANDARD_ZONES
from spotgrid.sinks.files import write_table
from spotgrid.sources.tables import Tables
from spotgrid.workspace import output_folder


def price_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each zone's history to the quarter-hour grid and forward-fill all gaps."""
    return history.forward_fill_history(Tables(spark, data_dir).usable_points())


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history to hourly prices, treating each day as a single-day hourly request."""
    hourly = hourly_prices(
        build_day_curves(get_latest_prices(Tables(spark, data_dir).usable_points()))
    )
    return hourly.select("zone", "ts", "price", "slots", "points")


def pivot_wide(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = STANDARD_ZONES
) -> DataFrame:
    """Pivot the current prices to one column per zone in ``zones``, with lowercase column names."""
    points = Tables(spark, data_dir).read("price_points")
    wide = pivot_zones(
        current_prices(points.filter(points["zone"].isin(*zones))), zones
    )
    return wide.toDF(*(name.lower() for name in wide.columns))


def step_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each zone's history into constant-price intervals."""
    return history.find_constant_price_intervals(
        Tables(spark, data_dir).current_prices()
    )


def approx_step_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the history for long-range charts, with a maximum error of 5 EUR/MWh."""
    return history.compress_steps(Tables(spark, data_dir).steps())


def price_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``price_versions``: each version of a price with its validity interval."""
    versions = revisions.price_versions(Tables(spark, data_dir).read("price_points"))
    return write_table(versions, f"{output_folder(spark, output_dir)}/price_versions")


def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published prices in each call's date range, as of the time of the call."""
    tables = Tables(spark, data_dir)
    return revisions.get_prices_as_of_calls(
        tables.read("price_calls"), tables.read("price_points")
    )

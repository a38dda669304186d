"""Data quality audits for missing, late, conflicting and redundant price downloads."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.analytics import demand, quality, revisions
from spotgrid.sources.csv_archive import parse_archive_prices
from spotgrid.sources.tables import Tables


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's period bounds and latest row, even if that row has no price."""
    return quality.compute_zone_bounds(Tables(spark, data_dir).read("price_points"))


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected quarter-hours, priced quarter-hours and invalid rows per zone-day."""
    return quality.profile_zone_days(Tables(spark, data_dir).read("price_points"))


def time_step_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's resolution and when it switched between hourly and quarter-hourly."""
    return quality.find_resolution_runs(Tables(spark, data_dir).read("price_points"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unpriced days where forward-filling would silently return a stale price."""
    return quality.find_price_gaps(Tables(spark, data_dir).read("price_points"))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much daily prices missed the auction cutoff, per zone and month."""
    return quality.compute_arrival_delays(Tables(spark, data_dir).read("price_points"))


def fetch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fetch log with the ingested points to find empty, partial and unlogged fetches."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_fetches(
        tables.read("price_fetches"), tables.read("price_points")
    )


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archived EUR exports against the current downloaded prices."""
    tables = Tables(spark, data_dir)
    archived_prices = parse_archive_prices(tables.read("csv_archive"))
    return quality.reconcile_archive(archived_prices, tables.read("price_points"))


def stale_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls to rerun because prices in their range arrived or changed after the call."""
    tables = Tables(spark, data_dir)
    return revisions.find_stale_calls(
        tables.read("price_calls"), tables.read("price_points")
    )


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct points downloaded."""
    return demand.estimate_distinct_points(Tables(spark, data_dir).read("price_points"))


def approx_hot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently downloaded zone-days, as candidates for caching."""
    return demand.hot_days(Tables(spark, data_dir).read("price_points"))

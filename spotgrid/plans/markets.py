"""Market analytics jobs over the full price history."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.analytics import coupling, distribution, extremes, groups, summaries
from spotgrid.operators.curves import aggregate_daily_prices, hourly_prices
from spotgrid.sources.tables import Tables


def daily_base_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, base, peak and off-peak prices for each zone-day."""
    return summaries.compute_base_and_peak(Tables(spark, data_dir).steps())


def monthly_nok_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means per zone in EUR/MWh and NOK/kWh, with the month-over-month change."""
    tables = Tables(spark, data_dir)
    return summaries.compute_monthly_means(
        aggregate_daily_prices(tables.steps()), tables.calendar()
    )


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the minimum, maximum and mean price per zone by day, week, month and year."""
    return summaries.compute_calendar_rollup(
        aggregate_daily_prices(Tables(spark, data_dir).steps())
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily price with its 7-day and year-to-date means and 30-day volatility."""
    return summaries.compute_trend_and_volatility(
        aggregate_daily_prices(Tables(spark, data_dir).steps())
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean price by local weekday and hour, compared with its overall mean."""
    return summaries.compute_weekly_profile(
        hourly_prices(Tables(spark, data_dir).curves())
    )


def resampling_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the quarter-hour variation lost by hourly resampling, per zone and month."""
    return summaries.compute_intra_hour_deviation(
        hourly_prices(Tables(spark, data_dir).curves())
    )


def negative_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive negative prices, with its duration and magnitude."""
    return extremes.find_negative_price_runs(Tables(spark, data_dir).steps())


def cheapest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest three-hour window of each zone-day, for load shifting."""
    return extremes.find_cheapest_windows(Tables(spark, data_dir).curves())


def dearest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive hours per zone and month."""
    return extremes.top_priced_hours_by_month(
        hourly_prices(Tables(spark, data_dir).curves())
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours whose price is an outlier for their zone and month."""
    return extremes.detect_price_spikes(hourly_prices(Tables(spark, data_dir).curves()))


def storage_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum monthly arbitrage profit of a four-hour battery in each zone."""
    return extremes.compute_max_battery_profit(
        hourly_prices(Tables(spark, data_dir).curves())
    )


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price duration curves in 1% steps, per zone and for all zones combined."""
    return distribution.duration_curves(Tables(spark, data_dir).steps())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per zone, per month across zones, and overall."""
    return distribution.approximate_percentiles(
        Tables(spark, data_dir).current_prices()
    )


def robust_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-robust monthly price level per zone, along with the arithmetic mean."""
    return distribution.robust_levels(Tables(spark, data_dir).steps())


def group_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarter-hourly price index per zone group, with its lowest- and highest-priced zone."""
    tables = Tables(spark, data_dir)
    return groups.compute_group_index(tables.curves(), tables.catalog().members())


def zone_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spreads, convergence and correlation between zones of the same group."""
    tables = Tables(spark, data_dir)
    return groups.compute_pair_spreads(tables.curves(), tables.catalog().members())


def coupled_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price areas: connected components of zones linked by days of identical prices."""
    return coupling.cluster_price_areas(Tables(spark, data_dir).curves())

"""Jobs that train and apply models on the price history."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from spotgrid.models import (
    anomalies,
    autoregression,
    day_shapes,
    forecast,
    imputation,
    market_index,
)
from spotgrid.operators.curves import aggregate_daily_prices, hourly_prices
from spotgrid.sinks.files import write_table
from spotgrid.sources.tables import Tables
from spotgrid.workspace import (
    checkpoint,
    materialize,
    output_folder,
    run_concurrently,
    create_small_df,
)

FIRST_TEST_DAY = datetime.date(2024, 3, 1)


def price_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: datetime.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train a day-ahead hourly price model and return its forecasts for the test period.

    Saves the model to ``price_model`` and writes the model and baseline MAE to ``forecast_errors``.
    """
    folder = output_folder(spark, output_dir)
    features = materialize(
        forecast.build_price_features(Tables(spark, data_dir).curves())
    )
    model = forecast.train_price_model(features, first_test_day)
    forecasts, _ = run_concurrently(
        spark,
        lambda: materialize(forecast.forecast_prices(model, features, first_test_day)),
        lambda: forecast.save_model(spark, model, f"{folder}/price_model"),
    )
    errors = forecast.compute_mean_absolute_errors(forecasts, "forecast", "baseline")
    write_table(errors, f"{folder}/forecast_errors")
    return forecasts


def negative_price_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: datetime.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train a classifier for next-day negative prices and return its test-period probabilities.

    Writes the area under the ROC curve to ``risk_quality``.
    """
    features = checkpoint(forecast.build_risk_features(Tables(spark, data_dir).steps()))
    model = forecast.train_risk_model(features, first_test_day)
    predictions = forecast.forecast_risk(model, features, first_test_day)
    metrics = create_small_df(
        spark, "area_under_curve double", [(forecast.area_under_curve(predictions),)]
    )
    write_table(metrics, f"{output_folder(spark, output_dir)}/risk_quality")
    return predictions


def gap_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing hours from peer zones, and write ``imputation_errors`` for held-out days."""
    tables = Tables(spark, data_dir)
    estimates = materialize(
        imputation.impute_gaps(tables.curves(), tables.catalog().members())
    )
    errors = forecast.compute_mean_absolute_errors(estimates, "estimate", "baseline")
    write_table(errors, f"{output_folder(spark, output_dir)}/imputation_errors")
    return estimates


def zone_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-zone linear regression of the hourly price on its one-day and one-week lags."""
    return autoregression.fit_autoregression(
        hourly_prices(Tables(spark, data_dir).curves())
    )


def market_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily prices into a market index and zone premiums, robust to missing zones."""
    return market_index.fit_market_index(
        aggregate_daily_prices(Tables(spark, data_dir).steps())
    )


def day_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group zone-days into four clusters by curve shape, and write the means to ``mean_shapes``."""
    complete_days = day_shapes.filter_complete_days(Tables(spark, data_dir).curves())
    assignments, mean_shapes = day_shapes.cluster_shapes(complete_days)
    write_table(mean_shapes, f"{output_folder(spark, output_dir)}/mean_shapes")
    return assignments


def day_shape_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the 24-hour curves of all zones and days."""
    return day_shapes.compute_principal_components(
        day_shapes.filter_complete_days(Tables(spark, data_dir).curves())
    )


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each zone-day, and flag likely publishing errors."""
    return anomalies.score_days(Tables(spark, data_dir).curves())

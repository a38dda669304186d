"""Per-zone linear regression of the hourly price on its one-day and one-week lags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.operators.curves import price_days_ago

MIN_SAMPLES = 48
MAX_SQUARED_CORRELATION = 0.999999


def fit_autoregression(hourly_prices: DataFrame) -> DataFrame:
    """Fit least-squares ``intercept``, ``day_weight`` and ``week_weight`` per zone, with ``rmse``.

    The closed-form solution uses only means and covariances, which support partial aggregation, so
    no task buffers a zone's samples for the fit. It is null if the lags are constant or collinear.
    """
    samples_df = hourly_prices.select(
        "zone", "price", price_days_ago(1).alias("day"), price_days_ago(7).alias("week")
    ).dropna()
    var_day = F.var_pop("day")
    var_week = F.var_pop("week")
    cov_lags = F.covar_pop("day", "week")
    cov_day = F.covar_pop("price", "day")
    cov_week = F.covar_pop("price", "week")
    is_solvable = (
        (F.min("day") < F.max("day"))
        & (F.min("week") < F.max("week"))
        & (cov_lags * cov_lags <= MAX_SQUARED_CORRELATION * var_day * var_week)
    )
    determinant = F.when(is_solvable, var_day * var_week - cov_lags * cov_lags)
    day_weight = F.try_divide(cov_day * var_week - cov_week * cov_lags, determinant)
    week_weight = F.try_divide(cov_week * var_day - cov_day * cov_lags, determinant)
    intercept = F.avg("price") - day_weight * F.avg("day") - week_weight * F.avg("week")
    residual_variance = (
        F.var_pop("price") - day_weight * cov_day - week_weight * cov_week
    )
    return (
        samples_df.groupBy("zone")
        .agg(
            F.count("*").alias("samples"),
            intercept.alias("intercept"),
            day_weight.alias("day_weight"),
            week_weight.alias("week_weight"),
            F.when(residual_variance < 0, 0.0)
            .otherwise(F.sqrt(residual_variance))
            .alias("rmse"),
        )
        .filter(F.col("samples") >= MIN_SAMPLES)
    )

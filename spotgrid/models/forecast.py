"""Day-ahead forecasts of hourly prices and of the daily risk of negative prices.

Price-derived features use only earlier delivery days, and no feature identifies a zone, so a model
also applies to zones that it was not trained on.
"""

import datetime
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spotgrid.functions.clock import SLOTS_PER_HOUR, add_slots, local_hour
from spotgrid.functions.dates import is_weekend
from spotgrid.functions.numbers import clip, sorted_quantile
from spotgrid.market import OSLO, Market
from spotgrid.operators.bundles import (
    ENTRIES_PER_BATCH,
    list_lengths,
    opens_run,
    slice_by_size,
)
from spotgrid.operators.curves import (
    aggregate_daily_prices,
    hourly_means,
    price_days_ago,
    trim_leading_nulls,
)
from spotgrid.operators.points import ZONE_DAY_KEYS
from spotgrid.operators.tuning import compute_once
from spotgrid.sinks.files import VersionedOutput
from spotgrid.workspace import create_small_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRICE_FEATURES = (
    "last_level",
    "last_close",
    "usual_level",
    "last_shape",
    "usual_shape",
    "weekend",
    "after_weekend_day",
)
RISK_FEATURES = (
    "last_low",
    "last_close",
    "usual_low",
    "negative_share",
    "weekend",
    "after_weekend_day",
)

# Clip deviations from the daily median to this many EUR/MWh; larger ones are spikes, not a pattern.
SHAPE_LIMIT = 40.0

# Clip prices and price changes to this magnitude in training, so a few spikes cannot skew a model.
OUTLIER_LIMIT = 150.0

# Number of preceding days over which each feature averages the shape of a local hour.
_SHAPE_LOOKBACK_DAYS = {"last_shape": 1, "usual_shape": 14}
_HOURS_PER_DAY = 24


def build_price_features(curves: DataFrame, market: Market = OSLO) -> DataFrame:
    """Return one row per priced hour, with its zone's recent price level and local-hour shape."""
    levels_df = compute_once(curves, ranked=F.sort_array(trim_leading_nulls())).select(
        *ZONE_DAY_KEYS,
        "day_start",
        sorted_quantile("ranked", 0.5).alias("level"),
        F.element_at("prices", -1).alias("close"),
        hourly_means().alias("prices"),
    )
    clipped_close = F.col("level") + clip(F.col("close") - F.col("level"), SHAPE_LIMIT)
    zone_window = _daily_window("zone")
    daily_df = levels_df.withColumns(
        {
            "last_level": F.lag("level").over(zone_window),
            "last_close": F.lag(clipped_close).over(zone_window),
            "usual_level": F.avg("level").over(zone_window.rangeBetween(-28, -1)),
        }
    )

    def hour_to_timestamp(hour: Column) -> Column:
        return add_slots("day_start", hour * SLOTS_PER_HOUR)

    hours = F.sequence(F.lit(0), F.size("prices") - 1)
    dst_adjusted_hours = F.transform(
        hours, lambda hour: local_hour(hour_to_timestamp(hour), market)
    )
    daily_df = daily_df.withColumns(
        {
            "usual_level": F.coalesce("usual_level", "last_level"),
            "local_hours": F.when(F.size("prices") == _HOURS_PER_DAY, hours).otherwise(
                dst_adjusted_hours
            ),
        }
    )
    schema = daily_df.withColumns(
        dict.fromkeys(_SHAPE_LOOKBACK_DAYS, F.col("prices"))
    ).schema
    # The window functions have already partitioned the data by zone, so a local sort is enough.
    return (
        daily_df.sortWithinPartitions("zone", F.unix_date("delivery_date"))
        .mapInArrow(_with_recent_shapes, schema)
        .select("*", F.posexplode("prices").alias("hour", "price"))
        .filter("price IS NOT NULL")
        .withColumns(
            {
                "ts": hour_to_timestamp(F.col("hour")),
                **{name: F.get(name, "hour") for name in _SHAPE_LOOKBACK_DAYS},
                "has_history": F.isnotnull("last_level"),
                **_calendar_features(),
            }
        )
        .select(*ZONE_DAY_KEYS, "ts", "price", "has_history", *PRICE_FEATURES)
        .fillna(0.0)
    )


def train_price_model(features: DataFrame, cutoff_date: datetime.date) -> PipelineModel:
    """Fit one linear model for all zones on the days before ``cutoff_date``, in a single pass."""
    persistence_rows = [(0.0, 0.0), (100.0, 100.0)]
    prior_df = create_small_df(
        features.sparkSession, "last_level double, price double", persistence_rows
    )
    training_df = _build_training_set(
        features.filter("has_history"), cutoff_date, prior_df
    )
    label = F.col("last_level") + clip(
        F.col("price") - F.col("last_level"), OUTLIER_LIMIT
    )
    regression = LinearRegression(solver="normal", regParam=0.001)
    moment_matched_df = _build_moment_matched_rows(
        training_df.select(*PRICE_FEATURES, label.alias("label"))
    )
    return _fit_pipeline(regression, PRICE_FEATURES, moment_matched_df)


def forecast_prices(
    model: PipelineModel, features: DataFrame, start_date: datetime.date
) -> DataFrame:
    """Forecast the hours from ``start_date`` on that have a ``baseline`` (the 24-hour lag)."""
    delivery_date = F.col("delivery_date")
    # Look back two days: after the 23-hour spring DST day, a 24-hour lag can cross two midnights.
    with_baseline_df = (
        features.filter(delivery_date >= F.date_sub(F.lit(start_date), 2))
        .withColumn("baseline", price_days_ago(1))
        .filter((delivery_date >= F.lit(start_date)) & F.isnotnull("baseline"))
    )
    return model.transform(with_baseline_df).selectExpr(
        "zone", "ts", "price AS actual", "baseline", "prediction AS forecast"
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the latest version under ``path``."""
    with VersionedOutput(spark, path).new() as version_dir:
        model.save(version_dir)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version saved under ``path``."""
    return PipelineModel.load(VersionedOutput(spark, path).latest())


def compute_mean_absolute_errors(df: DataFrame, *prediction_cols: str) -> DataFrame:
    """Return one row with the non-null ``actual`` count and the MAE of each prediction column."""
    actual = F.col("actual")
    errors = (
        F.avg(F.abs(F.col(name) - actual)).alias(f"{name}_error")
        for name in prediction_cols
    )
    return df.agg(F.count("actual").alias("rows"), *errors)


def build_risk_features(steps: DataFrame) -> DataFrame:
    """Return ``was_negative`` and recent-low features for each zone-day following a priced day."""
    zone_window = _daily_window("zone")
    prev_day_window = zone_window.rangeBetween(-1, -1)
    prev_month_window = zone_window.rangeBetween(-28, -1)
    low = clip(F.col("min_price"), OUTLIER_LIMIT)
    close = clip(F.col("close"), OUTLIER_LIMIT)
    return (
        aggregate_daily_prices(steps, F.max_by("price", "valid_from").alias("close"))
        .withColumn("was_negative", F.col("min_price") < 0)
        .withColumns(
            {
                "last_low": F.max(low).over(prev_day_window),
                "last_close": F.max(close).over(prev_day_window),
                "usual_low": F.avg(low).over(prev_month_window),
                "negative_share": F.avg(F.col("was_negative").cast("int")).over(
                    prev_month_window
                ),
                "label": F.col("was_negative").cast("double"),
                **_calendar_features(),
            }
        )
        .filter("last_low IS NOT NULL")
        .select(*ZONE_DAY_KEYS, "was_negative", "label", *RISK_FEATURES)
    )


def train_risk_model(features: DataFrame, cutoff_date: datetime.date) -> PipelineModel:
    """Fit one logistic regression model for all zones on the days before ``cutoff_date``."""
    uniform_prior_df = create_small_df(
        features.sparkSession, "label double", [(0.0,), (1.0,)]
    )
    training_df = _build_training_set(features, cutoff_date, uniform_prior_df)
    classifier = LogisticRegression(family="binomial", regParam=0.001, tol=0.0001)
    return _fit_pipeline(classifier, RISK_FEATURES, training_df)


def forecast_risk(
    model: PipelineModel, features: DataFrame, start_date: datetime.date
) -> DataFrame:
    """Return the ``probability`` of a negative price and the actual outcome from ``start_date`` on."""
    scoring_df = features.filter(F.col("delivery_date") >= F.lit(start_date))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(scoring_df).select(
        *ZONE_DAY_KEYS, "was_negative", probability
    )


def area_under_curve(predictions: DataFrame) -> float:
    """Return the area under the ROC curve for the output of :func:`forecast_risk`."""
    labeled_df = predictions.withColumn("label", F.col("was_negative").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labeled_df
    )


def _with_recent_shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hourly ``_SHAPE_LOOKBACK_DAYS`` features to days sorted by zone and date."""
    lookback_buffer = []
    for batch in batches:
        for chunk in slice_by_size(
            batch, list_lengths(batch["prices"]), ENTRIES_PER_BATCH
        ):
            days = pa.concat_batches([*lookback_buffer, chunk])
            lookback_buffer = [days[-max(_SHAPE_LOOKBACK_DAYS.values()) :]]
            yield _compute_recent_shapes(days)[-len(chunk) :]


def _compute_recent_shapes(days: pa.RecordBatch) -> pa.RecordBatch:
    hour_counts = list_lengths(days["prices"])
    prices = days["prices"].flatten().to_numpy(zero_copy_only=False)
    day_idx = np.repeat(np.arange(len(days)), hour_counts)
    day_hour_idx = day_idx * _HOURS_PER_DAY + days["local_hours"].flatten().to_numpy()
    shapes = np.clip(
        prices - days["level"].to_numpy()[day_idx], -SHAPE_LIMIT, SHAPE_LIMIT
    )
    terms = (np.nan_to_num(shapes), ~np.isnan(shapes))
    hourly_totals = np.stack(
        [np.bincount(day_hour_idx, term, len(days) * _HOURS_PER_DAY) for term in terms]
    )
    hourly_totals = hourly_totals.reshape(2, len(days), _HOURS_PER_DAY)
    zone_ids = np.cumsum(opens_run(days.select(["zone"])))
    dates = days["delivery_date"].cast(pa.int32()).to_numpy()
    offsets = np.append(0, np.cumsum(hour_counts)).astype(np.int32)
    for name, lookback_days in _SHAPE_LOOKBACK_DAYS.items():
        rolling_totals = np.zeros_like(hourly_totals)
        for lag in range(lookback_days, 0, -1):
            in_window = (zone_ids[lag:] == zone_ids[:-lag]) & (
                dates[lag:] - dates[:-lag] <= lookback_days
            )
            rolling_totals[:, lag:] += hourly_totals[:, :-lag] * in_window[:, None]
        sums, counts = rolling_totals.reshape(2, -1)[:, day_hour_idx]
        means = sums / np.maximum(counts, 1)
        days = days.append_column(name, pa.ListArray.from_arrays(offsets, means))
    return days


def _build_moment_matched_rows(df: DataFrame) -> DataFrame:
    """Build a synthetic dataset, two rows per column, with the means and covariances of ``df``.

    These are sufficient statistics for least squares, so both datasets give the same model. A
    single aggregation thus replaces two passes that each build a feature vector for every row.
    """
    columns = [F.lit(1.0), *map(F.col, df.columns)]
    row_idx, col_idx = np.triu_indices(len(columns))
    sums = df.agg(
        *(F.sum(columns[i] * columns[j]) for i, j in zip(row_idx, col_idx))
    ).first()
    moments = np.empty((len(columns), len(columns)))
    moments[row_idx, col_idx] = moments[col_idx, row_idx] = np.array(sums) / sums[0]
    means = moments[0, 1:]
    covariances = moments[1:, 1:] - np.outer(means, means)
    # Decompose the correlation matrix so that rounding error does not leak into constant columns.
    stddevs = np.sqrt(covariances.diagonal().clip(0))
    scales = np.where(stddevs > 0, stddevs, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariances / np.outer(scales, scales))
    offsets = (eigenvectors * np.sqrt(len(means) * eigenvalues.clip(0))).T * stddevs
    schema = ", ".join(f"{name} double" for name in df.columns)
    return create_small_df(
        df.sparkSession, schema, (means + np.vstack([offsets, -offsets])).tolist()
    )


def _build_training_set(
    features: DataFrame, cutoff_date: datetime.date, prior: DataFrame
) -> DataFrame:
    """Return rows before the cutoff, plus two ``prior`` rows so a model can fit without history."""
    history_df = features.filter(F.col("delivery_date") < F.lit(cutoff_date))
    return history_df.unionByName(prior, allowMissingColumns=True).fillna(0.0)


def _daily_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(F.unix_date("delivery_date"))


def _calendar_features() -> dict[str, Column]:
    return {
        "weekend": is_weekend("delivery_date").cast("double"),
        "after_weekend_day": is_weekend(F.date_sub("delivery_date", 1)).cast("double"),
    }


def _fit_pipeline(
    estimator: Estimator, feature_cols: tuple[str, ...], training_df: DataFrame
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(training_df)

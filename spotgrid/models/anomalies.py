"""Distinguish likely publishing errors from real market events.

An error distorts a whole curve in one zone: a wrong unit or sign shifts its level, a placeholder
flattens it, and misordered values make it jagged. A real event is either a short spike, which the
robust features below ignore, or affects many zones at once, which is removed by subtracting each
day's market-wide deviation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import SLOTS_PER_HOUR
from spotgrid.functions.numbers import sorted_quantile
from spotgrid.operators.curves import trim_leading_nulls
from spotgrid.operators.points import ZONE_DAY_KEYS
from spotgrid.workspace import checkpoint

ANOMALY_FEATURES = ("level", "spread", "jaggedness")

# Minimum number of zones on a day needed to estimate the market-wide deviation.
MIN_MARKET_ZONES = 3

# A shorter curve has too little data to score, and itself suggests a truncated publication.
MIN_PRICED_SLOTS = 12 * SLOTS_PER_HOUR

_IQR_PER_SIGMA = 1.349
_MIN_SIGMA = 0.05
_QUANTILE_ACCURACY = 1000


def score_days(curves: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each zone-day's ``score``, most deviant feature (``trait``) and ``anomalous`` flag.

    Each feature is standardized with the median and IQR of the zone's own history. The score is
    the largest robust z-score after adjusting for the day's market-wide deviation. A day with less
    than twelve hours of prices has a null score and is flagged as anomalous, with ``trait`` set to
    ``coverage``.
    """
    z_scores_df = checkpoint(_score_against_zone_history(_compute_features(curves)))
    median_deviation = F.percentile_approx("deviation", 0.5, _QUANTILE_ACCURACY)
    market_df = z_scores_df.groupBy("delivery_date", "trait").agg(
        F.when(F.count("deviation") >= MIN_MARKET_ZONES, median_deviation)
        .otherwise(0.0)
        .alias("shared")
    )
    # Events affect zones unequally, so down-weight the residual as the market-wide move grows.
    residual = F.abs(F.col("deviation") - F.col("shared")) / F.hypot(
        F.lit(1), F.col("shared") / 2
    )
    top_feature = F.max(
        F.when(F.isnotnull("deviation"), F.struct(residual.alias("score"), "trait"))
    )
    return (
        z_scores_df.join(market_df, ["delivery_date", "trait"])
        .groupBy(*ZONE_DAY_KEYS)
        .agg(top_feature["score"].alias("score"), top_feature["trait"].alias("trait"))
        .fillna("coverage", "trait")
        .withColumn("anomalous", F.isnull("score") | (F.col("score") > threshold))
    )


def _compute_features(curves: DataFrame) -> DataFrame:
    """Return one row per zone-day and feature, transformed to stabilize variance on normal days."""
    num_diffs = F.greatest(F.size("priced") - SLOTS_PER_HOUR, F.lit(0))
    hourly_diffs = F.zip_with(
        F.slice("priced", 1, num_diffs),
        F.slice("priced", SLOTS_PER_HOUR + 1, num_diffs),
        lambda before, after: F.abs(after - before),
    )
    spread = sorted_quantile("ranked", 0.75) - sorted_quantile("ranked", 0.25) + 0.1
    feature_values = F.array(
        F.asinh(sorted_quantile("ranked", 0.5) / 100),
        F.log(spread),
        sorted_quantile("moves", 0.5) / spread,
    )
    feature_map = F.map_from_arrays(F.lit(list(ANOMALY_FEATURES)), feature_values)
    return (
        curves.withColumn("priced", trim_leading_nulls())
        .withColumns(
            {"ranked": F.sort_array("priced"), "moves": F.sort_array(hourly_diffs)}
        )
        .select("*", F.explode(feature_map).alias("trait", "value"))
        .withColumn(
            "value", F.when(F.size("priced") >= MIN_PRICED_SLOTS, F.col("value"))
        )
        .select(*ZONE_DAY_KEYS, "trait", "value")
    )


def _score_against_zone_history(features: DataFrame) -> DataFrame:
    quartiles = F.percentile("value", [0.25, 0.5, 0.75]).over(
        Window.partitionBy("zone", "trait")
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    sigma = F.greatest((q3 - q1) / _IQR_PER_SIGMA, F.lit(_MIN_SIGMA))
    deviation = ((F.col("value") - median) / sigma).alias("deviation")
    return features.withColumn("quartiles", quartiles).select(
        *ZONE_DAY_KEYS, "trait", deviation
    )

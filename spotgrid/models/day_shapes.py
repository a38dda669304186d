"""K-means clustering and principal component analysis of 24-hour price curves."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.clock import SLOTS_PER_HOUR
from spotgrid.functions.numbers import array_sum, mean_ignoring_nulls
from spotgrid.operators.curves import quarter_hour_prices
from spotgrid.operators.points import ZONE_DAY_KEYS
from spotgrid.operators.tuning import compute_once
from spotgrid.workspace import checkpoint, create_small_df

HOURS_PER_DAY = 24
MIN_DEVIATION = 0.01

SHAPE_SCHEMA = "cluster_no int, mean_shape array<double>"
COMPONENT_SCHEMA = "component_no int, local_hour int, loading double, variance_share double, samples bigint"


def filter_complete_days(curves: DataFrame) -> DataFrame:
    """Return 24-hour zone-days with a price in every hour, with the hourly means as ``hours``."""
    slots_per_day = HOURS_PER_DAY * SLOTS_PER_HOUR
    start_slots = F.sequence(F.lit(0), F.lit(slots_per_day - 1), F.lit(SLOTS_PER_HOUR))
    hourly_prices = F.transform(
        start_slots, lambda start: mean_ignoring_nulls(quarter_hour_prices(start))
    )
    is_complete = (F.size("prices") == slots_per_day) & (
        F.col("point_slots")[0] < SLOTS_PER_HOUR
    )
    return compute_once(curves.filter(is_complete), hours=hourly_prices).select(
        *ZONE_DAY_KEYS, "hours"
    )


def cluster_shapes(
    days: DataFrame, num_clusters: int = 4, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Cluster standardized daily curves with k-means, excluding flat days, which have no shape.

    Returns each day's ``cluster_no`` and ``distance`` from its centroid, and the centroids.
    """
    shapes_df = checkpoint(
        days.transform(compute_once, mean=array_sum("hours") / HOURS_PER_DAY)
        .transform(
            compute_once,
            shape=F.transform("hours", lambda price: price - F.col("mean")),
        )
        .transform(compute_once, scale=_l2_norm(F.col("shape")) / HOURS_PER_DAY**0.5)
        .filter(F.col("scale") > MIN_DEVIATION)
        .select(
            *ZONE_DAY_KEYS,
            F.transform("shape", lambda x: x / F.col("scale")).alias("shape")
        )
    ).withColumn("features", array_to_vector(F.col("shape")))
    if shapes_df.isEmpty():
        assigned_df = shapes_df.withColumn("cluster_no", F.lit(0))
        centroids = []
    else:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=200,
            tol=0.002,
            predictionCol="cluster_no",
        )
        model = kmeans.fit(shapes_df)
        assigned_df = model.transform(shapes_df)
        centroids = [c.tolist() for c in model.clusterCenters()]
    centroids_df = create_small_df(
        days.sparkSession, SHAPE_SCHEMA, enumerate(centroids)
    )
    distance = _l2_norm(F.zip_with("shape", "mean_shape", lambda a, b: a - b)).alias(
        "distance"
    )
    assigned_df = assigned_df.join(F.broadcast(centroids_df), "cluster_no")
    return assigned_df.select(*ZONE_DAY_KEYS, "cluster_no", distance), centroids_df


def compute_principal_components(days: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the top principal components of the unscaled curves, one row per component and hour.

    Each component has unit norm and is oriented so that its largest-magnitude loading is positive.
    The result is empty if there are 24 or fewer zone-days.
    """
    vectors_df = checkpoint(days.select(array_to_vector(F.col("hours")).alias("curve")))
    num_samples = vectors_df.count()
    rows = []
    if num_samples > HOURS_PER_DAY:
        model = PCA(k=num_components, inputCol="curve").fit(vectors_df)
        variance_ratios = model.explainedVariance.toArray()
        for index, loadings in enumerate(model.pc.toArray().T):
            oriented = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            rows += [
                (index + 1, *entry, variance_ratios[index], num_samples)
                for entry in enumerate(oriented)
            ]
    return create_small_df(days.sparkSession, COMPONENT_SCHEMA, rows)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(array_sum(F.transform(vector, lambda x: x * x)))

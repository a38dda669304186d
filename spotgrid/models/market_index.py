"""Decompose daily prices into a daily market index and a per-zone premium using least squares.

A zone's optimal premium is the mean of its prices minus the index. Substituting this gives a linear
system in the index alone, with one unknown per calendar day regardless of the number of zones. The
system is solved with the conjugate gradient method: only per-day vectors are held on the driver,
and each iteration runs one aggregation over the zones.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.numbers import array_sum
from spotgrid.operators.components import with_component
from spotgrid.operators.tuning import join_skewed
from spotgrid.workspace import checkpoint

# The fit has converged once no day's mean residual exceeds this fraction of the price level. The
# threshold is still well above the floating-point error of the sums.
RELATIVE_TOLERANCE = 1e-12


def fit_market_index(daily_prices: DataFrame) -> DataFrame:
    """Return each daily ``price`` with its ``zone_premium``, ``day_index`` and their sum, ``fitted``.

    Premiums are centered on zero within each connected component of zones linked by shared days.
    """
    day_price = F.struct(
        F.unix_date("delivery_date").alias("day"), F.col("mean_price").alias("price")
    )
    zones = checkpoint(
        daily_prices.groupBy("zone").agg(
            F.collect_list(day_price).alias("days"),
            F.avg("mean_price").alias("zone_mean"),
            F.min(day_price["day"]).alias("first_day"),
        )
    )
    index_lookup = _solve_index(zones)
    edges = zones.select("first_day", F.explode("days.day").alias("day"))
    premiums = with_component(zones, "first_day", edges, "market").withColumn(
        "premium", F.col("zone_mean") - _zone_mean(index_lookup)
    )
    mean_premiums = premiums.groupBy("market").agg(F.avg("premium").alias("shift"))
    return (
        join_skewed(premiums, mean_premiums, "market")
        .select("*", F.inline("days"))
        .select(
            "zone",
            F.date_from_unix_date("day").alias("delivery_date"),
            "price",
            (F.col("premium") - F.col("shift")).alias("zone_premium"),
            (index_lookup(F.col("day")) + F.col("shift")).alias("day_index"),
            (F.col("premium") + index_lookup(F.col("day"))).alias("fitted"),
        )
    )


def _solve_index(zones: DataFrame) -> Callable[[Column], Column]:
    """Solve the linear system and return a lookup from epoch day to index value."""
    daily_stats = (
        zones.select("zone_mean", F.inline("days"))
        .groupBy("day")
        .agg(
            F.count("*"),
            F.sum(F.col("price") - F.col("zone_mean")),
            F.avg(F.abs("price")),
        )
    )
    days, zone_counts, deviation_sums, price_levels = (
        np.array(sorted(daily_stats.collect())).reshape(-1, 4).T
    )
    days = days.astype(int)

    def matvec(vector: np.ndarray) -> np.ndarray:
        zone_means = zones.select(
            "days", _zone_mean(_build_day_lookup(days, vector)).alias("mean")
        )
        daily_sums = (
            zone_means.select(F.explode("days.day").alias("day"), "mean")
            .groupBy("day")
            .sum("mean")
        )
        return zone_counts * vector - np.array(
            [total for _, total in sorted(daily_sums.collect())]
        )

    tolerance = RELATIVE_TOLERANCE * price_levels.max(initial=1.0)
    return _build_day_lookup(
        days, _solve_conjugate_gradient(matvec, deviation_sums, zone_counts, tolerance)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the positive semi-definite system ``matvec(x) = rhs``, preconditioned by ``scale``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    for _ in range(10 * len(rhs) + 1):
        if np.abs(residual / scale).max(initial=0.0) <= tolerance:
            return solution
        product = matvec(direction)
        residual_norm_sq = residual @ (residual / scale)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / scale
            + (residual @ (residual / scale)) / residual_norm_sq * direction
        )
    raise ArithmeticError("The market index did not converge")


def _build_day_lookup(
    days: np.ndarray, values: np.ndarray
) -> Callable[[Column], Column]:
    first_day = int(days[0]) if len(days) else 0
    dense_values = np.bincount(days - first_day, weights=values)
    # Serialize as JSON so the array reaches the JVM in one call, where it is constant-folded.
    lookup_array = F.from_json(
        F.lit(json.dumps(dense_values.tolist())), "array<double>"
    )
    return lambda day: F.get(lookup_array, day - first_day)


def _zone_mean(index_lookup: Callable[[Column], Column]) -> Column:
    return array_sum(F.transform("days.day", index_lookup)) / F.size("days")

"""Impute a zone's missing hourly prices from its peers, the zones that share a group with it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import (
    SLOTS_PER_HOUR,
    add_slots,
    local_hour,
    local_midnight,
)
from spotgrid.functions.dates import date_range_inclusive
from spotgrid.functions.numbers import clip
from spotgrid.market import OSLO, Market
from spotgrid.operators.curves import hourly_means
from spotgrid.operators.points import ZONE_DAY_KEYS
from spotgrid.operators.tuning import compute_once
from spotgrid.workspace import materialize

HELD_OUT_DAYS = (5, 15, 25)

# Clip differences from the peer mean to this many EUR/MWh, as spikes do not generalize to other days.
PREMIUM_LIMIT = 40.0

# Multiples of this step add and subtract exactly, so removing a zone from a sum has no rounding error.
_FIXED_POINT_STEP = 2.0**-32


def impute_gaps(
    curves: DataFrame, members: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Return an ``estimate`` for each missing hour in a zone's history where a peer has a price.

    The estimate is the peer mean (``baseline``) plus the zone's average premium for that hour of
    the day. Days of the month in ``HELD_OUT_DAYS`` are excluded from training and returned with
    their ``actual`` price for evaluation. ``kind`` distinguishes gaps from held-out rows.
    """
    is_held_out = F.dayofmonth("delivery_date").isin(*HELD_OUT_DAYS)
    training_residual = F.when(
        ~is_held_out, clip(F.col("actual") - F.col("baseline"), PREMIUM_LIMIT)
    )
    premium = F.avg(training_residual).over(
        Window.partitionBy("zone", local_hour("ts", market))
    )
    return (
        _compute_peer_means(curves, members, market)
        .withColumn("estimate", F.col("baseline") + F.coalesce(premium, F.lit(0.0)))
        .withColumn(
            "kind", F.when(F.isnull("actual"), "gap").when(is_held_out, "held_out")
        )
        .filter("kind IS NOT NULL")
        .select("zone", "ts", "kind", "actual", "baseline", "estimate")
    )


def _compute_peer_means(
    curves: DataFrame, members: DataFrame, market: Market
) -> DataFrame:
    """Return each zone's ``actual`` price and peer mean for the hours in its history with peer data.

    Avoids a pairwise join of zones. Zones with identical group memberships form a cohort (the
    ``circle`` column) and have the same peers. For each cohort, prices are summed over all cohorts
    that share a group with it, and the zone's own price is then subtracted. Each zone-day's hours
    stay in a single row until after the last shuffle.
    """
    zone_cohorts = members.groupBy("zone").agg(
        F.xxhash64(F.sort_array(F.collect_list("group_name"))).alias("circle")
    )
    memberships = (
        members.join(zone_cohorts, "zone").select("group_name", "circle").distinct()
    )
    cohort_pairs = memberships.join(
        memberships.toDF("group_name", "centre"), "group_name"
    )
    cohort_pairs = cohort_pairs.select("circle", "centre").distinct()
    zone_days = curves.select(*ZONE_DAY_KEYS, hourly_means().alias("actuals"))
    zone_days = materialize(zone_days.join(zone_cohorts, "zone"))
    cohort_day_keys = ["circle", "delivery_date"]
    peer_totals = (
        zone_days.join(cohort_pairs, "circle")
        .select(F.col("centre").alias("circle"), "delivery_date", "actuals")
        .repartition(*cohort_day_keys)
        .select(*cohort_day_keys, F.posexplode("actuals").alias("hour", "price"))
        .groupBy(*cohort_day_keys, "hour")
        .agg(
            F.sum(_to_fixed_point(F.col("price"))).alias("grains"),
            F.count("price").alias("priced"),
        )
        .groupBy(cohort_day_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "grains", "priced"))).alias(
                "around"
            )
        )
    )
    missing_days = (
        zone_days.groupBy("zone", "circle")
        .agg(
            date_range_inclusive(F.min("delivery_date"), F.max("delivery_date")).alias(
                "delivery_date"
            )
        )
        .withColumn("delivery_date", F.explode("delivery_date"))
        .join(zone_days.select(ZONE_DAY_KEYS).hint("merge"), ZONE_DAY_KEYS, "left_anti")
        .withColumn("actuals", F.array().cast("array<double>"))
    )
    # Prices are forward-filled to midnight, so only a zone's first day has hours outside its history.
    return (
        zone_days.unionByName(missing_days)
        .join(peer_totals.hint("merge"), cohort_day_keys)
        .transform(
            compute_once, baselines=F.zip_with("around", "actuals", _leave_one_out_mean)
        )
        .select(*ZONE_DAY_KEYS, "actuals", "baselines")
        .withColumn(
            "first_day", F.min("delivery_date").over(Window.partitionBy("zone"))
        )
        .transform(compute_once, day_start=local_midnight("delivery_date", market))
        .select("*", F.posexplode("baselines").alias("hour", "baseline"))
        .withColumn("ts", add_slots("day_start", F.col("hour") * SLOTS_PER_HOUR))
        .withColumn("actual", F.get("actuals", "hour"))
        .filter(
            "baseline IS NOT NULL AND (delivery_date > first_day OR actual IS NOT NULL)"
        )
    )


def _to_fixed_point(price: Column) -> Column:
    return F.rint(price / _FIXED_POINT_STEP)


def _leave_one_out_mean(hour: Column, own: Column) -> Column:
    """Return the hour's mean price excluding the zone's ``own``, or null if no peer has a price."""
    peer_count = hour["priced"] - own.isNotNull().cast("int")
    return F.try_divide(
        (hour["grains"] - F.coalesce(_to_fixed_point(own), F.lit(0.0)))
        * _FIXED_POINT_STEP,
        peer_count,
    )

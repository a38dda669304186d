"""Validate downloaded price points and deduplicate them to the latest price."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions import ColumnOrName, to_column
from spotgrid.functions.clock import DAY_SECONDS, local_date, is_slot_aligned
from spotgrid.functions.numbers import finite_or_null, is_finite
from spotgrid.market import OSLO, Market
from spotgrid.operators.bundles import BundleSpec
from spotgrid.operators.tuning import join_skewed
from spotgrid.operators.zones import Catalog

ZONE_DAY_KEYS = ["zone", "delivery_date"]


def usable_points(points: DataFrame) -> DataFrame:
    """Return the rows with a finite price and a timestamp aligned to a quarter-hour."""
    return points.filter(is_finite("price") & is_slot_aligned("ts"))


def get_latest_prices(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate points to one ``price`` and ``fetched_at`` per ``zone`` and ``ts``.

    Keeps the latest download, breaking ties by highest price. Uses an aggregate instead of a
    ranking window so that partial aggregation removes duplicates before the shuffle.
    ``extra_aggs`` are additional aggregates computed over the same groups.
    """
    latest = F.max(F.struct("fetched_at", "price"))
    return points.groupBy("zone", "ts").agg(
        latest["price"].alias("price"),
        latest["fetched_at"].alias("fetched_at"),
        *extra_aggs,
    )


def zone_day_bundle_spec(*rank: str, **folds: np.ufunc) -> BundleSpec:
    """Return a spec that bundles :func:`with_day_time` rows by zone-day, one entry per timestamp."""
    return BundleSpec(ZONE_DAY_KEYS, ["time"], rank, folds)


def latest_price_bundle_spec(**folds: np.ufunc) -> BundleSpec:
    """Return a zone-day spec that deduplicates like :func:`get_latest_prices`, for long histories."""
    return zone_day_bundle_spec("fetched_at", "price", **folds)


def with_day_time(df: DataFrame, market: Market = OSLO) -> DataFrame:
    """Add the ``delivery_date`` of ``ts`` and ``time``, its offset from that date's UTC midnight.

    The offset is in microseconds. Unlike timestamps, offsets repeat from day to day, so they
    compress very well in a shuffle.
    """
    dated_df = df.withColumn("delivery_date", local_date("ts", market))
    return dated_df.withColumn("time", day_offset_micros("ts"))


def day_offset_micros(ts: ColumnOrName) -> Column:
    """Return the offset of ``ts`` in microseconds from UTC midnight of the row's ``delivery_date``."""
    return F.unix_micros(ts) - _date_micros()


def instant(offset_micros: ColumnOrName = "time") -> Column:
    """Rebuild ``ts`` from the ``delivery_date`` and offset added by :func:`with_day_time`."""
    return F.timestamp_micros(_date_micros() + to_column(offset_micros))


def explode_day_bundles(bundle_spec: BundleSpec, bundles: DataFrame) -> DataFrame:
    """Explode zone-day bundles into one row per entry, replacing ``time`` with ``ts``."""
    return bundle_spec.unpack(bundles).withColumn("ts", instant()).drop("time")


def day_points(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Bundle usable points into one row per zone-day, deduplicated to one ``price`` per ``time``.

    ``fetched_at`` may be omitted if the points are already known to be the latest.
    """
    spec = (
        latest_price_bundle_spec()
        if "fetched_at" in points.columns
        else zone_day_bundle_spec("price")
    )
    return spec.bundle(with_day_time(points, market))


def current_prices(points: DataFrame) -> DataFrame:
    """Return the latest usable ``(zone, ts, price, fetched_at)`` per zone and quarter-hour."""
    latest_df = explode_day_bundles(
        latest_price_bundle_spec(), day_points(usable_points(points))
    )
    return latest_df.select("zone", "ts", "price", "fetched_at")


def filter_valid_points(points: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the usable rows whose zone is in the catalog, as required by a curated price store."""
    return join_skewed(usable_points(points), catalog.zones(), "zone", "left_semi")


def invalid_points(points: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_points`, with the first matching ``reason``."""
    reason = (
        F.when(F.isnull("in_catalog"), "unknown_zone")
        .when(~is_slot_aligned("ts"), "off_grid")
        .when(~is_finite("price"), "no_price")
    )
    return (
        join_skewed(
            points,
            catalog.zones().withColumn("in_catalog", F.lit(True)),
            "zone",
            "left",
        )
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "zone",
            "ts",
            finite_or_null("price").alias("price"),
            "fetch_id",
            "fetched_at",
            "reason",
        )
    )


def _date_micros() -> Column:
    return F.unix_date("delivery_date").cast("long") * (DAY_SECONDS * 1_000_000)

"""Cluster zones into price areas based on days with identical prices.

Each zone-day's curve is hashed to a fingerprint, so two zones match on a day when their
fingerprints are equal. Fingerprints shared by few zones are self-joined, with bounded fan-out per
row. *Hot keys*, fingerprints shared by many zones, are never self-joined: their zones are compared
by block pair inside tasks, which return only a count and one edge per zone. Block pairs with too
little overlap are pruned.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.operators.components import with_component
from spotgrid.operators.tuning import join_skewed
from spotgrid.workspace import checkpoint, materialize

HOT_KEY_THRESHOLD = 32
BLOCK_SIZE = 1000


def cluster_price_areas(
    curves: DataFrame,
    min_days: int = 5,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each zone's cluster, the cluster size and the zone's number of direct ``links``.

    Two zones are linked if their prices match on at least ``min_days`` days. A cluster is labeled
    by its first zone. ``hot_key_threshold`` and ``block_size`` only control how the work is
    distributed; they do not change the result.
    """
    fingerprint = F.xxhash64("delivery_date", "point_slots", "prices").alias("curve")
    zone_days = checkpoint(curves.select("zone", fingerprint))
    key_counts = (
        zone_days.groupBy("curve")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    shared = join_skewed(zone_days, key_counts, "curve")
    hot_keys = checkpoint(
        shared.where(F.col("holders") > hot_key_threshold)
        .groupBy("zone")
        .agg(F.sort_array(F.collect_list("curve")).alias("curves"))
    )
    edges = _links_from_small_groups(
        shared.where(F.col("holders") <= hot_key_threshold), hot_keys, min_days
    )
    candidates = hot_keys.where(F.size("curves") >= min_days)
    if not candidates.isEmpty():
        edges = edges.unionByName(
            _links_from_hot_keys(candidates, min_days, block_size)
        )
    edges = checkpoint(edges)
    zones = zone_days.select("zone").distinct()
    clustered = with_component(
        zones, "zone", edges.select("zone", "other"), "cluster_zone"
    )
    cluster_sizes = clustered.groupBy("cluster_zone").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        clustered.join(
            edges.groupBy("zone").agg(F.sum("links").alias("links")), "zone", "left"
        )
        .transform(join_skewed, cluster_sizes, "cluster_zone")
        .selectExpr(
            "zone", "cluster_zone", "cluster_size", "coalesce(links, 0) AS links"
        )
    )


def tiles(zones: DataFrame, min_days: int, block_size: int) -> DataFrame:
    """Assign ``(zone, twins, curves)`` rows to the block pairs ``(low, high)`` to be compared.

    Zones are range-partitioned into blocks by their most frequent fingerprint, which co-locates
    zones that share a hot key. A zone is paired with a block only if at least ``min_days`` of its
    fingerprints occur there, and only those fingerprints are included.
    """
    zone_keys = zones.select("zone", "twins", F.explode("curves").alias("curve"))
    with_counts = join_skewed(zone_keys, zone_keys.groupBy("curve").count(), "curve")
    with_top_key = with_counts.groupBy("zone", "twins").agg(
        F.max(F.struct("count", "curve")).alias("crowd"),
        F.collect_list("curve").alias("curves"),
    )
    blocks = with_top_key.repartitionByRange(
        math.ceil(zones.count() / block_size), "crowd", "zone"
    )
    zone_blocks = materialize(blocks.withColumn("block", F.spark_partition_id()))
    zone_keys = zone_blocks.select(
        "zone", "twins", "block", F.explode("curves").alias("curve")
    )
    block_keys = zone_keys.select("curve", F.col("block").alias("facing")).distinct()
    return (
        zone_keys.join(block_keys, "curve")
        .groupBy("zone", "twins", "block", "facing")
        .agg(F.collect_list("curve").alias("curves"))
        .where(F.size("curves") >= min_days)
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
    )


def _links_from_small_groups(
    zone_keys: DataFrame, hot_keys: DataFrame, min_days: int
) -> DataFrame:
    """Return ``(zone, other, links)`` for links that hot keys alone do not establish."""
    other_keys = zone_keys.select("curve", F.col("zone").alias("other"))
    hot_matches = F.coalesce(
        F.array_size(F.array_intersect("curves", "other_curves")), F.lit(0)
    )
    return (
        zone_keys.join(other_keys, "curve")
        .where("zone != other")
        .groupBy("zone", "other")
        .agg(F.count("*").alias("days"))
        .join(hot_keys, "zone", "left")
        .join(hot_keys.toDF("other", "other_curves"), "other", "left")
        .where((hot_matches < min_days) & (hot_matches + F.col("days") >= min_days))
        .select("zone", "other", F.lit(1).cast("long").alias("links"))
    )


def _links_from_hot_keys(
    hot_keys: DataFrame, min_days: int, block_size: int
) -> DataFrame:
    """Return hot-key link counts and enough edges to connect them, as ``(zone, other, links)``.

    Zones with identical hot keys are deduplicated, with the first as their representative and
    their count in ``twins``.
    """
    representatives = checkpoint(
        hot_keys.groupBy("curves").agg(
            F.min("zone").alias("zone"), F.count("*").alias("twins")
        )
    )
    edges = checkpoint(
        tiles(representatives, min_days, block_size)
        .groupBy("low", "high")
        .applyInPandas(
            _make_block_comparator(min_days), "zone string, other string, links bigint"
        )
    )
    totals = representatives.join(
        edges.groupBy("zone").agg(F.sum("links").alias("links")), "zone"
    )
    link_counts = hot_keys.join(totals.withColumnRenamed("zone", "other"), "curves")
    # Subtract the self-link: each zone is included in its own ``twins`` count.
    return link_counts.selectExpr("zone", "other", "links - 1 AS links").unionByName(
        edges.withColumn("links", F.lit(0))
    )


def _make_block_comparator(min_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that compares the zones of two blocks, or of one block with itself.

    For each zone, ``links`` counts its links into the paired block and ``other`` is the
    representative of its connected component within the block pair. The function is a closure so
    that executors do not need this package installed.
    """

    def compare_blocks(tile: pd.DataFrame) -> pd.DataFrame:
        num_zones = len(tile)
        row_ids = np.repeat(np.arange(num_zones), tile["curves"].map(len))
        common_days = np.zeros((num_zones, num_zones), dtype=np.int32)
        for _, key_rows in pd.Series(row_ids).groupby(
            np.concatenate(tile["curves"].to_numpy())
        ):
            common_days[key_rows] += np.bincount(key_rows, minlength=num_zones).astype(
                np.int32
            )
        adjacency = common_days >= min_days
        labels, prev_labels = np.arange(num_zones), None
        while not np.array_equal(labels, prev_labels):
            prev_labels = labels
            min_labels = np.where(adjacency, labels, num_zones).min(axis=1)
            labels = min_labels[min_labels]
        in_paired_block = tile["facing"].to_numpy()[:, None] == tile["block"].to_numpy()
        zones = tile["zone"].to_numpy()
        links = (adjacency & in_paired_block) @ tile["twins"].to_numpy()
        return pd.DataFrame({"zone": zones, "other": zones[labels], "links": links})

    return compare_blocks

"""Compare prices across a group's zones. ``members`` has distinct ``(group_name, zone)`` rows."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.clock import add_slots
from spotgrid.functions.dates import month_start
from spotgrid.operators.bundles import (
    ENTRIES_PER_BATCH,
    list_lengths,
    opens_run,
    slice_by_size,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_DAY_KEYS = ["group_name", "day_start"]
_TOTALS_SCHEMA = (
    "group_name string, day_start timestamp, slot bigint, priced_zones bigint, total double, "
    "low double, cheapest_zone string, high double, dearest_zone string"
)


def compute_group_index(curves: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the mean, spread, and lowest- and highest-priced zones per group and quarter-hour.

    Curves are shuffled as arrays by group and day, then aggregated incrementally in chunks.
    """
    return (
        curves.join(members, "zone")
        .select(*_GROUP_DAY_KEYS, "zone", "prices")
        .repartition(*_GROUP_DAY_KEYS)
        .sortWithinPartitions(*_GROUP_DAY_KEYS, "zone")
        .mapInArrow(_aggregate_group_totals, _TOTALS_SCHEMA)
        .filter("priced_zones > 0")
        .select(
            "group_name",
            add_slots("day_start", F.col("slot")).alias("ts"),
            F.col("priced_zones").cast("int"),
            (F.col("total") / F.col("priced_zones")).alias("mean_price"),
            (F.col("high") - F.col("low")).alias("spread"),
            "cheapest_zone",
            "dearest_zone",
        )
    )


def compute_pair_spreads(
    curves: DataFrame, members: DataFrame, block_size: int = 32
) -> DataFrame:
    """Compute monthly spread, equal-price counts and correlation for zone pairs sharing a group.

    The output needs every pair, but curves are not shuffled once per pair. Each group is split into
    blocks of about ``block_size`` zones, which are joined by block pair and month. Zones that share
    several groups are compared only in the first of them.
    """
    join_keys = ["group_name", "low", "high", "month_start"]
    block_curves = curves.join(_assign_block_pairs(members, block_size), "zone")
    block_curves = block_curves.withColumn("month_start", month_start("delivery_date"))
    side_cols = ("zone", "groups", "block", "delivery_date", "prices")
    curves_a, curves_b = (
        block_curves.select(
            *join_keys, *(F.col(name).alias(f"{name}_{side}") for name in side_cols)
        )
        for side in "ab"
    )
    # Use datediff: date equality would become a join key and spread a pair's month across tasks.
    is_pair = F.expr(
        """datediff(delivery_date_a, delivery_date_b) = 0 AND zone_a < zone_b
        AND (low = high OR block_a != block_b)
        AND array_min(array_intersect(groups_a, groups_b)) = group_name"""
    )
    a, b = F.col("a"), F.col("b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        curves_a.join(curves_b.hint("merge"), join_keys)
        .filter(is_pair)
        .select("*", F.posexplode_outer("prices_a").alias("slot", "a"))
        .withColumn("b", F.get("prices_b", "slot"))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("zone_a", "zone_b", "month_start")
        .agg(
            F.count("*").alias("slots"),
            F.count_if(a == b).alias("equal_slots"),
            F.avg(a - b).alias("mean_spread"),
            F.max(F.abs(a - b)).alias("max_abs_spread"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )


def _assign_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each member, with all its ``groups``, to every pair that includes its ``block``."""
    zone_groups = members.groupBy("zone").agg(
        F.collect_list("group_name").alias("groups")
    )
    block_counts = members.groupBy("group_name").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        members.join(zone_groups, "zone")
        .join(block_counts, "group_name")
        .withColumn("block", F.pmod(F.xxhash64("zone"), "blocks"))
        .withColumn("facing", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
    )


def _aggregate_group_totals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate curves sorted by group, day and zone into ``_TOTALS_SCHEMA`` batches."""
    pending = None
    for batch in batches:
        for curves in slice_by_size(
            batch, list_lengths(batch["prices"]), ENTRIES_PER_BATCH
        ):
            totals = _aggregate_slot_totals(curves)
            last_day_slots = len(curves["prices"][-1])
            if pending is not None:
                totals = _merge_totals(pending, totals)
            pending = totals[-last_day_slots:]
            yield totals[:-last_day_slots]
    if pending is not None:
        yield pending


def _aggregate_slot_totals(curves: pa.RecordBatch) -> pa.RecordBatch:
    lengths = list_lengths(curves["prices"])
    is_day_start = opens_run(curves.select(_GROUP_DAY_KEYS))
    slot_mask = np.arange(lengths.max()) < lengths[:, None]
    prices = np.full(slot_mask.shape, np.nan)
    prices[slot_mask] = curves["prices"].flatten().to_numpy(zero_copy_only=False)
    offsets = np.flatnonzero(is_day_start)
    is_priced = ~np.isnan(prices)
    day, slot = np.nonzero(slot_mask[offsets])
    totals = {name: curves[name].take(offsets[day]) for name in _GROUP_DAY_KEYS} | {
        "slot": slot,
        "priced_zones": np.add.reduceat(is_priced, offsets, dtype=np.int64)[day, slot],
        "total": np.add.reduceat(np.where(is_priced, prices, 0), offsets)[day, slot],
    }
    for price_col, zone_col, reducer in ("low", "cheapest_zone", np.fmin), (
        "high",
        "dearest_zone",
        np.fmax,
    ):
        extremes = reducer.reduceat(prices, offsets)
        is_extreme = prices == extremes[np.cumsum(is_day_start) - 1]
        row_ids = np.where(is_extreme, np.arange(len(curves))[:, None], len(curves) - 1)
        totals[price_col] = extremes[day, slot]
        totals[zone_col] = curves["zone"].take(
            np.minimum.reduceat(row_ids, offsets)[day, slot]
        )
    return pa.record_batch(totals)


def _merge_totals(pending: pa.RecordBatch, incoming: pa.RecordBatch) -> pa.RecordBatch:
    """Prepend a pending group-day's totals to ``incoming``, merging if it continues that key."""
    head = incoming[: len(pending)]
    if not head.select(_GROUP_DAY_KEYS).equals(pending.select(_GROUP_DAY_KEYS)):
        return pa.concat_batches([pending, incoming])
    totals = dict(zip(pending.column_names, pending.columns, strict=True))
    totals |= {
        name: pc.add(pending[name], head[name]) for name in ("priced_zones", "total")
    }
    for price_col, zone_col, compare in ("low", "cheapest_zone", pc.less), (
        "high",
        "dearest_zone",
        pc.greater,
    ):
        should_replace = pc.or_(
            compare(head[price_col], pending[price_col]), pc.is_nan(pending[price_col])
        )
        totals |= {
            name: pc.if_else(should_replace, head[name], pending[name])
            for name in (price_col, zone_col)
        }
    return pa.concat_batches([pa.record_batch(totals), incoming[len(pending) :]])

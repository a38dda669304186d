"""Forward-fill, compact and compress each zone's full price time series."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import (
    add_slots,
    local_date,
    local_midnight,
    slots_between,
)
from spotgrid.functions.dates import month_start
from spotgrid.market import OSLO, Market
from spotgrid.operators.points import ZONE_DAY_KEYS, day_points, instant
from spotgrid.operators.spans import merge_spans
from spotgrid.workspace import materialize

# Fill long gaps in chunks of at most a month to distribute the work across the cluster.
_SLOTS_PER_CHUNK = 31 * 96


def forward_fill_history(points: DataFrame, market: Market = OSLO) -> DataFrame:
    """Forward-fill every quarter-hour between a zone's first and last price, across any gap.

    Uses the current prices from ``points``, which must contain only usable rows. ``source_ts`` is
    the timestamp each price was published for. Days are filled in parallel; only their first and
    last points enter the per-zone window that determines how far to fill each day's last price.
    """
    zone_days = day_points(points, market)
    next_first_ts = F.lead("first_ts").over(
        Window.partitionBy("zone").orderBy("first_ts")
    )
    overnight = (
        zone_days.select(
            "zone",
            F.element_at("price", -1).alias("price"),
            instant(F.element_at("time", -1)).alias("source_ts"),
            instant(F.element_at("time", 1)).alias("first_ts"),
        )
        .withColumn(
            "length", F.coalesce(slots_between("source_ts", next_first_ts), F.lit(1))
        )
        .withColumn(
            "piece", F.expr(f"explode(sequence(0, length - 1, {_SLOTS_PER_CHUNK}))")
        )
        .repartition("zone", "source_ts", "piece")
    )
    end_times = F.posexplode(F.slice("time", 2, F.size("time"))).alias("place", "end")
    source_ts = instant(F.get("time", "place"))
    intraday = zone_days.select("*", end_times).select(
        "zone",
        F.get("price", "place").alias("price"),
        source_ts.alias("source_ts"),
        slots_between(source_ts, instant("end")).alias("length"),
        F.lit(0).alias("piece"),
    )
    chunk_end = F.least("length", F.col("piece") + _SLOTS_PER_CHUNK)
    return (
        intraday.unionByName(overnight.drop("first_ts"))
        .withColumn("age", F.explode(F.sequence("piece", chunk_end - 1)))
        .select(
            "zone",
            add_slots("source_ts", F.col("age")).alias("ts"),
            "price",
            "source_ts",
            (F.col("age") > 0).alias("is_filled"),
        )
    )


def find_constant_price_intervals(
    current: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Find the maximal intervals over which a zone's price is constant.

    Within a day, each price change starts an interval. Only a day's first and last intervals can
    extend into an adjacent day, so only those are merged per zone.
    """
    day_window = Window.partitionBy(*ZONE_DAY_KEYS).orderBy("valid_from")
    day_end = local_midnight(F.date_add("delivery_date", 1), market)
    intervals = (
        current.withColumnRenamed("ts", "valid_from")
        .withColumn("delivery_date", local_date("valid_from", market))
        .withColumn("last_price", F.lag("price").over(day_window))
        .where("last_price IS DISTINCT FROM price")
        .withColumn("next_change", F.lead("valid_from").over(day_window))
        .select(
            "zone",
            "valid_from",
            F.coalesce("next_change", day_end).alias("valid_to"),
            "price",
            (F.isnull("last_price") | F.isnull("next_change")).alias("at_edge"),
        )
    )
    merged = merge_spans(
        intervals.where("at_edge"), ["zone"], {"price": F.max}, same="price"
    )
    return intervals.where("NOT at_edge").unionByName(merged).drop("at_edge")


def compress_steps(
    steps: DataFrame, max_error: float = 5.0, market: Market = OSLO
) -> DataFrame:
    """Approximate each zone's prices with constant segments within ``max_error`` of every price.

    Each month is segmented greedily, which is optimal within the month. A second pass merges
    segments at month boundaries. No two adjacent output segments can be merged, so each zone has
    fewer than twice the optimal number of segments.
    """
    step_segments = steps.select(
        "zone",
        F.unix_date(month_start("delivery_date")).alias("block"),
        F.unix_seconds("valid_from").alias("start"),
        F.unix_seconds("valid_to").alias("end"),
        F.col("price").alias("low"),
        F.col("price").alias("high"),
    )
    monthly = materialize(_merge_segments_greedily(step_segments, 2 * max_error))
    month = F.date_from_unix_date("block")
    valid_from = F.timestamp_seconds("start")
    valid_to = F.timestamp_seconds("end")
    is_month_start = valid_from == local_midnight(month, market)
    is_boundary = is_month_start | (
        valid_to == local_midnight(F.add_months(month, 1), market)
    )
    merged = _merge_segments_greedily(
        monthly.where(is_boundary).withColumn("block", F.lit(0)), 2 * max_error
    )
    segments = monthly.where(~is_boundary).unionByName(merged)
    return segments.select(
        "zone",
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        (F.col("low") + (F.col("high") - F.col("low")) / 2).alias("price"),
    )


def _merge_segments_greedily(segments: DataFrame, max_price_range: float) -> DataFrame:
    """Merge contiguous segments per zone and block in time order, up to ``max_price_range``."""

    def merge_batch(rows: pd.DataFrame) -> pd.DataFrame:
        prev_rows = rows.shift()
        same_block = (rows["zone"] == prev_rows["zone"]) & (
            rows["block"] == prev_rows["block"]
        )
        is_contiguous = (same_block & (rows["start"] == prev_rows["end"])).tolist()
        offsets = []
        min_price = math.inf
        max_price = -math.inf
        for index, (low, high) in enumerate(
            zip(rows["low"], rows["high"], strict=True)
        ):
            min_price = min(min_price, low)
            max_price = max(max_price, high)
            if max_price - min_price > max_price_range or not is_contiguous[index]:
                offsets.append(index)
                min_price, max_price = low, high
        return rows.iloc[offsets].assign(
            end=np.maximum.reduceat(rows["end"].to_numpy(), offsets),
            low=np.minimum.reduceat(rows["low"].to_numpy(), offsets),
            high=np.maximum.reduceat(rows["high"].to_numpy(), offsets),
        )

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for batch in batches:
            merged = merge_batch(pd.concat([*pending, batch], ignore_index=True))
            pending = [merged.iloc[-1:]]
            yield merged.iloc[:-1]
        yield from pending

    sorted_segments = segments.repartition("zone", "block").sortWithinPartitions(
        "zone", "start"
    )
    return sorted_segments.mapInPandas(merge_partition, segments.schema)

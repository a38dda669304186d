"""Point-in-time price history, and detection of calls made stale by later downloads.

The number of downloads per point is unbounded, so a skewed key is never sorted in a single task.
Its downloads are range-partitioned into chunks of similar size (the ``stretch`` column) and sorted
within each chunk. Only per-chunk summaries are combined across chunks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.clock import local_date, utc_date
from spotgrid.functions.windows import preceding_rows
from spotgrid.market import OSLO, Market
from spotgrid.operators.orders import calls_to_orders, order_days
from spotgrid.operators.points import ZONE_DAY_KEYS, get_latest_prices, usable_points
from spotgrid.operators.tuning import broadcast_if_few
from spotgrid.operators.wanted import WantedDays
from spotgrid.workspace import checkpoint, materialize

POINT_KEYS = ["zone", "ts"]
_DOWNLOAD_COLUMNS = ["fetched_at", "price"]

# Skew threshold: a single task sorts this many rows in well under a second.
MAX_DAY_ROWS = 100_000


def price_versions(points: DataFrame, max_day_rows: int = MAX_DAY_ROWS) -> DataFrame:
    """Return the numbered versions of each price, with ``known_from`` and ``known_to``.

    An unchanged price does not create a new version; reverting to an earlier price does. An initial
    count finds skewed zone-days with more than ``max_day_rows`` rows. Only those are processed in
    chunks; all others need a single shuffle.
    """
    valid_points = usable_points(points).withColumn("day", utc_date("ts"))
    skewed_days = checkpoint(
        valid_points.groupBy("zone", "day")
        .count()
        .filter(F.col("count") > max_day_rows)
    )
    skewed_count = skewed_days.count()
    if skewed_count == 0:
        return _build_versions(valid_points, POINT_KEYS)
    skewed_days = broadcast_if_few(skewed_days, skewed_count)
    unskewed_versions = _build_versions(
        valid_points.join(skewed_days, ["zone", "day"], "left_anti"), POINT_KEYS
    )
    return unskewed_versions.unionByName(
        _build_versions_by_chunk(
            valid_points.join(skewed_days, ["zone", "day"], "left_semi")
        )
    )


def get_prices_as_of_calls(
    calls: DataFrame, points: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Return the published prices for each call's zones and date range, as of its ``called_at``."""
    requested, downloads = _get_requested_prices(calls, points, market)
    still_current = requested.filter("fetched_at <= called_at")
    superseded = _join_downloads_as_of(requested, downloads).filter("known IS NOT NULL")
    return still_current.select(
        "call_id", *POINT_KEYS, "price", "fetched_at"
    ).unionByName(
        superseded.select("call_id", *POINT_KEYS, "known.price", "known.fetched_at")
    )


def find_stale_calls(
    calls: DataFrame, points: DataFrame, market: Market = OSLO
) -> DataFrame:
    """Return the calls with prices added or changed since call time, along with change metrics."""
    known_price = F.col("known.price")
    return (
        _join_downloads_as_of(*_get_requested_prices(calls, points, market))
        .filter(~known_price.eqNullSafe(F.col("price")))
        .groupBy("call_id")
        .agg(
            F.count_if(known_price.isNull()).alias("added_points"),
            F.count(known_price).alias("changed_points"),
            F.min("ts").alias("first_ts"),
            F.max(F.abs(F.col("price") - known_price)).alias("max_change"),
        )
    )


def _in_stretches(timeline: DataFrame, *order: str) -> DataFrame:
    """Range-partition by the point keys and ``order``, and add the partition ID as ``stretch``."""
    partitioned = timeline.repartitionByRange(*POINT_KEYS, *order)
    return materialize(partitioned.withColumn("stretch", F.spark_partition_id()))


def _downloads(valid_points: DataFrame) -> DataFrame:
    return valid_points.groupBy(*POINT_KEYS, "fetched_at").agg(
        F.max("price").alias("price")
    )


def _build_versions(valid_points: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the highest price per download, drop consecutive duplicates, and number the versions."""
    fetch_window = Window.partitionBy(*keys).orderBy("fetched_at", "price")
    return (
        valid_points.withColumn("next_at", F.lead("fetched_at").over(fetch_window))
        .filter("next_at IS DISTINCT FROM fetched_at")
        .withColumn("last_price", F.lag("price").over(fetch_window))
        .filter("last_price IS DISTINCT FROM price")
        .select(
            *keys,
            F.row_number().over(fetch_window).alias("version_no"),
            "price",
            F.col("fetched_at").alias("known_from"),
            F.lead("fetched_at").over(fetch_window).alias("known_to"),
        )
    )


def _build_versions_by_chunk(valid_points: DataFrame) -> DataFrame:
    """Build versions within each chunk, then renumber them across chunks using chunk summaries."""
    keys = [*POINT_KEYS, "stretch"]
    version_no = F.col("version_no")
    chunk_versions = materialize(
        _build_versions(_in_stretches(_downloads(valid_points), "fetched_at"), keys)
    )
    chunk_window = Window.partitionBy(*POINT_KEYS).orderBy("stretch")
    later_chunks = preceding_rows(
        Window.partitionBy(*POINT_KEYS).orderBy(F.desc("stretch"))
    )
    # A chunk's first version is a duplicate if its price equals the previous chunk's last price.
    is_continuation = F.lag("closing").over(chunk_window).eqNullSafe(F.col("opening"))
    new_version_count = F.col("count") - F.col("continues").cast("int")
    first_change_at = F.when(F.col("continues"), F.col("second_at")).otherwise(
        F.col("first_at")
    )
    chunk_summaries = (
        chunk_versions.groupBy(*keys)
        .agg(
            F.count("*").alias("count"),
            F.min_by("price", version_no).alias("opening"),
            F.max_by("price", version_no).alias("closing"),
            F.min("known_from").alias("first_at"),
            F.min("known_to").alias("second_at"),
        )
        .withColumn("continues", is_continuation)
        .withColumn(
            "offset", F.sum(new_version_count).over(chunk_window) - F.col("count")
        )
        .withColumn("next_change", F.min(first_change_at).over(later_chunks))
    )
    return (
        chunk_versions.join(chunk_summaries, keys)
        .filter((version_no > 1) | ~F.col("continues"))
        .select(
            *POINT_KEYS,
            (version_no + F.col("offset")).cast("int").alias("version_no"),
            "price",
            "known_from",
            F.coalesce("known_to", "next_change").alias("known_to"),
        )
    )


def _get_requested_prices(
    calls: DataFrame, points: DataFrame, market: Market
) -> tuple[DataFrame, DataFrame]:
    """Return the latest prices in each call's range, and the underlying downloads.

    The points are scanned once. ``first_at`` is the time a point was first downloaded.
    """
    call_days = order_days(calls_to_orders(calls)).select(
        "call_id", "called_at", *ZONE_DAY_KEYS
    )
    day_filter = WantedDays(call_days, market)
    downloads = materialize(
        usable_points(day_filter.prune(points)).select(*POINT_KEYS, *_DOWNLOAD_COLUMNS)
    )
    latest_prices = get_latest_prices(downloads, F.min("fetched_at").alias("first_at"))
    requested = day_filter.join(
        call_days, latest_prices.withColumn("delivery_date", local_date("ts", market))
    )
    return materialize(requested.drop("delivery_date")), downloads


def _join_downloads_as_of(requested: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return requested prices fetched after their call, with the call-time download as ``known``.

    This is a sort-based as-of join: calls and downloads are unioned into one timeline per point, so
    the cost grows with their sum rather than their product. A call made before a point's first
    download has no match, so a timeline is built only for points requested between two downloads.
    """
    unmatched = requested.filter("called_at < first_at").select(
        "call_id", *POINT_KEYS, "price"
    )
    call_events = requested.filter(
        "first_at <= called_at AND called_at < fetched_at"
    ).select("call_id", *POINT_KEYS, "price", F.col("called_at").alias("at"))
    candidates = downloads.join(
        checkpoint(call_events.select(*POINT_KEYS).distinct()), POINT_KEYS, "left_semi"
    )
    download_events = _downloads(candidates).select(
        *POINT_KEYS,
        F.col("fetched_at").alias("at"),
        F.struct(*_DOWNLOAD_COLUMNS).alias("known"),
    )
    timeline = call_events.unionByName(download_events, allowMissingColumns=True)
    # Downloads have a null call_id, so they sort before calls with the same timestamp.
    timeline = _in_stretches(timeline, "at", "call_id")
    earlier_chunks = preceding_rows(Window.partitionBy(*POINT_KEYS).orderBy("stretch"))
    chunk_seeds = (
        timeline.groupBy(*POINT_KEYS, "stretch")
        .agg(F.max("known").alias("closing"), F.count("call_id").alias("questions"))
        .withColumn("opening", F.max("closing").over(earlier_chunks))
        .filter("questions > 0 AND opening IS NOT NULL")
    )
    running_window = Window.partitionBy(*POINT_KEYS, "stretch").orderBy("at")
    return (
        timeline.withColumn("known", F.max("known").over(running_window))
        .filter("call_id IS NOT NULL")
        .join(chunk_seeds.hint("merge"), [*POINT_KEYS, "stretch"], "left")
        .select(
            "call_id",
            *POINT_KEYS,
            "price",
            F.coalesce("known", "opening").alias("known"),
        )
        .unionByName(unmatched, allowMissingColumns=True)
    )

"""Streaming jobs that process fetch log entries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.analytics.quality import count_points_by_fetch
from spotgrid.functions.clock import utc_date
from spotgrid.functions.dates import month_start
from spotgrid.market import OSLO, Market
from spotgrid.operators.spans import merge_spans, merge_spans_by_block
from spotgrid.sinks.batch_table import BatchTable
from spotgrid.streaming.job import StreamJob
from spotgrid.workspace import checkpoint, run_concurrently

# A 404 is a valid "no data" response. Any other status, or no response at all, is a failure.
NON_FAILURE_STATUSES = (200, 404)
OUTAGE_GAP = timedelta(minutes=30)


class FetchLog:
    """Log entries deduplicated by ``fetch_id`` and partitioned by UTC fetch month."""

    SCHEMA = (
        "fetch_id bigint, zone string, start_date date, end_date date, fetched_at timestamp, "
        "status int, fetch_month date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, self.SCHEMA, F.col("fetch_month"))

    def add(self, entries: DataFrame, batch_id: str) -> DataFrame:
        """Append and return the new entries. A retried batch returns the same entries."""
        entries = entries.withColumn("fetch_month", month_start(utc_date("fetched_at")))
        existing = self.table.read(self.table.partitions_of(entries))
        new_entries = (
            entries.select(existing.columns)
            .distinct()
            .join(existing, "fetch_id", "left_anti")
        )
        self.table.append(new_entries, batch_id)
        return self.table.change(batch_id).written


class FetchReceiptsJob(StreamJob):
    """Maintains ``receipts``: statistics on each successful fetch's points in its requested range.

    A log entry and its points may arrive in either order, with any delay between them. Points are
    pre-aggregated by fetch and day to reduce the data volume before anything is stored or joined.
    """

    COUNTS = (
        "point_rows bigint, blank_rows bigint, first_ts timestamp, last_ts timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str, market: Market = OSLO) -> None:
        super().__init__(folder)
        self.receipts = BatchTable(
            spark,
            f"{folder}/fetch_receipts",
            f"fetch_id bigint, zone string, {self.COUNTS}, fetch_month date",
            F.col("fetch_month"),
        )
        self._tallies = BatchTable(
            spark,
            f"{folder}/tallies",
            f"fetch_id bigint, delivery_date date, {self.COUNTS}",
        )
        self._log = FetchLog(spark, f"{folder}/successes")
        self._market = market

    @staticmethod
    def interleave(fetches: DataFrame, points: DataFrame) -> DataFrame:
        """Union the fetch and point streams into the job's single input stream."""
        return fetches.unionByName(points, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        point_counts = count_points_by_fetch(
            batch_df.filter("ts IS NOT NULL"), self._market
        )
        new_entries, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._log.add(batch_df.filter("status = 200"), batch_id),
            lambda: self._tallies.append(point_counts, batch_id),
        )
        new_counts = self._tallies.change(batch_id).written
        affected_ids = new_entries.select("fetch_id").union(
            new_counts.select("fetch_id")
        )
        self.receipts.upsert(
            checkpoint(self._receipts_of(affected_ids)), batch_id, ["fetch_id"]
        )

    def _receipts_of(self, fetch_ids: DataFrame) -> DataFrame:
        # If IDs increase over time, this range filter lets scans skip the files of older fetches.
        min_id, max_id = fetch_ids.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        in_id_range = F.col("fetch_id").between(min_id, max_id)
        return (
            self._log.table.read()
            .filter(in_id_range)
            .join(fetch_ids, "fetch_id", "left_semi")
            .join(self._tallies.read().filter(in_id_range), "fetch_id")
            .filter("delivery_date >= start_date AND delivery_date < end_date")
            .groupBy("fetch_id", "zone", "fetch_month")
            .agg(
                F.sum("point_rows").alias("point_rows"),
                F.sum("blank_rows").alias("blank_rows"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )


class OutageJob(StreamJob):
    """Sessionizes each zone's failed fetches into outages; a late failure may merge two outages.

    Stored outages are split at month boundaries, so a batch rewrites only the affected partitions.
    """

    SCHEMA = (
        "zone string, fetch_month date, valid_from timestamp, valid_to timestamp, "
        "failures bigint, auth_failures bigint"
    )
    COUNTS = {"failures": F.sum, "auth_failures": F.sum}

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = OUTAGE_GAP
    ) -> None:
        super().__init__(folder)
        self._log = FetchLog(spark, f"{folder}/failures")
        self._pieces = BatchTable(
            spark, f"{folder}/outages", self.SCHEMA, F.col("fetch_month")
        )
        self._gap = max_gap

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        failed = batch_df.filter(
            F.isnull("status") | ~F.col("status").isin(*NON_FAILURE_STATUSES)
        )
        self._pieces.merge(self._log.add(failed, batch_id), batch_id, self._extend)

    def outages(self) -> DataFrame:
        """Return all outages so far, with their first and last failure times and failure counts."""
        merged = merge_spans_by_block(
            self._pieces.read(), ["zone"], "fetch_month", self.COUNTS, max_gap=self._gap
        )
        return merged.withColumnsRenamed(
            {"valid_from": "first_at", "valid_to": "last_at"}
        )

    def _extend(self, existing: DataFrame, failures: DataFrame) -> DataFrame:
        # Failures in the same gap-sized time bucket always belong to the same outage, so a burst
        # is pre-aggregated before the shuffle and reaches the sort as a single row.
        time_bucket = F.floor(F.unix_seconds("fetched_at") / self._gap.total_seconds())
        new_spans = failures.groupBy("zone", "fetch_month", time_bucket).agg(
            F.min("fetched_at").alias("valid_from"),
            F.max("fetched_at").alias("valid_to"),
            F.count("*").alias("failures"),
            F.count_if(F.col("status") == 401).alias("auth_failures"),
        )
        spans = existing.unionByName(new_spans.select(existing.columns))
        return merge_spans(
            spans, ["zone", "fetch_month"], self.COUNTS, max_gap=self._gap
        )

"""Incremental, resumable downloads into a landing folder through a pluggable fetcher.

A fetcher maps a DataFrame of requests to a DataFrame of responses, so downloads run on the
executors. :mod:`spotgrid.sources.services` has the fetchers for the live services.
"""

import functools
import math
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.functions.clock import utc_date
from spotgrid.functions.dates import month_start, roll_back_weekend
from spotgrid.functions.numbers import is_finite
from spotgrid.market import OSLO, Market
from spotgrid.operators.bundles import estimate_sort_partitions
from spotgrid.operators.orders import filter_valid_ranges
from spotgrid.operators.points import (
    zone_day_bundle_spec,
    day_points,
    latest_price_bundle_spec,
    explode_day_bundles,
    with_day_time,
)
from spotgrid.operators.tuning import broadcast_if_few
from spotgrid.sinks.batch_table import BatchTable
from spotgrid.sinks.files import (
    AppendOnlyTable,
    MarkerFolder,
    VersionedOutput,
    rename_text_files,
)
from spotgrid.sources.sdmx import decode_rates, validate_payloads
from spotgrid.workspace import checkpoint, materialize, create_small_df

# (zone, month_start) -> PriceDownloads.REPLY_SCHEMA, with one row per point. A row with a null ts
# carries only the status and is required for a response without points. A null status means that
# no response was received.
PriceFetcher = Callable[[DataFrame], DataFrame]

# Rows with start_date and end_date, both inclusive -> the same rows with status and body.
RateFetcher = Callable[[DataFrame], DataFrame]

# Status of a zone-month that was not requested because the zone has no area code.
NO_AREA_STATUS = 0

ZONE_MONTH_KEY = ["zone", "month_start"]
_RESPONSE_KEY = [*ZONE_MONTH_KEY, "wave"]
# A batch of this size takes a few minutes against a live service.
ZONE_MONTHS_PER_BATCH = 1000
# Responses read from a table are not rate limited, so their batches can be large.
STORED_ZONE_MONTHS_PER_BATCH = 50_000_000
# Smaller downloads are still split into this many batches, unless the batches would be tiny.
_MIN_BATCHES = 4
_SMALL_DOWNLOAD_SIZE = 6


def explode_required_months() -> Column:
    """Explode an order into one ``month_start`` row per calendar month that it overlaps."""
    last_day = F.date_sub("end_date", 1)
    months = F.sequence(month_start("start_date"), last_day, F.expr("INTERVAL 1 MONTH"))
    return F.explode(months).alias("month_start")


def explode_required_years(market: Market = OSLO) -> Column:
    """Explode a date range into each ``fetch_year`` it needs rates from, including the lookback."""
    lookback_start = F.date_sub(
        roll_back_weekend("start_date"), market.rate_lookback_days
    )
    return F.explode(F.sequence(F.year(lookback_start), F.year("end_date"))).alias(
        "fetch_year"
    )


def get_required_zone_months(orders_df: DataFrame) -> DataFrame:
    """Return the distinct zone-months that the orders overlap."""
    return orders_df.select("zone", explode_required_months()).distinct()


def get_required_rate_years(calls_df: DataFrame, market: Market = OSLO) -> DataFrame:
    """Return the distinct ``fetch_year`` values needed by calls that convert to NOK."""
    return (
        filter_valid_ranges(calls_df)
        .filter("convert_to_nok")
        .select(explode_required_years(market))
        .distinct()
    )


def get_covered_rate_years(rates_df: DataFrame) -> DataFrame:
    """Return every ``fetch_year`` from a rate table's first date to its last."""
    years = F.sequence(F.year(F.min("rate_date")), F.year(F.max("rate_date")))
    return rates_df.agg(years.alias("years")).select(
        F.explode("years").alias("fetch_year")
    )


def make_archive_fetcher(points_df: DataFrame, market: Market = OSLO) -> PriceFetcher:
    """Create a fetcher that serves the latest price per timestamp from archived points.

    The archive is materialized on first use and shared by all batches. It has rows at zone-day
    grain, sorted by month, so each batch can skip the months that it does not need.
    """

    @functools.cache
    def load_archive() -> DataFrame:
        archive_df = day_points(
            points_df.filter(is_finite("price")), market
        ).withColumns(
            {"month_start": month_start("delivery_date"), "points": F.size("time")}
        )
        return materialize(archive_df.sortWithinPartitions("month_start"))

    def fetch(zone_months_df: DataFrame) -> DataFrame:
        stats_df = zone_months_df.agg(
            F.count("*"), F.min("month_start"), F.max("month_start")
        )
        count, *month_bounds = stats_df.first()
        in_range_df = load_archive().filter(F.col("month_start").between(*month_bounds))
        days_df = in_range_df.join(
            broadcast_if_few(zone_months_df, count), ZONE_MONTH_KEY, "left_semi"
        )
        num_partitions = estimate_sort_partitions(
            days_df, days_df.agg(F.sum("points")).first()[0] or 0
        )
        prices_df = explode_day_bundles(
            latest_price_bundle_spec(),
            days_df.repartition(num_partitions, *ZONE_MONTH_KEY),
        ).select(
            "zone",
            month_start("delivery_date").alias("month_start"),
            "ts",
            "price",
            "fetched_at",
        )
        responses_df = prices_df.unionByName(zone_months_df, allowMissingColumns=True)
        return responses_df.withColumn("status", F.lit(200))

    return fetch


def raise_if_failed(report_df: DataFrame) -> None:
    """Raise a ``ConnectionError`` listing the first few failed downloads, if the report has any."""
    failed_df = report_df.filter("outcome = 'failed'").drop("outcome")
    if count := failed_df.count():
        sample_rows = (
            row.asDict() for row in failed_df.orderBy(*failed_df.columns).take(3)
        )
        examples = [
            {name: str(row[name]) for name in row if row[name]} for row in sample_rows
        ]
        raise ConnectionError(f"{count} downloads failed, among them {examples}")


class PriceDownloads:
    """A single-writer landing folder for price downloads by zone and month.

    Each download batch, identified by the ``wave`` column, is appended to both tables without
    reading earlier batches, so the cost per batch stays constant as the folder grows.

    Attributes:
        replies: The service's responses, as received.
        progress: A summary of every zone-month download, including failed ones.
    """

    REPLY_SCHEMA = (
        "zone string, month_start date, status int, ts timestamp, price double, "
        "fetched_at timestamp"
    )
    PROGRESS_SCHEMA = (
        "zone string, month_start date, outcome string, points bigint, first_ts timestamp, "
        "last_ts timestamp, min_price double, max_price double, status int"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_table(name: str, schema: str) -> AppendOnlyTable:
            return AppendOnlyTable(
                spark, f"{folder}/{name}", f"{schema}, landed_on date, wave int"
            )

        self.replies = make_table("replies", self.REPLY_SCHEMA)
        self.progress = make_table("progress", self.PROGRESS_SCHEMA)
        self._refreshes = MarkerFolder(spark, f"{folder}/refreshes")

    def download(
        self,
        requested_df: DataFrame,
        fetcher: PriceFetcher,
        wave_size: int = ZONE_MONTHS_PER_BATCH,
        with_status: bool = False,
        refresh: str | None = None,
    ) -> DataFrame:
        """Fetch the pending zone-months in ``requested_df`` and report on all requested ones.

        The requested zone-months must be distinct. They are fetched in batches of up to roughly
        ``wave_size``, so an interruption loses only the batch in progress. A zone-month is pending
        until a successful response has been landed after its last day.

        The ``outcome`` reflects the latest download, regardless of what was landed before: ``ok``,
        ``no_data``, ``failed``, or ``no_area`` if the zone has no area code. ``with_status`` adds
        that download's ``status``, which distinguishes a rejected token from an outage.

        The service may correct a month long after it ends. Given a ``refresh`` name, only responses
        landed since that name was first used count, so completed zone-months are fetched again and
        repeating the call resumes an interrupted run. A failure leaves the earlier response in place.
        """
        landed_batches = self.replies.batches()
        for batch_id in landed_batches.keys() - self.progress.batches().keys():
            self._record(self.replies.read([batch_id]), batch_id)
        is_complete = F.expr(
            "outcome IN ('ok', 'no_data') AND landed_on > last_day(month_start)"
        )
        if refresh is not None:
            if not self._refreshes.has(_refresh_marker_name(refresh)):
                self._refreshes.write(
                    _refresh_marker_name(refresh), str(len(landed_batches))
                )
            is_complete &= self._is_since(refresh)
        pending_df = requested_df.join(
            self.progress.read().filter(is_complete), ZONE_MONTH_KEY, "left_anti"
        )
        for batch_id, batch_df in enumerate(
            _split_into_batches(pending_df, wave_size), len(landed_batches)
        ):
            audit_cols = {
                "landed_on": utc_date(F.current_timestamp()),
                "wave": F.lit(batch_id),
            }
            responses_df = (
                fetcher(batch_df)
                .withColumns(audit_cols)
                .sortWithinPartitions(*ZONE_MONTH_KEY, "ts")
            )
            self._record(self.replies.append(responses_df, batch_id), batch_id)
        progress_df = self.progress.read().filter(
            is_complete | (F.col("wave") >= len(landed_batches))
        )
        report_df = requested_df.join(
            _get_latest_progress(progress_df).drop("landed_on", "wave"),
            ZONE_MONTH_KEY,
            "left",
        )
        report_df = report_df.fillna({"outcome": "failed", "points": 0})
        return report_df if with_status else report_df.drop("status")

    def points(self, requested_df: DataFrame | None = None) -> DataFrame:
        """Return each zone-month's latest successful response in the ``price_points`` schema.

        Earlier responses are excluded entirely. The service omits a price that repeats the previous
        one, so a correction may consist of removing a point.

        If ``requested_df`` is given, only the batches containing its zone-months are read, however
        large the folder is. The result also includes the other current responses in those batches.
        """
        successful_df = self._answers()
        latest_df = _get_latest_progress(successful_df)
        required_df = (
            latest_df
            if requested_df is None
            else latest_df.join(requested_df, ZONE_MONTH_KEY, "left_semi")
        )
        points_df = self._delivered(required_df)
        superseded_df = successful_df.join(latest_df, _RESPONSE_KEY, "left_anti")
        if count := superseded_df.count():
            points_df = points_df.join(
                broadcast_if_few(superseded_df, count), _RESPONSE_KEY, "left_anti"
            )
        fetch_id = F.xxhash64(*ZONE_MONTH_KEY, "fetched_at").alias("fetch_id")
        return points_df.select("zone", "ts", "price", fetch_id, "fetched_at")

    def corrections(self, refresh: str) -> DataFrame:
        """Compare the latest responses since a refresh began with the latest ones before it.

        Returns one row per differing ``zone`` and ``ts``, with ``old_price``, ``new_price`` and the
        ``change``: ``added``, ``changed`` or ``withdrawn``. Only zone-months with both an old and a
        new response are compared.
        """
        successful_df = self._answers()
        is_new = self._is_since(refresh)
        old_df = _get_latest_progress(successful_df.filter(~is_new))
        new_df = _get_latest_progress(successful_df.filter(is_new))
        matched_df = old_df.join(
            new_df.withColumnRenamed("wave", "new_wave"), ZONE_MONTH_KEY
        )
        matched_df = checkpoint(
            matched_df.selectExpr(
                *ZONE_MONTH_KEY, "explode(array(wave, new_wave)) AS wave"
            )
        )
        change_sql = """CASE WHEN old_price IS NULL THEN 'added'
            WHEN new_price IS NULL THEN 'withdrawn' ELSE 'changed' END"""
        price = F.col("price")
        keys_df = broadcast_if_few(matched_df, matched_df.count())
        price_cols = {
            "old_price": F.when(~is_new, price),
            "new_price": F.when(is_new, price),
        }
        prices_df = (
            self._delivered(matched_df)
            .join(keys_df, _RESPONSE_KEY, "left_semi")
            .withColumns(price_cols)
        )
        bundle_spec = zone_day_bundle_spec(old_price=np.maximum, new_price=np.maximum)
        return (
            explode_day_bundles(
                bundle_spec, bundle_spec.bundle(with_day_time(prices_df))
            )
            .select("zone", "ts", *price_cols)
            .filter("old_price IS DISTINCT FROM new_price")
            .withColumn("change", F.expr(change_sql))
        )

    def _answers(self) -> DataFrame:
        return (
            self.progress.read()
            .filter("outcome IN ('ok', 'no_data')")
            .select(_RESPONSE_KEY)
        )

    def _delivered(self, response_keys_df: DataFrame) -> DataFrame:
        """Read all points from the batches that contain the given responses."""
        (batch_ids,) = response_keys_df.agg(F.collect_set("wave")).first()
        return self.replies.read(sorted(batch_ids)).filter(
            "status = 200 AND ts IS NOT NULL"
        )

    def _is_since(self, refresh: str) -> Column:
        if not self._refreshes.has(_refresh_marker_name(refresh)):
            raise LookupError(
                f"{self._refreshes.path} has no refresh named {refresh!r}"
            )
        return F.col("wave") >= int(self._refreshes.read(_refresh_marker_name(refresh)))

    def _record(self, responses_df: DataFrame, batch_id: int) -> None:
        outcome_sql = f"""CASE WHEN status = {NO_AREA_STATUS} THEN 'no_area'
            WHEN status = 200 AND points > 0 THEN 'ok'
            WHEN status IN (200, 404) THEN 'no_data' ELSE 'failed' END"""
        summary_df = responses_df.groupBy(*ZONE_MONTH_KEY, "landed_on", "wave").agg(
            F.max("status").alias("status"),
            F.count("ts").alias("points"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        self.progress.append(
            summary_df.withColumn("outcome", F.expr(outcome_sql)), batch_id
        )


def _refresh_marker_name(refresh: str) -> str:
    return f"first-wave-of-{quote(refresh, safe='')}"


def _get_latest_progress(progress_df: DataFrame) -> DataFrame:
    """Return the row from the latest batch for each zone-month."""
    row = F.struct(
        *(name for name in progress_df.columns if name not in ZONE_MONTH_KEY)
    )
    latest_df = progress_df.groupBy(ZONE_MONTH_KEY).agg(
        F.max_by(row, "wave").alias("row")
    )
    return latest_df.select(*ZONE_MONTH_KEY, "row.*")


def _split_into_batches(
    zone_months_df: DataFrame, wave_size: int
) -> Iterator[DataFrame]:
    """Split zone-months into batches, materialized once so that each reads only its own files.

    Batches are range-partitioned by month, so a scan of some months can skip the data landed for
    the others.
    """
    zone_months_df = checkpoint(zone_months_df)
    if count := zone_months_df.count():
        num_batches = max(
            math.ceil(count / wave_size),
            min(math.ceil(count / _SMALL_DOWNLOAD_SIZE), _MIN_BATCHES),
        )
        partitioned_df = zone_months_df.repartitionByRange(
            num_batches, "month_start", "zone"
        )
        batched_df = materialize(
            partitioned_df.withColumn("wave", F.spark_partition_id()), "wave"
        )
        yield from (
            batched_df.filter(F.col("wave") == batch_id).drop("wave")
            for batch_id in range(num_batches)
        )


class RateDownloads:
    """A landing folder for the rate service's JSON responses, with one file per year.

    The year and landing date are encoded in the file path, so both are preserved when copying.

    Attributes:
        rejected: Every response that failed validation, with the ``reason``.
    """

    PAYLOAD_SCHEMA = "fetch_year int, landed_on date, status int, body string"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._downloads = VersionedOutput(spark, folder)
        self.rejected = BatchTable(
            spark, f"{folder}/rejected", f"{self.PAYLOAD_SCHEMA}, reason string"
        )

    def download(
        self, requested_df: DataFrame, fetcher: RateFetcher, again: bool = False
    ) -> DataFrame:
        """Fetch the pending years among distinct ``fetch_year`` rows and report on all of them.

        Each requested year gets the ``status`` of its latest download, any rejection ``reason``,
        and an ``outcome``: ``ok``, ``no_data`` for a 404, or ``failed``. A year is pending until it
        gets an ``ok`` or ``no_data`` response after it has ended. To pick up revised rates, ``again``
        refetches every requested year; there are too few years for this to need to be resumable.
        """
        successful_df = self.payloads().union(
            self.rejected.read().filter("status = 404").drop("reason")
        )
        successful_df = successful_df.filter("year(landed_on) > fetch_year").filter(
            F.lit(not again)
        )
        completed_df = successful_df.groupBy("fetch_year").agg(
            F.min("status").alias("status")
        )
        ranges_df = requested_df.join(
            completed_df, "fetch_year", "left_anti"
        ).selectExpr(
            "fetch_year",
            "make_date(fetch_year, 1, 1) AS start_date",
            "make_date(fetch_year, 12, 31) AS end_date",
        )
        responses_df = fetcher(ranges_df).withColumn(
            "landed_on", utc_date(F.current_timestamp())
        )
        responses_df = materialize(validate_payloads(responses_df))
        self.rejected.append(responses_df.filter("NOT accepted"), uuid.uuid4().hex)
        accepted_df = responses_df.filter("accepted").select(
            "fetch_year", "landed_on", "body"
        )
        with self._downloads.new() as folder:
            accepted_df.write.partitionBy("fetch_year", "landed_on").text(folder)
            rename_text_files(self._spark, folder, "json")
        previous_df = completed_df.selectExpr(
            "fetch_year", "status", "string(NULL)", "status = 200"
        )
        latest_df = responses_df.select(
            "fetch_year", "status", "reason", "accepted"
        ).union(previous_df)
        outcome_sql = "CASE WHEN accepted THEN 'ok' WHEN status = 404 THEN 'no_data' ELSE 'failed' END"
        report_df = requested_df.join(latest_df, "fetch_year", "left")
        return report_df.selectExpr(
            "fetch_year", f"{outcome_sql} AS outcome", "status", "reason"
        )

    def payloads(self) -> DataFrame:
        """Return the latest response for each landed year."""
        folders = self._downloads.newest_partitions("fetch_year")
        if not folders:
            return create_small_df(self._spark, self.PAYLOAD_SCHEMA, [])
        path_pattern = r"/fetch_year=(\d+)/landed_on=([^/]+)/[^/]*$"
        reader = self._spark.read.schema("body string")
        return reader.text(folders, wholetext=True, recursiveFileLookup=True).select(
            F.regexp_extract("_metadata.file_path", path_pattern, 1)
            .cast("int")
            .alias("fetch_year"),
            F.regexp_extract("_metadata.file_path", path_pattern, 2)
            .cast("date")
            .alias("landed_on"),
            F.lit(200).alias("status"),
            "body",
        )

    def rates(self) -> DataFrame:
        """Return the rates in the landed files, each with the year that it was fetched for."""
        return decode_rates(self.payloads()).select("rate_date", "rate", "fetch_year")

    def daily_quotes(self) -> DataFrame:
        """Deduplicate :meth:`rates` by date, keeping the highest rate fetched for that date's year.

        A response may include dates from an adjacent year. Those are ignored, so that no rate
        depends on which other years have been fetched.
        """
        in_year_df = self.rates().filter("year(rate_date) = fetch_year")
        return in_year_df.groupBy("fetch_year", "rate_date").agg(
            F.max("rate").alias("rate")
        )

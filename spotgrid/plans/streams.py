"""Streaming jobs that replay the input tables. Each returns the output table it maintains."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.sources.tables import Tables
from spotgrid.streaming.fetches import FetchReceiptsJob, OutageJob
from spotgrid.streaming.prices import (
    HourlyPricesJob,
    LatestDaySummaryJob,
    NokFeedJob,
    PriceStoreJob,
)
from spotgrid.streaming.rates import DailyRatesJob
from spotgrid.streaming.replay import replay_as_stream
from spotgrid.streaming.serving import RequestServingJob
from spotgrid.workspace import output_folder


def stream_price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of price points into the price store, handling duplicates and corrections."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    job = PriceStoreJob(spark, folder, tables.catalog())
    job.catch_up(replay_as_stream(tables, "price_points", folder))
    return job.store.table.read().drop("copies")


def stream_hourly_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain filled hourly prices, updating them when late data or corrections arrive."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    job = HourlyPricesJob(spark, folder)
    job.catch_up(replay_as_stream(tables, "price_points", folder))
    return job.store.hours.read().select("zone", "ts", "price", "slots")


def stream_nok_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Produce a deduplicated feed of incoming prices converted to NOK/kWh."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    job = NokFeedJob(spark, folder, tables.read("fx_rates"))
    job.catch_up(replay_as_stream(tables, "price_points", folder))
    return job.feed.read()


def stream_last_day_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the minimum, maximum and mean price of each zone's latest delivery day."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    job = LatestDaySummaryJob(spark, folder)
    job.catch_up(replay_as_stream(tables, "price_points", folder))
    return job.board.read()


def stream_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests as they arrive, and return a receipt for each."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    points = tables.read("price_points")
    rates = tables.read("fx_rates")
    job = RequestServingJob(spark, folder, tables.catalog(), points, rates)
    job.catch_up(replay_as_stream(tables, "requests", folder))
    return job.receipts.read()


def stream_fx_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a gap-free daily exchange rate table from a stream of FX payloads."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    job = DailyRatesJob(spark, folder)
    job.catch_up(replay_as_stream(tables, "fx_payloads", folder))
    return job.daily.read()


def stream_fetch_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the data returned by each fetch, from the fetch log and price point streams."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    job = FetchReceiptsJob(spark, folder)
    fetches, points = (
        replay_as_stream(tables, name, folder)
        for name in ("price_fetches", "price_points")
    )
    job.catch_up(job.interleave(fetches, points))
    return job.receipts.read().drop("fetch_month")


def stream_outage_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the stream of failed fetches into outages per zone."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    job = OutageJob(spark, folder)
    job.catch_up(replay_as_stream(tables, "price_fetches", folder))
    return job.outages()

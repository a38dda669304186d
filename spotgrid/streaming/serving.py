"""Streaming job that serves typed price requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.api import prices_for_requests
from spotgrid.market import OSLO, Market
from spotgrid.operators.orders import find_rejected_requests
from spotgrid.operators.zones import Catalog
from spotgrid.sinks.batch_table import BatchTable
from spotgrid.streaming.job import StreamJob
from spotgrid.workspace import run_concurrently


class RequestServingJob(StreamJob):
    """Writes each request's result exactly once to ``prices`` or ``rejects``, with a receipt."""

    PRICES_SCHEMA = (
        "request_id bigint, zone string, ts timestamp, price double, unit string"
    )
    REJECTS_SCHEMA = "request_id bigint, error string, zones array<string>, start_ref string, end_ref string"
    RECEIPTS_SCHEMA = (
        "request_id bigint, error string, row_count bigint, priced_rows bigint, unit string, "
        "mean_price double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        points: DataFrame,
        rates: DataFrame,
        market: Market = OSLO,
    ) -> None:
        super().__init__(folder)
        self.prices = BatchTable(spark, f"{folder}/served_prices", self.PRICES_SCHEMA)
        self.rejects = BatchTable(
            spark, f"{folder}/served_rejects", self.REJECTS_SCHEMA
        )
        self.receipts = BatchTable(
            spark, f"{folder}/request_receipts", self.RECEIPTS_SCHEMA
        )
        self._catalog = catalog
        self._points = points
        self._rates = rates
        self._market = market

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        sources = (self._points, self._rates)
        config = (self._catalog, self._market)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.rejects.append(
                find_rejected_requests(batch_df, *config), batch_id
            ),
            lambda: self.prices.append(
                prices_for_requests(batch_df, *sources, *config), batch_id
            ),
        )
        self.receipts.append(self._receipts_of(batch_id), batch_id)

    def _receipts_of(self, batch_id: str) -> DataFrame:
        """Summarize a batch's output as one row per request, with its error or price statistics."""
        prices = self.prices.change(batch_id).written
        rejects = self.rejects.change(batch_id).written
        price_stats = prices.groupBy("request_id", "unit").agg(
            F.count("*").alias("row_count"),
            F.count("price").alias("priced_rows"),
            F.avg("price").alias("mean_price"),
        )
        receipts = price_stats.unionByName(rejects, allowMissingColumns=True)
        return receipts.fillna(0, ["row_count", "priced_rows"])

"""Streaming job that processes exchange rate service responses."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid import schemas
from spotgrid.operators.rates import rate_calendar
from spotgrid.sinks.batch_table import BatchTable
from spotgrid.sinks.rate_store import RateStore
from spotgrid.sources.sdmx import decode_rates, rejected_payloads
from spotgrid.streaming.job import StreamJob
from spotgrid.workspace import run_concurrently


class DailyRatesJob(StreamJob):
    """Maintains a forward-filled ``daily`` rate table and a ``quarantine`` of rejected responses.

    A new or revised rate also changes the forward-filled days after it. The table is small (one
    row per day), so it is rebuilt from the store of observed rates after every batch.
    """

    SCHEMA = "rate_date date, rate double, source_date date"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.store = RateStore(spark, f"{folder}/rate_store")
        self.daily = BatchTable(spark, f"{folder}/rate_calendar", self.SCHEMA)
        self.quarantine = BatchTable(
            spark,
            f"{folder}/rejected_payloads",
            f"{schemas.FX_PAYLOADS}, reason string",
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.quarantine.append(rejected_payloads(batch_df), batch_id),
            lambda: self.store.upsert(decode_rates(batch_df), batch_id),
        )
        self.daily.overwrite(rate_calendar(self.store.table.read()), batch_id)

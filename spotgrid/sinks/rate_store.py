"""Storage for current exchange rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.functions.clock import utc_date
from spotgrid.functions.dates import month_start
from spotgrid.operators.rates import get_latest_rates
from spotgrid.sinks.batch_table import BatchTable
from spotgrid.workspace import checkpoint


class RateStore:
    """One current rate per observation date. The result is independent of batch order."""

    SCHEMA = (
        "rate_date date, rate double, payload_id bigint, fetched_at timestamp, "
        "first_fetched_at timestamp"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, self.SCHEMA, sort_by=("rate_date",))

    def upsert(self, observations: DataFrame, batch_name: str) -> None:
        """Upsert a named batch of decoded observations."""
        self._merge(
            observations.withColumn("first_fetched_at", F.col("fetched_at")), batch_name
        )

    def upsert_by_month(self, observations: DataFrame) -> None:
        """Backfill observations in one batch per UTC month of ``fetched_at``, oldest first.

        Each batch name combines the month and a content hash. A restart therefore skips months
        that are already merged, unless they have since received new responses.
        """
        month = month_start(utc_date("fetched_at")).cast("string")
        first_fetched_at = F.min("fetched_at").alias("first_fetched_at")
        latest_df = checkpoint(
            get_latest_rates(
                observations.withColumn("month", month), first_fetched_at, by=("month",)
            )
        )
        digests_df = latest_df.groupBy("month").agg(
            F.hex(F.bit_xor(F.xxhash64(*latest_df.columns)))
        )
        for batch_month, digest in sorted(digests_df.collect()):
            self._merge(
                latest_df.filter(F.col("month") == batch_month),
                f"{batch_month}-{digest}",
            )

    def _merge(self, rates_df: DataFrame, batch_name: str) -> None:
        def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            first_fetched_at = F.min("first_fetched_at").alias("first_fetched_at")
            return get_latest_rates(
                existing_df.unionByName(updates_df.select(existing_df.columns)),
                first_fetched_at,
            )

        self.table.merge(rates_df, batch_name, merge_latest)

"""Jobs that decode, store, forward-fill and audit EUR/NOK rates from the rate service."""

from pyspark.sql import DataFrame, SparkSession

from spotgrid.analytics.rate_history import RateHistory
from spotgrid.operators import rates
from spotgrid.sinks.files import write_table
from spotgrid.sinks.rate_store import RateStore
from spotgrid.sources import sdmx
from spotgrid.sources.tables import Tables
from spotgrid.workspace import output_folder, run_concurrently


def payload_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each rate service response and write the rejected ones to ``payload_quarantine``."""
    payloads = Tables(spark, data_dir).read("fx_payloads")
    output_path = output_folder(spark, output_dir)
    write_table(sdmx.rejected_payloads(payloads), f"{output_path}/payload_quarantine")
    return sdmx.validate_payloads(payloads).select("payload_id", "accepted", "reason")


def sdmx_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the SDMX responses into one row per rate observation."""
    observations = sdmx.decode_rates(Tables(spark, data_dir).read("fx_payloads"))
    return observations.select("payload_id", "obs_index", "rate_date", "rate")


def daily_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``daily_rates``: each NOK call's forward-filled rates, from raw responses.

    Also writes ``payload_quarantine``, ``carried_days`` (days that used an earlier rate) and
    ``unconverted_calls`` (calls without a seed rate).
    """
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    payloads = tables.read("fx_payloads")
    calls = tables.read("price_calls")
    calendar = rates.RateCalendar(rates.get_latest_rates(sdmx.decode_rates(payloads)))
    seeds = rates.resolve_seed_rates(calls, calendar)
    daily_df = rates.daily_rates(seeds, calendar)
    written_df, *_ = run_concurrently(
        spark,
        lambda: write_table(daily_df, f"{output_path}/daily_rates"),
        lambda: write_table(
            rates.carried_days(daily_df), f"{output_path}/carried_days"
        ),
        lambda: write_table(
            seeds.filter("seed_date IS NULL"), f"{output_path}/unconverted_calls"
        ),
        lambda: write_table(
            sdmx.rejected_payloads(payloads), f"{output_path}/payload_quarantine"
        ),
    )
    return written_df


def fx_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the decoded rates into ``rate_store`` month by month, and return the stored table."""
    store = RateStore(spark, f"{output_folder(spark, output_dir)}/rate_store")
    store.upsert_by_month(
        sdmx.decode_rates(Tables(spark, data_dir).read("fx_payloads"))
    )
    return store.table.read()


def fx_seed_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each NOK call's seed rate; calls without one fall back to EUR/MWh."""
    seeds = rates.resolve_seed_rates(*Tables(spark, data_dir).calls_and_rates())
    return seeds.drop("start_date", "end_date")


def fx_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a NOK call had no published rate and used an earlier one."""
    calls, calendar = Tables(spark, data_dir).calls_and_rates()
    return rates.carried_days(
        rates.daily_rates(rates.resolve_seed_rates(calls, calendar), calendar)
    )


def fx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored rate table against the service's latest response for each date."""
    tables = Tables(spark, data_dir)
    observations = sdmx.decode_rates(tables.read("fx_payloads"))
    return rates.reconcile_rates(observations, tables.read("fx_rates"))


def currency_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full price history to NOK/kWh at each delivery day's as-of rate."""
    tables = Tables(spark, data_dir)
    return rates.convert_prices(tables.current_prices(), tables.calendar())


def fx_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each date's rate, with its validity interval."""
    return _load_rate_history(Tables(spark, data_dir)).versions()


def daily_rates_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each NOK call's forward-filled, point-in-time rates as of when the call was made."""
    tables = Tables(spark, data_dir)
    return _load_rate_history(tables).known_daily_rates(tables.read("price_calls"))


def conversion_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each call's days whose rate was later superseded, with the NOK price adjustment factor."""
    tables = Tables(spark, data_dir)
    return _load_rate_history(tables).restatements(tables.read("price_calls"))


def _load_rate_history(tables: Tables) -> RateHistory:
    return RateHistory(sdmx.decode_rates(tables.read("fx_payloads")))

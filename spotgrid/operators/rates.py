"""EUR/NOK rates: the forward-filled calendar, as-of lookups and the seed rate of a date range.

``rates`` always means ``(rate_date, rate)`` with at most one row per date; rows without a finite
rate are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions import ColumnOrName, to_column
from spotgrid.functions.clock import local_date
from spotgrid.functions.dates import (
    date_range_inclusive,
    date_range_exclusive,
    is_weekend,
    roll_back_weekend,
)
from spotgrid.functions.numbers import is_finite
from spotgrid.functions.prices import to_nok_kwh, unit_name
from spotgrid.market import OSLO, Market
from spotgrid.operators.orders import filter_valid_ranges
from spotgrid.operators.tuning import broadcast_if_few
from spotgrid.workspace import checkpoint

# Rates are quoted to four decimals, so differences below this tolerance are treated as equal.
RATE_TOLERANCE = 0.00005


def get_latest_rates(
    observations: DataFrame, *extra_aggs: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate decoded responses to one ``rate``, ``payload_id`` and ``fetched_at`` per date.

    Keeps the latest response, breaking ties by highest payload id and then highest rate.
    ``extra_aggs`` are additional aggregates and ``by`` lists additional grouping columns.
    """
    latest = F.max(F.struct("fetched_at", "payload_id", "rate"))
    fields = (latest[name].alias(name) for name in ("rate", "payload_id", "fetched_at"))
    return observations.groupBy(*by, "rate_date").agg(*fields, *extra_aggs)


def rate_calendar(rates: DataFrame) -> DataFrame:
    """Return ``(rate_date, rate, source_date)`` for every day from the first rate to the last.

    A day without a rate is forward-filled from ``source_date``, the latest earlier day with one.
    Years are filled in parallel; a year's last rate applies until the first rate of a later year.
    """
    day = F.col("source_date")
    observed_df = _filter_observed_rates(rates)
    year_starts = observed_df.groupBy(F.year(day)).agg(F.min(day).alias("opening"))
    next_date = F.coalesce(
        F.lead(day).over(Window.partitionBy(F.year(day)).orderBy(day)),
        F.array_min(F.filter("year_openings", lambda year_start: year_start > day)),
        F.date_add(day, 1),
    )
    return (
        observed_df.withColumn(
            "year_openings", year_starts.agg(F.collect_list("opening")).scalar()
        )
        .withColumn("next_date", next_date)
        .select(
            F.explode(date_range_exclusive(day, "next_date")).alias("rate_date"),
            "rate",
            day,
        )
    )


class RateCalendar:
    """Lookup table for the as-of rate of any day, built in a single pass over the rates only.

    The table has one row per year with rates, valid from that year's first rate until the next row
    starts. Each row holds one entry per day up to the year's last rate; later days use the last
    entry. Neither multi-year gaps in the rates nor the dates being looked up increase its size, so
    no statistics are needed on the lookup rows. It is broadcast unless the rates cover thousands
    of years.

    Attributes:
        entries: Total number of entries across all rows.
    """

    def __init__(self, rates: DataFrame) -> None:
        forward_fill_sql = """flatten(transform(quotes, (quote, place) -> array_repeat(quote,
            coalesce(datediff(get(quotes, place + 1).source_date, quote.source_date), 1))))"""
        yearly_df = checkpoint(
            _filter_observed_rates(rates)
            .groupBy(F.year("source_date"))
            .agg(
                F.sort_array(F.collect_list(F.struct("source_date", "rate"))).alias(
                    "quotes"
                )
            )
            .selectExpr(
                "unix_date(quotes[0].source_date) AS opening",
                f"{forward_fill_sql} AS entries",
            )
        )
        entry_counts = dict(
            yearly_df.select("opening", F.array_size("entries")).collect()
        )
        self.entries = sum(entry_counts.values())
        self._openings = sorted(entry_counts) or [0]
        self._years = broadcast_if_few(yearly_df, self.entries)

    def with_rate(self, df: DataFrame, day: ColumnOrName) -> DataFrame:
        """Add the latest ``rate`` on or before each row's ``day``, and its ``source_date``."""
        index = F.least(
            F.col("lookup_day") - F.col("opening"), F.array_size("entries") - 1
        )
        return (
            df.withColumn("lookup_day", F.unix_date(to_column(day)))
            .withColumn(
                "opening", F.expr(_binary_search_sql("lookup_day", self._openings))
            )
            .join(self._years, "opening", "left")
            .withColumns(
                {
                    name: F.get("entries", index)[name]
                    for name in ("rate", "source_date")
                }
            )
            .drop("lookup_day", "opening", "entries")
        )

    def with_seed(self, ranges: DataFrame, market: Market = OSLO) -> DataFrame:
        """Add each range's initial rate as ``anchor_date``, ``seed_date`` and ``seed_rate``.

        The anchor is ``start_date``, rolled back to Friday on a weekend. The seed is the latest rate
        on the anchor or within the market's lookback window. A range without a seed stays in EUR.
        """
        anchored_df = ranges.withColumn("anchor_date", roll_back_weekend("start_date"))
        within_lookback = (
            F.datediff("anchor_date", "source_date") <= market.rate_lookback_days
        )
        return self.with_rate(anchored_df, "anchor_date").select(
            *anchored_df.columns,
            F.when(within_lookback, F.col("source_date")).alias("seed_date"),
            F.when(within_lookback, F.col("rate")).alias("seed_rate"),
        )


def is_converted() -> Column:
    """Return whether a range requests NOK and has a seed rate. Requires ``with_seed`` columns."""
    return F.col("convert_to_nok") & F.isnotnull("seed_date")


def resolve_seed_rates(
    calls: DataFrame, calendar: RateCalendar, market: Market = OSLO
) -> DataFrame:
    """Return each valid NOK call with its seed rate, number of days probed and output ``unit``."""
    nok_calls = filter_valid_ranges(calls).filter("convert_to_nok")
    days_back = F.coalesce(
        F.datediff("anchor_date", "seed_date"), F.lit(market.rate_lookback_days)
    )
    seeds = calendar.with_seed(
        nok_calls.select("call_id", "start_date", "end_date"), market
    )
    return seeds.withColumns(
        {"probes": days_back + 1, "unit": unit_name(F.isnotnull("seed_date"))}
    )


def explode_rate_dates(seeds: DataFrame) -> DataFrame:
    """Return one row per seeded call and ``rate_date``, from seed date to end date inclusive."""
    rate_date = F.explode(date_range_inclusive("seed_date", "end_date")).alias(
        "rate_date"
    )
    return seeds.select("call_id", "start_date", rate_date)


def daily_rates(seeds: DataFrame, calendar: RateCalendar) -> DataFrame:
    """Return each seeded call's forward-filled rates, from start date to end date inclusive."""
    days = (
        explode_rate_dates(seeds).filter("rate_date >= start_date").drop("start_date")
    )
    return calendar.with_rate(days, "rate_date")


def carried_days(daily_df: DataFrame) -> DataFrame:
    """Return the forward-filled days of :func:`daily_rates`, with the age of the rate used."""
    return daily_df.filter("source_date < rate_date").select(
        "call_id",
        F.col("rate_date").alias("missing_date"),
        "source_date",
        F.datediff("rate_date", "source_date").alias("age_days"),
        is_weekend("rate_date").alias("is_weekend"),
    )


def convert_prices(
    prices: DataFrame, calendar: RateCalendar, market: Market = OSLO
) -> DataFrame:
    """Return each ``(zone, ts, price)`` in EUR/MWh and NOK/kWh, at its delivery day's as-of rate."""
    return calendar.with_rate(prices, local_date("ts", market)).select(
        "zone",
        "ts",
        F.col("price").alias("price_eur_mwh"),
        F.col("source_date").alias("rate_date"),
        "rate",
        to_nok_kwh("price", "rate").alias("price_nok_kwh"),
    )


def reconcile_rates(observations: DataFrame, rates: DataFrame) -> DataFrame:
    """Reconcile a stored rate table against the service's latest response for each date."""
    service_df = get_latest_rates(
        observations, F.count_distinct("rate").alias("versions")
    )
    service_df = service_df.withColumnRenamed("rate", "service_rate")
    stored_df = rates.filter(is_finite("rate")).select(
        "rate_date", F.col("rate").alias("table_rate")
    )
    match_status = (
        F.when(F.isnull("table_rate"), "only_service")
        .when(F.isnull("service_rate"), "only_table")
        .when(
            F.abs(F.col("service_rate") - F.col("table_rate")) < RATE_TOLERANCE, "equal"
        )
        .otherwise("different")
    )
    return service_df.join(stored_df, "rate_date", "full").select(
        "rate_date",
        "service_rate",
        "table_rate",
        F.coalesce("versions", F.lit(0)).alias("versions"),
        match_status.alias("verdict"),
    )


def _filter_observed_rates(rates: DataFrame) -> DataFrame:
    return rates.filter(is_finite("rate")).selectExpr(
        "rate_date AS source_date", "rate"
    )


def _binary_search_sql(name: str, days: list[int]) -> str:
    """Build SQL that binary-searches sorted ``days`` for the last one <= column ``name``, or null."""
    if mid := len(days) // 2:
        left_sql = _binary_search_sql(name, days[:mid])
        right_sql = _binary_search_sql(name, days[mid:])
        return f"if({name} < {days[mid]}, {left_sql}, {right_sql})"
    return f"if({name} >= {days[0]}, {days[0]}, NULL)"

"""Point-in-time history of EUR/NOK rates, and the conversions that need to be restated.

Day-ahead prices are published before that day's rate, so a call converts them at an earlier rate.
The same call returns different NOK prices once the rate is published, and after each revision.

Rate observations are versioned in the same way as price downloads. They are therefore passed to
:mod:`spotgrid.analytics.revisions` as the points of a single series, which distributes the work
across tasks even when observations or calls are skewed towards one date.

``observations`` always means decoded responses: ``(rate_date, rate, fetched_at, payload_id)``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.analytics.revisions import get_prices_as_of_calls, price_versions
from spotgrid.functions.clock import local_midnight, utc_date
from spotgrid.functions.dates import date_range_exclusive, roll_back_weekend
from spotgrid.market import OSLO, Market
from spotgrid.operators.orders import filter_valid_ranges
from spotgrid.operators.rates import (
    RateCalendar,
    resolve_seed_rates,
    daily_rates,
    get_latest_rates,
)
from spotgrid.workspace import materialize

_SERIES = "EUR/NOK"
# UTC midnight is always slot-aligned, even for dates when local zones had irregular offsets.
_UTC = Market(timezone="UTC")


class RateHistory:
    """The full history of quoted rates, materialized so that responses are decoded only once."""

    def __init__(self, observations: DataFrame, market: Market = OSLO) -> None:
        self._market = market
        by_instant = observations.withColumn("instant", F.col("fetched_at"))
        self._quotes = materialize(
            get_latest_rates(by_instant, by=("instant",)).drop("instant")
        )
        self._points = self._quotes.select(
            F.lit(_SERIES).alias("zone"),
            local_midnight("rate_date", _UTC).alias("ts"),
            F.col("rate").alias("price"),
            "fetched_at",
        )

    def versions(self) -> DataFrame:
        """Return the numbered versions of each date's rate, with ``known_from`` and ``known_to``.

        An unchanged rate does not create a new version; reverting to an earlier rate does.
        """
        return price_versions(self._points).select(
            utc_date("ts").alias("rate_date"),
            "version_no",
            F.col("price").alias("rate"),
            "known_from",
            "known_to",
        )

    def known_daily_rates(self, calls: DataFrame) -> DataFrame:
        """Return forward-filled daily rates for each NOK call, as of its ``called_at``.

        A call with no seed rate available at that time stayed in EUR/MWh and produces no rows.
        """
        ranges = filter_valid_ranges(calls).filter("convert_to_nok")
        ranges = ranges.withColumn("end_date", F.date_add("end_date", 1))
        anchor_date = roll_back_weekend("start_date")
        lookback_start = F.date_sub(anchor_date, self._market.rate_lookback_days)
        rate_calls = ranges.withColumns(
            {"zones": F.array(F.lit(_SERIES)), "start_date": lookback_start}
        )
        known_rates = get_prices_as_of_calls(rate_calls, self._points, _UTC).select(
            "call_id", F.col("price").alias("rate"), utc_date("ts").alias("source_date")
        )
        # Window partitions are bounded: a call has at most one row per quoted date.
        call_window = Window.partitionBy("call_id").orderBy("source_date")
        fill_end = F.coalesce(F.lead("source_date").over(call_window), "end_date")
        fill_dates = date_range_exclusive(
            F.greatest("source_date", "start_date"), "until"
        )
        return (
            known_rates.join(
                ranges.select("call_id", "start_date", "end_date").hint("merge"),
                "call_id",
            )
            .withColumns(
                {"until": fill_end, "opening": F.first("source_date").over(call_window)}
            )
            .filter(F.col("opening") <= anchor_date)
            .select(
                "call_id",
                F.explode(fill_dates).alias("rate_date"),
                "rate",
                "source_date",
            )
        )

    def restatements(self, calls: DataFrame) -> DataFrame:
        """Return each call's delivery days whose current rate differs from the rate at call time.

        ``factor`` rescales the original prices to the current rate. ``cause`` is ``published`` if a
        later date's rate has since been published, or ``revised`` if the same date's rate has
        changed. It is ``stayed_in_eur``, with a null factor, if the call had no seed rate.
        """
        calendar = RateCalendar(get_latest_rates(self._quotes))
        seeds = resolve_seed_rates(calls, calendar, self._market)
        current_rates = daily_rates(
            seeds.withColumn("end_date", F.date_sub("end_date", 1)), calendar
        )
        known_rates = self.known_daily_rates(calls).withColumnsRenamed(
            {"rate": "known_rate", "source_date": "known_date"}
        )
        cause_expr = """CASE WHEN known_rate IS NULL THEN 'stayed_in_eur'
            WHEN known_date < source_date THEN 'published' ELSE 'revised' END"""
        return (
            current_rates.join(known_rates, ["call_id", "rate_date"], "left")
            .filter("known_rate IS DISTINCT FROM rate")
            .withColumns(
                {
                    "factor": F.try_divide("rate", "known_rate"),
                    "cause": F.expr(cause_expr),
                }
            )
            .select("call_id", "rate_date", "known_rate", "rate", "factor", "cause")
        )

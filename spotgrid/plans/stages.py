"""Jobs that expose the intermediate stages of an extraction, for tracing and debugging results.

Each job runs the same operator or expression as the full extraction and returns that stage's output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.functions import clock, dates
from spotgrid.functions.prices import NATIVE_RESOLUTION, unit_name
from spotgrid.operators import orders, pricing, rates, reports, zones
from spotgrid.operators.points import ZONE_DAY_KEYS, current_prices
from spotgrid.operators.wanted import WantedDays
from spotgrid.sources.downloads import get_required_rate_years
from spotgrid.sources.tables import Tables


def zone_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's zone input into tokens."""
    return _load_zone_tokens(Tables(spark, data_dir))


def zone_shorthand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shorthand tokens into zone codes, including codes that are not in the catalog."""
    tokens = _load_zone_tokens(Tables(spark, data_dir))
    return tokens.withColumn("code", zones.parse_shorthand("token")).filter(
        "code IS NOT NULL"
    )


def zone_group_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each group token into its member zones."""
    return _match_group_tokens(Tables(spark, data_dir)).distinct()


def zone_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's candidate zone names: its tokens, shorthand codes and group members."""
    tables = Tables(spark, data_dir)
    candidates = zones.with_candidate_names(_load_zone_tokens(tables)).select(
        "request_id", "name"
    )
    return candidates.union(
        _match_group_tokens(tables).select("request_id", "zone")
    ).distinct()


def zone_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog zones that match each request's candidate names."""
    tables = Tables(spark, data_dir)
    requests = tables.read("requests").select("request_id", "zones")
    return zones.expand_zones(requests, tables.catalog())


def zone_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's zones with their sort position, which is their CSV column number."""
    tables = Tables(spark, data_dir)
    resolved = zones.resolve_zones(tables.read("requests"), tables.catalog())
    exploded = resolved.select(
        "request_id", F.posexplode("zones").alias("position", "zone")
    )
    return exploded.select(
        "request_id", (F.col("position") + 1).alias("column_no"), "zone"
    )


def zoneless_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that match no catalog zone, regardless of their dates."""
    tables = Tables(spark, data_dir)
    resolved = zones.resolve_zones(tables.read("requests"), tables.catalog())
    return resolved.filter("error IS NOT NULL").drop("zones")


def date_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the absolute date references."""
    return _resolve_date_references(
        spark, data_dir, dates.parse_absolute_date("reference")
    )


def date_last_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the references to the end of the last auctioned day."""
    date_expr = F.when(
        F.col("reference") == dates.LAST_AUCTION, dates.last_auction_end("as_of")
    )
    return _resolve_date_references(spark, data_dir, date_expr)


def date_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor date of each relative reference, before any offset is applied."""
    date_expr = dates.anchor_date("reference", clock.local_date("as_of"))
    return _resolve_date_references(spark, data_dir, date_expr)


def date_offset_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the references with an offset in days or weeks."""
    return _resolve_date_references(
        spark, data_dir, _date_with_offset(dates.offset_days("reference"))
    )


def date_offset_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the references with an offset in months or years."""
    return _resolve_date_references(
        spark, data_dir, _date_with_offset(dates.offset_months("reference"))
    )


def range_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's date range with its validation error, if any."""
    return orders.validate_calls(Tables(spark, data_dir).read("price_calls"))


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid call's start and end timestamps and its DST-aware quarter-hour count."""
    start = clock.local_midnight("start_date")
    end = clock.local_midnight("end_date")
    calls = orders.filter_valid_ranges(Tables(spark, data_dir).read("price_calls"))
    slot_count = clock.slots_between(start, end).alias("slots")
    return calls.select(
        "call_id", start.alias("start_ts"), end.alias("end_ts"), slot_count
    )


def fx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw FX payloads that cover each year required for currency conversion."""
    tables = Tables(spark, data_dir)
    years = F.sequence(F.year("start_date"), F.year("end_date"))
    required_years = F.broadcast(
        get_required_rate_years(tables.read("price_calls"))
    )  # one row per year
    return (
        tables.read("fx_payloads")
        .filter("start_date <= end_date")
        .select(F.explode(years).alias("fetch_year"), "payload_id", "status", "body")
        .join(required_years, "fetch_year")
    )


def weekend_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business day on which each NOK call's seed rate lookup starts."""
    seeds = rates.resolve_seed_rates(*Tables(spark, data_dir).calls_and_rates())
    return seeds.select("call_id", "start_date", "anchor_date")


def day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates for which each NOK call needs a rate, from seed date to end date."""
    return _build_rate_dates(*Tables(spark, data_dir).calls_and_rates())


def fx_calendar_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's rate dates with the rate published on that date, or null if none was."""
    published_rate = F.when(F.col("source_date") == F.col("rate_date"), F.col("rate"))
    return fx_ffill(spark, data_dir).select(
        "call_id", "rate_date", published_rate.alias("rate")
    )


def fx_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each call's rates over weekends, holidays and dates not yet published."""
    calls, calendar = Tables(spark, data_dir).calls_and_rates()
    return calendar.with_rate(_build_rate_dates(calls, calendar), "rate_date")


def fx_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filled rates from start to end date inclusive, excluding the lookback days."""
    calls, calendar = Tables(spark, data_dir).calls_and_rates()
    return rates.daily_rates(rates.resolve_seed_rates(calls, calendar), calendar)


def unit_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested and effective price unit of each valid call."""
    calls, calendar = Tables(spark, data_dir).calls_and_rates()
    return calendar.with_seed(orders.filter_valid_ranges(calls)).select(
        "call_id",
        unit_name("convert_to_nok").alias("asked_unit"),
        unit_name(rates.is_converted()).alias("unit"),
    )


def price_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current prices for the distinct zone-days requested by any call."""
    tables = Tables(spark, data_dir)
    requested_days = WantedDays(
        orders.order_days(orders.calls_to_orders(tables.read("price_calls")))
    )
    return (
        current_prices(requested_days.prune(tables.read("price_points")))
        .withColumn("delivery_date", clock.local_date("ts"))
        .join(requested_days.zone_days.hint("merge"), ZONE_DAY_KEYS, "left_semi")
        .select("zone", "ts", "price")
    )


def grid_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the published prices to each call's quarter-hour grid, before filling and conversion."""
    days = _get_call_days(
        spark, data_dir, resolution=NATIVE_RESOLUTION, convert_to_nok=False
    )
    return pricing.build_price_table(days).select("call_id", "zone", "ts", "price")


def resample_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's filled quarter-hour prices, before hourly averaging and conversion."""
    days = _get_call_days(spark, data_dir, resolution="15min", convert_to_nok=False)
    return pricing.build_price_table(days).select("call_id", "zone", "ts", "price")


def fx_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate applied to each period of a converted call."""
    calls, calendar = Tables(spark, data_dir).calls_and_rates()
    converted_orders = calendar.with_seed(orders.calls_to_orders(calls)).filter(
        rates.is_converted()
    )
    days = calendar.with_rate(orders.order_days(converted_orders), "delivery_date")
    return pricing.build_period_grid(days).select("call_id", "zone", "ts", "rate")


def last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's prices on its last delivery day."""
    return reports.build_last_day_report(
        _get_call_periods(spark, data_dir), "call_id"
    ).drop("label")


def delivery_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery-period labels for each call's last delivery day."""
    call_orders = orders.calls_to_orders(Tables(spark, data_dir).read("price_calls"))
    last_days = call_orders.withColumn("delivery_date", F.date_sub("end_date", 1))
    label = clock.format_delivery_period("ts", "step_minutes").alias("label")
    periods = pricing.build_period_grid(last_days)
    return periods.select("call_id", "zone", "ts", "delivery_date", label)


def zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean price per call and zone."""
    return reports.compute_zone_statistics(
        _get_call_periods(spark, data_dir), "call_id"
    )


def extend_last_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's prices as a filled step series, with an extra closing point for charts."""
    series = pricing.step_series(_get_call_days(spark, data_dir))
    return series.select("call_id", *pricing.PRICE_COLUMNS)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps and delivery dates of each call's first and last period."""
    date_cols = (
        clock.local_date(f"{bound}_ts").alias(f"{bound}_date")
        for bound in ("first", "last")
    )
    return _get_call_bounds(spark, data_dir).select(
        "call_id", "first_ts", "last_ts", *date_cols
    )


def time_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's period length and the end timestamp of its last period."""
    return _get_call_bounds(spark, data_dir).select("call_id", "step_minutes", "end_ts")


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's minimum and maximum price across all its zones."""
    return _get_call_chart_range(spark, data_dir).select(
        "call_id", "unit", "min_price", "max_price"
    )


def padded_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the padded y-axis range of each call's chart."""
    return _get_call_chart_range(spark, data_dir).select(
        "call_id", "unit", "range_low", "range_high"
    )


def _load_zone_tokens(tables: Tables) -> DataFrame:
    requests = tables.read("requests").select("request_id", "zones")
    return zones.split_tokens(zones.with_default_zones(requests))


def _match_group_tokens(tables: Tables) -> DataFrame:
    matches = zones.match_tokens(_load_zone_tokens(tables), tables.catalog())
    return matches.filter("kind = 'group'").select("request_id", "token", "zone")


def _resolve_date_references(
    spark: SparkSession, data_dir: str, date_expr: Column
) -> DataFrame:
    """Resolve each request's start and end references with ``date_expr``, dropping null results."""
    references_by_bound = F.map_from_arrays(
        F.lit(["start", "end"]), orders.date_references()
    )
    return (
        Tables(spark, data_dir)
        .read("requests")
        .select(
            "request_id",
            "as_of",
            F.explode(references_by_bound).alias("bound", "reference"),
        )
        .select("request_id", "bound", "reference", date_expr.alias("resolved_date"))
        .filter("resolved_date IS NOT NULL")
    )


def _date_with_offset(offset: Column) -> Column:
    return F.when(
        offset.isNotNull(),
        dates.resolve_relative_date("reference", clock.local_date("as_of")),
    )


def _build_rate_dates(calls: DataFrame, calendar: rates.RateCalendar) -> DataFrame:
    return rates.explode_rate_dates(rates.resolve_seed_rates(calls, calendar)).drop(
        "start_date"
    )


def _get_call_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = orders.filter_valid_ranges(Tables(spark, data_dir).read("price_calls"))
    return pricing.with_period_bounds(calls.filter(F.exists("zones", F.isnotnull)))


def _get_call_days(
    spark: SparkSession, data_dir: str, **overrides: str | bool
) -> DataFrame:
    """Return the calls' priced days, with ``overrides`` replacing the matching call columns."""
    tables = Tables(spark, data_dir)
    calls = tables.read("price_calls").withColumns(
        {name: F.lit(overrides[name]) for name in overrides}
    )
    points = tables.read("price_points")
    fx_rates = tables.read("fx_rates")
    return pricing.build_order_days(orders.calls_to_orders(calls), points, fx_rates)


def _get_call_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.build_price_table(_get_call_days(spark, data_dir))


def _get_call_chart_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chart_range(_get_call_periods(spark, data_dir), "call_id")

"""Tests for alignment, forward fill, resampling and FX conversion against hand-computed results."""

import pytest
from pyspark.sql import functions as F

import spotgrid
from spotgrid import schemas
from spotgrid.operators import rates, reports
from spotgrid.operators.wanted import WantedDays
from spotgrid.workspace import create_small_df
from tests.building import (
    DEFAULT_FETCHED_AT,
    at,
    day,
    make_points_df,
    make_rates_df,
    collect_dicts,
    make_request,
    rows,
)

COLUMNS = ("request_id", "zone", "ts", "price", "unit")
RATES = {
    "2024-03-27": 11.6,
    "2024-04-02": 11.7,
    "2024-12-12": 11.5,
    "2024-12-13": 11.75,
    "2024-12-16": 12.0,
}


@pytest.fixture(scope="module")
def points(spark):
    """Sample price points. The sentinel 999 must not appear in results for 12 December."""
    return make_points_df(
        spark,
        [
            ("NO_1", at("2024-12-12 00:00"), 100.0),
            ("NO_1", at("2024-12-12 00:45"), 140.0),
            ("NO_1", at("2024-12-12 01:00"), -10.0),
            ("NO_1", at("2024-12-13 00:00"), 999.0),
            ("NO_2", at("2024-12-11 23:45"), 999.0),
            ("NO_2", at("2024-12-12 00:07"), 999.0),
            ("NO_2", at("2024-12-12 00:30"), 40.0),
            ("NO_2", at("2024-12-12 00:45"), 60.0),
        ],
    )


@pytest.fixture(scope="module")
def kept_rates(spark):
    return make_rates_df(spark, RATES)


@pytest.fixture(scope="module")
def ask(points, kept_rates):
    def query_prices(resolution, nok=False):
        request_args = ("2024-12-12", "2024-12-13", resolution, nok)
        return spotgrid.get_prices(points, kept_rates, "NO1,NO2", *request_args)

    return query_prices


def collect_by_zone(df) -> dict[str, list]:
    prices_by_zone = {}
    for zone, _, price in rows(df, "zone", "ts", "price"):
        prices_by_zone.setdefault(zone, []).append(price)
    return prices_by_zone


@pytest.mark.parametrize(
    ("resolution", "nok", "length", "first", "second"),
    [
        (
            "SDAC_MTU",
            False,
            96,
            [100, None, None, 140, -10],
            [None, None, 40, 60, None],
        ),
        ("15min", False, 96, [100, 100, 100, 140, -10], [None, None, 40, 60, 60]),
        ("daily", False, 96, [100, 100, 100, 140, -10], [None, None, 40, 60, 60]),
        ("60min", False, 24, [110, -10, -10], [50, 60, 60]),
        ("60min", True, 24, [1.265, -0.115, -0.115], [0.575, 0.69, 0.69]),
    ],
)
def test_resolutions(ask, resolution, nok, length, first, second):
    prices_by_zone = collect_by_zone(ask(resolution, nok))
    assert [len(prices) for prices in prices_by_zone.values()] == [length, length]
    assert prices_by_zone["NO_1"][: len(first)] == pytest.approx(first)
    assert prices_by_zone["NO_2"][: len(second)] == pytest.approx(second)


def test_reports(ask):
    hourly_df = ask("60min").cache()
    statistics_df = reports.compute_zone_statistics(hourly_df, "request_id")
    assert rows(statistics_df, "zone", "min_price", "max_price", "mean_price") == [
        ("NO_1", -10, 110, -5),
        ("NO_2", 50, 60, pytest.approx(59.583333)),
    ]
    chart_bounds = rows(
        reports.chart_range(hourly_df, "request_id"),
        "end_ts",
        "range_low",
        "range_high",
    )
    assert chart_bounds == [
        (at("2024-12-13"), pytest.approx(-10.2), pytest.approx(112.2))
    ]
    assert rows(reports.build_last_day_report(hourly_df, "request_id"), "label")[
        -1
    ] == ("23:00 - 00:00",)
    hourly_df.unpersist()


def test_overlapping_requests_forward_fill_only_within_own_range(
    spark, points, kept_rates
):
    request_rows = [
        make_request(n, ["NO2"], f"2024-12-{n}", "2024-12-15", "15min")
        for n in (11, 12, 13)
    ]
    requests_df = create_small_df(spark, schemas.REQUESTS, request_rows)
    catalog = spotgrid.Catalog.standard(spark)
    price_rows = collect_dicts(
        spotgrid.prices_for_requests(requests_df, points, kept_rates, catalog)
    )
    prices = {(row["request_id"], row["ts"]): row["price"] for row in price_rows}
    assert [prices[n, at("2024-12-12")] for n in (11, 12)] == [999, None]
    assert [prices[n, at("2024-12-14")] for n in (11, 12, 13)] == [60, 60, None]


def test_chart_for_unfilled_request_forward_fills_converted_price(
    spark, points, kept_rates
):
    request_rows = [
        make_request(n, ["NO2"], "2024-12-12", "2024-12-14", resolution, nok=True)
        for n, resolution in enumerate(("SDAC_MTU", "15min"))
    ]
    series_df = spotgrid.chart_series_for_requests(
        create_small_df(spark, schemas.REQUESTS, request_rows),
        points,
        kept_rates,
        spotgrid.Catalog.standard(spark),
    )
    assert rows(series_df.filter("valid_to IS NULL"), "request_id", "ts", "price") == [
        (0, at("2024-12-14"), pytest.approx(0.060 * 11.5)),
        (1, at("2024-12-14"), pytest.approx(0.060 * 11.75)),
    ]


def test_defaults_are_norway_from_today_through_the_last_auction(points, kept_rates):
    prices_df = spotgrid.get_prices(points, kept_rates, as_of=at("2024-12-12 13:00"))
    assert rows(prices_df.groupBy("unit").count()) == [("EUR/MWh", 5 * 2 * 96)]


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        ({"start": "tomorrow"}, "invalid_date"),
        ({"start": "2024", "end": "2023"}, "invalid_range"),
        ({"zones": ["Narnia"]}, "no_valid_zone"),
    ],
)
def test_invalid_single_request_raises_request_error(
    points, kept_rates, arguments, error
):
    with pytest.raises(spotgrid.RequestError, match=error):
        spotgrid.get_prices(points, kept_rates, **arguments)


def order_days(spark, zones):
    order_rows = [
        (call_id, zone, day("2024-12-12")) for call_id, zone in enumerate(zones)
    ]
    return create_small_df(
        spark, "call_id bigint, zone string, delivery_date date", order_rows
    )


def test_zone_days_are_broadcast_only_within_threshold(spark, points):
    zone_days = [("NO_1", day("2024-12-12")), ("NO_2", day("2024-12-13"))]
    days_df = create_small_df(spark, "zone string, delivery_date date", zone_days)
    assert rows(WantedDays(days_df).prune(points), "price") == [(-10,), (100,), (140,)]
    assert WantedDays(days_df, max_broadcast=0).prune(points).count() == 7


def test_outlier_request_does_not_widen_scan_range(spark, points):
    zone_days = [("NO_1", day("2019-01-01")), ("NO_1", day("2025-01-01"))]
    days_df = create_small_df(spark, "zone string, delivery_date date", zone_days)
    assert WantedDays(days_df, max_broadcast=0).prune(points).isEmpty()


def test_skewed_zone_day_is_distributed_across_partitions(spark):
    days_df = order_days(spark, ["NO_1"] * 990 + ["NO_2"] * 10)
    requested_days = WantedDays(days_df, days_per_task=50)
    joined_df = requested_days.join(
        days_df, requested_days.zone_days.withColumn("supplied", F.col("zone"))
    )
    assert rows(joined_df, "call_id", "supplied") == rows(days_df, "call_id", "zone")
    assert max(rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        300,
    )


def test_rates_forward_fill_from_recent_seed_without_expiry(spark, kept_rates):
    date_ranges = [
        ("12-12", "12-13"),
        ("12-14", "12-17"),
        ("03-31", "04-02"),
        ("04-01", "04-03"),
    ]
    calls = [
        (
            n,
            None,
            day(f"2024-{start}"),
            day(f"2024-{end}"),
            None,
            True,
            DEFAULT_FETCHED_AT,
        )
        for n, (start, end) in enumerate(date_ranges)
    ]
    calls = create_small_df(spark, schemas.PRICE_CALLS, calls)
    calendar = rates.RateCalendar(kept_rates)
    seeds_df = rates.resolve_seed_rates(calls, calendar)
    assert rows(seeds_df, "call_id", "seed_date", "probes", "unit") == [
        (0, day("2024-12-12"), 1, "NOK/kWh"),
        (1, day("2024-12-13"), 1, "NOK/kWh"),
        (2, day("2024-03-27"), 3, "NOK/kWh"),
        (3, None, 4, "EUR/MWh"),
    ]
    daily_rates_df = rates.daily_rates(seeds_df, calendar)
    ordered_rates = [
        rate for *_, rate in rows(daily_rates_df, "call_id", "rate_date", "rate")
    ]
    assert ordered_rates == [11.5, 11.75] + [11.75, 11.75, 12.0, 12.0] + [
        11.6,
        11.6,
        11.7,
    ]
    rate_ages = rows(rates.carried_days(daily_rates_df), "call_id", "age_days")
    assert rate_ages == [(1, 1), (1, 1), (1, 2), (2, 4), (2, 5)]


def test_outlier_rate_dates_do_not_increase_broadcast_size(spark, points, monkeypatch):
    broadcast_sizes = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_sizes.append(df.count()) or df
    )
    rates_df = make_rates_df(spark, RATES | {"1900-01-01": 1.0, "9999-12-31": 99.0})
    prices_df = spotgrid.get_prices(
        points, rates_df, "NO1", "2024-12-12", "2024-12-13", "60min", True
    )
    assert collect_by_zone(prices_df)["NO_1"][0] == 110 * 11.5 / 1000
    assert broadcast_sizes and max(broadcast_sizes) <= 3


@pytest.mark.parametrize(
    ("start", "end", "logged"),
    [
        ("2024-12-12", "2024-12-13", []),
        (
            "2024-12-01",
            "2024-12-13",
            ["No exchange rate to start from on 2024-12-01: giving EUR/MWh"],
        ),
        (
            "2024-12-13",
            "2024-12-14",
            ["Days that take an earlier exchange rate: 2024-12-14 (from 2024-12-13)"],
        ),
    ],
)
def test_single_request_logs_fallback_warnings(
    points, kept_rates, caplog, start, end, logged
):
    spotgrid.get_prices(points, kept_rates, "NO1", start, end, convert_to_nok=True)
    assert caplog.messages == logged


def test_get_rates_supports_single_day_range(kept_rates):
    sunday = day("2024-12-15")
    rates_df = spotgrid.get_rates(kept_rates, sunday, sunday)
    assert rows(rates_df) == [(sunday, 11.75, day("2024-12-13"))]


def test_batch_matches_individual_requests_on_shuffled_and_duplicated_points(
    spark, small_data
):
    tables = spotgrid.Tables(spark, small_data)
    requests_df, points, rates_df = map(
        tables.read, ("requests", "price_points", "fx_rates")
    )
    batch_rows = rows(
        spotgrid.prices_for_requests(requests_df, points, rates_df, tables.catalog()),
        *COLUMNS,
    )
    shuffled_df = points.union(points).repartition(7)
    priced_ids = sorted(
        {request_id for request_id, _, _, price, _ in batch_rows if price is not None}
    )
    for request_id in priced_ids[:3]:
        single_request_df = requests_df.filter(F.col("request_id") == request_id)
        prices_df = spotgrid.prices_for_requests(
            single_request_df, shuffled_df, rates_df, tables.catalog()
        )
        assert rows(prices_df, *COLUMNS) == [
            row for row in batch_rows if row[0] == request_id
        ]
    assert len(priced_ids) >= 3


def test_day_boundaries_use_market_timezone(points, kept_rates):
    helsinki = spotgrid.Market("Europe/Helsinki")
    request_args = ("NO1", "2024-12-12", "2024-12-13", "60min")
    prices_df = spotgrid.get_prices(points, kept_rates, *request_args, market=helsinki)
    assert collect_by_zone(prices_df)["NO_1"] == [None, 110] + [-10] * 22

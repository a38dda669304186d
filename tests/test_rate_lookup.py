"""Test the as-of rate lookup against a linear search and with outlier dates."""

import random
from unittest.mock import Mock

import pytest

from spotgrid import Tables
from spotgrid.operators import rates, tuning
from spotgrid.plans import exchange
from spotgrid.workspace import create_small_df
from tests import awkward_tables
from tests.building import DAY, DEFAULT_FETCHED_AT, at, day, make_rates_df, reply, rows
from tests.comparison import get_physical_plan

THURSDAY = day("2024-02-01")
FRIDAY = day("2024-02-02")
FAR = day("9999-06-01")


@pytest.fixture(scope="module")
def stray_data(spark, tmp_path_factory):
    """Write synthetic tables with one point and two calls (one rejected) in the year 9999."""
    ranges = [(THURSDAY, FRIDAY), (FAR, FAR), (FAR, FAR + DAY)]
    tables = {
        "price_points": [
            ("A", at(str(date)), 100.0, 1, DEFAULT_FETCHED_AT)
            for date in (THURSDAY, FAR)
        ],
        "price_calls": [
            (n, ["A"], *span, None, True, DEFAULT_FETCHED_AT)
            for n, span in enumerate(ranges)
        ],
        "fx_rates": [(THURSDAY, 10.0), (FRIDAY, 11.0)],
        "fx_payloads": [
            (
                1,
                200,
                reply([str(THURSDAY)], [10.0]),
                THURSDAY,
                FRIDAY,
                DEFAULT_FETCHED_AT,
            )
        ],
    }
    return awkward_tables.write_tables(spark, tmp_path_factory.mktemp("stray"), tables)


@pytest.mark.parametrize(("count", "limit"), [(0, 10**6), (40, 10**6), (40, 0)])
def test_asof_lookup_returns_latest_rate_for_each_day(spark, monkeypatch, count, limit):
    monkeypatch.setattr(tuning, "MAX_BROADCAST_ROWS", limit)
    days = [day("1960-01-01") + offset * DAY for offset in range(12_000)]
    edge_dates = map(
        day, ("1961-01-01", "1963-12-31", "1964-01-01", "1964-02-29", "1964-12-31")
    )
    rate_dates = sorted(
        {*random.Random(1).sample(days[400:], count), *list(edge_dates)[:count]}
    )
    rates_by_date = {str(date): float(i) for i, date in enumerate(rate_dates)}
    calendar = rates.RateCalendar(
        make_rates_df(spark, rates_by_date | {"1960-02-01": float("nan")})
    )
    days_df = create_small_df(
        spark, "day date", [(date,) for date in (None, *days, FAR)]
    )
    expected = [(None, None, None)]
    for date in (*days, FAR):
        rate_date = max((d for d in rate_dates if d <= date), default=None)
        expected.append((date, rates_by_date.get(str(rate_date)), rate_date))
    assert rows(calendar.with_rate(days_df, "day")) == expected


def test_outlier_point_conversion_uses_single_scan_and_broadcast(
    spark, stray_data, monkeypatch
):
    read, tables_read = Tables.read, []
    monkeypatch.setattr(
        Tables, "read", lambda self, name: tables_read.append(name) or read(self, name)
    )
    monkeypatch.setattr(tuning, "MAX_BROADCAST_ROWS", 2)
    converted_df = exchange.currency_convert(spark, stray_data)
    plan = get_physical_plan(converted_df)
    assert tables_read.count("price_points") == plan.count("FileScan") == 1
    assert "BroadcastHashJoin" in plan and plan.count("hashpartitioning") == 1
    assert rows(converted_df, "rate_date", "price_nok_kwh") == [
        (THURSDAY, 1.0),
        (FRIDAY, 1.1),
    ]


def test_outlier_calls_do_not_expand_rate_calendar(spark, stray_data, monkeypatch):
    broadcast_spy = Mock(wraps=rates.broadcast_if_few)
    monkeypatch.setattr(rates, "broadcast_if_few", broadcast_spy)
    daily_df = exchange.daily_rates(spark, stray_data)
    assert rows(daily_df) == [
        (0, THURSDAY, 10.0, THURSDAY),
        (0, FRIDAY, 10.0, THURSDAY),
    ]
    assert [call.args[1] for call in broadcast_spy.call_args_list] == [1]
    assert Tables(spark, stray_data).calendar().entries == 2

"""Test side outputs and audits on a small synthetic dataset with hand-calculated results."""

import math

import pytest

from spotgrid import Tables, plans
from spotgrid.sinks.files import read_table
from spotgrid.streaming.prices import PriceStoreJob
from spotgrid.streaming.rates import DailyRatesJob
from tests import awkward_tables
from tests.building import at, day, reply, make_request, rows

JOBS = plans.get_jobs()

# 1 February 2024 was a Thursday.
THURSDAY, FRIDAY, SATURDAY, SUNDAY = (
    day(f"2024-02-0{number}") for number in range(1, 5)
)
EARLY = at("2024-01-31 13:00")
CALLED = at("2024-01-31 14:00")
LATE = at("2024-02-05")
RATES_RESPONSE = reply(["2024-02-01", "2024-02-02"], [10.0, 11.0])

TABLES = {
    "zone_groups": [("pair", "A"), ("pair", "B")],
    "price_points": [
        ("A", at("2024-02-01 23:00"), 10.0, 1, EARLY),
        ("A", at("2024-02-01 23:00"), 14.0, 2, LATE),
        ("A", at("2024-02-01 23:30"), 20.0, 2, LATE),
        ("B", at("2024-02-01 23:15"), 14.0, 3, EARLY),
        ("B", at("2024-02-01 23:15"), 14.0, 3, EARLY),
        ("B", at("2024-02-01 23:45"), 23.0, 3, EARLY),
        ("A", at("2024-02-01 23:07"), 1.0, 4, LATE),
        ("B", at("2024-02-01 23:00"), math.nan, 5, LATE),
        ("a", at("2024-02-01 23:00"), 1.0, 6, LATE),
    ],
    "price_calls": [
        (1, ["A", "B", "A"], THURSDAY, SUNDAY, None, True, CALLED),
        (2, ["A"], day("2024-01-30"), FRIDAY, None, True, LATE),
        (3, ["A"], FRIDAY, FRIDAY, None, True, CALLED),
        (4, ["B"], SATURDAY, SUNDAY, None, False, CALLED),
    ],
    "price_fetches": [
        (1, "A", THURSDAY, SATURDAY, EARLY, 200, None),
        (3, "B", THURSDAY, SUNDAY, EARLY, 503, "busy"),
    ],
    "fx_rates": [(THURSDAY, 10.0), (FRIDAY, 11.0)],
    "fx_payloads": [
        (1, 200, RATES_RESPONSE, THURSDAY, FRIDAY, LATE),
        (2, 503, RATES_RESPONSE, THURSDAY, FRIDAY, LATE),
        (3, 200, "<html>", THURSDAY, FRIDAY, LATE),
    ],
    "requests": [
        make_request(1, ["pair"], "2024-02-01", "2024-02-02", "60min", True),
        make_request(2, ["pair"], "2024-02-02", "2024-02-03", None, True),
        make_request(3, ["A"], "2024-01-30", "2024-02-04", "", True),
        make_request(4, ["nowhere"], "2024-01-30", "2024-02-04", "", True),
    ],
    "csv_archive": [
        (1, "a.csv", None, ";A\n2024-02-01 00:00:00+01:00;5\nnoon;6", LATE),
        (2, "b.csv", None, None, LATE),
    ],
}
INVALID_POINTS = [(4, "off_grid"), (5, "no_price"), (6, "unknown_zone")]
REJECTED_PAYLOADS = [(2, RATES_RESPONSE, "bad_status"), (3, "<html>", "bad_json")]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return awkward_tables.write_tables(spark, tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture
def written(spark, tmp_path):
    return lambda table, *columns: rows(
        read_table(spark, str(tmp_path / table)), *columns
    )


def test_call_prices_writes_rejected_and_unconverted_calls(
    spark, data, tmp_path, written
):
    JOBS["call_prices"](spark, data, str(tmp_path))
    assert written("rejected_calls", "call_id", "error") == [(3, "invalid_range")]
    assert written("unconverted_calls", "call_id", "unit") == [(2, "EUR/MWh")]


def test_daily_rates_writes_side_outputs(spark, data, tmp_path, written):
    JOBS["daily_rates"](spark, data, str(tmp_path))
    assert written("carried_days") == [
        (1, SATURDAY, FRIDAY, 1, True),
        (1, SUNDAY, FRIDAY, 2, True),
    ]
    assert written("unconverted_calls", "call_id") == [(2,)]
    assert (
        written("payload_quarantine", "payload_id", "body", "reason")
        == REJECTED_PAYLOADS
    )


def test_streams_quarantine_invalid_rows_exactly_once(spark, data, tmp_path):
    for name in ("stream_price_upsert", "stream_fx_rates") * 2:
        JOBS[name](spark, data, str(tmp_path))
    points_df = PriceStoreJob(
        spark, str(tmp_path), Tables(spark, data).catalog()
    ).quarantine.read()
    assert rows(points_df, "fetch_id", "reason") == INVALID_POINTS
    payloads_df = DailyRatesJob(spark, str(tmp_path)).quarantine.read()
    assert rows(payloads_df, "payload_id", "body", "reason") == REJECTED_PAYLOADS


def test_each_request_fallback_emits_warning(spark, data, tmp_path, written):
    warnings = rows(JOBS["request_warnings"](spark, data, str(tmp_path)))
    assert warnings == written("request_warnings")
    assert warnings == [
        (2, "no_prices", "A", None),
        (2, "no_prices", "B", None),
        (2, "rate_carried", "2024-02-03", FRIDAY),
        (3, "stayed_in_eur", "2024-01-30", None),
        (3, "unsupported_resolution", "", None),
    ]


def test_call_is_stale_after_new_and_corrected_prices(spark, data):
    assert rows(JOBS["stale_calls"](spark, data)) == [
        (1, 1, 1, at("2024-02-01 23:00"), 4.0)
    ]


def test_spreads_cover_quarter_hours_priced_in_both_zones(spark, data):
    """From 23:15, the quarter-hour prices are 14, 20, 20 in zone A and 14, 14, 23 in zone B."""
    spreads = rows(JOBS["zone_spreads"](spark, data))
    assert spreads == [("A", "B", THURSDAY, 3, 1, 1.0, 6.0, pytest.approx(0.5))]

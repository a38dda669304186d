"""Tests for date references, zone input and delivery times, against hand-computed results."""

import pytest

from spotgrid import Catalog, Market, schemas
from spotgrid.functions import clock
from spotgrid.operators import curves, orders, zones
from spotgrid.workspace import create_small_df
from tests.building import HOUR, at, day, collect_dicts, make_request, rows

THURSDAY = "2024-12-12 12:59"
TIME_REFERENCE_CASES = [
    ("2024", THURSDAY, "2024-01-01"),
    ("2024-12", THURSDAY, "2024-12-01"),
    ("2024-12-12 13:45", THURSDAY, "2024-12-12"),
    ("DAY", "2024-12-12 00:30", "2024-12-12"),
    ("DAY+2D", THURSDAY, "2024-12-14"),
    ("DAYS-10D", THURSDAY, "2024-12-02"),
    ("DAY-007D", THURSDAY, "2024-12-05"),
    ("WEEK", THURSDAY, "2024-12-09"),
    ("WEEK+0D", THURSDAY, "2024-12-09"),
    ("WEEK-2W", THURSDAY, "2024-11-25"),
    ("MONTH+3W", THURSDAY, "2024-12-22"),
    ("MONTH+M", THURSDAY, "2025-01-01"),
    ("YEAR+W", THURSDAY, "2024-01-08"),
    ("YEAR-W", THURSDAY, "2023-12-25"),
    ("YEAR-2Y", THURSDAY, "2022-01-01"),
    ("DAY+2M", "2024-01-31 12:00", "2024-03-31"),
    ("DAY+Y", "2024-02-29 12:00", "2025-02-28"),
    ("LAST_SDAC", THURSDAY, "2024-12-13"),
    ("LAST_SDAC", "2024-12-12 13:00", "2024-12-14"),
]
INVALID_TIME_REFERENCES = [
    *(
        "",
        "day",
        " DAY",
        "LAST_SDAC+D",
        "DAY+2",
        "DAY+1D-2D",
        "DAY+1D\n",
        "DAY+123456D",
    ),
    *(
        "DAY+99999Y",
        "YEAR-2024Y",
        "0000",
        "2024\n",
        "２０２４",
        "2024-02-30",
        "2024-12-12 24:00",
    ),
]
NORWAY_ZONES = ["NO_1", "NO_2", "NO_3", "NO_4", "NO_5"]
ZONE_INPUT_CASES = [
    (None, NORWAY_ZONES),
    (["NO1", "NO2", "DE"], ["DE_LU", "NO_1", "NO_2"]),
    (["NO_1,SE3", " dk1 "], ["DK_1", "NO_1", "SE_3"]),
    (["NO01", "NO_1", "XX", None], ["NO_1"]),
    (["\tno2\xa0"], ["NO_2"]),
    (["baltics"], ["EE", "LT", "LV"]),
    (["all"], list(zones.STANDARD_ZONES)),
    (["NO9", "NO0", "NO99999999999999999999"], []),
    (["no_1", " FI", "de", "Norway"], []),
    ([], []),
]


def make_requests_df(spark, requests):
    return create_small_df(spark, schemas.REQUESTS, requests)


def test_date_references_resolve_to_dates(spark):
    cases = TIME_REFERENCE_CASES + [
        (reference, THURSDAY, None) for reference in INVALID_TIME_REFERENCES
    ]
    request_rows = [
        make_request(n, start=reference, as_of=at(now))
        for n, (reference, now, _) in enumerate(cases)
    ]
    resolved = collect_dicts(
        orders.resolve_dates(make_requests_df(spark, request_rows)).orderBy(
            "request_id"
        )
    )
    actual = [(row["start_ref"], row["start_date"]) for row in resolved]
    assert actual == [
        (reference, expected and day(expected)) for reference, _, expected in cases
    ]


def test_date_resolution_uses_market_timezone_and_auction_hour(spark):
    requests_df = make_requests_df(
        spark, [make_request(1, as_of=at("2024-12-12 00:30"))]
    )
    resolved_df = orders.resolve_dates(
        requests_df, Market("Europe/Lisbon", auction_hour=23)
    )
    assert rows(resolved_df, "start_date", "end_date") == [
        (day("2024-12-11"), day("2024-12-13"))
    ]


def test_zone_input_resolves_to_sorted_catalog_zones(spark):
    requests_df = make_requests_df(
        spark,
        [
            make_request(n, zone_input)
            for n, (zone_input, _) in enumerate(ZONE_INPUT_CASES)
        ],
    )
    assert len(zones.STANDARD_ZONES) == 22
    assert rows(zones.resolve_zones(requests_df, Catalog.standard(spark))) == [
        (request_id, expected, None if expected else "no_valid_zone")
        for request_id, (_, expected) in enumerate(ZONE_INPUT_CASES)
    ]


def test_request_is_accepted_or_rejected_with_first_error(spark):
    requests_df = make_requests_df(
        spark,
        [
            make_request(1, ["XX"], "soon", "2024"),
            make_request(2, ["XX"], "2024", "2024"),
            make_request(3, ["XX"], "2024", "2025"),
            make_request(4, ["XX", "FI"], "2024", "2025", "fortnightly"),
        ],
    )
    catalog = Catalog.standard(spark)
    rejects = rows(
        orders.find_rejected_requests(requests_df, catalog), "request_id", "error"
    )
    assert rejects == [(1, "invalid_date"), (2, "invalid_range"), (3, "no_valid_zone")]
    assert rows(orders.request_orders(requests_df, catalog), "request_id", "zone") == [
        (4, "FI")
    ]


@pytest.mark.parametrize(
    ("text", "slots", "offsets"),
    [
        ("2024-03-31", 92, (60, 120)),
        ("2024-10-27", 100, (120, 60)),
        ("1969-12-31", 96, (60, 60)),
    ],
)
def test_time_grid_handles_dst_transitions(spark, text, slots, offsets):
    days_df = create_small_df(spark, "delivery_date date", [(day(text),)])
    grid = collect_dicts(curves.build_time_grid(days_df).orderBy("ts"))
    assert [row["slot_no"] for row in grid] == list(range(1, slots + 1))
    assert (grid[0]["ts"], grid[-1]["local_start"]) == (at(text), "23:45")
    assert (grid[0]["offset_minutes"], grid[-1]["offset_minutes"]) == offsets


def test_period_and_timestamp_formatting_handles_dst_transitions(spark):
    timestamps = [
        at("2024-03-31 01:00"),
        at("2024-10-27 02:00"),
        at("2024-10-27 02:00") + HOUR,
    ]
    periods_df = create_small_df(
        spark, "ts timestamp, step int", [(ts, 60) for ts in timestamps]
    )
    label_col = clock.format_delivery_period("ts", "step")
    timestamp_col = clock.format_local_timestamp("ts")
    assert rows(
        periods_df.select(label_col.alias("label"), timestamp_col.alias("text"))
    ) == [
        ("01:00 - 03:00", "2024-03-31 01:00:00+01:00"),
        ("02:00 - 02:00", "2024-10-27 02:00:00+02:00"),
        ("02:00 - 03:00", "2024-10-27 02:00:00+01:00"),
    ]

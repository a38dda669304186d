"""Small synthetic versions of all input tables, covering many edge cases.

Includes both DST transitions, a year boundary, ties, infinities, sub-second timestamps, a skewed
zone, overlapping groups, a year without rates and deliberately corrupted responses and files.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from spotgrid import schemas
from spotgrid.workspace import create_small_df
from tests.building import (
    DAY,
    HOUR,
    OSLO_TIME,
    QUARTER,
    at,
    day,
    make_price_document,
    make_price_series_xml,
    reply,
)

DATE_SPANS = (
    ("2023-10-27", 12),
    ("2023-12-30", 4),
    ("2024-02-28", 4),
    ("2024-03-29", 5),
)
DAYS = [
    day(start) + offset * DAY
    for start, length in DATE_SPANS
    for offset in range(length)
]
# The last two sort differently by code point than by UTF-16 code unit.
ZONES = ("NO_1", "NO_2", "NO_10", "SE_1", "FI", "nl", "Ｚ_1", "𝐙_1")
PRICE_LEVELS = (-45.5, -0.25, -0.0, 0.0, 10.0, 10.0, 10.25, 61.2, 61.2, 4000.0)
INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf)
RESOLUTIONS = (None, "SDAC_MTU", "60min", "H", "15min", "Hourly", "")
FIRST_ID = 2**40

ZONE_GROUPS = [
    *(("norway", zone) for zone in ("NO_1", "NO_2", "NO_3")),
    *(("nordics", zone) for zone in ("NO_1", "NO_2", "SE_1", "FI")),
    ("FI", "SE_1"),
]
EXTRA_ZONES = [
    ("NO_10", None),
    ("Ｚ_1", "øst"),
    ("𝐙_1", "øst"),
    ("FI", "øst"),
    ("X;1", "SE_7"),
]
# Two zones share a code, one has a null code, and others have no row.
AREAS = {
    "NO_1": "N1",
    "NO_2": "N2",
    "NO_3": "N2",
    "SE_1": "S1",
    "FI": "F",
    "NO_10": None,
}
ZONE_INPUTS = (
    None,
    [],
    [None],
    ["all"],
    ["øst", "X;1"],
    ["FI", "FI"],
    [" no01\t", None, "SE1,,"],
    ["NO010", "SE7"],
    ["no_1", " FI", "NO１"],
    ["SE_7", "ſe1"],
)
DATE_RANGES = (
    (None, None),
    ("DAY-2D", "DAY+D"),
    ("WEEK", "WEEK+W"),
    ("DAYS-3D", None),
    ("MONTH-2D", "MONTH+002D"),
    ("DAY-M", "DAY-27D"),
    ("YEAR-1D", "YEAR+2D"),
    ("2023-10-29 23:59", "2023-11"),
    ("2024-03-30", "2024-04-02"),
    ("2023-12-31", "2024"),
    ("DAY", "DAY"),
    ("2024\n", "DAY+2"),
)


def write(spark: SparkSession, folder: Path) -> str:
    rng = random.Random(7)
    points, fetches = _downloads(rng)
    tables = {
        "price_points": points,
        "price_fetches": fetches + _generate_fetch_failures(rng),
        "requests": _generate_requests(rng),
        "price_calls": _generate_calls(rng),
        "fx_payloads": _generate_payloads(rng),
        "fx_rates": _rates(rng),
        "zone_groups": ZONE_GROUPS,
        "extra_zones": EXTRA_ZONES,
        "csv_archive": _files(rng),
        "zone_areas": list(AREAS.items()),
        "price_replies": _generate_price_responses(rng),
        "fx_year_replies": _generate_yearly_rate_responses(rng),
    }
    return write_tables(spark, folder, tables)


def write_tables(spark: SparkSession, folder: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet; any missing from ``tables`` are written empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        table = create_small_df(spark, schema, tables.get(name, [])).toArrow()
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _downloads(rng):
    points, fetches = [], []
    zone_days = [(zone, date) for zone in ZONES + ("NO_1",) * 4 for date in DAYS]
    for fetch_id, (zone, date) in enumerate(
        rng.sample(zone_days, len(zone_days) * 9 // 10), FIRST_ID
    ):
        start, end = at(str(date)), at(str(date + DAY))
        fetched_at = start + rng.choice((-12, -11, -11, -10.5, 30, 24 * 40)) * HOUR
        step = rng.choice((QUARTER, HOUR, HOUR))
        for position in range(rng.choice((0, 0, 0, 1, 14)), (end - start) // step + 1):
            ts = start + position * step
            price = rng.choice(PRICE_LEVELS + (round(rng.gauss(60, 9), 2),) * 12)
            if rng.random() < 0.02:
                ts += rng.choice((timedelta(microseconds=1), timedelta(minutes=7)))
            if rng.random() < 0.03:
                price = rng.choice(INVALID_NUMBERS)
            num_copies = rng.choice((0, 1, 1, 1, 1, 1, 2) if ts < end else (0, 0, 0, 1))
            points += [(zone, ts, price, fetch_id, fetched_at)] * num_copies
        status = rng.choice((200, 200, 200, 200, 404, 503, None))
        entry = (fetch_id, zone, date, date + DAY, fetched_at, status, None)
        fetches += [entry] * rng.choice((0, 1, 1, 1, 2))
    mirrored_points = [("FOLLOWER", *rest) for zone, *rest in points if zone == "SE_1"]
    constant_points = [("FLAT", at(str(date)), -1.5, 1, at(str(date))) for date in DAYS]
    null_points = [("BLANK", at("2024-01-01"), None, 2, at("2024-01-01"))]
    return points + mirrored_points + constant_points + null_points, fetches


def _generate_fetch_failures(rng):
    entries, fetched_at = [], at("2024-01-31 20:00")
    for fetch_id in range(100, 160):
        fetched_at += rng.choice((0, 1, 2, 2)) * QUARTER
        fetched_at += timedelta(microseconds=rng.choice((0, 0, 1)))
        status = rng.choice((None, 401, 429, 503, 503, 503, 404, 200))
        entries.append((fetch_id, "NO_1", DAYS[1], DAYS[0], fetched_at, status, "down"))
    return entries + entries[::7]


def _generate_requests(rng):
    return [
        (
            FIRST_ID + index,
            ZONE_INPUTS[index % len(ZONE_INPUTS)],
            *DATE_RANGES[index % len(DATE_RANGES)],
            rng.choice(RESOLUTIONS),
            rng.choice((True, True, False, None)),
            at(f"{rng.choice(DAYS)} {rng.choice(('00:30', '12:59:59', '13:00'))}"),
            rng.choice((True, False, None)),
        )
        for index in range(60)
    ]


def _generate_calls(rng):
    calls = [(1, None, DAYS[0], DAYS[1], None, True, at("2024-01-01"))]
    calls += [(2, ["NO_1"], None, DAYS[1], None, True, at("2024-01-01"))]
    for call_id in range(FIRST_ID, FIRST_ID + 50):
        start = rng.choice(DAYS)
        end = start + rng.choice((-1, 0, 1, 1, 2, 4, 6)) * DAY
        called_at = at(str(start)) + rng.choice((-11, -10.75, 13, 30, 24 * 50)) * HOUR
        zones = rng.choices(ZONES + ("NO_1", "NO_1", "norway", None), k=3)
        nok = rng.choice((True, True, None))
        calls.append(
            (call_id, zones, start, end, rng.choice(RESOLUTIONS), nok, called_at)
        )
    return calls


def _generate_banking_days(rng):
    return [date for date in DAYS[4:] if date.weekday() < 5 and rng.random() < 0.7]


def _rates(rng):
    rates = [
        (date, round(rng.uniform(11, 12), 1)) for date in _generate_banking_days(rng)
    ]
    invalid_rates = [
        (DAYS[0] - DAY, math.nan),
        (DAYS[0], None),
        (day("2027-01-04"), math.inf),
    ]
    return rates + invalid_rates + [(day("2026-01-02"), 12.5)]


def _generate_payloads(rng):
    bodies = [
        None,
        "",
        "<html>busy</html>",
        "[]",
        '{"data": null}',
        '{"data": {"dataSets": []}}',
    ]
    edge_cases = {
        "2": [11.5, 0],
        "0": ["11,5"],
        "01": ["9"],
        "1": ["9"],
        "3": ["9"],
        "4": "9",
    }
    bodies.append(reply(["2023-11-01", "2023-02-30", "2021-12-31"], edge_cases))
    for _ in range(12):
        dates = [str(date) for date in _generate_banking_days(rng)[::3]]
        bodies.append(reply(dates, [round(rng.uniform(11, 12), 1) for _ in dates]))
    bodies += [bodies[-1][:-1], bodies[-1] + " and more"]
    return [
        (
            FIRST_ID + index,
            rng.choice((200,) * 8 + (500, None)),
            body,
            DAYS[0],
            DAYS[-1],
            at(rng.choice(("2024-01-15", "2024-02-01 00:30", "2024-04-02"))),
        )
        for index, body in enumerate(bodies)
    ]


def _files(rng):
    bodies = [None, "", ";NO_1", "time,NO_1\n2024-01-01 00:00:00+01:00,1"]
    cells = [*map(str, PRICE_LEVELS), "", "1,5", "NaN", " 10", "+.5e1", "7.", "1e999"]
    for _ in range(8):
        start = at(str(rng.choice(DAYS)))
        timestamps = [
            str((start + slot * QUARTER).astimezone(OSLO_TIME)) for slot in range(24)
        ]
        timestamps += [
            "2024-02-30 00:00:00+01:00",
            "01.01.2024 00:00",
            "2024-01-01 00:07:00-03:30",
        ]
        lines = [";".join([ts, *rng.choices(cells, k=3)]) for ts in timestamps]
        lines = [
            ";NO_1;FI;nowhere",
            *lines,
            "",
            f"{timestamps[0]};1",
            ";NO_1;FI;nowhere",
            lines[0],
        ]
        bodies.append(
            rng.choice(("", "\ufeff")) + rng.choice(("\n", "\r\n")).join(lines)
        )
    units = ("EUR/MWh", "EUR/MWh", "EUR/MWh", "NOK/kWh", None)
    return [
        (FIRST_ID + index, "prices.csv", rng.choice(units), body, at("2024-04-05"))
        for index, body in enumerate(bodies)
    ]


def _generate_price_responses(rng):
    """Generate price responses. Area S1 has only failures for November and no rows for January."""

    def make_document(area, days):
        series = []
        for date in rng.choices(days, k=len(days)):
            prices = {
                position: rng.choice(PRICE_LEVELS)
                for position in rng.sample(range(1, 27), 6)
            }
            start = f"{at(str(date)):%Y-%m-%dT%H:%MZ}"
            resolution = rng.choice(("PT60M", "PT15M"))
            series_area = rng.choice((area,) * 9 + ("N1", "unknown"))
            series.append(
                make_price_series_xml(start, resolution, prices).replace(
                    "AREA", series_area
                )
            )
        return make_price_document("".join(series))

    no_data_body = make_price_document("", "Acknowledgement_MarketDocument")
    responses = []
    for month in sorted({day("2023-09-01"), *(date.replace(day=1) for date in DAYS)}):
        days = [date for date in DAYS if -2 < (date - month).days < 33]
        for area in ("N1", "N2", "S1", "F", "unknown"):
            valid_body = make_document(area, days)
            failures = [
                (None, None),
                (500, valid_body),
                (200, valid_body[:-1]),
                (404, "not found"),
            ]
            successes = [(200, valid_body), (200, make_document(area, days))] * 4 + [
                (404, no_data_body)
            ]
            counts = {("S1", 11): (2, 0), ("S1", 1): (0, 0)}.get(
                (area, month.month), (1, 2)
            )
            for candidates, count in zip((failures, successes), counts):
                for status, body in rng.sample(candidates, count):
                    fetched_at = at(rng.choice(("2024-04-08", "2024-04-09")))
                    responses.append(
                        (
                            FIRST_ID - len(responses),
                            area,
                            month,
                            status,
                            fetched_at,
                            body,
                        )
                    )
    return responses


def _generate_yearly_rate_responses(rng):
    """Generate yearly responses with out-of-year and duplicate dates; the last attempts fail."""
    attempts = [(2025, 404, "nothing")]
    for year in (2023, 2024) * 2:
        dates = [str(date) for date in _generate_banking_days(rng)]
        dates += [dates[0], dates[-1]]
        attempts.append(
            (year, 200, reply(dates, [rng.randint(110, 120) / 10 for _ in dates]))
        )
    attempts += [(2023, 503, attempts[1][2]), (2024, 200, attempts[2][2][:-1])]
    return [
        (index, year, status, at("2024-04-08"), body)
        for index, (year, status, body) in enumerate(attempts)
    ]

"""Tests for the merged price history, against a Python reference and hand-computed results."""

import pytest

from spotgrid import read_table
from spotgrid.operators.merging import merge_sources
from spotgrid.workspace import create_small_df
from tests.building import at, rows
from tests.comparison import get_physical_plan
from tests.plain_services import table

POINTS_SCHEMA = "zone string, ts timestamp, price double, known_at timestamp"
EARLY, LATE = at("2024-03-01"), at("2024-03-02")


def test_merge_selects_one_source_and_file_per_zone_day(spark):
    feed_rows = [
        ("A", at("2024-02-01 23:45"), 1.0, LATE),
        ("A", at("2024-02-01 23:45"), 2.0, LATE),
        ("A", at("2024-02-01 23:45"), 999.0, EARLY),
        ("A", at("2024-02-01 12:00"), 3.0, EARLY),
        ("A", at("2024-02-02 00:07"), 999.0, LATE),
        ("A", at("2024-02-02 01:00"), float("nan"), LATE),
    ]
    file_rows = [
        ("A", at("2024-02-01 06:00"), 999.0, LATE, 2),
        ("A", at("2024-02-02 00:00"), 4.0, LATE, 2),
        ("A", at("2024-02-02 00:00"), 999.0, LATE, 1),
        ("A", at("2024-02-02 00:15"), 999.0, LATE, 1),
        ("A", at("2024-02-02 00:30"), 999.0, EARLY, 3),
        ("a", at("2024-02-02 00:30"), 5.0, EARLY, 3),
    ]
    files_df = create_small_df(
        spark, f"{POINTS_SCHEMA}, file_id bigint", file_rows[::-1] * 2
    )
    merged_df = merge_sources(
        {"feed": create_small_df(spark, POINTS_SCHEMA, feed_rows), "files": files_df}
    )
    assert rows(merged_df) == [
        ("A", at("2024-02-01 12:00"), 3.0, "feed", EARLY),
        ("A", at("2024-02-01 23:45"), 2.0, "feed", LATE),
        ("A", at("2024-02-02 00:00"), 4.0, "files", LATE),
        ("a", at("2024-02-02 00:30"), 5.0, "files", EARLY),
    ]
    assert "partial_max" in get_physical_plan(merged_df).rpartition("Exchange")[2]

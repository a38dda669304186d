"""Tests for rate responses and CSV files, using synthetic and often deliberately corrupt data."""

import json

import pandas as pd
import pytest

import spotgrid
from spotgrid import schemas
from spotgrid.operators import tuning
from spotgrid.plans import extraction
from spotgrid.sinks.files import MarkerFolder
from spotgrid.sinks.wide_csv import (
    audit_exports,
    export_index,
    read_wide_csv,
    write_wide_csv,
)
from spotgrid.sources import csv_archive, sdmx
from spotgrid.workspace import checkpoint, create_small_df
from tests.building import (
    DEFAULT_FETCHED_AT,
    at,
    day,
    make_hourly_points,
    make_points_df,
    make_rates_df,
    reply,
    make_request,
    rows,
)
from tests.comparison import assert_same_rows, run_reference_query, get_physical_plan

DATES = ["2024-12-12", "2024-12-13", "2024-12-16"]
VALID_RESPONSE = reply(DATES, [11.5, 11.75, 12.0])
INJECTED_JSON_SUFFIXES = (
    ',"x":1',
    ',"complete":true} <html>',
    ',{"seal":1}]',
    ",{}",
    "] <html>",
    ",",
)


def payloads(spark, *bodies, status=200):
    payload_rows = [
        (payload_id, status, body) for payload_id, body in enumerate(bodies)
    ]
    return create_small_df(
        spark, "payload_id bigint, status int, body string", payload_rows
    )


def archive(spark, *bodies):
    files = [
        (file_id, "prices.csv", None, body, DEFAULT_FETCHED_AT)
        for file_id, body in enumerate(bodies)
    ]
    return create_small_df(spark, schemas.CSV_ARCHIVE, files)


@pytest.mark.parametrize(
    ("status", "bodies", "reason"),
    [
        (
            200,
            [
                VALID_RESPONSE,
                f" {VALID_RESPONSE}\n",
                '{"data": {"structure": 5, "dataSets": [null]}}',
            ],
            None,
        ),
        (404, [VALID_RESPONSE, None], "bad_status"),
        (None, [VALID_RESPONSE], "bad_status"),
        (
            200,
            [
                None,
                "",
                VALID_RESPONSE[:-1],
                VALID_RESPONSE + "}",
                VALID_RESPONSE * 2,
                f"[{VALID_RESPONSE}]",
                "{'a': 1}",
            ],
            "bad_json",
        ),
        (
            200,
            [VALID_RESPONSE + suffix for suffix in INJECTED_JSON_SUFFIXES],
            "bad_json",
        ),
        (200, ['{"seal": [1]}', '{"seal": null}'], "no_data"),
        (
            200,
            [
                "{}",
                '{"data": [1]}',
                '{"data": {"dataSets": "[1]"}}',
                VALID_RESPONSE.upper(),
            ],
            "no_data",
        ),
    ],
)
def test_payload_validation_reports_rejection_reason(spark, status, bodies, reason):
    validated_df = sdmx.validate_payloads(payloads(spark, *bodies, status=status))
    assert rows(validated_df, "accepted", "reason") == [(reason is None, reason)] * len(
        bodies
    )


def test_decoding_skips_only_malformed_observations(spark):
    observations = {
        "2": [12, 0],
        "1": {"a": 1},
        "0": ["1.15e1"],
        "-1": ["9"],
        "9" * 20: ["9"],
        "3": [],
    }
    body = json.loads(reply([*DATES, "2024-12-17"], observations))
    body["data"]["dataSets"].append("another dataset")
    body["data"]["structure"]["dimensions"]["observation"][0]["values"].append(7)
    decoded_df = sdmx.decode_rates(payloads(spark, json.dumps(body)))
    assert rows(decoded_df, "rate_date", "rate") == [
        (day(DATES[0]), 11.5),
        (day(DATES[2]), 12.0),
    ]


def test_double_encoded_or_injected_json_yields_no_rates(spark):
    entry_body, period_body, dataset_body = (
        json.loads(reply(DATES[:1], [9.5])) for _ in range(3)
    )
    entry_body["data"]["dataSets"][0]["series"]["0:0:0:0"]["observations"][
        "0"
    ] = "[9.5]"
    periods = period_body["data"]["structure"]["dimensions"]["observation"][0]["values"]
    periods[0] = json.dumps(periods[0])
    dataset_body["data"]["dataSets"][0] = json.dumps(
        dataset_body["data"]["dataSets"][0]
    )
    bodies = [
        *map(json.dumps, (entry_body, period_body, dataset_body)),
        *(VALID_RESPONSE + suffix for suffix in INJECTED_JSON_SUFFIXES),
    ]
    escaped_body = VALID_RESPONSE.replace('{"data"', '{"note": "a \\"quote\\"", "data"')
    assert (
        rows(sdmx.decode_rates(payloads(spark, escaped_body, *bodies)), "payload_id")
        == [(0,)] * 3
    )


def test_decoding_deduplicates_observation_keys(spark):
    decoded_df = sdmx.decode_rates(
        payloads(spark, VALID_RESPONSE.replace('"1":', '"0":'))
    )
    assert rows(decoded_df, "obs_index") == [(0,), (2,)]


def test_malformed_archive_records_are_quarantined(spark):
    timestamp = "2024-01-05 00:00:00+01:00"
    body = f"\ufeff;A;B\r\n{timestamp};61.2;\r\n\r\n{timestamp};1\r\nnoon;1;2\r\n{timestamp};1,5;-2e1\r"
    archive_df = archive(spark, None, "a,b", body)
    assert rows(
        csv_archive.parse_archive_prices(archive_df), "line_no", "zone", "ts", "price"
    ) == [
        (2, "A", at("2024-01-05"), 61.2),
        (6, "B", at("2024-01-05"), -20.0),
    ]
    assert rows(csv_archive.find_archive_rejects(archive_df)) == [
        (0, None, None, "", "empty_file"),
        (1, None, None, "a,b", "bad_header"),
        (2, 4, None, f"{timestamp};1", "wrong_field_count"),
        (2, 5, None, "noon;1;2", "bad_time"),
        (2, 6, 1, "1,5", "bad_number"),
    ]


@pytest.fixture(scope="module")
def autumn_prices(spark):
    """Prices for two requests on the 25-hour DST day. One zone has no prices and needs quoting."""
    members = [("pair", "NO_1"), ("pair", 'X;"1"')]
    catalog = spotgrid.Catalog(create_small_df(spark, schemas.ZONE_GROUPS, members))
    request_rows = [
        make_request(n, ["pair"], "2023-10-29", "2023-10-30", "60min") for n in (-1, 2)
    ]
    requests_df = create_small_df(spark, schemas.REQUESTS, request_rows)
    points_df = make_points_df(
        spark, make_hourly_points("NO_1", "2023-10-29", range(25))
    )
    empty_rates_df = make_rates_df(spark, {})
    return checkpoint(
        spotgrid.prices_for_requests(requests_df, points_df, empty_rates_df, catalog)
    )


def test_export_writes_wide_table_in_local_time(spark, autumn_prices, tmp_path):
    write_wide_csv(autumn_prices, str(tmp_path), lines_per_file=None)
    (file,) = tmp_path.glob("*/request_id=2/*.csv")
    assert file.read_text().splitlines()[3:5] == [
        "2023-10-29 02:00:00+02:00;2.0;",
        "2023-10-29 02:00:00+01:00;3.0;",
    ]
    export_pdf = pd.read_csv(file, sep=";", index_col=0)
    assert list(export_pdf.columns) == ["NO_1", 'X;"1"']
    assert list(export_pdf["NO_1"]) == list(range(25))


def test_large_export_is_split_into_files_with_headers(spark, autumn_prices, tmp_path):
    write_wide_csv(autumn_prices, str(tmp_path), lines_per_file=4)
    parts = [
        pd.read_csv(file, sep=";")
        for file in sorted(tmp_path.glob("*/request_id=-1/*.csv"))
    ]
    assert [len(part) for part in parts] == [4] * 6 + [1]
    assert list(pd.concat(parts)["NO_1"]) == list(range(25))
    cells_df = read_wide_csv(spark, str(tmp_path)).where("request_id = -1")
    assert rows(cells_df, "column_no", "zone", "line_no", "price") == [
        *((1, "NO_1", hour + 1, hour) for hour in range(25)),
        *((2, 'X;"1"', hour + 1, None) for hour in range(25)),
    ]


def test_rerun_replaces_only_its_own_requests(spark, autumn_prices, tmp_path):
    write_wide_csv(autumn_prices, str(tmp_path), lines_per_file=10)
    write_wide_csv(
        autumn_prices.where("request_id = 2 AND zone = 'NO_1'"), str(tmp_path)
    )
    counts_df = read_wide_csv(spark, str(tmp_path)).groupBy("request_id").count()
    assert rows(counts_df) == [(-1, 50), (2, 25)]


def test_repeated_exports_do_not_increase_files_scanned(spark, autumn_prices, tmp_path):
    for _ in range(3):
        write_wide_csv(autumn_prices, str(tmp_path))
        cells_df = read_wide_csv(spark, str(tmp_path))
        assert (
            len(cells_df.inputFiles()) == 2
            and get_physical_plan(cells_df).count("FileScan") == 1
        )


def test_export_index_lists_active_files_with_line_counts(
    spark, autumn_prices, tmp_path
):
    export_dir = tmp_path / "with a space"
    write_wide_csv(autumn_prices, str(export_dir), lines_per_file=12)
    write_wide_csv(
        autumn_prices.where("request_id = 2 AND zone = 'NO_1'"), str(export_dir)
    )
    index_df = export_index(spark, str(export_dir))
    both_zones = ["NO_1", 'X;"1"']
    assert rows(index_df, "request_id", "first_line", "lines", "first_ts", "zones") == [
        (-1, 1, 12, at("2023-10-29 00:00"), both_zones),
        (-1, 13, 12, at("2023-10-29 11:00"), both_zones),
        (-1, 25, 1, at("2023-10-29 23:00"), both_zones),
        (2, 1, 25, at("2023-10-29 00:00"), ["NO_1"]),
    ]
    for file, line_count in rows(index_df, "file", "lines"):
        assert len((export_dir / file).read_text().splitlines()) == line_count + 1
    filtered_df = read_wide_csv(spark, str(export_dir), only=[2, 3])
    assert (len(filtered_df.inputFiles()), filtered_df.count()) == (1, 25)
    assert read_wide_csv(spark, str(export_dir), only=[3]).count() == 0


def test_reading_exports_avoids_partition_listing_and_sorting(
    spark, autumn_prices, tmp_path, monkeypatch
):
    write_wide_csv(autumn_prices, str(tmp_path), lines_per_file=4)
    original_names = MarkerFolder.names
    listed_paths = []
    monkeypatch.setattr(
        MarkerFolder,
        "names",
        lambda self: listed_paths.append(self.path) or original_names(self),
    )
    cells_df = read_wide_csv(spark, str(tmp_path))
    assert listed_paths == [f"{tmp_path}/_finished"]
    assert not any(
        operator in get_physical_plan(cells_df)
        for operator in ("Window", "Sort", "hashpartitioning")
    )
    monkeypatch.setattr(tuning, "MAX_BROADCAST_ROWS", 0)
    shuffled_df = read_wide_csv(spark, str(tmp_path))
    assert "Broadcast" not in get_physical_plan(shuffled_df) and rows(
        shuffled_df
    ) == rows(cells_df)


def corrupt_file(file, transform) -> None:
    """Modify a file's bytes and delete its CRC file to simulate storage without checksums."""
    file.write_bytes(transform(file.read_bytes()))
    file.with_name(f".{file.name}.crc").unlink()


def test_audit_detects_lost_and_altered_files(spark, autumn_prices, tmp_path):
    assert audit_exports(spark, str(tmp_path)).count() == 0
    write_wide_csv(autumn_prices, str(tmp_path), lines_per_file=3)
    files = sorted(tmp_path.glob("*/request_id=2/*.csv"))
    corrupt_file(files[0], lambda data: data.replace(b"\n", b"\r\n"))
    corrupt_file(files[1], lambda data: data.replace(b";4.0;", b";4,0;"))
    corrupt_file(files[2], lambda data: data.replace(b"NO_1", b"NO_2"))
    corrupt_file(files[3], lambda data: data[:-20])
    corrupt_file(files[4], lambda data: data * 3)
    corrupt_file(files[5], lambda data: b"")
    files[6].unlink()
    files[7].write_bytes(files[7].read_bytes().replace(b"2023", b"2024"))
    verdicts = rows(
        audit_exports(spark, str(tmp_path)), "request_id", "first_line", "verdict"
    )
    expected = ["intact"] * 10 + ["altered"] * 4 + ["lost"] * 3 + ["intact"]
    assert [verdict for *_, verdict in verdicts] == expected


def test_repair_rewrites_only_damaged_exports(spark, small_data, tmp_path):
    extraction.csv_export(spark, small_data, str(tmp_path))
    lost_file, altered_file, *_ = sorted(tmp_path.glob("csv/*/request_id=*/*.csv"))
    lost_file.unlink()
    corrupt_file(altered_file, lambda data: data.replace(b":00+", b":01+"))
    for _ in range(2):
        extraction.csv_export_repair(spark, small_data, str(tmp_path))
    _, repair_dir = sorted(tmp_path.glob("csv/0*"))
    rewritten_partitions = {
        partition_dir.name for partition_dir in repair_dir.glob("request_id=*")
    }
    assert rewritten_partitions == {lost_file.parent.name, altered_file.parent.name}
    assert_same_rows(
        read_wide_csv(spark, f"{tmp_path}/csv"),
        run_reference_query(small_data, "csv_export"),
    )

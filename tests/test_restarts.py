"""Test that a job restarted after failing between writes matches an uninterrupted run."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spotgrid import Tables, plans, schemas
from spotgrid.plans import extraction, streams
from spotgrid.sinks.files import MarkerFolder, VersionedOutput, read_table
from spotgrid.streaming.fetches import FetchReceiptsJob, OutageJob
from spotgrid.streaming.job import StreamJob
from spotgrid.streaming.replay import replay_as_stream
from spotgrid.workspace import create_small_df
from tests.building import at, day, make_points_df, rows
from tests.comparison import assert_same_rows, run_reference_query


class Stopped(Exception):
    pass


def inject_failure_before_commit(
    monkeypatch, folder: Path, marker_substring: str
) -> None:
    """Fail after the data is written but before its commit marker is published."""
    original_write = MarkerFolder.write

    def failing_write(self, name, text=""):
        if self.path == str(folder) and marker_substring in name:
            raise Stopped
        original_write(self, name, text)

    monkeypatch.setattr(MarkerFolder, "write", failing_write)


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_price_upsert", "price_store"),
        ("stream_hourly_prices", "hourly_prices"),
        ("stream_nok_prices", "nok_feed"),
        ("stream_last_day_board", "board"),
        ("stream_requests", "request_receipts"),
        ("stream_fx_rates", "rate_calendar"),
        ("stream_fetch_receipts", "fetch_receipts"),
        ("stream_outage_sessions", "outages"),
    ],
)
def test_stream_resumes_after_failure(
    spark, small_data, tmp_path, monkeypatch, name, last_table
):
    job = plans.get_jobs()[name]
    inject_failure_before_commit(
        monkeypatch, tmp_path / last_table / "commits", "stream-1"
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, small_data, str(tmp_path))
    monkeypatch.undo()
    assert_same_rows(
        job(spark, small_data, str(tmp_path)), run_reference_query(small_data, name)
    )


def test_extraction_resumes_without_rewriting_completed_outputs(
    spark, awkward_data, tmp_path, monkeypatch
):
    inject_failure_before_commit(monkeypatch, tmp_path / "runs" / "monday", "csv")
    with pytest.raises(Stopped):
        extraction.price_extract(spark, awkward_data, str(tmp_path), "monday")
    monkeypatch.undo()
    price_files = set(tmp_path.glob("prices/*"))
    prices_df = extraction.price_extract(spark, awkward_data, str(tmp_path), "monday")

    assert set(tmp_path.glob("prices/*")) == price_files
    assert_same_rows(prices_df, run_reference_query(awkward_data, "price_extract"))
    rejects_df = read_table(spark, str(tmp_path / "rejects"))
    assert_same_rows(rejects_df, run_reference_query(awkward_data, "request_rejects"))
    warnings_df = read_table(spark, str(tmp_path / "request_warnings"))
    assert_same_rows(warnings_df, run_reference_query(awkward_data, "request_warnings"))
    assert read_table(spark, str(tmp_path / "payload_quarantine")).count() > 0
    requests_df = Tables(spark, awkward_data).read("requests")
    exported_df = requests_df.filter("save_csv").join(
        rejects_df, "request_id", "left_anti"
    )
    export_path = VersionedOutput(spark, str(tmp_path / "csv")).latest()
    partition_dirs = sorted(
        file.parent.name for file in Path(export_path).glob("*/*.csv")
    )
    assert partition_dirs == [
        f"request_id={request_id}" for (request_id,) in rows(exported_df, "request_id")
    ]


class IncrementalPointsSource:
    """A data directory that starts with half of the price points and receives the rest later."""

    def __init__(self, source: str, folder: Path, files: int) -> None:
        points = pq.read_table(Path(source, "price_points.parquet"))
        self.folder = str(folder)
        self.table = folder / "price_points.parquet"
        self.table.mkdir(parents=True)
        self._rest = points[1::2]
        for i in range(files):
            pq.write_table(points[::2][i::files], self.table / f"{i}.parquet")

    def grow(self) -> None:
        pq.write_table(self._rest, self.table / "the rest.parquet")

    def grow_in_place(self) -> None:
        file = self.table / "0.parquet"
        pq.write_table(pa.concat_tables([pq.read_table(file), self._rest]), file)


@pytest.mark.parametrize("files", [1, 2, 3])
def test_resumed_stream_ingests_new_files(spark, small_data, tmp_path, files):
    source = IncrementalPointsSource(small_data, tmp_path / "data", files)
    output = tmp_path / "job"
    streams.stream_hourly_prices(spark, source.folder, str(output))
    assert len(list(output.glob("hourly_prices/commits/[0-9]*"))) > 1
    source.grow()
    resumed_df = streams.stream_hourly_prices(spark, source.folder, str(output))
    assert_same_rows(
        resumed_df, run_reference_query(small_data, "stream_hourly_prices")
    )


@pytest.mark.parametrize(
    "growth", [IncrementalPointsSource.grow, IncrementalPointsSource.grow_in_place]
)
def test_replay_delivers_each_row_exactly_once(spark, small_data, tmp_path, growth):
    class RowCountJob(StreamJob):
        def process(self, points_df, batch_id):
            batch_sizes.append(points_df.count())

    source = IncrementalPointsSource(small_data, tmp_path / "data", 1)
    output = str(tmp_path)
    batch_sizes = []
    for run in range(3):
        if run == 1:
            growth(source)
        RowCountJob(output).catch_up(
            replay_as_stream(Tables(spark, source.folder), "price_points", output)
        )
    assert sum(batch_sizes) == Tables(spark, small_data).read("price_points").count()
    assert len(batch_sizes) == 6


def test_replay_ingests_backdated_file_without_rereading_old_files(spark, tmp_path):
    class ZoneRecorderJob(StreamJob):
        def process(self, points_df, batch_id):
            processed_zones.extend(zone for (zone,) in rows(points_df, "zone"))

    table_dir = tmp_path / "price_points.parquet"
    output = str(tmp_path / "job")
    processed_zones = []
    table_dir.mkdir()
    for zone, mtime in (("A", 2000), ("B", 3000), ("C", 1000), ("D", 4000)):
        if zone == "D":
            # Corrupt the file but preserve its size and mtime, so rereading it would fail the run.
            oldest_file = table_dir / "zone C.parquet"
            oldest_file.write_bytes(bytes(oldest_file.stat().st_size))
            os.utime(oldest_file, (1000, 1000))
        file = table_dir / f"zone {zone}.parquet"
        pq.write_table(
            make_points_df(spark, [(zone, at("2024-01-05"), 1.0)]).toArrow(), file
        )
        os.utime(file, (mtime, mtime))
        ZoneRecorderJob(output).catch_up(
            replay_as_stream(Tables(spark, str(tmp_path)), "price_points", output)
        )
    assert processed_zones == ["A", "B", "C", "D"]


def log(spark, *entries):
    """Build a fetch log DataFrame for 1 February from ``(fetch_id, time, status)`` tuples."""
    date_range = (day("2024-02-01"), day("2024-02-02"))
    records = [
        (fetch_id, "A", *date_range, at(time), status, None)
        for fetch_id, time, status in entries
    ]
    return create_small_df(spark, schemas.PRICE_FETCHES, records)


def test_late_failure_merges_outages_across_month_boundary(spark, tmp_path):
    first = (1, "2024-02-01 00:30", 401)
    last = (2, "2024-02-01 01:30", None)
    job = OutageJob(spark, str(tmp_path))
    job.process(log(spark, first, last), "early")
    assert job.outages().count() == 2
    job.process(log(spark, first, (3, "2024-02-01 01:00", 503)), "late")
    assert rows(job.outages()) == [("A", at(first[1]), at(last[1]), 3, 1)]


@pytest.mark.parametrize(
    "order", [("log", "points", "points"), ("points", "points", "log", "log")]
)
def test_receipt_joins_log_and_points_in_either_arrival_order(spark, tmp_path, order):
    log_df = log(spark, (1, "2024-01-31 13:00", 200))
    points_df = make_points_df(
        spark, [("A", at("2024-02-01"), None), ("A", at("2024-02-02"), 1.0)]
    )
    job = FetchReceiptsJob(spark, str(tmp_path))
    batches = {
        "log": job.interleave(log_df, points_df.limit(0)),
        "points": job.interleave(log_df.limit(0), points_df),
    }
    for batch_id, side in enumerate(order):
        job.process(batches[side], str(batch_id))
    assert rows(job.receipts.read(), "fetch_id", "point_rows", "blank_rows") == [
        (1, 2, 2)
    ]

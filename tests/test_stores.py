"""Test that store writes are atomic, idempotent, order-independent and safe to interrupt."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spotgrid.sinks.batch_table import BatchTable
from spotgrid.sinks.files import read_table, write_table
from spotgrid.sinks.price_store import HourlyStore, PriceStore
from spotgrid.sinks.rate_store import RateStore
from spotgrid.workspace import create_small_df
from tests.building import at, day, make_points_df, rows

SCHEMA = "month date, value int"
JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
EARLY, LATE = at("2024-03-01"), at("2024-03-02")


@pytest.fixture
def table(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, F.col("month"))
    table.append(
        create_small_df(spark, SCHEMA, [(JANUARY, 1), (FEBRUARY, 2)]), "first: a/b"
    )
    return table


def add_up(stored, new):
    return (
        stored.union(new)
        .groupBy("month")
        .agg(F.sum("value").cast("int").alias("value"))
    )


def test_write_table_overwrites_atomically_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    first_df = write_table(spark.range(1), str(tmp_path))
    write_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        write_table(
            spark.range(3).select(F.raise_error("stop").cast("long")), str(tmp_path)
        )
    assert (first_df.count(), read_table(spark, str(tmp_path)).count()) == (1, 2)
    assert (tmp_path / "notes.txt").exists()


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    for _ in range(2):
        table.merge(create_small_df(spark, SCHEMA, [(FEBRUARY, 10)]), "second", add_up)
    assert table.batches() == ["first: a/b", "second"]
    assert rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 12)]
    assert [rows(df, "value") for df in table.change("second")] == [
        [(1,)],
        [(2,)],
        [(12,)],
    ]


def test_compaction_preserves_rows_and_batch_history(spark, table):
    for _ in range(2):
        table.append(create_small_df(spark, SCHEMA, [(JANUARY, 3)]), "second")
        table.compact()
    assert rows(table.read(), "value") == [(1,), (2,), (3,)]
    assert len(table.live_folders()) == 2


def test_failed_batch_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn("value", F.raise_error("stop").cast("int")), "bad"
        )
    assert rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert "bad" not in table.batches()


def test_read_snapshot_is_isolated_from_later_batches(spark, table):
    snapshot_df = table.read()
    table.overwrite(create_small_df(spark, SCHEMA, []), "clear")
    assert (snapshot_df.count(), table.read().count()) == (2, 0)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_price_upsert_is_independent_of_batch_order(spark, tmp_path, order):
    ts = at("2024-02-01")
    batches = [
        [("A", ts, 99.0, EARLY)],
        [("A", ts, 5.0, LATE), ("A", ts, 7.0, LATE)],
        [("A", ts, None, at("2024-03-03"))],
    ]
    store = PriceStore(spark, str(tmp_path))
    for batch_id in order:
        store.upsert(make_points_df(spark, batches[batch_id]), str(batch_id))
    assert rows(store.table.read()) == [("A", ts, 7.0, LATE, EARLY, 3)]


def test_load_is_idempotent(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    for _ in range(2):
        store.load(make_points_df(spark, [("A", at("2024-02-01"), 1.0)] * 2))
    assert rows(store.table.read(), "copies") == [(2,)]


def test_store_rejects_mismatched_partition_period(spark, tmp_path):
    points_df = make_points_df(spark, [("A", at("2024-02-02"), 1.0)])
    PriceStore(spark, str(tmp_path)).load(points_df)
    with pytest.raises(ValueError, match="month"):
        PriceStore(spark, str(tmp_path), period="day").upsert(points_df, "next")


@pytest.mark.parametrize(
    ("period", "rewritten"), [("month", "2024-01-01"), ("day", "2024-01-30")]
)
def test_correction_updates_only_remaining_hours_of_same_day(
    spark, tmp_path, period, rewritten
):
    times = ("2024-01-30 21:00", "2024-01-31 23:00")
    initial_points = [(zone, at(time), 10.0, EARLY) for zone in "AB" for time in times]
    store = HourlyStore(spark, str(tmp_path), period=period)
    store.refresh(make_points_df(spark, initial_points), "first")
    for batch_id in ("fix", "fix", "same fix again"):
        store.refresh(
            make_points_df(spark, [("A", at("2024-01-30 22:30"), 20.0, LATE)]), batch_id
        )
    assert rows(store.publish_changes("fix")) == [
        ("A", at("2024-01-30 22:00"), 10.0, 15.0),
        ("A", at("2024-01-30 23:00"), 10.0, 20.0),
    ]
    assert store.publish_changes("same fix again").isEmpty()
    assert store.hours.read().count() == 8
    assert store.hours.partitions_written("fix") == [rewritten]


def test_backfill_skips_merged_months_without_new_rows(spark, tmp_path):
    schema = "rate_date date, rate double, payload_id bigint, fetched_at timestamp"
    backlog = [
        (JANUARY, 11.0, 1, at("2024-01-15")),
        (JANUARY, 11.5, 2, at("2024-02-15")),
    ]
    extended_backlog = [*backlog, (JANUARY, 11.2, 3, at("2024-02-16"))]
    store = RateStore(spark, str(tmp_path))
    for observations in (backlog, backlog, extended_backlog):
        store.upsert_by_month(create_small_df(spark, schema, observations))
    assert [batch_id[:7] for batch_id in store.table.batches()] == [
        "2024-01",
        "2024-02",
        "2024-02",
    ]
    assert rows(store.table.read(), "rate", "first_fetched_at") == [
        (11.2, at("2024-01-15"))
    ]

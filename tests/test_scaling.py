"""Test query plan properties that matter at cluster scale but are not visible in small results."""

import re
from datetime import timedelta

import pytest

from spotgrid import Catalog, plans, schemas
from spotgrid.analytics import coupling, quality, revisions
from spotgrid.operators import pricing, tuning
from spotgrid.operators.points import invalid_points
from spotgrid.operators.wanted import WantedDays
from spotgrid.streaming.prices import NokFeedJob
from spotgrid.workspace import materialize, create_small_df
from tests.building import (
    DAY,
    DEFAULT_FETCHED_AT,
    at,
    day,
    make_points_df,
    make_rates_df,
    rows,
)
from tests.comparison import assert_same_rows, run_reference_query, get_physical_plan

JOBS = plans.get_jobs()


@pytest.fixture
def session(spark):
    """Return an isolated session whose configuration a test can safely change."""
    return spark.newSession()


def get_single_scan(df, table: str) -> str:
    (scan,) = (
        section
        for section in get_physical_plan(df, "formatted").split("\n\n")
        if table in section
    )
    return scan


def test_request_scan_pushes_down_filters_and_prunes_columns(spark, small_data):
    scan = get_single_scan(
        JOBS["single_request_prices"](spark, small_data), "price_points"
    )
    assert "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan
    assert "In(zone" in scan and "fetch_id" not in scan


@pytest.mark.parametrize(
    "name", ["period_bounds", "time_step", "fx_asof_join", "delivery_labels"]
)
def test_job_without_price_output_skips_price_scan(spark, small_data, name):
    plan = get_physical_plan(JOBS[name](spark, small_data), "formatted")
    assert "price_points" not in plan and "hashpartitioning" not in plan


def test_prices_as_known_scans_points_once(spark, small_data, monkeypatch):
    step_dfs = []
    monkeypatch.setattr(
        revisions, "materialize", lambda df: step_dfs.append(df) or materialize(df)
    )
    step_dfs.append(JOBS["prices_as_known"](spark, small_data))
    assert (
        sum(get_physical_plan(df, "formatted").count("price_points") for df in step_dfs)
        == 1
    )


def test_single_minute_burst_is_distributed_across_tasks(session, monkeypatch):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    original_in_stretches = revisions._in_stretches
    max_bucket_shares = []

    def record_skew(*args):
        timeline_df = original_in_stretches(*args)
        sizes = [size for _, size in rows(timeline_df.groupBy("stretch").count())]
        max_bucket_shares.append(max(sizes) / sum(sizes))
        return timeline_df

    monkeypatch.setattr(revisions, "_in_stretches", record_skew)
    ts = at("2024-02-01")
    fetch_times = [DEFAULT_FETCHED_AT + timedelta(milliseconds=n) for n in range(400)]
    points_df = make_points_df(
        session, [("A", ts, float(n // 3), fetch_times[n]) for n in range(400)]
    )
    call_params = (["A"], day("2024-02-01"), day("2024-02-02"), None, None)
    calls = [(n, *call_params, fetch_times[min(n, 200)]) for n in range(600)]
    asof_df = revisions.get_prices_as_of_calls(
        create_small_df(session, schemas.PRICE_CALLS, calls), points_df
    )
    assert rows(asof_df, "call_id", "price") == [
        (n, min(n, 200) // 3) for n in range(600)
    ]
    versions_df = revisions.price_versions(points_df, max_day_rows=10)
    assert rows(versions_df, "version_no", "known_from") == list(
        enumerate(fetch_times[::3], 1)
    )
    assert len(max_bucket_shares) == 2 and max(max_bucket_shares) < 0.35


def test_feed_batch_shuffles_only_affected_day_and_zone(spark, tmp_path):
    job = NokFeedJob(spark, str(tmp_path), make_rates_df(spark, {"2024-01-31": 10.0}))
    history = [
        (zone, at("2024-02-01") + offset * DAY, 1.0)
        for zone in "AB"
        for offset in range(28)
    ]
    job.process(make_points_df(spark, history), "history")
    unseen_df = job.unseen_prices(
        make_points_df(spark, [history[9], ("A", at("2024-02-10"), 2.0)])
    )
    scan = get_single_scan(unseen_df, "nok_feed")
    assert "EqualTo(zone,A)" in scan
    assert re.search(
        r"GreaterThanOrEqual\(ts,2024-02-(09|10).*LessThan\(ts,2024-02-1[01]", scan
    )
    assert rows(unseen_df, "price_nok_kwh") == [(0.02,)]


def test_zone_block_pairs_with_low_overlap_are_pruned(spark):
    """Use twelve groups of five zones, where adjacent groups overlap by one day."""
    zone_rows = [
        (str(n), 1, [9 * (n % 12) + offset for offset in range(10)]) for n in range(60)
    ]
    zones_df = create_small_df(
        spark, "zone string, twins bigint, curves array<bigint>", zone_rows
    )
    tiles_df = coupling.tiles(zones_df, min_days=5, block_size=5)
    assert 12 <= tiles_df.select("low", "high").distinct().count() <= 2 * 12


def test_duplicate_points_are_partially_aggregated_before_first_shuffle(
    spark, small_data
):
    plan = get_physical_plan(JOBS["resample_hourly"](spark, small_data))
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert plan.count("Exchange") == 2


def test_periods_are_generated_after_last_shuffle(spark, small_data):
    plan = get_physical_plan(JOBS["day_ahead_prices"](spark, small_data))
    assert "Generate explode(sequence(0" in plan.partition("Exchange")[0]


def test_skew_join_splits_hot_zone_when_catalog_is_not_broadcast(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    points_df = session.range(50_000).selectExpr(
        "if(id < 10, string(id), 'NO_1') AS zone",
        "timestamp_seconds(900 * id) AS ts",
        "double(id) AS price",
        "id AS fetch_id",
        "timestamp_seconds(id) AS fetched_at",
    )
    invalid_df = invalid_points(points_df, Catalog.standard(session))
    assert len(invalid_df.collect()) == 10
    assert "skew=true" in get_physical_plan(invalid_df)


@pytest.mark.parametrize(
    "name", ["day_ahead_prices", "step_series", "prices_as_known", "archive_reconcile"]
)
def test_salted_join_matches_reference_query(spark, awkward_data, monkeypatch, name):
    joined_dfs = []

    class SaltedWithoutBroadcast(WantedDays):
        def __init__(self, days, market, **limits):
            super().__init__(days, market, max_broadcast=0, days_per_task=2)

        def join(self, *args):
            joined_dfs.append(super().join(*args))
            return joined_dfs[-1]

    for module in (pricing, quality, revisions):
        monkeypatch.setattr(module, "WantedDays", SaltedWithoutBroadcast)
    monkeypatch.setattr(tuning, "MAX_BROADCAST_ROWS", 0)
    result_df = JOBS[name](spark, awkward_data)
    assert joined_dfs and all("lane" in get_physical_plan(df) for df in joined_dfs)
    assert_same_rows(result_df, run_reference_query(awkward_data, name))

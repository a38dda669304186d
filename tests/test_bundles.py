"""Tests for bundles and jobs that shuffle by day. All prices and responses are synthetic."""

import random
import re
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression

from spotgrid.analytics import groups
from spotgrid.models import forecast, imputation
from spotgrid.operators.bundles import BundleSpec
from spotgrid.operators.curves import build_day_curves
from spotgrid.operators.merging import merge_sources
from spotgrid.plans import extraction, markets, series
from spotgrid.sinks.price_store import HourlyStore, PriceStore
from spotgrid.sources import documents, downloads
from spotgrid.streaming.prices import NokFeedJob
from spotgrid.workspace import create_small_df
from tests.building import (
    DAY,
    DEFAULT_FETCHED_AT,
    HOUR,
    at,
    day,
    make_points_df,
    make_price_document,
    make_price_series_xml,
    make_rates_df,
    rows,
)
from tests.comparison import get_physical_plan

MEMBERS_SCHEMA = "group_name string, zone string"
NOON = at("2024-02-01 12:00")


def avoids_shuffle_by_timestamp(df) -> bool:
    """Return whether the physical plan avoids ``ts`` as a shuffle or grouping key."""
    return not re.search(
        r"(hashpartitioning\(|keys?=\[)[^\n\])]*\bts#", get_physical_plan(df)
    )


def test_small_responses_are_converted_to_arrow_in_batches():
    series_xml = make_price_series_xml("2024-01-01T23:00Z", "PT60M", {1: 5.0})
    bodies = pa.array(
        [make_price_document(series_xml).encode(), None, b"<"] * 3000, pa.large_binary()
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pa, "array", array_spy := Mock(wraps=pa.array))
        parsed = documents._parse_document_batch(bodies)
    assert (
        parsed.field("root").to_pylist() == [documents.PUBLICATION, None, None] * 3000
    )
    assert 1 < array_spy.call_count < 10


def test_bundling_is_independent_of_row_order_and_chunking(spark):
    rng = random.Random(1)
    choices = (["a", "b", None], [*range(40), None], [1, 2, None], [3, 4, None, None])
    input_rows = [tuple(map(rng.choice, choices)) for _ in range(400)]
    entries = defaultdict(list)
    for key, entry, *values in input_rows:
        entries[key, entry].append(values)
    expected = set()
    for group_key, group_rows in entries.items():
        ranks, weights = (list(filter(None, values)) for values in zip(*group_rows))
        expected.add((*group_key, max(ranks, default=None), sum(weights) or None))
    spec = BundleSpec(
        ["key"], ["entry"], ["rank"], {"weight": np.add}, entries_at_once=7
    )
    df = create_small_df(
        spark, "key string, entry int, rank int, weight long", input_rows
    )
    actual = rows(spec.unpack(spec.bundle(df, tasks=2)))
    assert len(actual) == len(expected) and set(actual) == expected


def test_group_index_avoids_timestamp_shuffle(spark, small_data):
    assert avoids_shuffle_by_timestamp(markets.group_price_index(spark, small_data))


@pytest.mark.parametrize("batch_size", [1, 2, 3, 9])
def test_group_totals_are_aggregated_across_batches(batch_size):
    prices = [
        [None, None, 2.0],
        [None, 5.0, 2.0],
        [None, 5.0, 1.0],
        [1.0, 6.0, 1.0],
        [7.0] * 3,
    ]
    columns = {
        "group_name": list("ggggh"),
        "day_start": [NOON] * 5,
        "zone": list("ABCDA"),
    }
    batches = pa.table(columns | {"prices": prices}).to_batches(batch_size)
    totals = pa.Table.from_batches(
        groups._aggregate_group_totals(batches)
    ).drop_columns("day_start")
    assert [tuple(row.values()) for row in totals.to_pylist()] == [
        ("g", 0, 1, 1.0, 1.0, "D", 1.0, "D"),
        ("g", 1, 3, 16.0, 5.0, "B", 6.0, "D"),
        ("g", 2, 4, 6.0, 1.0, "C", 2.0, "A"),
        *(("h", slot, 1, 7.0, 7.0, "A", 7.0, "A") for slot in range(3)),
    ]


def test_store_upsert_avoids_timestamp_shuffle(spark, tmp_path, monkeypatch):
    store = PriceStore(spark, str(tmp_path))
    later = DEFAULT_FETCHED_AT + DAY
    monkeypatch.setattr(
        store.table, "overwrite", overwrite_spy := Mock(wraps=store.table.overwrite)
    )
    store.upsert(
        make_points_df(spark, [("A", NOON, 2.0, later), ("A", NOON, 1.0, later)]), "new"
    )
    store.upsert(make_points_df(spark, [("A", NOON, 9.0, DEFAULT_FETCHED_AT)]), "late")
    assert avoids_shuffle_by_timestamp(overwrite_spy.call_args.args[0])
    assert rows(store.table.read()) == [("A", NOON, 2.0, later, DEFAULT_FETCHED_AT, 3)]


def test_hourly_refresh_avoids_timestamp_shuffle(spark, tmp_path, monkeypatch):
    store = HourlyStore(spark, str(tmp_path))
    last_hour = NOON + 11 * HOUR
    monkeypatch.setattr(
        store.hours, "overwrite", overwrite_spy := Mock(wraps=store.hours.overwrite)
    )
    store.refresh(
        make_points_df(spark, [("A", last_hour, 1.0), ("B", last_hour, 2.0)]), "first"
    )
    store.refresh(
        make_points_df(spark, [("A", last_hour, 3.0, DEFAULT_FETCHED_AT + DAY)]),
        "second",
    )
    assert avoids_shuffle_by_timestamp(overwrite_spy.call_args.args[0])
    assert rows(store.hours.read(), "zone", "ts", "price") == [
        ("A", last_hour, 3.0),
        ("B", last_hour, 2.0),
    ]


def test_gap_imputation_avoids_timestamp_shuffle(spark):
    zone_points = [("A", NOON, 15.0), ("A", NOON + 2 * DAY, 15.0)]
    peer_points = [("B", at("2024-02-01") + offset * DAY, 10.0) for offset in range(4)]
    members_df = create_small_df(spark, MEMBERS_SCHEMA, [("g", "A"), ("g", "B")])
    imputed_df = imputation.impute_gaps(
        build_day_curves(make_points_df(spark, zone_points + peer_points)), members_df
    )
    assert avoids_shuffle_by_timestamp(imputed_df)
    # Zone A has no price history before noon, so no premium is applied to those hours.
    assert rows(imputed_df) == [
        (
            "A",
            at("2024-02-02") + hour * HOUR,
            "gap",
            None,
            10.0,
            15.0 if hour % 24 >= 12 else 10.0,
        )
        for hour in range(36)
    ]


@pytest.mark.parametrize("batch_size", [1, 5, 99])
def test_recent_shapes_span_batches_but_not_zones(batch_size):
    zone_days = [(zone, offset) for zone in "AB" for offset in range(20) if offset != 3]
    columns = {
        "zone": [zone for zone, _ in zone_days],
        "delivery_date": [day("2024-01-01") + offset * DAY for _, offset in zone_days],
        "level": [1.0] * len(zone_days),
        "prices": [[None, offset + 1.0] for _, offset in zone_days],
        "local_hours": [[0, 1]] * len(zone_days),
    }
    result_batches = forecast._with_recent_shapes(
        pa.table(columns).to_batches(batch_size)
    )
    for (_, offset), row in zip(
        zone_days, pa.Table.from_batches(result_batches).to_pylist(), strict=True
    ):
        for column, lookback_days in ("last_shape", 1), ("usual_shape", 14):
            prior_offsets = [
                i for i in range(max(offset - lookback_days, 0), offset) if i != 3
            ]
            assert row[column] == pytest.approx([0, np.mean(prior_offsets or [0])])


def test_moment_matched_rows_produce_same_model(spark):
    values = np.random.default_rng(1).normal(50, 20, (200, 3))
    input_rows = [(a, a + b, 0.0, 2 * a - b + noise) for a, b, noise in values.tolist()]
    df = create_small_df(
        spark, "a double, b double, constant double, label double", input_rows
    )
    regression = LinearRegression(solver="normal", regParam=0.001)
    full_model, matched_model = (
        forecast._fit_pipeline(regression, ("a", "b", "constant"), training_df).stages[
            -1
        ]
        for training_df in (df, forecast._build_moment_matched_rows(df))
    )
    expected = pytest.approx([full_model.intercept, *full_model.coefficients], rel=1e-9)
    assert [matched_model.intercept, *matched_model.coefficients] == expected


def test_download_corrections_avoid_timestamp_shuffle(spark, tmp_path):
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    requested_df = create_small_df(
        spark, "zone string, month_start date", [("A", day("2024-02-01"))]
    )
    for refresh, prices in (None, {0: 1.0, 1: 2.0, 2: 3.0}), (
        "again",
        {0: 1.0, 1: 4.0, 3: 5.0},
    ):
        points_df = make_points_df(
            spark, [("A", NOON + n * HOUR, price) for n, price in prices.items()]
        )
        landing.download(
            requested_df, downloads.make_archive_fetcher(points_df), refresh=refresh
        )
    corrections_df = landing.corrections("again")
    assert avoids_shuffle_by_timestamp(corrections_df)
    assert rows(corrections_df, "old_price", "new_price") == [
        (None, 5.0),
        (2.0, 4.0),
        (3.0, None),
    ]


def test_spike_detection_avoids_sort_based_aggregation(spark, small_data):
    plan = get_physical_plan(markets.price_spikes(spark, small_data))
    assert not re.search("SortAggregate|ObjectHashAggregate", plan)


def test_merge_sources_avoids_timestamp_shuffle_and_preserves_nulls(spark):
    schema = "zone string, ts timestamp, price double, known_at timestamp"
    feed_rows = [
        (None, NOON, 1.0, None),
        ("A", NOON, 9.0, None),
        ("A", NOON, 2.0, DEFAULT_FETCHED_AT),
    ]
    merged_df = merge_sources({"feed": create_small_df(spark, schema, feed_rows)})
    assert avoids_shuffle_by_timestamp(merged_df)
    assert rows(merged_df) == [
        (None, NOON, 1.0, "feed", None),
        ("A", NOON, 2.0, "feed", DEFAULT_FETCHED_AT),
    ]


def test_feed_deduplication_avoids_timestamp_shuffle(spark, tmp_path):
    job = NokFeedJob(spark, str(tmp_path), make_rates_df(spark, {"2024-01-31": 10.0}))
    prices = [-0.0, *map(float, range(25_000)), 7.0]
    unseen_df = job.unseen_prices(
        make_points_df(spark, [("A", NOON, price) for price in prices])
    )
    assert avoids_shuffle_by_timestamp(unseen_df)
    assert rows(unseen_df, "price_eur_mwh") == [(price,) for price in range(25_000)]


def test_forward_fill_uses_single_window_over_days(spark, small_data):
    filled_df = series.price_ffill(spark, small_data)
    assert (
        avoids_shuffle_by_timestamp(filled_df)
        and get_physical_plan(filled_df).count("Window [") == 1
    )


def test_zone_pair_is_compared_once_across_blocks_and_groups(spark):
    prices = {zone: float(index) for index, zone in enumerate("ABCDEF")}
    curves_df = build_day_curves(
        make_points_df(spark, [(zone, NOON, prices[zone]) for zone in prices])
    )
    members = [("g", zone) for zone in prices] + [("h", zone) for zone in "ABC"]
    spreads_df = groups.compute_pair_spreads(
        curves_df, create_small_df(spark, MEMBERS_SCHEMA, members), block_size=2
    )
    assert "hashpartitioning(zone_b" not in get_physical_plan(spreads_df)
    assert rows(spreads_df, "zone_a", "zone_b", "slots", "mean_spread") == [
        (a, b, 48, prices[a] - prices[b]) for a in prices for b in prices if a < b
    ]


def test_day_ahead_prices_avoid_timestamp_shuffle(spark, small_data):
    assert avoids_shuffle_by_timestamp(extraction.day_ahead_prices(spark, small_data))

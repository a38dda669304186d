"""Tests for point-in-time rates, against a hand-computed sample week and a Python replay."""

import random
from datetime import timedelta

import pytest

from spotgrid import schemas
from spotgrid.analytics import revisions
from spotgrid.analytics.rate_history import RateHistory
from spotgrid.workspace import create_small_df
from tests.building import DAY, DEFAULT_FETCHED_AT, HOUR, at, day, rows

THURSDAY, FRIDAY, SATURDAY, SUNDAY, MONDAY, TUESDAY = (
    day(f"2024-02-0{n}") for n in range(1, 7)
)


def make_rate_history(spark, observations) -> RateHistory:
    schema = "rate_date date, rate double, fetched_at timestamp, payload_id bigint"
    return RateHistory(create_small_df(spark, schema, observations))


def make_calls_df(spark, calls):
    """Build NOK price calls from ``(start_date, end_date, called_at)``, with zero-based IDs."""
    call_rows = [
        (n, None, start, end, None, True, called_at)
        for n, (start, end, called_at) in enumerate(calls)
    ]
    return create_small_df(spark, schemas.PRICE_CALLS, call_rows)


@pytest.fixture(scope="module")
def week(spark):
    """Friday's rate is confirmed on Saturday and revised by the later of two Monday responses."""
    observations = [
        (THURSDAY, 10.0, at("2024-02-01 16:00"), 1),
        (FRIDAY, 12.5, at("2024-02-02 16:00"), 2),
        (FRIDAY, 12.5, at("2024-02-03 16:00"), 3),
        (FRIDAY, 99.0, at("2024-02-05 16:00"), 4),
        (FRIDAY, 15.0, at("2024-02-05 16:00"), 5),
        (MONDAY, 20.0, at("2024-02-05 16:00"), 5),
    ]
    return make_rate_history(spark, observations)


def test_new_version_is_created_only_when_rate_changes(week):
    assert rows(week.versions().filter(f"rate_date = '{FRIDAY}'")) == [
        (FRIDAY, 1, 12.5, at("2024-02-02 16:00"), at("2024-02-05 16:00")),
        (FRIDAY, 2, 15.0, at("2024-02-05 16:00"), None),
    ]


def test_rates_are_resolved_as_of_call_time(spark, week):
    call_times = ("2024-02-01 15:59", "2024-02-02 15:59", "2024-02-02 16:00")
    calls_df = make_calls_df(
        spark, [(SUNDAY, MONDAY, at(call_time)) for call_time in call_times]
    )
    assert rows(week.known_daily_rates(calls_df)) == [
        (1, SUNDAY, 10.0, THURSDAY),
        (1, MONDAY, 10.0, THURSDAY),
        (2, SUNDAY, 12.5, FRIDAY),
        (2, MONDAY, 12.5, FRIDAY),
    ]


def test_restatements_report_cause_and_factor_per_delivery_day(spark, week):
    calls = [
        (THURSDAY, FRIDAY, at("2024-01-31 13:00")),
        (THURSDAY, SATURDAY, at("2024-02-01 17:00")),
        (SUNDAY, TUESDAY, at("2024-02-04 13:00")),
        (THURSDAY, TUESDAY, at("2024-02-06 13:00")),
    ]
    assert rows(week.restatements(make_calls_df(spark, calls))) == [
        (0, THURSDAY, None, 10.0, None, "stayed_in_eur"),
        (1, FRIDAY, 10.0, 15.0, 1.5, "published"),
        (2, SUNDAY, 12.5, 15.0, 1.2, "revised"),
        (2, MONDAY, 12.5, 20.0, 1.6, "published"),
    ]


def test_point_in_time_rates_match_replay_for_every_call(spark):
    rng = random.Random(1)

    def random_date():
        return day("2023-12-15") + rng.randrange(40) * DAY

    def random_timestamp():
        return DEFAULT_FETCHED_AT + rng.randrange(30) * HOUR

    observations = [
        (random_date(), rng.choice([9.0, 11.0]), random_timestamp(), n)
        for n in range(70)
    ]
    calls = [(random_date(), random_date(), random_timestamp()) for _ in range(300)]
    sorted_observations = sorted(observations, key=lambda row: row[2:])
    expected = []
    for call_id, (start, end, called_at) in enumerate(calls):
        known_rates = {
            rate_date: rate
            for rate_date, rate, fetched_at, _ in sorted_observations
            if fetched_at <= called_at
        }
        anchor_date = start - max(start.weekday() - 4, 0) * DAY
        if start < end and any(
            anchor_date - days_back * DAY in known_rates for days_back in range(4)
        ):
            for rate_date in (
                start + offset * DAY for offset in range((end - start).days + 1)
            ):
                source_date = max(
                    quote_date for quote_date in known_rates if quote_date <= rate_date
                )
                expected.append(
                    (call_id, rate_date, known_rates[source_date], source_date)
                )
    actual_df = make_rate_history(spark, observations).known_daily_rates(
        make_calls_df(spark, calls)
    )
    assert expected and rows(actual_df) == expected


def test_responses_and_calls_for_skewed_date_are_distributed_across_partitions(
    spark, monkeypatch
):
    session = spark.newSession()
    original_in_stretches = revisions._in_stretches
    partition_sizes = []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def record_partition_sizes(*args):
        timeline_df = original_in_stretches(*args)
        partition_sizes.extend(
            size for _, size in rows(timeline_df.groupBy("stretch").count())
        )
        return timeline_df

    monkeypatch.setattr(revisions, "_in_stretches", record_partition_sizes)
    timestamps = [
        DEFAULT_FETCHED_AT + timedelta(milliseconds=offset) for offset in range(500)
    ]
    history = make_rate_history(
        session, [(FRIDAY, 1.0 + n, ts, n) for n, ts in enumerate(timestamps)]
    )
    calls_df = make_calls_df(session, [(FRIDAY, SATURDAY, ts) for ts in timestamps])
    known_rates_df = history.known_daily_rates(calls_df).filter(
        "rate_date = source_date"
    )
    assert rows(known_rates_df, "call_id", "rate") == [
        (call_id, 1.0 + call_id) for call_id in range(500)
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)

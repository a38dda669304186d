"""Tests for downloads, using stub responses and a dummy token. No network requests are made."""

import io
import os
import re
import urllib.error
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spotgrid import Tables, api, schemas
from spotgrid.sinks.files import MarkerFolder, read_table
from spotgrid.sources import downloads, services
from spotgrid.sources.documents import ACKNOWLEDGEMENT
from spotgrid.workspace import create_small_df
from tests.building import (
    at,
    day,
    make_points_df,
    make_price_document,
    make_price_series_xml,
    reply,
    rows,
)
from tests.comparison import get_physical_plan

JANUARY = day("2024-01-01")
ENDPOINT = "https://prices.invalid/api"
TOKEN = "made-up-token"


def make_zone_months_df(spark, zones):
    return create_small_df(
        spark, "zone string, month_start date", [(zone, JANUARY) for zone in zones]
    )


def make_stub_transport(status, body, requested_urls=None):
    """Build a transport that returns a canned response and records URLs in ``requested_urls``."""

    def transport(df):
        if requested_urls is not None:
            requested_urls.extend(url for (url,) in rows(df, "url"))
        status_col = F.when(F.isnotnull("url"), status).cast("int")
        area_col = F.regexp_extract("url", "in_Domain=([^&]*)", 1)
        body_col = F.replace(F.lit(body), F.lit("AREA"), area_col)
        return df.withColumns({"status": status_col, "body": body_col})

    return transport


NO_DATA_DOCUMENT = make_price_document(
    "<Reason><text>No matching data found</text></Reason>", ACKNOWLEDGEMENT
)


def test_restart_fetches_only_incomplete_zone_months(spark, tmp_path):
    archive_fetcher = downloads.make_archive_fetcher(
        make_points_df(spark, [(zone, at("2024-01-05"), 1.0) for zone in "ABCDE"])
    )
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    requested_df = make_zone_months_df(spark, "ABCDEF")
    zones_by_wave = []

    def fetcher(wave_df):
        zones_by_wave.append({zone for (zone,) in rows(wave_df, "zone")})
        if len(zones_by_wave) == 2:
            raise ConnectionAbortedError
        return archive_fetcher(wave_df)

    with pytest.raises(ConnectionAbortedError):
        landing.download(requested_df, fetcher, wave_size=3)
    report_df = landing.download(requested_df, fetcher)
    assert zones_by_wave[0] and zones_by_wave[2] == set("ABCDEF") - zones_by_wave[0]
    assert rows(report_df, "outcome", "points") == [("no_data", 0)] + [("ok", 1)] * 5
    assert landing.points().count() == 5
    assert (
        landing.points().dtypes
        == create_small_df(spark, schemas.PRICE_POINTS, []).dtypes
    )


def test_price_documents_are_parsed_and_filtered_to_requested_month(spark, tmp_path):
    body = make_price_document(
        make_price_series_xml("2023-12-31T22:00Z", "PT60M", {1: 999, 2: 999, 4: -3.5})
        + make_price_series_xml(
            "2023-12-31T23:00Z", "PT15M", {1: 10, 2: "n/a"}, sequence=1
        )
        + make_price_series_xml("2023-12-31T23:00Z", "PT15M", {3: 999}, sequence=2)
        + make_price_series_xml("2023-12-31T23:00Z", "PT15M", {4: 999}).replace(
            "AREA", "ELSEWHERE"
        )
        + make_price_series_xml("2023-12-31T23:00Z", "PT15M", {1: 9})
    )
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    requested_urls = []
    fetcher = services.make_price_fetcher(
        make_stub_transport(200, body, requested_urls), ENDPOINT
    )
    report_df = landing.download(
        make_zone_months_df(spark, ["NO_1", "Narnia"]), fetcher
    )
    assert rows(report_df, "zone", "outcome") == [("NO_1", "ok"), ("Narnia", "no_area")]
    assert rows(landing.points(), "ts", "price") == [
        (at("2024-01-01 00:00"), 10.0),
        (at("2024-01-01 02:00"), -3.5),
    ]
    assert requested_urls[1].endswith(
        "10YNO-1--------2&periodStart=202312312300&periodEnd=202401312300"
    )


def test_only_valid_response_completes_zone_month(spark, tmp_path):
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    outcomes = []
    for status, body in [
        (503, NO_DATA_DOCUMENT),
        (200, "<html>busy"),
        (404, "not found"),
        (200, NO_DATA_DOCUMENT),
    ]:
        fetcher = services.make_price_fetcher(
            make_stub_transport(status, body), ENDPOINT
        )
        outcomes += rows(
            landing.download(make_zone_months_df(spark, ["FI"]), fetcher), "outcome"
        )
    assert outcomes == [("failed",)] * 3 + [("no_data",)]


def test_area_codes_have_valid_check_character():
    alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ-"
    for code in services.AREA_CODES.values():
        checksum = sum(
            alphabet.index(char) * (16 - position) for position, char in enumerate(code)
        )
        assert (len(code), checksum % 37) == (16, 0), code


def test_open_month_is_refetched(spark, tmp_path):
    zone_months = [("FI", JANUARY), ("FI", day("2999-01-01"))]
    requested_df = create_small_df(spark, "zone string, month_start date", zone_months)
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    requested_urls = []
    for _ in range(2):
        fetcher = services.make_price_fetcher(
            make_stub_transport(200, NO_DATA_DOCUMENT, requested_urls), ENDPOINT
        )
        report_df = landing.download(requested_df, fetcher)
    assert [url[-12:-8] for url in requested_urls] == ["2024", "2999", "2999"]
    assert report_df.count() == 2


def test_failed_refresh_of_open_month_is_reported(spark, tmp_path):
    requested_df = create_small_df(
        spark, "zone string, month_start date", [("FI", day("2999-01-01"))]
    )
    body = make_price_document(
        make_price_series_xml("2999-01-05T00:00Z", "PT60M", {1: 10})
    )
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    reports = []
    for status in (200, 401):
        fetcher = services.make_price_fetcher(
            make_stub_transport(status, body), ENDPOINT
        )
        reports += rows(landing.download(requested_df, fetcher), "outcome", "points")
    assert reports == [("ok", 1), ("failed", 0)]
    assert landing.points().count() == 1


def test_refreshed_month_fully_replaces_previous_response(spark, tmp_path):
    """The second hour is corrected to match the first, so the new response omits it."""
    requested_df = create_small_df(
        spark, "zone string, month_start date", [("FI", day("2999-01-01"))]
    )
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    for prices in ({1: 10, 2: 999}, {1: 10}):
        body = make_price_document(
            make_price_series_xml("2999-01-05T00:00Z", "PT60M", prices)
        )
        landing.download(
            requested_df, services.make_price_fetcher(make_stub_transport(200, body))
        )
    assert rows(landing.points(), "price") == [(10.0,)]
    assert rows(landing.progress.read(), "wave", "points") == [(0, 2), (1, 1)]


def make_stub_archive_fetcher(
    spark, prices: dict[str, dict[str, float]]
) -> downloads.PriceFetcher:
    points = [
        (zone, at(ts), zone_prices[ts])
        for zone, zone_prices in prices.items()
        for ts in zone_prices
    ]
    return downloads.make_archive_fetcher(make_points_df(spark, points))


def test_refresh_applies_corrections_to_completed_months(spark, tmp_path):
    jan_1, jan_2, jan_3, jan_4 = (f"2024-01-0{n}" for n in range(1, 5))
    before = {
        "A": {jan_1: 1.0, jan_2: 2.0, jan_3: 3.0},
        "B": {jan_1: 5.0},
        "C": {jan_1: 6.0},
    }
    after = {
        "A": {jan_1: 1.0, jan_2: 2.5, jan_4: 4.0},
        "C": {jan_1: 999.0},
        "D": {jan_1: 7.0},
    }
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    landing.download(
        make_zone_months_df(spark, "ABC"), make_stub_archive_fetcher(spark, before)
    )
    landing.download(
        make_zone_months_df(spark, "ABD"),
        make_stub_archive_fetcher(spark, after),
        refresh="week 5/2024",
    )
    assert rows(landing.corrections("week 5/2024")) == [
        ("A", at(jan_2), 2.0, 2.5, "changed"),
        ("A", at(jan_3), 3.0, None, "withdrawn"),
        ("A", at(jan_4), None, 4.0, "added"),
        ("B", at(jan_1), 5.0, None, "withdrawn"),
    ]
    assert rows(landing.points(), "price") == [(1.0,), (2.5,), (4.0,), (6.0,), (7.0,)]
    report_df = landing.download(make_zone_months_df(spark, "AB"), pytest.fail)
    assert rows(report_df, "outcome", "max_price") == [("no_data", None), ("ok", 4.0)]
    with pytest.raises(LookupError, match="week 6"):
        landing.corrections("week 6")


def test_refresh_is_resumable_and_preserves_previous_data_on_failure(spark, tmp_path):
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    requested_df = make_zone_months_df(spark, "AB")
    old_fetcher, new_fetcher = (
        make_stub_archive_fetcher(spark, dict.fromkeys("AB", {"2024-01-05": n}))
        for n in (1.0, 2.0)
    )
    landing.download(requested_df, old_fetcher)
    report_df = landing.download(
        requested_df,
        lambda wave_df: new_fetcher(wave_df.filter("zone = 'A'")),
        refresh="once",
    )
    assert rows(report_df, "zone", "outcome") == [("A", "ok"), ("B", "failed")]
    assert rows(landing.points(), "zone", "price") == [("A", 2.0), ("B", 1.0)]
    assert rows(landing.corrections("once"), "zone") == [("A",)]

    fetcher_spy = Mock(wraps=new_fetcher)
    for _ in range(2):
        landing.download(requested_df, fetcher_spy, refresh="once")
    assert [rows(call.args[0], "zone") for call in fetcher_spy.call_args_list] == [
        [("B",)]
    ]
    assert rows(landing.points(), "zone", "price") == [("A", 2.0), ("B", 2.0)]


def test_reading_selected_zone_months_scans_only_their_waves(spark, tmp_path):
    landing = downloads.PriceDownloads(spark, str(tmp_path))
    archive_fetcher = make_stub_archive_fetcher(
        spark, dict.fromkeys("ABC", {"2024-01-05": 1.0})
    )
    for zone in "ABC":
        landing.download(make_zone_months_df(spark, zone), archive_fetcher)
    points_df = landing.points(make_zone_months_df(spark, "BZ"))
    assert rows(points_df, "zone") == [("B",)]
    assert all("/replies/000000001-" in file for file in points_df.inputFiles())
    assert rows(landing.points(make_zone_months_df(spark, "Z"))) == []


def test_revised_prices_and_rates_require_refresh(spark, tmp_path):
    orders = api.order_prices(spark, "no1", "2024-01-10", "2024-01-11", "60min", True)

    def download_prices(
        price_eur: int, rate: float, refresh: str | None = None
    ) -> set[tuple]:
        body = make_price_document(
            make_price_series_xml("2024-01-09T23:00Z", "PT60M", {1: price_eur})
        )
        price_fetcher = services.make_price_fetcher(
            make_stub_transport(200, body), ENDPOINT
        )
        rate_fetcher = services.make_rate_fetcher(
            make_stub_transport(200, reply(["2024-01-10"], [rate]))
        )
        prices_df = api.download_prices(
            orders, str(tmp_path), price_fetcher, rate_fetcher, refresh=refresh
        )
        return set(rows(prices_df, "price"))

    assert download_prices(100, 10.0) == download_prices(200, 12.0) == {(1.0,)}
    assert download_prices(200, 12.0, "revised") == {(2.4,)}


def test_wave_does_not_reprocess_previous_waves(spark, tmp_path, monkeypatch):
    list_markers = MarkerFolder.names
    list_calls = []
    snapshots = []
    monkeypatch.setattr(
        MarkerFolder, "names", lambda self: list_calls.append(1) or list_markers(self)
    )
    archive_fetcher = downloads.make_archive_fetcher(make_points_df(spark, []))

    def fetcher(wave_df):
        stored_row_count = sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )
        snapshots.append((len(list_calls), stored_row_count))
        assert re.search(
            r"PartitionFilters: \[.*wave#\d+ = ", get_physical_plan(wave_df)
        )
        return archive_fetcher(wave_df)

    downloads.PriceDownloads(spark, str(tmp_path)).download(
        make_zone_months_df(spark, "ABCDE"), fetcher, 1
    )
    assert snapshots == [(snapshots[0][0], 2 * wave) for wave in range(5)]


def test_wave_written_before_crash_is_not_refetched(spark, tmp_path, monkeypatch):
    archive_fetcher = downloads.make_archive_fetcher(
        make_points_df(spark, [("A", at("2024-01-05"), 1.0)])
    )
    failing_landing = downloads.PriceDownloads(spark, str(tmp_path))
    requested_df = make_zone_months_df(spark, "A")
    monkeypatch.setattr(
        failing_landing.progress, "append", Mock(side_effect=ConnectionAbortedError)
    )
    with pytest.raises(ConnectionAbortedError):
        failing_landing.download(requested_df, archive_fetcher)
    report_df = downloads.PriceDownloads(spark, str(tmp_path)).download(
        requested_df, pytest.fail
    )
    assert rows(report_df, "outcome", "points") == [("ok", 1)]


def test_recorded_responses_are_materialized_once_and_pruned_by_month(
    spark, small_data, monkeypatch
):
    materialize_spy = Mock(wraps=services.materialize)
    monkeypatch.setattr(services, "materialize", materialize_spy)
    fetcher = Tables(spark, small_data).recorded_services().prices
    for zone in ("NO_1", "FI"):
        plan = get_physical_plan(
            fetcher(make_zone_months_df(spark, [zone])), "formatted"
        )
        assert "price_replies" not in plan
        assert re.search(r"PartitionFilters: .*periodStart#\d+ = 202312312300", plan)
    assert materialize_spy.call_count == 1


def test_archive_fetcher_pushes_down_month_filter(spark):
    points_df = make_points_df(
        spark, [("A", at(ts), 1.0) for ts in ("2024-01-05", "2024-02-05")]
    )
    responses_df = downloads.make_archive_fetcher(points_df)(
        make_zone_months_df(spark, "A")
    )
    assert "LessThanOrEqual(month_start,2024-01-01)" in get_physical_plan(
        responses_df, "formatted"
    )
    assert rows(responses_df, "ts") == [(None,), (at("2024-01-05"),)]


def test_recorded_transport_replays_latest_attempt(spark, tmp_path):
    body = make_price_document(
        make_price_series_xml("2024-01-05T00:00Z", "PT60M", {1: 10})
    )
    attempts = [("FI", 503), ("FI", 200), ("NL", 200), ("NL", 429)]
    response_rows = [
        (reply_id, area, JANUARY, status, at("2024-02-01"), body.replace("AREA", area))
        for reply_id, (zone, status) in enumerate(attempts)
        for area in [services.AREA_CODES[zone]]
    ]
    responses_df = create_small_df(spark, schemas.PRICE_REPLIES, response_rows)
    transport = services.make_recorded_price_transport(responses_df)
    report_df = downloads.PriceDownloads(spark, str(tmp_path)).download(
        make_zone_months_df(spark, ["AT", "FI", "NL"]),
        services.make_price_fetcher(transport, ENDPOINT),
    )
    assert rows(report_df, "zone", "outcome") == [
        ("AT", "failed"),
        ("FI", "ok"),
        ("NL", "failed"),
    ]


def test_rate_year_is_refetched_until_complete(spark, tmp_path):
    requested_df = create_small_df(spark, "fetch_year int", [(2023,), (2999,)])
    landing = downloads.RateDownloads(spark, str(tmp_path))

    def download(status, rate):
        requested_urls = []
        transport = make_stub_transport(
            status, reply(["2024-01-02"], [rate]).replace(", ", ",\n"), requested_urls
        )
        landing.download(requested_df, services.make_rate_fetcher(transport))
        return [url[-10:] for url in requested_urls], rows(
            landing.rates(), "fetch_year", "rate"
        )

    assert download(503, 9.0) == (["2023-12-31", "2999-12-31"], [])
    assert download(200, 11.0) == (
        ["2023-12-31", "2999-12-31"],
        [(2023, 11.0), (2999, 11.0)],
    )
    landed_files = list(tmp_path.glob("*/fetch_year=*/*/*.json"))
    for file in landed_files:
        os.utime(file, (0, 0))
    assert len(landed_files) == 2
    assert download(200, 12.0) == (["2999-12-31"], [(2023, 11.0), (2999, 12.0)])


def test_download_prices_fetches_from_both_services(spark, tmp_path):
    orders = api.order_prices(spark, "no1", "2024-01-10", "2024-01-11", "60min", True)
    body = make_price_document(
        make_price_series_xml("2024-01-09T23:00Z", "PT60M", {1: 100, 24: 50})
    )
    rate_fetcher = services.make_rate_fetcher(
        make_stub_transport(200, reply(["2024-01-09"], [12.0]))
    )

    def download(status):
        price_fetcher = services.make_price_fetcher(
            make_stub_transport(status, body), ENDPOINT
        )
        return api.download_prices(orders, str(tmp_path), price_fetcher, rate_fetcher)

    with pytest.raises(ConnectionError):
        download(401)
    assert (
        rows(download(200), "price", "unit")
        == [(0.6, "NOK/kWh")] + [(1.2, "NOK/kWh")] * 23
    )


def make_rate_fetcher_until_2023(status_after_2023: int) -> downloads.RateFetcher:
    status = F.when(F.col("fetch_year") <= 2023, 200).otherwise(status_after_2023)
    body = F.lit(reply(["2023-12-29"], [10.0]))
    return lambda ranges_df: ranges_df.withColumns({"status": status, "body": body})


def test_failed_rate_download_does_not_fall_back_to_stale_rate(spark, tmp_path, caplog):
    orders = api.order_prices(spark, "no1", "2023-12-29", "2024-01-02", "60min", True)
    body = make_price_document(
        make_price_series_xml("2023-12-28T23:00Z", "PT60M", {1: 100})
    )
    price_fetcher = services.make_price_fetcher(
        make_stub_transport(200, body), ENDPOINT
    )
    with pytest.raises(ConnectionError, match="'fetch_year': '2024', 'status': '503'"):
        api.download_prices(
            orders, str(tmp_path), price_fetcher, make_rate_fetcher_until_2023(503)
        )
    prices_df = api.download_prices(
        orders, str(tmp_path), price_fetcher, make_rate_fetcher_until_2023(404)
    )
    assert set(rows(prices_df, "price", "unit")) == {(1.0, "NOK/kWh")}
    assert "2024-01-01 (from 2023-12-29)" in caplog.text
    rejected_df = downloads.RateDownloads(
        spark, str(tmp_path / "rate_downloads")
    ).rejected.read()
    assert rows(rejected_df, "status", "reason") == [
        (404, "bad_status"),
        (503, "bad_status"),
    ]


def test_transport_retries_and_redacts_token(monkeypatch):
    monkeypatch.setenv("PRICE_TOKEN", TOKEN)
    rate_limit_error = urllib.error.HTTPError(ENDPOINT, 429, "slow down", None, None)
    failures = [
        TimeoutError(),
        ValueError(f"unknown url type: {TOKEN}"),
        rate_limit_error,
    ]

    def flaky_opener(url, timeout):
        if failures:
            raise failures.pop()
        response = io.BytesIO(url.encode())
        response.status = 200
        return response

    transport = services.HttpTransport(
        "PRICE_TOKEN", pause_seconds=0, opener=flaky_opener
    )
    assert transport.get(f"{ENDPOINT}?a=1") == (
        200,
        f"{ENDPOINT}?a=1&securityToken=***",
    )
    assert TOKEN not in repr(transport)


def test_transport_converts_failures_to_rows_on_executors(spark):
    def failing_opener(url, timeout):
        if url == "denied":
            raise urllib.error.HTTPError(url, 401, "no", None, None)
        raise urllib.error.URLError("unreachable")

    urls_df = create_small_df(spark, "url string", [("denied",), ("lost",), (None,)])
    responses_df = services.HttpTransport(pause_seconds=0, opener=failing_opener)(
        urls_df
    )
    assert rows(responses_df, "url", "status") == [
        (None, None),
        ("denied", 401),
        ("lost", None),
    ]


class FakeService:
    """Returns scripted statuses and records request times on a clock that advances only on sleep."""

    def __init__(self, monkeypatch, *statuses: int | tuple[int, str]) -> None:
        self.now = 0.0
        self.asked_at = []
        self._script = iter(statuses)
        monkeypatch.setattr(services, "time", self)
        monkeypatch.setenv("PRICE_TOKEN", f"{TOKEN}+")

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds

    def replies(self, num_urls: int, **transport_options) -> list[tuple]:
        """Fetch ``num_urls`` URLs over one connection and return the ``(status, body)`` pairs."""
        transport = services.HttpTransport(
            "PRICE_TOKEN", opener=self._open, **transport_options
        )
        batches = transport._get_all([pa.record_batch({"url": ["?a=1"] * num_urls})])
        return [
            (batch["status"][0].as_py(), batch["body"][0].as_py()) for batch in batches
        ]

    def _open(self, url: str, timeout: float):
        self.asked_at.append(self.now)
        status, retry_after = (
            step if isinstance(step := next(self._script), tuple) else (step, "")
        )
        body = io.BytesIO(url.encode())
        response = urllib.error.HTTPError(
            url, status, "", {"Retry-After": retry_after}, body
        )
        if status != 200:
            raise response
        return response


def test_rate_limit_is_split_across_connections(monkeypatch):
    service = FakeService(monkeypatch, 200, 503, 200, 200)
    responses = service.replies(
        3, connections=2, requests_per_minute=40, pause_seconds=1
    )
    assert service.asked_at == [0, 3, 6, 9]
    assert responses == [(200, "?a=1&securityToken=***")] * 3


def test_retry_after_header_is_honored_up_to_max_delay(monkeypatch):
    service = FakeService(
        monkeypatch, (429, "30"), (503, "soon"), (429, "9" * 400), 200
    )
    assert [status for status, _ in service.replies(1)] == [200]
    assert service.asked_at == [0, 30, 34, 634]


def test_connection_stops_requests_after_consecutive_auth_failures(monkeypatch):
    service = FakeService(monkeypatch, 401, 401, 200, 401, 401, 401)
    assert [status for status, _ in service.replies(100)] == [401, 401, 200] + [
        401
    ] * 97
    assert len(service.asked_at) == 6

"""Tests for extracting prices directly from the services. All responses and the token are fake."""

import dataclasses
import io
from functools import cache, partial

import pytest

from spotgrid import (
    Services,
    Tables,
    export_index,
    extract_from_services,
    read_table,
    schemas,
)
from spotgrid.plans import extraction
from spotgrid.sources import services
from spotgrid.workspace import create_small_df
from tests import awkward_tables
from tests.building import (
    DAY,
    DEFAULT_FETCHED_AT,
    day,
    make_price_document,
    make_price_series_xml,
    reply,
    make_request,
    rows,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.plain_services import ReferenceServices, table

DECEMBER = day("2023-12-01")
JANUARY = day("2024-01-01")


def reference_extraction(spark, data_dir: str, output_dir) -> tuple:
    """Return expected prices and held-back request IDs, using the reference decoders and SQL."""
    reference = ReferenceServices(data_dir)
    points = {}
    rates = {}
    held_back_ids = set()
    eur_fallback_ids = set()
    fetch_prices = cache(reference.prices)
    fetch_rates = cache(reference.rates)
    for order in run_reference_query(data_dir, "request_orders").to_pylist():
        request_id, zone, start, end, _, convert_to_nok = order.values()
        for month in {
            (start + n * DAY).replace(day=1) for n in range((end - start).days)
        }:
            points[zone, month] = fetch_prices(zone, month) or {}
            if fetch_prices(zone, month) is None:
                held_back_ids.add(request_id)
        lookback_start = start - (max(start.weekday() - 4, 0) + 3) * DAY
        for year in range(lookback_start.year, end.year + 1) if convert_to_nok else ():
            rates |= fetch_rates(year) or {}
            if fetch_rates(year) is None:
                eur_fallback_ids.add(request_id)
    records_by_table = {
        name: table(data_dir, name) for name in ("zone_groups", "extra_zones")
    }
    records_by_table["requests"] = [
        row
        | {
            "convert_to_nok": row["convert_to_nok"]
            and row["request_id"] not in eur_fallback_ids
        }
        for row in table(data_dir, "requests")
        if row["request_id"] not in held_back_ids
    ]
    tables = {
        name: [tuple(row.values()) for row in records]
        for name, records in records_by_table.items()
    }
    tables["fx_rates"] = list(rates.items())
    tables["price_points"] = [
        (zone, *point, 0, DEFAULT_FETCHED_AT)
        for (zone, _), month_points in points.items()
        for point in month_points.items()
    ]
    reference_dir = awkward_tables.write_tables(spark, output_dir, tables)
    return run_reference_query(reference_dir, "day_ahead_prices"), held_back_ids


def collect_request_ids(df) -> set[int]:
    return {request_id for (request_id,) in rows(df.select("request_id").distinct())}


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_service_extract_matches_reference_implementation(
    spark, request, tmp_path, data
):
    data = request.getfixturevalue(data)
    output_dir = tmp_path / "output"
    expected, held_back_ids = reference_extraction(spark, data, tmp_path)
    prices_df = extraction.service_extract(spark, data, str(output_dir))
    assert held_back_ids and len(expected.drop_null()["unit"].unique()) == 2
    assert_same_rows(prices_df, expected)

    requests_df = Tables(spark, data).read("requests")
    priced_ids = collect_request_ids(prices_df)
    assert (
        collect_request_ids(read_table(spark, f"{output_dir}/held_back"))
        == held_back_ids
    )
    rejected_ids = collect_request_ids(read_table(spark, f"{output_dir}/rejects"))
    assert sorted([*priced_ids, *held_back_ids, *rejected_ids]) == sorted(
        collect_request_ids(requests_df)
    )
    exported_ids = collect_request_ids(export_index(spark, f"{output_dir}/csv"))
    assert exported_ids == priced_ids & collect_request_ids(
        requests_df.filter("save_csv")
    )
    warnings_df = read_table(spark, f"{output_dir}/request_warnings").filter(
        "warning = 'stayed_in_eur'"
    )
    eur_ids = collect_request_ids(prices_df.filter("unit = 'EUR/MWh'"))
    assert collect_request_ids(warnings_df) == eur_ids & collect_request_ids(
        requests_df.filter("convert_to_nok")
    )


def make_new_year_services(spark, status: int, fetch_log: list) -> Services:
    """Build stub services that record each fetch in ``fetch_log``.

    NO_1 always succeeds. FI's January prices and the 2024 rates return ``status``.
    """
    price_responses = []
    for zone in ("NO_1", "FI"):
        area_code = services.AREA_CODES[zone]
        for month, start, price in ((DECEMBER, "12-27", 100), (JANUARY, "12-31", 200)):
            series = make_price_series_xml(
                f"2023-{start}T23:00Z", "PT60M", {1: price}
            ).replace("AREA", area_code)
            response_status = status if (zone, month) == ("FI", JANUARY) else 200
            price_responses.append(
                (
                    len(price_responses),
                    area_code,
                    month,
                    response_status,
                    DEFAULT_FETCHED_AT,
                    make_price_document(series),
                )
            )
    rate_responses = [
        (1, 2022, 404, DEFAULT_FETCHED_AT, None),
        (
            2,
            2023,
            200,
            DEFAULT_FETCHED_AT,
            reply(["2023-12-28", "2024-01-01"], [10, 99]),
        ),
        (3, 2024, status, DEFAULT_FETCHED_AT, reply(["2024-01-01"], [12])),
    ]
    price_responses_df = create_small_df(spark, schemas.PRICE_REPLIES, price_responses)
    recorded_services = Services.recorded(
        price_responses_df,
        create_small_df(spark, schemas.FX_YEAR_REPLIES, rate_responses),
    )
    return dataclasses.replace(
        recorded_services,
        prices=lambda batch_df: fetch_log.extend(rows(batch_df))
        or recorded_services.prices(batch_df),
        rates=lambda batch_df: fetch_log.extend(rows(batch_df, "fetch_year"))
        or recorded_services.rates(batch_df),
    )


def test_restart_retries_only_failed_fetches(spark, tmp_path):
    request_rows = [
        make_request(1, ["NO1", "FI"], "2023-12-28", "2023-12-29", "60min", True),
        make_request(2, ["NO1"], "2023-12-28", "2024-01-02", "60min", True),
        make_request(3, ["NO1", "FI"], "2023-12-28", "2024-01-02", "60min"),
        make_request(4, ["Narnia"]),
        make_request(5, ["NL"], "2022-06-01", "2022-06-02", None, True),
    ]

    def run_extraction(status: int) -> tuple[list, set]:
        fetch_log = []
        requests_df = create_small_df(spark, schemas.REQUESTS, request_rows)
        stub_services = make_new_year_services(spark, status, fetch_log)
        prices_df = extract_from_services(requests_df, stub_services, str(tmp_path))
        return sorted(fetch_log, key=str), set(
            rows(prices_df, "request_id", "price", "unit")
        )

    def read_output(name: str) -> list[tuple]:
        return rows(read_table(spark, str(tmp_path / name)))

    unavailable_zone_month = ("NL", day("2022-06-01"))
    first_request_price = (1, 1.0, "NOK/kWh")
    zone_months = [("FI", DECEMBER), ("FI", JANUARY), unavailable_zone_month]
    zone_months += [("NO_1", DECEMBER), ("NO_1", JANUARY)]
    expected_prices = {first_request_price, (2, 100, "EUR/MWh"), (2, 200, "EUR/MWh")}
    assert run_extraction(503) == (
        [*zone_months, (2022,), (2023,), (2024,)],
        expected_prices,
    )
    assert read_output("held_back") == [
        (3, "price_download_failed", "FI", JANUARY),
        (5, "price_download_failed", *unavailable_zone_month),
    ]
    assert read_output("request_warnings") == [
        (1, "rate_carried", "2023-12-29", day("2023-12-28")),
        (2, "rate_download_failed", "2024", None),
        (2, "stayed_in_eur", "2023-12-28", None),
    ]

    expected_prices = {
        (2, 1.0, "NOK/kWh"),
        (2, 2.4, "NOK/kWh"),
        (3, 100, "EUR/MWh"),
        (3, 200, "EUR/MWh"),
    }
    assert run_extraction(200) == (
        [("FI", JANUARY), unavailable_zone_month, (2024,)],
        {first_request_price, *expected_prices},
    )
    assert [row[0] for row in read_output("held_back")] == [5]
    assert [row[:2] for row in read_output("rejects")] == [(4, "no_valid_zone")]


def test_token_is_sent_to_service_but_not_leaked_to_outputs(
    spark, tmp_path, monkeypatch, capfd
):
    token = "made-up-token"
    monkeypatch.setitem(spark.sparkContext.environment, "PRICE_TOKEN", token)
    series = make_price_series_xml("2023-12-27T23:00Z", "PT60M", {1: 5})
    body = make_price_document(series.replace("AREA", services.AREA_CODES["FI"]))

    def echo_request_url(url, timeout):
        response = io.BytesIO(f"{body}<?asked {url}?>".encode())
        response.status = 200 if url.endswith(f"securityToken={token}") else 401
        return response

    monkeypatch.setattr(
        services,
        "HttpTransport",
        partial(services.HttpTransport, opener=echo_request_url),
    )
    requests_df = create_small_df(
        spark, schemas.REQUESTS, [make_request(1, ["FI"], "2023-12-28", "2024", "h")]
    )
    prices_df = extract_from_services(
        requests_df, Services.live("PRICE_TOKEN"), str(tmp_path)
    )
    assert rows(prices_df, "price") == [(5.0,)] * 96
    outputs = [file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()]
    assert not any(token.encode() in output for output in outputs)
    assert token not in "".join(capfd.readouterr())

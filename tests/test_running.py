"""Test the CLI and the storage location of intermediate results."""

import io
import urllib.error
from functools import partial
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest

from spotgrid import cli, workspace
from spotgrid.sinks.files import read_table
from spotgrid.sources import services
from spotgrid.sources.downloads import PriceDownloads
from tests.building import (
    HOUR,
    at,
    make_price_document,
    make_price_series_xml,
    reply,
    rows,
)
from tests.comparison import assert_same_rows, run_reference_query


def test_run_writes_job_tables_and_result(spark, small_data, tmp_path):
    cli.main(
        ["run", "payload_validate", "--data", small_data, "--output", str(tmp_path)]
    )
    result_df = read_table(spark, str(tmp_path / "results" / "payload_validate"))
    assert_same_rows(result_df, run_reference_query(small_data, "payload_validate"))
    quarantine_df = read_table(spark, str(tmp_path / "payload_quarantine"))
    assert (
        quarantine_df.select("body", "reason").count()
        == result_df.filter("NOT accepted").count()
    )


def test_run_with_refresh_repeats_completed_downloads(spark, awkward_data, tmp_path):
    command = [
        "run",
        "service_extract",
        "--data",
        awkward_data,
        "--output",
        str(tmp_path),
    ]
    downloads = PriceDownloads(spark, f"{tmp_path}/price_downloads")
    success_counts = []
    prices = []
    for options in ([], ["--refresh", "again"]):
        cli.main([*command, *options])
        success_counts.append(
            downloads.progress.read().filter("outcome = 'ok'").count()
        )
        prices.append(rows(read_table(spark, f"{tmp_path}/results/service_extract")))
    assert success_counts[1] == 2 * success_counts[0] > 0 and prices[0] == prices[1]
    assert rows(downloads.corrections("again")) == []


def test_prices_exports_single_request(spark, small_data, tmp_path, capsys):
    request = "--zones no1 DE --start 2023-10-29 --end 2023-10-30 --resolution 60min --nok".split()
    cli.main(["prices", "--data", small_data, "--output", str(tmp_path), *request])
    (file,) = tmp_path.glob("csv/*/*/*.csv")
    header, *lines = file.read_text().splitlines()
    assert (header, len(lines)) == (";DE_LU;NO_1", 25)
    assert "NOK/kWh" in capsys.readouterr().out


def test_prices_reports_rejection_reason(spark, small_data, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "prices",
                "--data",
                small_data,
                "--output",
                str(tmp_path),
                "--start",
                "soon",
            ]
        )
    assert "invalid_date" in capsys.readouterr().err


def test_fetch_succeeds_after_token_is_corrected(spark, tmp_path, monkeypatch, capsys):
    # The tokens and both responses are synthetic test data.
    valid_token = "made-up-token"
    price_xml = make_price_document(
        make_price_series_xml("2024-01-04T23:00Z", "PT60M", {1: 50, 2: 100})
    )
    rates_json = reply(["2024-01-05"], [10.0])

    def fake_urlopen(url, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        area = params.get("in_Domain")
        if params.get("securityToken") != (valid_token if area else None):
            raise urllib.error.HTTPError(url, 401, "no", None, None)
        response = io.BytesIO(
            (price_xml.replace("AREA", area) if area else rates_json).encode()
        )
        response.status = 200
        return response

    def run_fetch(token):
        monkeypatch.setitem(spark.sparkContext.environment, "PRICE_TOKEN", token)
        request = (
            "--zones no1 --start 2024-01-05 --end 2024-01-06 --resolution 60min --nok"
        )
        options = (
            f"--token-variable PRICE_TOKEN {request} --chart --single-file".split()
        )
        cli.main(["fetch", "--output", str(tmp_path), *options])

    monkeypatch.setattr(
        services, "HttpTransport", partial(services.HttpTransport, opener=fake_urlopen)
    )
    with pytest.raises(SystemExit, match="1"):
        run_fetch("another-made-up-token")
    assert "401" in capsys.readouterr().err and not (tmp_path / "prices").exists()

    run_fetch(valid_token)
    (file,) = tmp_path.glob("csv/*/*/*.csv")
    header, first, *others = file.read_text().splitlines()
    assert (header, first, len(others)) == (
        ";NO_1",
        "2024-01-05 00:00:00+01:00;0.5",
        23,
    )
    start, end = at("2024-01-05"), at("2024-01-06")
    steps = rows(
        read_table(spark, str(tmp_path / "chart_steps")), "ts", "valid_to", "price"
    )
    assert (len(steps), steps[0], steps[-1]) == (
        25,
        (start, start + HOUR, 0.5),
        (end, None, 1.0),
    )
    axes_df = read_table(spark, str(tmp_path / "chart_range"))
    assert rows(axes_df, "first_ts", "end_ts", "range_low", "range_high") == [
        (start, end, 0, 1.02)
    ]


def make_fake_session(conf: dict, checkpoint_dirs: list) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    folder = workspace.output_folder(
        make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs)
    )
    assert folder.startswith("hdfs:///shared/") and checkpoint_dirs == [
        "hdfs:///shared"
    ]


def test_cluster_does_not_fall_back_to_local_temp_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_session({}, []))

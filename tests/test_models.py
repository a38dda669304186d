"""Tests for the models, using NumPy reference solutions and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spotgrid import Tables
from spotgrid.functions.clock import local_date
from spotgrid.models import anomalies, forecast, imputation, market_index
from spotgrid.operators.curves import build_day_curves, build_price_steps
from spotgrid.plans import learning
from spotgrid.sinks.files import read_table
from spotgrid.workspace import create_small_df
from tests.building import (
    DAY,
    day,
    make_hourly_points,
    make_points_df,
    collect_dicts,
    rows,
)
from tests.comparison import assert_same_rows, run_reference_query


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def perturb_prices(prices_df, condition):
    price = F.col("price")
    return prices_df.withColumn("price", F.when(condition, -price - 7).otherwise(price))


def pivot_complete_days(data_dir) -> pd.DataFrame:
    """Return one row of hourly prices for each complete 24-hour zone-day."""
    hourly_prices = (
        run_reference_query(data_dir, "hourly_prices").to_pandas().sort_values("ts")
    )
    day_lengths = run_reference_query(data_dir, "day_completeness").to_pandas()
    regular_day_prices = hourly_prices.merge(
        day_lengths.query("day_slots == 96"), on=["zone", "delivery_date"]
    )
    day_curves = regular_day_prices.groupby(["zone", "delivery_date"])["price"].agg(
        list
    )
    day_curves = day_curves[day_curves.map(len) == 24]
    return pd.DataFrame(day_curves.tolist(), index=day_curves.index)


def test_forecast_outperforms_previous_day_baseline(spark, medium_data, tmp_path):
    result_df = learning.price_forecast(spark, medium_data, str(tmp_path))
    assert_same_rows(
        result_df.drop("forecast"), run_reference_query(medium_data, "forecast_hours")
    )
    result_pdf = to_pandas(result_df)
    mae = (
        result_pdf[["forecast", "baseline"]]
        .sub(result_pdf["actual"], axis=0)
        .abs()
        .mean(skipna=False)
    )
    assert mae["forecast"] <= 0.8 * mae["baseline"]
    reported_metrics = rows(read_table(spark, str(tmp_path / "forecast_errors")))
    assert reported_metrics == [pytest.approx((len(result_pdf), *mae))]
    assert forecast.load_model(spark, str(tmp_path / "price_model")).stages


@pytest.mark.parametrize("changed_day", ["2023-10-29", "2024-04-01"])
def test_features_have_no_target_leakage(spark, awkward_data, changed_day):
    def collect_features(prices_df):
        price_features_df = forecast.build_price_features(build_day_curves(prices_df))
        risk_features_df = forecast.build_risk_features(build_price_steps(prices_df))
        return (
            rows(
                price_features_df.where(f"delivery_date <= '{changed_day}'").drop(
                    "price"
                )
            ),
            rows(
                risk_features_df.where(f"delivery_date <= '{changed_day}'").drop(
                    "was_negative", "label"
                )
            ),
        )

    current_df = Tables(spark, awkward_data).current_prices()
    assert collect_features(current_df) == collect_features(
        perturb_prices(current_df, local_date("ts") >= day(changed_day))
    )


def test_risk_model_ranks_negative_price_days_higher(spark, medium_data, tmp_path):
    result_df = learning.negative_price_risk(spark, medium_data, str(tmp_path))
    assert_same_rows(
        result_df.drop("probability"), run_reference_query(medium_data, "risk_days")
    )
    result_pdf = to_pandas(result_df)
    negative_day_scores, other_day_scores = (
        result_pdf["probability"][result_pdf["was_negative"] == label].values
        for label in (1, 0)
    )
    auc = (np.sign(negative_day_scores[:, None] - other_day_scores).mean() + 1) / 2
    assert auc >= 0.8 and result_pdf["probability"].between(0, 1).all()
    reported_metrics = rows(read_table(spark, str(tmp_path / "risk_quality")))
    assert reported_metrics == [(pytest.approx(auc, abs=0.005),)]


def test_imputation_outperforms_peer_mean_baseline(spark, medium_data, tmp_path):
    result_df = learning.gap_imputation(spark, medium_data, str(tmp_path))
    assert_same_rows(
        result_df.drop("estimate"), run_reference_query(medium_data, "imputed_hours")
    )
    assert np.isfinite(to_pandas(result_df)["estimate"]).all()
    (errors,) = collect_dicts(read_table(spark, str(tmp_path / "imputation_errors")))
    assert errors["estimate_error"] < errors["baseline_error"]


def test_imputation_does_not_leak_target_zone_holdout_prices(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    current_df = tables.current_prices()
    members_df = tables.catalog().members()
    is_held_out = (F.col("zone") == "FI") & F.dayofmonth(local_date("ts")).isin(
        5, 15, 25
    )
    original_df, perturbed_df = (
        imputation.impute_gaps(build_day_curves(prices_df), members_df)
        for prices_df in (current_df, perturb_prices(current_df, is_held_out))
    )
    assert_same_rows(
        original_df.drop("estimate"), run_reference_query(awkward_data, "imputed_hours")
    )
    before, after = (
        rows(df.where("zone = 'FI'"), "ts", "estimate")
        for df in (original_df, perturbed_df)
    )
    assert before and before == after


def test_market_index_matches_least_squares_solution(spark):
    # A chain of zones that overlap by a day, a disconnected market, and a zone with a single day.
    offsets_by_zone = {f"chain{n}": range(2 * n, 2 * n + 3) for n in range(5)}
    offsets_by_zone |= {"east": range(20, 26), "west": range(23, 29, 2), "lone": [40]}
    zone_days = [
        (zone, offset)
        for zone, offsets in offsets_by_zone.items()
        for offset in offsets
    ]
    prices = np.random.default_rng(5).normal(60, 30, len(zone_days))
    unknowns = [*offsets_by_zone, *sorted({offset for _, offset in zone_days})]
    markets = [list(offsets_by_zone)[:5], ["east", "west"], ["lone"]]
    design_matrix = np.array(
        [[name in terms for name in unknowns] for terms in zone_days + markets], float
    )
    coefficients = dict(
        zip(
            unknowns, np.linalg.lstsq(design_matrix, [*prices, 0, 0, 0])[0], strict=True
        )
    )

    start_date = day("2024-01-01")
    daily_prices = [
        (z, start_date + n * DAY, price)
        for (z, n), price in zip(zone_days, prices, strict=True)
    ]
    schema = "zone string, delivery_date date, mean_price double"
    fitted_rows = collect_dicts(
        market_index.fit_market_index(create_small_df(spark, schema, daily_prices))
    )
    assert len(fitted_rows) == len(zone_days)
    for row in fitted_rows:
        premium = coefficients[row["zone"]]
        index = coefficients[(row["delivery_date"] - start_date).days]
        actual = (row["zone_premium"], row["day_index"], row["fitted"])
        assert actual == pytest.approx((premium, index, premium + index), abs=1e-7)


def test_market_index_residuals_sum_to_zero_per_zone_and_day(spark, medium_data):
    fitted_pdf = to_pandas(learning.market_index_fit(spark, medium_data))
    for key in ("zone", "delivery_date"):
        assert (fitted_pdf["price"] - fitted_pdf["fitted"]).groupby(
            fitted_pdf[key]
        ).sum().abs().max() < 1e-6


@pytest.mark.parametrize(
    ("data", "explained"), [("awkward_data", 0.0), ("medium_data", 0.6)]
)
def test_days_are_assigned_to_nearest_centroid(
    spark, request, tmp_path, data, explained
):
    data = request.getfixturevalue(data)
    day_curves = pivot_complete_days(data)
    stddevs = day_curves.std(axis=1, ddof=0)
    shapes = day_curves.sub(day_curves.mean(axis=1), axis=0).div(stddevs, axis=0)[
        stddevs > 0.01
    ]
    clusters_pdf = to_pandas(learning.day_shape_clusters(spark, data, str(tmp_path)))
    assert len(clusters_pdf) == len(shapes)
    clusters_pdf = clusters_pdf.set_index(["zone", "delivery_date"]).loc[shapes.index]
    centroids = shapes.groupby(clusters_pdf["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == clusters_pdf["cluster_no"]).mean() >= 0.99
    np.testing.assert_allclose(
        clusters_pdf["distance"], distances.min(axis=1), atol=0.05
    )
    assert (
        1 - (clusters_pdf["distance"] ** 2).mean() / shapes.var(ddof=0).sum()
        > explained
    )
    assert (
        read_table(spark, str(tmp_path / "mean_shapes")).count() == len(centroids) == 4
    )


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_principal_components_match_covariance_eigenvectors(spark, request, data):
    data = request.getfixturevalue(data)
    day_curves = pivot_complete_days(data)
    eigenvalues, eigenvectors = np.linalg.eigh(day_curves.cov())
    component_rows = collect_dicts(learning.day_shape_components(spark, data))
    assert len(component_rows) == 3 * 24
    for row in component_rows:
        vector = eigenvectors[:, -row["component_no"]]
        loading = vector[row["local_hour"]] * np.sign(vector[np.abs(vector).argmax()])
        expected = (
            loading,
            eigenvalues[-row["component_no"]] / eigenvalues.sum(),
            len(day_curves),
        )
        assert (row["loading"], row["variance_share"], row["samples"]) == pytest.approx(
            expected
        )


def test_publishing_errors_are_flagged_and_market_events_are_not(spark):
    rng = np.random.default_rng(2)
    daily_profile = 70 + 20 * np.sin(np.arange(24) / 24 * 2 * np.pi)
    prices = (
        daily_profile + rng.normal(0, 8, (8, 40, 1)) + rng.normal(0, 2, (8, 40, 24))
    )
    # Injected errors: a wrong unit, a wrong sign, a constant placeholder and out-of-order hours.
    prices[0, 3] *= 11.5
    prices[1, 7] *= -1
    prices[2, 11] = 70
    prices[3, 15] = prices[3, 15].reshape(2, 12).T.ravel()
    # Legitimate market events: a high-price day in all zones and a two-hour spike in one zone.
    prices[:, 20] *= 4
    prices[4, 25, 17:19] = 900
    points = [
        p
        for n in range(8)
        for p in make_hourly_points(str(n), "2024-01-01", prices[n].ravel())
    ]
    partial_day_points = make_hourly_points("stub", "2024-01-01 23:30", [5])
    scores_df = anomalies.score_days(
        build_day_curves(make_points_df(spark, points + partial_day_points))
    )
    assert scores_df.count() == 8 * 40 + 1
    assert rows(scores_df.where("anomalous"), "zone", "delivery_date") == [
        (str(zone), day("2024-01-01") + offset * DAY)
        for zone, offset in enumerate((3, 7, 11, 15))
    ] + [("stub", day("2024-01-01"))]
    assert rows(scores_df.where("zone = 'stub'"), "score", "trait") == [
        (None, "coverage")
    ]

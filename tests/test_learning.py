"""Compare trained models with baselines on the held-out day, and approximate aggregates with exact values."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbside import Inputs, Models, Table
from kerbside.learning import clusters, predictions, queries
from kerbside.learning.additive import AdditiveModel, LogOddsLoss, QuantileLoss
from kerbside.reliability import queries as reliability
from kerbside.sources.summaries import create_local_dataframe
from tests import building as b
from tests.comparing import run_sql_definition


@pytest.fixture(scope="module")
def sightings(spark, small_data):
    """Return all predictions with flags for the training and held-out splits."""
    pdf = run_sql_definition("fct_predictions", small_data).to_pandas()
    [(max_polled_at,)] = b.rows_of(
        Inputs(spark, small_data)["raw_arrivals"], "max(polled_at)"
    )
    cutoff = max_polled_at - timedelta(hours=24)
    last_seen = pdf.groupby("call_id").polled_at.transform("max")
    return pdf.assign(
        error=pdf.error_minutes.astype(float),
        trains=last_seen < cutoff,
        is_held_out=pdf.polled_at >= cutoff,
    )


def read_reported_scores(spark, output_dir, model_name, metric):
    return dict(
        b.rows_of(
            Table(spark, output_dir / model_name / "scores").read(), "predictor", metric
        )
    )


def keys(pdf):
    return sorted(zip(pdf.call_id, pdf.polled_at))


def test_eta_correction_outperforms_median_baseline(
    spark, small_data, sightings, tmp_path
):
    result = (
        queries.eta_correction(spark, small_data, str(tmp_path)).toArrow().to_pandas()
    )
    assert keys(result) == keys(sightings[sightings.is_held_out].dropna(subset="error"))
    error = result.error_minutes.astype(float)
    model_mae = (error - result.predicted_error_minutes).abs().mean(skipna=False)
    baseline_mae = (error - sightings[sightings.trains].error.median()).abs().mean()
    assert model_mae < 0.85 * baseline_mae
    assert read_reported_scores(
        spark, tmp_path, "eta_correction", "mean_abs_miss"
    ) == pytest.approx({"model": model_mae, "baseline": baseline_mae})


def test_eta_intervals_cover_about_80_percent_and_outperform_fixed_interval(
    spark, small_data, sightings
):
    result = queries.eta_interval(spark, small_data).toArrow().to_pandas()
    error = result.error_minutes.astype(float)

    def compute_interval_score(low, high):
        return (
            high - low + 10 * np.maximum(0, np.maximum(low - error, error - high))
        ).mean()

    assert (result.low_minutes <= result.high_minutes).all()
    assert 0.75 < error.between(result.low_minutes, result.high_minutes).mean() < 0.87
    assert compute_interval_score(
        result.low_minutes, result.high_minutes
    ) < 0.95 * compute_interval_score(
        *sightings[sightings.trains].error.quantile([0.1, 0.9])
    )


def test_ghost_risk_auc_exceeds_random_baseline(spark, small_data, sightings, tmp_path):
    result = queries.ghost_risk(spark, small_data, str(tmp_path)).toArrow().to_pandas()
    assert keys(result) == keys(
        sightings[sightings.is_held_out & (sightings.outcome != "unknown")]
    )
    assert result.ghost_probability.between(0, 1).all()
    n_pos = result.is_ghost.sum()
    n_neg = (~result.is_ghost).sum()
    auc = (
        result.ghost_probability.rank()[result.is_ghost].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc > 0.65
    assert read_reported_scores(
        spark, tmp_path, "ghost_risk", "area_under_roc"
    ) == pytest.approx({"model": auc, "baseline": 0.5})


def test_headway_forecast_outperforms_median_baseline(spark, small_data, tmp_path):
    result = (
        queries.headway_forecast(spark, small_data, str(tmp_path)).toArrow().to_pandas()
    )
    headways = run_sql_definition("fct_headways", small_data).to_pandas()
    hour = headways.arrived_at.dt.floor("h")
    means = (
        headways.headway_minutes.astype(float)
        .groupby([hour, headways.bus_stop_code, headways.service_no])
        .mean()
    )
    is_train = means.index.get_level_values(0) < result.hour_start.min()
    assert sorted(result.mean_headway_minutes) == pytest.approx(
        sorted(means[~is_train])
    )
    assert (result.forecast_minutes > 0).all()
    model_mae = (result.mean_headway_minutes - result.forecast_minutes).abs().mean()
    assert (
        model_mae
        < 0.75 * (result.mean_headway_minutes - means[is_train].median()).abs().mean()
    )


def test_features_do_not_leak_future_data(spark, tiny_data):
    raw_df = Inputs(spark, tiny_data)["raw_arrivals"]
    [(cutoff,)] = b.rows_of(raw_df, "percentile_approx(polled_at, 0.5)")

    def compute_features(polls_df):
        models = Models(Inputs(spark, raw_arrivals=polls_df)).with_earlier_etas()
        features_df = predictions.with_features(models.sightings).where(
            col("polled_at") <= cutoff
        )
        return b.rows_of(features_df, "call_id", "polled_at", *predictions.FEATURES)

    assert compute_features(raw_df) == compute_features(
        raw_df.where(col("polled_at") <= cutoff)
    )


@pytest.mark.parametrize("loss", [QuantileLoss({"median": 0.5}), LogOddsLoss()])
def test_saved_model_is_independent_of_partitioning_and_handles_unseen_keys(
    spark, tmp_path, loss
):
    rows = [
        (key, n % 3, int(n % 10 < rate))
        for key, rate in {"low": 1, "high": 9, None: 3}.items()
        for n in range(200)
    ]
    train_df = create_local_dataframe(spark, rows, "key string, other int, label int")
    test_df = create_local_dataframe(
        spark, [("low", 0), ("high", 0), (None, 0), ("new", 7)], "key string, other int"
    )
    model, repartitioned_model = (
        AdditiveModel.fit(
            train_df.repartition(n), col("label"), [["key"], ["other"]], loss
        )
        for n in (1, 7)
    )
    repartitioned_model.save(Table(spark, tmp_path))

    result = b.rows_of(model.predict(test_df))
    assert result == b.rows_of(
        AdditiveModel.load(Table(spark, tmp_path)).predict(test_df)
    )
    predicted = {key: value for key, _, value in result}
    assert predicted["low"] <= predicted[None] < predicted["high"]
    assert [predicted["new"]] == list(model.baselines.values())


def test_clusters_are_compact_and_deterministic(spark, small_data, sightings, tmp_path):
    clusters_df = queries.service_clusters(spark, small_data, str(tmp_path))
    actual = clusters_df.toArrow().to_pandas().set_index("service_no").sort_index()
    features = actual[list(clusters.FEATURE_COLUMNS)]

    headways = run_sql_definition("fct_headways", small_data).to_pandas()
    service_headways = headways.headway_minutes.astype(float).groupby(
        headways.service_no
    )
    resolved = sightings[sightings.is_ground_truth & (sightings.outcome != "unknown")]
    assert list(actual.index) == [
        name for name, n in service_headways.size().items() if n >= 20
    ]
    assert np.allclose(
        actual.headway_cv,
        (service_headways.std(ddof=0) / service_headways.mean())[actual.index],
    )
    assert np.allclose(
        actual.ghost_rate,
        (resolved.outcome == "vanished")
        .groupby(resolved.service_no)
        .mean()[actual.index],
    )
    assert np.allclose(
        actual.mean_abs_error_minutes,
        sightings.error.abs().groupby(sightings.service_no).mean()[actual.index],
    )

    z_scores = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((z_scores - z_scores.groupby(actual.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(actual.cluster_id) == {0, 1, 2, 3}
    assert inertia < 0.55 * z_scores.size
    centroids = b.rows_of(
        Table(spark, tmp_path / "service_cluster_centres").read(),
        "cluster_id",
        *clusters.FEATURE_COLUMNS,
    )
    assert np.allclose(
        centroids, features.groupby(actual.cluster_id).mean().reset_index()
    )
    assert b.rows_of(
        clusters.cluster_services(clusters_df.drop("cluster_id").repartition(5))
    ) == b.rows_of(clusters_df)


def test_cluster_assignments_depend_only_on_feature_values(spark):
    exprs = [
        f"hash(id, {n}) / 1e9 AS {name}"
        for n, name in enumerate(clusters.FEATURE_COLUMNS)
    ]
    assignments = [
        b.rows_of(
            clusters.cluster_services(
                spark.range(0, 300, 1, n).selectExpr(
                    f"string(id * {n}) AS service_no", *exprs
                )
            ),
            "ghost_rate",
            "cluster_id",
        )
        for n in (1, 7)
    ]
    assert assignments[0] == assignments[1]


def assert_within_rank_error(estimate, values, quantile, rank_error):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def test_error_quantiles_are_within_one_percent_rank_error(
    spark, small_data, sightings
):
    errors = (
        sightings.dropna(subset="error")
        .groupby(["bus_stop_code", "horizon"])
        .error.agg(list)
    )
    actual = b.rows_of(reliability.approx_error_quantiles(spark, small_data))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for key, values in errors.items()
    ]
    for stop, horizon, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9)):
            assert_within_rank_error(estimate, errors[stop, horizon], quantile, 0.01)


def test_rolling_headways_read_only_stored_sketches(spark, small_data):
    daily_headways = defaultdict(list)
    for row in run_sql_definition("fct_headways", small_data).to_pylist():
        if row["service_no"] is not None:
            daily_headways[row["service_no"], row["arrived_at_sgt"].date()].append(
                float(row["headway_minutes"])
            )
    result = reliability.approx_rolling_headways(spark, small_data)
    assert all("daily_headway_sketches" in path for path in result.inputFiles())
    actual = b.rows_of(result)
    assert [row[:2] for row in actual] == sorted(daily_headways)
    for service_no, day, n, median, p90 in actual:
        window = [
            value
            for lag in range(3)
            for value in daily_headways.get((service_no, day - timedelta(lag)), [])
        ]
        assert n == len(window)
        assert_within_rank_error(median, window, 0.5, 0.02)
        assert_within_rank_error(p90, window, 0.9, 0.02)


def test_feed_coverage_is_within_five_percent(spark, small_data):
    pairs_by_day = defaultdict(list)
    for row in (
        run_sql_definition("stg_arrivals", small_data)
        .select(["polled_at", "bus_stop_code", "service_no"])
        .drop_null()
        .to_pylist()
    ):
        for day in (row["polled_at"].astimezone(b.LOCAL_TZ).date(), None):
            pairs_by_day[day].append((row["bus_stop_code"], row["service_no"]))
    actual = b.rows_of(reliability.approx_feed_coverage(spark, small_data))
    assert {day: n for day, n, *_ in actual} == {
        day: len(pairs) for day, pairs in pairs_by_day.items()
    }
    for day, _, *estimates in actual:
        assert estimates == pytest.approx(
            [
                len(set(values))
                for values in (*zip(*pairs_by_day[day]), pairs_by_day[day])
            ],
            rel=0.05,
        )

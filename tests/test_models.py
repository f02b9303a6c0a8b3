"""Tests that validate the models against brute-force results, held-out data and synthetic patterns."""

import math

import numpy as np
import pandas as pd
import pytest

from quotemart.analytics.queries import market_factors
from quotemart.definitions import render_sql
from quotemart.models import categories, delisting, queries, regimes, volume
from tests.support import (
    assert_same_rows,
    asset,
    day,
    fact,
    make_dataframe,
    make_lookup_row,
    read_rows,
    collect_sorted_rows,
    run_sql,
)


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    returns = run_sql(data_dir, render_sql("daily_returns")).to_pandas()
    return returns.pivot(
        index="asset_key", columns="snapshot_date", values="log_return"
    )


def make_facts_df(spark, prices: np.ndarray, volumes: np.ndarray):
    rows = [
        fact(key, day_num, float(price), volume_24h_usd=float(volumes[key, day_num]))
        for (key, day_num), price in np.ndenumerate(prices)
    ]
    return make_dataframe(
        spark,
        "snapshot_fact",
        [*rows, *rows[:50], fact(0, 3, None), fact(1, 4, math.nan)],
    )


def compute_garch_loss(returns: np.ndarray, alpha, beta):
    long_run_variance = variance = (returns**2).mean()
    loss = 0
    for squared_return in returns**2:
        loss = loss + np.log(variance) + squared_return / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)


def test_factors_are_the_leading_singular_vectors(spark, any_dir):
    matrix = build_return_matrix(any_dir).fillna(0)
    eigenvalues = np.linalg.svd(matrix, compute_uv=False) ** 2
    factors = market_factors(spark, any_dir).toArrow().to_pandas()
    loadings = factors.pivot(index="snapshot_date", columns="factor", values="loading")
    assert (loadings.T @ loadings).to_numpy() == pytest.approx(np.eye(3), abs=1e-9)
    assert list(((matrix @ loadings) ** 2).sum()) == pytest.approx(eigenvalues[:3])
    assert list(factors.groupby("factor")["explained_share"].max()) == pytest.approx(
        eigenvalues[:3] / eigenvalues.sum()
    )


def test_volatility_models_fit_at_least_as_well_as_grid_search(spark, sample_dir):
    returns_by_asset = {
        key: returns.dropna().to_numpy()
        for key, returns in build_return_matrix(sample_dir).iterrows()
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20) if a + b < 20]) * 0.05
    models = queries.volatility_models(spark, sample_dir).collect()
    assert sorted(model.asset_key for model in models) == [
        k for k, r in returns_by_asset.items() if len(r) >= 100 and r.any()
    ]
    for model in models:
        returns = returns_by_asset[model.asset_key]
        assert (model.observations, model.mean_square) == pytest.approx(
            (len(returns), (returns**2).mean())
        )
        assert min(model.alpha, model.beta) >= 0 and model.alpha + model.beta < 1
        assert (model.loss, model.next_volatility) == pytest.approx(
            compute_garch_loss(returns, model.alpha, model.beta)
        )
        assert model.loss <= compute_garch_loss(returns, *grid.T)[0].min() + 1e-9


def test_clusters_are_compact_and_features_match_reference_sql(spark, any_dir):
    result = queries.asset_behaviour_clusters(spark, any_dir).toArrow()
    assert_same_rows(
        result.drop_columns("cluster"), run_sql(any_dir, render_sql("asset_traits"))
    )

    features = result.to_pandas().set_index(["cluster", "asset_key"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    assigned_sq_distances = (
        (scaled - scaled.groupby("cluster").transform("mean")) ** 2
    ).sum(axis=1)
    centroid_sq_distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby("cluster").mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert centroid_sq_distances.shape[1] == 5
    assert (
        assigned_sq_distances <= centroid_sq_distances.min(axis=1) + 1e-9
    ).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * scaled.size


def test_volume_forecast_beats_previous_day_baseline(spark, sample_dir):
    result = queries.volume_forecast(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted"),
        run_sql(sample_dir, render_sql("volumes_to_forecast")),
    )
    forecasts = result.to_pandas()
    assert (forecasts.predicted - forecasts.actual).abs().mean() <= 0.95 * (
        forecasts.previous - forecasts.actual
    ).abs().mean()


def test_volume_forecast_has_no_target_leakage(spark):
    volumes = np.random.default_rng(1).lognormal(size=(4, 50))
    original_forecasts = (
        volume.forecast_volumes(make_facts_df(spark, volumes, volumes))
        .drop("actual")
        .toArrow()
    )
    volumes[:, -1] *= 100
    assert_same_rows(
        volume.forecast_volumes(make_facts_df(spark, volumes, volumes)).drop("actual"),
        original_forecasts,
    )


def test_volume_forecast_falls_back_to_previous_day_without_training_data(spark):
    volumes = np.array([[1.0, math.e, 5.0]])
    assert collect_sorted_rows(
        volume.forecast_volumes(make_facts_df(spark, volumes, volumes)), "predicted"
    ) == [(0.0,), (1.0,)]


def test_delisting_risk_ranks_delisted_assets_higher(spark, large_sample_dir):
    result = queries.delisting_risk(spark, large_sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns("risk"),
        run_sql(large_sample_dir, render_sql("delisting_outcomes")),
    )
    scores = result.to_pandas()
    margins = np.subtract.outer(
        scores.risk[scores.vanished].to_numpy(),
        scores.risk[~scores.vanished].to_numpy(),
    )
    assert scores.risk.between(0, 1).all()
    assert (np.sign(margins).mean() + 1) / 2 >= 0.75


def test_delisting_risk_has_no_lookahead_bias(spark, sample_dir):
    rows = read_rows(sample_dir, "snapshot_fact")
    last_date = max(row["snapshot_date"] for row in rows)
    perturbed_rows = [
        row
        for row in rows
        if (last_date - row["snapshot_date"]).days >= 30 or row["asset_key"] % 2
    ]
    original_scores, perturbed_scores = (
        delisting.score_delisting_risk(
            make_dataframe(spark, "snapshot_fact", facts), scoring_dates=1
        )
        .drop("vanished")
        .toArrow()
        for facts in (rows, perturbed_rows)
    )
    assert_same_rows(original_scores, perturbed_scores)


def test_category_inference_beats_majority_class_baseline_on_test_set(
    spark, large_sample_dir
):
    result = queries.category_inference(spark, large_sample_dir).toArrow()
    expected = run_sql(large_sample_dir, render_sql("known_categories"))
    assert_same_rows(result.drop_columns("predicted_category"), expected)
    labelled = result.to_pandas().dropna(subset="known_category")
    train_labels = labelled.known_category[~labelled.is_test]
    test_set = labelled[labelled.is_test]
    assert set(result["predicted_category"].to_pylist()) <= set(train_labels)
    accuracy = (test_set.predicted_category == test_set.known_category).mean()
    assert accuracy >= (test_set.known_category == train_labels.mode()[0]).mean() + 0.2


def test_category_inference_excludes_held_out_labels_from_training(spark):
    facts = make_dataframe(
        spark,
        "snapshot_fact",
        [fact(key, day_num, None) for key in (1, 5) for day_num in range(30)],
    )
    assets = make_dataframe(
        spark, "asset_dim", [asset(1, "taught"), asset(5, "held out")]
    )
    lookups = make_dataframe(
        spark,
        "coin_profiles",
        [
            make_lookup_row(coin, {"categories": [coin]})
            for coin in ("taught", "held out")
        ],
    )
    assert (
        collect_sorted_rows(
            categories.infer_categories(facts, assets, lookups), "predicted_category"
        )
        == [("taught",)] * 2
    )


def test_regimes_detect_synthetic_high_volatility_period(spark):
    rng = np.random.default_rng(3)
    is_turbulent = (np.arange(150) >= 60) & (np.arange(150) < 100)
    prices = np.exp(
        (rng.standard_normal((20, 150)) * np.where(is_turbulent, 0.06, 0.02)).cumsum(
            axis=1
        )
    )
    labelled = regimes.label_regimes(
        make_facts_df(
            spark, prices, rng.lognormal(is_turbulent * 0.5, 0.3, prices.shape)
        )
    )
    assert collect_sorted_rows(labelled, "snapshot_date", "regime", "phase") == [
        (
            day(day_num),
            "turbulent" if is_turbulent[day_num] else "calm",
            1 + (day_num >= 60) + (day_num >= 100),
        )
        for day_num in range(1, 150)
    ]


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (queries.delisting_risk, "risk"),
        (queries.volume_forecast, "predicted"),
        (queries.market_regimes, "turbulence"),
    ],
)
def test_scores_are_finite_on_edge_case_data(spark, awkward_dir, query, score):
    scores = query(spark, awkward_dir).toArrow()[score].to_numpy()
    assert len(scores) > 0 and np.isfinite(scores).all()

"""Tests that sketch estimates are within their error bounds of the exact, brute-force results."""

import itertools

import numpy as np
import pytest

from quotemart.definitions import render_sql
from quotemart.sketches import queries, summaries, twins
from quotemart.sketches.hashing import sample_projection_axes
from quotemart.sources.inputs import read_input
from tests.support import (
    day,
    fact,
    make_dataframe,
    make_stage_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_high_pair_recall(pairs_df, data_dir: str) -> None:
    exact_pairs = {
        (a, b): metrics
        for a, b, *metrics in collect_sorted_rows(
            run_sql(data_dir, render_sql("exact_twin_pairs"))
        )
    }
    detected_pairs = {
        (a, b): metrics for a, b, *metrics in collect_sorted_rows(pairs_df)
    }
    assert all(
        metrics == pytest.approx(exact_pairs[pair])
        for pair, metrics in detected_pairs.items()
    )
    assert len(detected_pairs) >= 0.9 * len(exact_pairs) > 0


def test_active_coins(spark, data_dir):
    coin_dates = collect_sorted_rows(
        run_sql(data_dir, render_sql("daily_quotes")), "coin_id", "snapshot_date"
    )
    estimates = collect_sorted_rows(queries.approx_active_coins(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(
        {quote_date for _, quote_date in coin_dates}
    )
    for window_end, *counts in estimates[:: len(estimates) // 10]:
        exact = [
            len(
                {
                    coin
                    for coin, quote_date in coin_dates
                    if 0 <= (window_end - quote_date).days < window_days
                }
            )
            for window_days in (1, 7, 30)
        ]
        assert counts == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_merge_late_and_duplicate_rows_with_bounded_size(spark, warehouse):
    for coin_numbers in (range(30_000), range(20_000, 50_000)):
        stage = make_dataframe(
            spark,
            "raw_stage",
            [make_stage_row(f"coin-{number}", 1) for number in coin_numbers],
        )
        sketches = summaries.store_coin_sketches(stage, warehouse).read()
    assert collect_sorted_rows(summaries.active_coins(sketches, [1])) == [
        (day(1), pytest.approx(50_000, rel=0.05))
    ]
    assert len(sketches.first().coins) < 20_000


def test_change_quantiles(spark, data_dir):
    estimated = collect_sorted_rows(queries.approx_change_quantiles(spark, data_dir))
    exact = collect_sorted_rows(run_sql(data_dir, render_sql("monthly_changes")))
    for (month, count, *estimates), (exact_month, changes) in zip(
        estimated, exact, strict=True
    ):
        assert (month, count, estimates) == (
            exact_month,
            len(changes),
            sorted(estimates),
        )
        for quantile, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            assert (np.array(changes) < estimate).sum() <= (
                quantile + 0.002
            ) * count + 1
            assert (np.array(changes) <= estimate).sum() >= (
                quantile - 0.002
            ) * count - 1


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"hot": 20_000, "": 600, "light": 299} | {
        f"coin-{number}": 1 for number in range(39_101)
    }
    rows = [
        make_stage_row(coin, 5) for coin, count in counts.items() for _ in range(count)
    ] + [make_stage_row(None, 5), make_stage_row("", None)]
    assert collect_sorted_rows(
        summaries.heavy_hitter_coins(make_dataframe(spark, "raw_stage", rows))
    ) == [
        (day(1), coin, pytest.approx(counts[coin], abs=300), 60_000)
        for coin in ("", "hot")
    ]


def test_correlated_pair_recall(spark, large_sample_dir):
    assert_high_pair_recall(
        queries.approx_twin_assets(spark, large_sample_dir), large_sample_dir
    )


def test_identical_series_with_insufficient_overlap_are_not_paired(spark, awkward_dir):
    assert collect_sorted_rows(queries.approx_twin_assets(spark, awkward_dir)) == []
    assert (
        collect_sorted_rows(run_sql(awkward_dir, render_sql("exact_twin_pairs"))) == []
    )


def history(asset_key: int, first_day: int, returns: np.ndarray) -> list[dict]:
    prices = np.exp(0.03 * returns.cumsum())
    return [
        fact(asset_key, first_day + offset, price)
        for offset, price in enumerate(prices.tolist())
    ]


def test_pair_recall_near_thresholds_and_with_buckets_exceeding_tile_size(
    spark, tmp_path
):
    rng, rows = np.random.default_rng(4), []
    for pair in range(100):
        returns = rng.standard_normal(200)
        start = int(rng.integers(0, 138))
        rows += history(2 * pair, 0, returns)
        rows += history(
            2 * pair + 1,
            start,
            returns[start : start + 62] + 0.29 * rng.standard_normal(62),
        )
    for copy_index in range(6):
        rows += history(1_000 + copy_index, 0, returns)
    data_dir = write_tables(tmp_path, snapshot_fact=rows)
    assert_high_pair_recall(
        twins.find_correlated_assets(
            read_input(spark, data_dir, "snapshot_fact"), tile_size=3
        ),
        data_dir,
    )


def test_pair_recall_when_one_third_of_assets_are_correlated(spark, tmp_path):
    rng, rows = np.random.default_rng(5), []
    market_returns = rng.standard_normal(100)
    for key, noise in enumerate(rng.standard_normal((90, 100))):
        rows += history(key, 0, noise if key % 3 else market_returns + 0.21 * noise)
    data_dir = write_tables(tmp_path, snapshot_fact=rows)
    assert_high_pair_recall(queries.approx_twin_assets(spark, data_dir), data_dir)


@pytest.mark.parametrize("other_assets", [0, 1500])
def test_pair_recall_with_low_volatility_sparse_overlap_or_shared_jump(
    spark, other_assets
):
    rng, rows = np.random.default_rng(6), []
    for pair in range(40):
        regime_shift_returns = rng.standard_normal(400) * np.where(
            np.arange(400) < 300, 2.7, 0.1
        )
        rows += history(pair, 0, regime_shift_returns) + history(
            100 + pair, 300, regime_shift_returns[300:]
        )

        stationary_returns = rng.standard_normal(400)
        for key, first_day in ((200 + pair, 0), (300 + pair, 60)):
            sparse_rows = [
                row
                for day_num, row in enumerate(history(key, 0, stationary_returns))
                if day_num < 60 or day_num % 5 < 2
            ]
            rows += sparse_rows[first_day:]

        jump = 30 * (np.arange(400) == rng.integers(1, 400))
        for key in (400 + pair, 500 + pair):
            rows += history(key, 0, jump + 0.3 * rng.standard_normal(400))
    for key in range(other_assets):
        rows += history(1_000 + key, int(rng.integers(330)), rng.standard_normal(70))
    detected_pairs = set(
        collect_sorted_rows(
            twins.find_correlated_assets(make_dataframe(spark, "snapshot_fact", rows)),
            "asset_key_a",
            "asset_key_b",
        )
    )
    recalls = [
        np.mean(
            [
                (key, key + 100) in detected_pairs
                for key in range(first_key, first_key + 40)
            ]
        )
        for first_key in (0, 200, 400)
    ]
    assert min(recalls) >= 0.9


def test_briefly_correlated_pairs_are_pruned_before_history_join(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = []
    candidates = []
    shared_returns = rng.standard_normal(50)
    for key in range(40):
        returns = np.concatenate([shared_returns, rng.standard_normal(150)])
        rows += history(key, 0, returns)
    rows += history(40, 0, returns)
    original_screened_pairs = twins._screened_pairs

    def spy_screened_pairs(*args):
        pairs_df = original_screened_pairs(*args)
        candidates.extend(collect_sorted_rows(pairs_df))
        return pairs_df

    monkeypatch.setattr(twins, "_screened_pairs", spy_screened_pairs)
    result_df = twins.find_correlated_assets(
        make_dataframe(spark, "snapshot_fact", rows)
    )
    assert (
        candidates
        == collect_sorted_rows(result_df, "asset_key_a", "asset_key_b")
        == [(39, 40)]
    )


def test_lsh_band_count_does_not_grow_with_asset_count():
    assert (
        len(
            {
                sample_projection_axes(48, asset_count, 0.84, 0.15, 0).shape[1]
                for asset_count in (10_000, 100_000, 1_000_000)
            }
        )
        == 1
    )


def test_pair_recall_over_multi_year_history(spark, tmp_path):
    rng, rows = np.random.default_rng(8), []
    for pair in range(5):
        returns, start = rng.standard_normal(1_500), 350 * pair
        returns[start : start + 100] = 0.01 + 1e-7 * rng.standard_normal(100)
        rows += history(pair, 0, returns) + history(
            100 + pair, start, returns[start : start + 100]
        )

        returns = rng.standard_normal(1_500)
        rows += history(200 + pair, 0, returns)
        rows += [
            row
            for day_num, row in enumerate(history(300 + pair, 0, returns))
            if day_num % 480 < 49
        ]
    data_dir = write_tables(tmp_path, snapshot_fact=rows)
    assert_high_pair_recall(queries.approx_twin_assets(spark, data_dir), data_dir)


@pytest.mark.parametrize("tile_size", [8, 2_000])
def test_all_identical_series_are_paired_when_tiles_span_arrow_batches(
    spark, tile_size
):
    returns = np.random.default_rng(9).standard_normal(70)
    identical_series_df = make_dataframe(
        spark,
        "snapshot_fact",
        [row for key in range(30) for row in history(key, 0, returns)],
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        detected_pairs = collect_sorted_rows(
            twins.find_correlated_assets(identical_series_df, tile_size),
            "asset_key_a",
            "asset_key_b",
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert detected_pairs == list(itertools.combinations(range(30), 2))

"""Find highly correlated assets with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Two assets may share only a short part of their histories, so each history is split into overlapping windows,
which are hashed with cosine LSH. A constant fraction of all pairs collide in some window, far too many to
shuffle. Each window therefore carries a context: the surrounding returns, quantized to one byte each. Pairs are
screened on these contexts within each bucket, and exact full-history correlations are computed only for the
remaining candidates. Skewed buckets are split into tiles (pairs of blocks) without dropping any members.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.joins import join_lookup
from quotemart.operators.panels import (
    calendar_aligned,
    collect_distinct_days,
    map_assets,
    pack_series,
    collect_matrix_sum,
)
from quotemart.operators.series import daily_returns
from quotemart.sketches.hashing import sample_projection_axes, hash_codes
from quotemart.storage.scratch import materialize

MIN_CORRELATION = 0.95
MIN_SHARED_DAYS = 60

# A 60-day overlap covers most of at least two windows.
_WINDOW_DAYS, _WINDOW_STEP = 48, 24
# Per-window cosine similarity of a borderline pair with gaps, and the allowed per-window false negative rate.
_WINDOW_COSINE, _WINDOW_MISS_RATE = 0.84, 0.15
# Lower bound on the scale applied to common factors when they are damped before hashing.
# Correlated pairs driven only by those factors then still reach roughly _WINDOW_COSINE.
_MIN_DAMPING = 0.5
# Context length: the window plus surrounding dates, capped at the length of the calendar.
_CONTEXT_DAYS = 480
# True matches exceed this correlation on a context's shared dates, allowing for quantization error.
_SCREEN_CORRELATION = 0.9
# Quantization levels are about 11% apart and range from far below to far above the window's largest move.
_LEVEL_STEP = 0.11
_WINDOW_PEAK = 2_000
_TOP_LEVEL = 127
_NO_LEVEL = -128
# Dequantization lookup table. Negative levels index from the end.
_LEVEL_SIZES = np.sinh(np.r_[0 : _TOP_LEVEL + 1, _NO_LEVEL:0] * _LEVEL_STEP).astype(
    np.float32
)
# A window with fewer returns than this is redundant if an adjacent window contains a strict superset of them.
_SLIVER_DAYS = 8
_ROWS_PER_PRODUCT = 64

_BUCKET_KEY = ["window", "band", "code"]
_TILE_KEY = [*_BUCKET_KEY, "row", "column"]
_SIGNATURE_SCHEMA = "asset_key bigint, window int, codes array<bigint>, context binary, earlier int, later int"
_CANDIDATE_SCHEMA = "asset_key_a bigint, asset_key_b bigint"
_PAIR_SCHEMA = f"{_CANDIDATE_SCHEMA}, shared_days bigint, correlation double"


def find_correlated_assets(
    fact: DataFrame, tile_size: int = 2_000, seed: int = 0
) -> DataFrame:
    """Find pairs with a return correlation of at least ``MIN_CORRELATION`` over ``MIN_SHARED_DAYS`` or more dates.

    Reported values are exact and there are no false positives. A few percent of pairs at both thresholds are missed.
    """
    is_eligible = (F.size("values") >= MIN_SHARED_DAYS) & (
        F.array_min("values") < F.array_max("values")
    )
    assets = materialize(
        pack_series(daily_returns(fact), "log_return").where(is_eligible)
    )
    calendar = collect_distinct_days(assets)
    axes = sample_projection_axes(
        _WINDOW_DAYS, assets.count(), _WINDOW_COSINE, _WINDOW_MISS_RATE, seed
    )

    signature_fn = functools.partial(
        _compute_signatures,
        calendar=calendar,
        dampers=_damping_matrices(assets, calendar),
        axes=axes,
    )
    pairs = materialize(
        _screened_pairs(
            materialize(map_assets(assets, signature_fn, _SIGNATURE_SCHEMA)), tile_size
        )
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            assets.toDF(*(f"{name}_{side}" for name in assets.columns)),
            f"asset_key_{side}",
        )
    scored_pairs = map_assets(
        pairs, functools.partial(_pair_correlations, calendar=calendar), _PAIR_SCHEMA
    )
    return scored_pairs.where(
        (F.col("shared_days") >= MIN_SHARED_DAYS)
        & (F.col("correlation") >= MIN_CORRELATION)
    )


def _standard_scores(returns: np.ndarray) -> np.ndarray:
    """Center each row and scale it to unit L2 norm. Missing values stay NaN, and a constant row becomes all NaN."""
    # Subtract the row minimum first so that a constant row is exactly zero.
    deviations = returns - np.fmin.reduce(returns, axis=-1, keepdims=True)
    with np.errstate(invalid="ignore"):
        deviations -= np.nansum(deviations, axis=-1, keepdims=True) / np.isfinite(
            deviations
        ).sum(axis=-1, keepdims=True)
        return deviations / np.sqrt(np.nansum(deviations**2, axis=-1, keepdims=True))


def _correlation(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise shared date count and Pearson correlation, which is 0 if either side is constant."""
    is_shared = np.isfinite(first) & np.isfinite(second)
    scores = _standard_scores(np.where(is_shared, [first, second], np.nan))
    return is_shared.sum(axis=1), np.nansum(scores[0] * scores[1], axis=1)


def _damping_matrices(assets: DataFrame, calendar: np.ndarray) -> dict[int, np.ndarray]:
    """Map each window start to a matrix that damps common factors, so a whole category does not hash to one bucket."""
    last_start = len(calendar) - _WINDOW_DAYS
    starts = [
        min(start, last_start)
        for start in range(0, last_start + _WINDOW_STEP, _WINDOW_STEP)
    ]

    def compute_grams(batch: pd.DataFrame) -> np.ndarray:
        returns = calendar_aligned(batch, calendar)
        windows = (
            np.nan_to_num(_standard_scores(returns[:, start : start + _WINDOW_DAYS]))
            for start in starts
        )
        return np.stack([(window.T @ window).ravel() for window in windows])

    dampers = {}
    for start, gram in zip(
        starts,
        collect_matrix_sum(assets, (len(starts), _WINDOW_DAYS**2), compute_grams),
        strict=True,
    ):
        eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(_WINDOW_DAYS, -1))
        damping = (
            np.clip(eigenvalues / (eigenvalues.mean() or 1), 1, _MIN_DAMPING**-2)
            ** -0.5
        )
        dampers[start] = eigenvectors * damping @ eigenvectors.T
    return dampers


def _compute_signatures(
    assets: pd.DataFrame,
    calendar: np.ndarray,
    dampers: dict[int, np.ndarray],
    axes: np.ndarray,
) -> pd.DataFrame:
    """Return one row per asset and window, with a hash code per LSH band and the context used for screening."""
    returns = calendar_aligned(assets, calendar)

    def count_returns(start: int, end: int) -> np.ndarray:
        return np.isfinite(returns[:, start:end]).sum(axis=1)

    def hash_window(start: int) -> pd.DataFrame:
        scores = _standard_scores(returns[:, start : start + _WINDOW_DAYS])
        counts = count_returns(start, start + _WINDOW_DAYS)
        # Skip flat prices, which have no direction to hash, and redundant sparse windows, where assets listed
        # on the same day would fall into too few buckets.
        usable = np.isfinite(scores).any(axis=1)
        for neighbor in (
            neighbor
            for neighbor in dampers
            if 0 < abs(neighbor - start) <= _WINDOW_STEP
        ):
            is_subset = (
                count_returns(max(start, neighbor), min(start, neighbor) + _WINDOW_DAYS)
                == counts
            )
            usable &= ~(
                is_subset
                & (
                    counts
                    < np.minimum(
                        count_returns(neighbor, neighbor + _WINDOW_DAYS), _SLIVER_DAYS
                    )
                )
            )
        codes = hash_codes(np.nan_to_num(scores[usable]) @ dampers[start], axes)
        keys = assets["asset_key"].to_numpy()[usable]
        return _encode_contexts(returns[usable], start).assign(
            asset_key=keys, window=start, codes=pd.Series(list(codes), dtype=object)
        )

    return pd.concat(map(hash_window, dampers), ignore_index=True)


def _encode_contexts(returns: np.ndarray, start: int) -> pd.DataFrame:
    """Quantize each row's ``context`` for the window at ``start``, and count the ``earlier`` and ``later`` returns.

    Levels are logarithmic and centered on the window's median, which preserves detail in a low-volatility period
    next to a high-volatility one.
    """
    context_start = max(
        0,
        min(
            start - (_CONTEXT_DAYS - _WINDOW_DAYS) // 2,
            returns.shape[1] - _CONTEXT_DAYS,
        ),
    )
    earlier, context, later = np.split(
        returns, [context_start, context_start + _CONTEXT_DAYS], axis=1
    )
    window = returns[:, start : start + _WINDOW_DAYS]
    median = np.nanmedian(window, axis=1, keepdims=True)
    scaled = (
        (context - median)
        / np.nanmax(np.abs(window - median), axis=1, keepdims=True)
        * _WINDOW_PEAK
    )
    levels = np.rint(np.arcsinh(scaled) / _LEVEL_STEP).clip(-_TOP_LEVEL, _TOP_LEVEL)
    packed = pd.Series(
        [row.tobytes() for row in np.nan_to_num(levels, nan=_NO_LEVEL).astype(np.int8)],
        dtype=object,
    )
    return pd.DataFrame(
        {
            "context": packed,
            "earlier": np.isfinite(earlier).sum(axis=1),
            "later": np.isfinite(later).sum(axis=1),
        }
    )


def _pair_correlations(pairs: pd.DataFrame, calendar: np.ndarray) -> pd.DataFrame:
    shared_days, correlation = _correlation(
        *(calendar_aligned(pairs, calendar, suffix) for suffix in ("_a", "_b"))
    )
    return pairs[["asset_key_a", "asset_key_b"]].assign(
        shared_days=shared_days, correlation=correlation
    )


def _screened_pairs(signatures: DataFrame, tile_size: int) -> DataFrame:
    """Return the distinct pairs that share a bucket and pass screening. Each tile holds at most two blocks."""
    bucketed = signatures.select("*", F.posexplode("codes").alias("band", "code")).drop(
        "codes"
    )
    skewed_buckets = bucketed.groupBy(*_BUCKET_KEY).agg(
        F.ceil(F.count("*") / tile_size).alias("blocks")
    )
    skewed_buckets = materialize(skewed_buckets.where(F.col("blocks") > 1))
    return (
        join_lookup(bucketed, skewed_buckets, _BUCKET_KEY, "left")
        .fillna(1, ["blocks"])
        .withColumn("own", F.pmod(F.xxhash64("asset_key"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"row": F.least("own", "other"), "column": F.greatest("own", "other")}
        )
        .drop("blocks", "other")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "own")
        .mapInPandas(_screen_tiles, _CANDIDATE_SCHEMA)
        .distinct()
    )


def _screen_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Screen rows sorted by tile and block. Each batch's last tile is buffered because it may span batches."""
    buffered = None
    for batch in batches:
        members = pd.concat([buffered, batch], ignore_index=True)
        in_last_tile = (members[_TILE_KEY] == members[_TILE_KEY].iloc[-1]).all(axis=1)
        buffered = members[in_last_tile]
        if not in_last_tile.all():
            yield from _find_candidate_pairs(members[~in_last_tile])
    if buffered is not None:
        yield from _find_candidate_pairs(buffered)


def _find_candidate_pairs(members: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Yield pairs that have correlated contexts and may share enough dates. Expects complete, sorted tiles."""
    keys, earlier, later = (
        members[name].to_numpy() for name in ("asset_key", "earlier", "later")
    )
    levels = np.frombuffer(b"".join(members["context"]), np.int8).reshape(
        len(members), -1
    )
    mask = (levels != _NO_LEVEL).astype(np.float32)
    values = _LEVEL_SIZES[levels] * mask
    powers = (mask, values, values**2)

    range_start, range_end = _partner_ranges(members)
    probe_rows = np.flatnonzero(range_start < range_end)
    for offset in range(0, len(probe_rows), _ROWS_PER_PRODUCT):
        rows = probe_rows[offset : offset + _ROWS_PER_PRODUCT]
        partners = slice(range_start[rows[0]], range_end[rows[-1]])
        overlap, correlation = _cross_correlation(
            *([power[side] for power in powers] for side in (rows, partners))
        )
        row_idx, col_idx = np.nonzero(correlation >= _SCREEN_CORRELATION)
        a, b = rows[row_idx], partners.start + col_idx
        max_overlap = (
            overlap[row_idx, col_idx]
            + np.minimum(earlier[a], earlier[b])
            + np.minimum(later[a], later[b])
        )
        is_candidate = (
            (range_start[a] <= b)
            & (b < range_end[a])
            & (max_overlap >= MIN_SHARED_DAYS)
        )
        if is_candidate.any():
            keys_a, keys_b = np.sort(
                [keys[a[is_candidate]], keys[b[is_candidate]]], axis=0
            )
            yield pd.DataFrame({"asset_key_a": keys_a, "asset_key_b": keys_b})


def _partner_ranges(members: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the index range to compare each row with: the rest of a single-block tile, or the tile's next block."""
    tiles, blocks = (
        members.groupby(key, sort=False).ngroup().to_numpy()
        for key in (_TILE_KEY, [*_TILE_KEY, "own"])
    )
    next_row = np.arange(1, len(members) + 1)
    range_start = np.where(
        members["row"] == members["column"],
        next_row,
        blocks.searchsorted(blocks, "right"),
    )
    return range_start, tiles.searchsorted(tiles, "right")


def _cross_correlation(
    first: list[np.ndarray], second: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise shared date counts and correlations between the rows of ``first`` and ``second``.

    Each argument holds its values raised to the powers 0, 1 and 2, all set to 0 where a value is missing.
    """
    (mask_a, a, squares_a), (mask_b, b, squares_b) = first, second
    overlap = mask_a @ mask_b.T
    sum_a = a @ mask_b.T
    sum_b = mask_a @ b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter_a = squares_a @ mask_b.T - sum_a**2 / overlap
        scatter_b = mask_a @ squares_b.T - sum_b**2 / overlap
        return overlap, (a @ b.T - sum_a * sum_b / overlap) / np.sqrt(
            scatter_a * scatter_b
        )

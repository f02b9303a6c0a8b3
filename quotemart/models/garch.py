"""Fit a GARCH(1,1) volatility model per asset, with the long-run variance fixed at the mean squared return."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.panels import to_padded_matrix, map_assets, pack_series
from quotemart.operators.series import daily_returns

# The grid search starts with a step of 1/20, then repeatedly halves it around the best (alpha, beta) pair.
_GRID_STEPS, _REFINEMENTS = 20, 4
_MAX_PERSISTENCE = 0.999
_SCHEMA = (
    "asset_key bigint, observations bigint, mean_square double, alpha double, beta double, loss double, "
    "next_volatility double"
)


def fit_volatility_models(fact: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return each asset's fitted ``alpha`` and ``beta``, Gaussian ``loss`` and next-day volatility forecast.

    The likelihood can have several local optima, so this uses a grid search vectorized over assets and parameters.
    """
    packed = pack_series(daily_returns(fact), "log_return")
    has_nonzero_return = (F.array_min("values") != 0) | (F.array_max("values") != 0)
    return map_assets(
        packed.where((F.size("values") >= min_returns) & has_nonzero_return).drop(
            "days"
        ),
        _fit,
        _SCHEMA,
    )


def _fit(assets: pd.DataFrame) -> pd.DataFrame:
    assets = assets.sort_values(
        "values", key=lambda values: -values.map(len), ignore_index=True
    )
    squared_returns = to_padded_matrix(assets) ** 2
    mean_square = np.nanmean(squared_returns, axis=1)
    shocks = squared_returns / mean_square[:, None]

    grid = (
        np.array([(a, b) for a in range(_GRID_STEPS) for b in range(_GRID_STEPS - a)])
        / _GRID_STEPS
    )
    best, loss, variance = _select_best_params(
        shocks, np.broadcast_to(grid, (len(assets), *grid.shape))
    )
    neighbour_offsets = (
        np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)]) / _GRID_STEPS
    )
    for refinement in range(1, _REFINEMENTS + 1):
        candidates = np.maximum(best[:, None] + neighbour_offsets / 2**refinement, 0)
        is_feasible = candidates.sum(axis=2, keepdims=True) <= _MAX_PERSISTENCE
        best, loss, variance = _select_best_params(
            shocks, np.where(is_feasible, candidates, best[:, None])
        )
    return pd.DataFrame(
        {
            "asset_key": assets["asset_key"],
            "observations": assets["values"].map(len),
            "mean_square": mean_square,
            "alpha": best[:, 0],
            "beta": best[:, 1],
            "loss": loss + np.log(mean_square),
            "next_volatility": np.sqrt(variance * mean_square),
        }
    )


def _select_best_params(
    shocks: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each asset's best (alpha, beta) pair, with its loss and next variance in units of the mean square.

    Assets must be sorted by descending series length, so those with a return at any step are the leading rows.
    """
    alpha = candidates[..., 0].copy()
    beta = candidates[..., 1].copy()
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    observed = ~np.isnan(shocks)
    for step, num_active in enumerate(observed.sum(axis=0)):
        shock = shocks[:num_active, step, None]
        current_variance = variance[:num_active]
        loss[:num_active] += np.log(current_variance) + shock / current_variance
        variance[:num_active] = (
            omega[:num_active]
            + alpha[:num_active] * shock
            + beta[:num_active] * current_variance
        )
    best_index = np.arange(len(shocks)), loss.argmin(axis=1)
    return (
        candidates[best_index],
        loss[best_index] / observed.sum(axis=1),
        variance[best_index],
    )

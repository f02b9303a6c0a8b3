"""Calm and turbulent phases of the market, as the two states of a Gaussian hidden Markov model.

The cluster reduces all assets to three figures per date. The model is fitted to that one row per calendar
day by expectation-maximisation (Rabiner, "A Tutorial on Hidden Markov Models", Proc. IEEE 1989).
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.series import (
    calendar_day_window,
    build_daily_series,
    with_log_return,
)

_ITERATIONS = 50
# The fit starts by calling those days turbulent around which the market moved most over this many days.
_INIT_WINDOW_DAYS = 15
# Transitions taken as seen beforehand: they keep a phase from flipping on a single odd day.
_PRIOR_TRANSITIONS = np.array([[200.0, 1.0], [1.0, 200.0]])
_MIN_VARIANCE = 0.01


def label_regimes(fact: DataFrame) -> DataFrame:
    """Each date with returns: the market's figures, the probability of ``turbulence``, and its ``regime``.

    ``phase`` numbers the unbroken runs of one regime from 1. Labels are given in hindsight, from all dates.
    """
    days = compute_market_signals(fact).toArrow().sort_by("snapshot_date")
    turbulence = _estimate_turbulence(days.to_pandas())
    turbulent = turbulence > 0.5
    labelled = (
        days.append_column("turbulence", pa.array(turbulence))
        .append_column(
            "regime", pa.array(np.where(turbulent, "turbulent", "calm"), pa.string())
        )
        .append_column(
            "phase", pa.array(np.cumsum(np.diff(turbulent, prepend=~turbulent[:1])))
        )
    )
    return fact.sparkSession.createDataFrame(labelled)


def compute_market_signals(fact: DataFrame) -> DataFrame:
    """Per date: the mean and the ``dispersion`` of the assets' returns, and their mean change in log volume.

    Volume dips at weekends and drifts with prices, so it is compared with the same day a week before.
    """
    week_before = F.first("volume").over(calendar_day_window(-7, -7))
    return (
        with_log_return(build_daily_series(fact, "price", "volume"))
        .withColumn("volume_change", F.log("volume") - F.log(week_before))
        .groupBy("snapshot_date")
        .agg(
            F.count("log_return").alias("assets"),
            F.avg("log_return").alias("market_return"),
            F.stddev_pop("log_return").alias("dispersion"),
            F.zeroifnull(F.avg("volume_change")).alias("volume_change"),
        )
        .where(F.col("assets") > 0)
    )


def _estimate_turbulence(days: pd.DataFrame) -> np.ndarray:
    """Each day's probability of the state in which the market swings more; 0 if its swings never differ."""
    swings = (
        days["market_return"]
        .abs()
        .rolling(_INIT_WINDOW_DAYS, min_periods=1, center=True)
        .mean()
    )
    first_guess = swings > swings.median()
    if not first_guess.any():
        return np.zeros(len(days))
    # A jump of one asset can throw these two far out, so they go by rank.
    signals = days[["market_return"]].join(days[["dispersion", "volume_change"]].rank())
    scores = ((signals - signals.mean()) / signals.std()).fillna(0).to_numpy()

    states = np.column_stack([~first_guess, first_guess]).astype(float)
    transitions = np.zeros((2, 2))
    for _ in range(_ITERATIONS):
        weights = states + np.finfo(float).tiny
        weights /= weights.sum(axis=0)
        means = weights.T @ scores
        variances = np.maximum(weights.T @ scores**2 - means**2, _MIN_VARIANCE)
        log_density = -0.5 * (
            (scores[:, None] - means) ** 2 / variances + np.log(variances)
        ).sum(axis=2)
        counts = transitions + _PRIOR_TRANSITIONS
        likelihood = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        states, transitions = _forward_backward(
            likelihood, counts / counts.sum(axis=1, keepdims=True)
        )
    return states[:, variances[:, 0].argmax()]


def _forward_backward(
    likelihood: np.ndarray, switching: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each day's state probabilities given all days, and the expected number of each transition."""
    forward = likelihood / likelihood.sum(axis=1, keepdims=True)
    backward = np.ones_like(likelihood)
    for day in range(1, len(likelihood)):
        ahead = forward[day - 1] @ switching * likelihood[day]
        behind = switching @ (likelihood[-day] * backward[-day])
        forward[day], backward[-day - 1] = ahead / ahead.sum(), behind / behind.sum()
    states = forward * backward
    steps = forward[:-1, :, None] * switching * (likelihood * backward)[1:, None]
    return states / states.sum(axis=1, keepdims=True), (
        steps / steps.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)

"""Predict an asset's main category from its trading behaviour.

Assets in the same category have similar residual returns, the part of daily returns not explained by the market.
A multinomial logistic regression on those residuals, with one feature per date, learns each category's pattern.
"""

import functools

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.joins import join_lookup
from quotemart.operators.panels import calendar_aligned, map_assets, pack_series
from quotemart.operators.series import daily_returns
from quotemart.operators.slices import add_global_row_number
from quotemart.sources.profiles import asset_profiles
from quotemart.storage.scratch import materialize

_HOLDOUT_MODULUS = 5
# Regularize strongly: initially there are about as many date features as labelled assets.
_L2_PENALTY = 0.01
# Daily volatility thresholds that separate stable and highly volatile coins from the rest.
_VOLATILITY_THRESHOLDS = (0.003, 0.01, 0.03, 0.06)


def infer_categories(
    fact: DataFrame, asset_dim: DataFrame, responses: DataFrame, min_days: int = 30
) -> DataFrame:
    """Return the known and predicted main category of each asset with facts on at least ``min_days`` dates.

    Every fifth asset key is held out from training as a test set for measuring accuracy.
    """
    known_categories = asset_profiles(
        asset_dim, responses, ["main_category"]
    ).withColumnRenamed("main_category", "known_category")
    day_counts = fact.groupBy("asset_key").agg(
        F.count_distinct("snapshot_date").alias("days")
    )
    features, num_features = _build_trading_features(fact)
    assets = materialize(
        day_counts.where(F.col("days") >= min_days)
        .join(known_categories, "asset_key", "left")
        .join(features, "asset_key", "left")
        .withColumn(
            "features", F.coalesce("features", F.array_repeat(F.lit(0.0), num_features))
        )
        .withColumn("is_test", F.col("asset_key") % _HOLDOUT_MODULUS == 0)
    ).withColumn("features", array_to_vector(F.col("features")))
    training = assets.where(~F.col("is_test") & F.col("known_category").isNotNull())
    return _predict(assets, training).select(
        "asset_key", "known_category", "is_test", "predicted_category"
    )


def _predict(assets: DataFrame, training: DataFrame) -> DataFrame:
    indexed_categories = add_global_row_number(
        training.select("known_category").distinct(), ["known_category"]
    )
    labels = indexed_categories.select(
        "known_category", (F.col("position") - 1.0).alias("label")
    )
    sample_categories = [row.known_category for row in labels.take(2)]
    if len(sample_categories) < 2:
        return assets.withColumn(
            "predicted_category",
            F.lit(next(iter(sample_categories), None)).cast("string"),
        )
    regression = LogisticRegression(
        family="multinomial",
        regParam=_L2_PENALTY,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = regression.fit(join_lookup(training, labels, ["known_category"]))
    return join_lookup(
        model.transform(assets),
        labels.toDF("predicted_category", "prediction"),
        ["prediction"],
    )


def _build_trading_features(fact: DataFrame) -> tuple[DataFrame, int]:
    """Return ``features`` for each asset with at least one daily return, along with the feature count."""
    packed = materialize(pack_series(daily_returns(fact), "log_return"))
    daily_means = (
        packed.select(F.inline(F.arrays_zip("days", "values")))
        .groupBy("days")
        .avg("values")
    )
    calendar, market = (
        column.to_numpy() for column in daily_means.toArrow().sort_by("days").columns
    )
    featurize = functools.partial(_compute_features, calendar=calendar, market=market)
    features = map_assets(packed, featurize, "asset_key bigint, features array<double>")
    return features, len(market) + len(_VOLATILITY_THRESHOLDS)


def _compute_features(
    assets: pd.DataFrame, calendar: np.ndarray, market: np.ndarray
) -> pd.DataFrame:
    """Compute each asset's soft-clipped, L2-normalized residual returns and its volatility level indicators."""
    observed = calendar_aligned(assets, calendar)
    returns = np.nan_to_num(observed)
    market_returns = np.where(np.isnan(observed), 0.0, market)
    beta = _safe_divide(
        (returns * market_returns).sum(axis=1), (market_returns**2).sum(axis=1)
    )
    residuals = returns - beta[:, None] * market_returns
    volatility = np.nanstd(observed, axis=1, keepdims=True)
    clipped = np.tanh(_safe_divide(residuals, 2 * volatility))
    normalized = _safe_divide(clipped, np.linalg.norm(clipped, axis=1, keepdims=True))
    features = np.hstack(
        [normalized, 0.5 * (volatility < np.array(_VOLATILITY_THRESHOLDS))]
    )
    return pd.DataFrame({"asset_key": assets["asset_key"], "features": list(features)})


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.divide(dividend, divisor, out=np.zeros_like(dividend), where=divisor > 0)

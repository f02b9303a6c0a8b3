"""Per-asset technical indicators. Windows use calendar days, so gaps in the data do not shift the lookback period."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.evaluation import evaluate_once
from quotemart.functions.numbers import median_of_sorted
from quotemart.operators.panels import to_padded_matrix, map_assets, pack_series
from quotemart.operators.series import (
    ASSET_DAY_KEY,
    calendar_day_window,
    daily_returns,
    build_daily_series,
    history,
)

# The market never closes, so every calendar day is a trading day.
_DAYS_PER_YEAR = 365


def filled_prices(fact: DataFrame) -> DataFrame:
    """Forward-fill each asset's daily price from its first to last priced day. ``price_date`` is the source date."""
    days_to_next_price = F.coalesce(
        F.lead("day").over(history()) - F.col("day"), F.lit(1)
    )
    return (
        build_daily_series(fact, "price")
        .withColumn("days_in_force", days_to_next_price)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_in_force") - 1)))
        .select(
            "asset_key",
            F.date_add("snapshot_date", "age").alias("snapshot_date"),
            F.col("price").alias("price_usd"),
            F.col("snapshot_date").alias("price_date"),
            (F.col("age") > 0).alias("is_filled"),
        )
    )


def returns_over(fact: DataFrame, horizons: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Compute trailing returns for each horizon, relative to the latest price at least that many days earlier."""

    def trailing_return(days: int) -> Column:
        base_price = F.last("price").over(
            calendar_day_window(Window.unboundedPreceding, -days)
        )
        return ((F.col("price") - base_price) / base_price).alias(f"return_{days}d")

    return build_daily_series(fact, "price").select(
        *ASSET_DAY_KEY, *map(trailing_return, horizons)
    )


def price_averages(fact: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Compute short and long simple moving averages and the long-window VWAP for each day with a price."""
    short_window = calendar_day_window(1 - short, 0)
    long_window = calendar_day_window(1 - long, 0)
    weighted_price_sum = F.sum(F.col("price") * F.col("volume")).over(long_window)
    return (
        build_daily_series(fact, "price", "volume")
        .where(F.col("price").isNotNull())
        .select(
            *ASSET_DAY_KEY,
            F.avg("price").over(short_window).alias(f"sma_{short}"),
            F.avg("price").over(long_window).alias(f"sma_{long}"),
            F.count("price").over(long_window).alias(f"days_{long}"),
            (weighted_price_sum / F.sum("volume").over(long_window)).alias(
                f"vwap_{long}"
            ),
        )
    )


def annualised_volatility(
    fact: DataFrame, days: int = 30, min_returns: int = 20
) -> DataFrame:
    """Compute each asset's annualised rolling volatility over ``days``; null below ``min_returns`` observations."""
    window = calendar_day_window(1 - days, 0)
    observations = F.count("log_return").over(window)
    volatility = F.stddev_samp("log_return").over(window) * math.sqrt(_DAYS_PER_YEAR)
    return daily_returns(fact).select(
        *ASSET_DAY_KEY,
        "log_return",
        observations.alias("observations"),
        F.when(observations >= min_returns, volatility).alias("volatility"),
    )


def worst_drawdowns(fact: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown, with its peak, trough and recovery dates."""
    running_peak = F.min(
        F.struct((-F.col("price")).alias("negated"), "snapshot_date")
    ).over(history())
    drawdown = F.struct(
        (F.col("price") / -F.col("record.negated")).alias("ratio"),
        F.col("snapshot_date").alias("trough_date"),
        F.col("record.snapshot_date").alias("peak_date"),
        (-F.col("record.negated")).alias("peak"),
    )
    max_drawdown = F.min(drawdown).over(
        calendar_day_window(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    has_recovered = (F.col("snapshot_date") > F.col("trough_date")) & (
        F.col("price") >= F.col("peak")
    )
    drawdowns = (
        build_daily_series(fact, "price")
        .withColumn("record", running_peak)
        .withColumn("worst", max_drawdown)
        .select(*ASSET_DAY_KEY, "price", "worst.*")
        .groupBy("asset_key", "ratio", "peak_date", "trough_date")
        .agg(
            F.min(F.when(has_recovered, F.col("snapshot_date"))).alias("recovery_date")
        )
    )
    has_drawdown = F.col("ratio") < 1
    dates = (
        F.when(has_drawdown, F.col(name)).alias(name)
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    return drawdowns.select(
        "asset_key", (1 - F.col("ratio")).alias("max_drawdown"), *dates
    )


def unusual_volumes(
    fact: DataFrame, days: int = 30, min_days: int = 10, factor: float = 3.0
) -> DataFrame:
    """Find dates on which an asset's volume exceeded ``factor`` times its median over the preceding ``days``."""
    volume = F.col("volume")
    return (
        build_daily_series(fact, "volume")
        .withColumn(
            "earlier", F.collect_list(volume).over(calendar_day_window(-days, -1))
        )
        .where(F.size("earlier") >= min_days)
        .withColumn("earlier", evaluate_once(F.sort_array("earlier")))
        .select(
            *ASSET_DAY_KEY,
            volume.alias("volume_24h_usd"),
            median_of_sorted("earlier").alias("baseline"),
        )
        .withColumn("ratio", F.col("volume_24h_usd") / F.col("baseline"))
        .where(F.col("ratio") > factor)
    )


def trend_indicators(fact: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period exponential moving averages and the 14-period relative strength index.

    Each is computed recursively over the asset's full history, ignoring gaps, and is vectorized across assets.
    """
    packed = pack_series(build_daily_series(fact, "price"), "price")
    schema = "asset_key bigint, day int, ema_12 double, ema_26 double, rsi_14 double"
    return map_assets(packed, _compute_trend_indicators, schema).select(
        "asset_key",
        F.date_from_unix_date("day").alias("snapshot_date"),
        "ema_12",
        "ema_26",
        "rsi_14",
    )


def _compute_trend_indicators(assets: pd.DataFrame) -> pd.DataFrame:
    prices = to_padded_matrix(assets)
    deltas = np.diff(prices)
    avg_gain = _compute_ema(np.maximum(deltas, 0), 1 / 14)
    avg_loss = _compute_ema(np.maximum(-deltas, 0), 1 / 14)
    gain_ratio = np.full_like(prices, np.nan)
    np.divide(
        avg_gain,
        avg_gain + avg_loss,
        out=gain_ratio[:, 1:],
        where=avg_gain + avg_loss > 0,
    )
    has_price = ~np.isnan(prices)
    return pd.DataFrame(
        {
            "asset_key": np.repeat(
                assets["asset_key"].to_numpy(), has_price.sum(axis=1)
            ),
            "day": np.concatenate(assets["days"]),
            "ema_12": _compute_ema(prices, 2 / 13)[has_price],
            "ema_26": _compute_ema(prices, 2 / 27)[has_price],
            "rsi_14": 100 * gain_ratio[has_price],
        }
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the exponential moving average along each row, seeded with the row's first value."""
    ema = values.copy()
    for step in range(1, values.shape[1]):
        ema[:, step] = alpha * values[:, step] + (1 - alpha) * ema[:, step - 1]
    return ema

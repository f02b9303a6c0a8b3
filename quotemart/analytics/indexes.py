"""Market indexes of the largest assets.

Each day's largest assets are selected with a top-N limit applied before the shuffle. Later steps work on that
bounded number of rows per calendar day, so their broadcasts and unpartitioned windows are safe.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.operators.joins import broadcast_join_by_date
from quotemart.operators.ordering import top_per_group
from quotemart.operators.series import ASSET_DAY_KEY, build_daily_series
from quotemart.storage.scratch import materialize

_BASE_LEVEL = 100.0


def find_top_n_streaks(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each streak of consecutive market days on which an asset ranked in the ``top_n`` by market cap.

    A market day is a date on which any asset has a cap, so a missed pipeline run does not break a streak.
    """
    date_window = Window.orderBy("snapshot_date")
    all_dates = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    asset_row_number = F.row_number().over(
        Window.partitionBy("asset_key").orderBy("market_day")
    )
    return (
        _get_top_assets_by_cap(build_daily_series(fact, "cap"), top_n)
        .withColumns(
            {
                "market_day": F.dense_rank().over(date_window),
                "latest": F.max("snapshot_date").over(all_dates),
            }
        )
        .withColumn("spell", F.col("market_day") - asset_row_number)
        .groupBy("asset_key", "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("market_days"),
            F.min("position").alias("best_position"),
            F.bool_or(F.col("snapshot_date") == F.col("latest")).alias("is_open"),
        )
        .drop("spell")
    )


def compute_chained_index(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute a chained, cap-weighted price index (base 100) of the previous market day's ``top_n`` largest assets.

    A constituent with no price on a given day is excluded from that day's growth and is not replaced.
    """
    date_window = Window.orderBy("snapshot_date")
    priced = build_daily_series(fact, "price", "cap").dropna(subset=["price", "cap"])
    baskets = materialize(
        _get_top_assets_by_cap(priced, top_n).select(
            *ASSET_DAY_KEY, F.col("price").alias("base_price"), "cap"
        )
    )
    previous_date = F.lag("snapshot_date").over(date_window)
    market_days = (
        baskets.select("snapshot_date")
        .distinct()
        .withColumn("base_date", previous_date)
    )
    holdings = market_days.join(
        baskets.withColumnRenamed("snapshot_date", "base_date"), "base_date", "left"
    )

    constituents = F.broadcast(baskets.select("asset_key").distinct())
    prices = build_daily_series(
        fact.join(constituents, "asset_key", "left_semi"), "price"
    )
    weight = F.when(F.col("price").isNotNull(), F.col("cap"))
    growth = F.sum(weight * (F.col("price") / F.col("base_price"))) / F.sum(weight)
    return (
        holdings.join(prices, list(ASSET_DAY_KEY), "left")
        .groupBy("snapshot_date")
        .agg(
            F.count("price").alias("members"),
            F.coalesce(growth, F.lit(1.0)).alias("growth"),
        )
        .withColumn("index_level", _BASE_LEVEL * F.product("growth").over(date_window))
    )


def compute_capped_weights(fact: DataFrame, max_weight: float = 0.1) -> DataFrame:
    """Compute daily market-cap weights limited to ``max_weight``, redistributing the excess to the other assets.

    Iterative redistribution converges to ``min(max_weight, scale * cap)``. If the ``m`` largest assets are capped,
    the scale is ``(1 - m * max_weight) / (total cap of the other assets)``. The true scale is the maximum over ``m``,
    so only each day's largest assets and the sum of the rest are needed. Falls back to equal weights if there are
    too few assets to satisfy the limit.
    """
    max_capped_assets = math.ceil(1 / max_weight)
    caps = materialize(build_daily_series(fact, "cap").drop("day"))
    top_assets = _get_top_assets_by_cap(caps, max_capped_assets).select(
        *ASSET_DAY_KEY, "position"
    )
    # The remaining assets form one final tier. Sum from that tier upwards to avoid losing tiny caps to rounding.
    tiers = (
        caps.join(F.broadcast(top_assets), list(ASSET_DAY_KEY), "left")
        .groupBy("snapshot_date", "position")
        .agg(F.sum("cap").alias("cap"), F.count("*").alias("assets"))
    )
    uncapped_total = F.sum("cap").over(
        Window.partitionBy("snapshot_date").orderBy(F.desc_nulls_first("position"))
    )
    daily_stats = (
        tiers.withColumn(
            "scale", (1 - (F.col("position") - 1) * max_weight) / uncapped_total
        )
        .groupBy("snapshot_date")
        .agg(
            F.max("scale").alias("scale"),
            F.sum("cap").alias("market_cap"),
            F.sum("assets").alias("assets"),
        )
    )
    capped_weight = F.least(F.lit(max_weight), F.col("scale") * F.col("cap"))
    return broadcast_join_by_date(caps, daily_stats).select(
        "snapshot_date",
        "asset_key",
        (F.col("cap") / F.col("market_cap")).alias("raw_share"),
        F.when(F.col("assets") * max_weight > 1, capped_weight)
        .otherwise(1 / F.col("assets"))
        .alias("weight"),
    )


def _get_top_assets_by_cap(caps: DataFrame, top_n: int) -> DataFrame:
    return top_per_group(caps, ["snapshot_date"], [F.desc("cap"), "asset_key"], top_n)

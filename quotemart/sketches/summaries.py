"""Mergeable sketches of the staging table. Each task shuffles one small sketch per period instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from quotemart.functions.calendar import month_start
from quotemart.functions.numbers import is_finite
from quotemart.operators.joins import broadcast_join_by_date
from quotemart.operators.latest import filter_quotes_with_keys
from quotemart.schemas import DATE, required
from quotemart.storage.table import Table, TableSpec
from quotemart.storage.warehouse import Warehouse

COIN_SKETCHES = TableSpec(
    "daily_coin_sketches", StructType(required(snapshot_date=DATE, coins=BinaryType()))
)

# 2**14 registers: 16 KB per date, and a standard error of 0.8%.
_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Counters per top-k slot. Keeps the count error below 1/7 of the share threshold.
_COUNTERS_PER_COIN = 10


def store_coin_sketches(stage: DataFrame, warehouse: Warehouse) -> Table:
    """Merge coin IDs into one stored HyperLogLog sketch per date. Safe for late-arriving and replayed rows."""
    table = warehouse.table(COIN_SKETCHES)
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("coin_id"), _LOG_REGISTERS).alias("coins")
    with table.rewriting() as existing:
        sketches = (
            filter_quotes_with_keys(stage)
            .groupBy("snapshot_date")
            .agg(sketch)
            .unionByName(existing)
        )
        table.overwrite(
            sketches.groupBy("snapshot_date").agg(
                F.hll_union_agg("coins").alias("coins")
            )
        )
    return table


def active_coins(sketches: DataFrame, windows: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For each date with a sketch, estimate the distinct coins quoted in each trailing window, given in days."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
    )
    shifted = exploded.withColumn("snapshot_date", F.date_add("snapshot_date", "age"))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("coins")))
        ).alias(f"coins_{days}d")
        for days in windows
    ]
    return (
        broadcast_join_by_date(shifted, sketches.select("snapshot_date"))
        .groupBy("snapshot_date")
        .agg(*estimates)
    )


def change_quantiles(
    stage: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Return the monthly count and approximate percentiles of finite reported 24-hour price changes."""
    change_col = "price_change_percentage_24h"
    quantiles = F.percentile_approx(
        change_col, [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        stage.filter(F.col("snapshot_date").isNotNull() & is_finite(change_col))
        .groupBy(month_start("snapshot_date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[i].alias(f"p{percentile:02}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_hitter_coins(stage: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every coin with at least ``share`` of a month's rows. Coins below half that share are never included."""
    top_k = int(2 / share)
    max_tracked = _COUNTERS_PER_COIN * top_k
    top_coins = F.call_function(
        "approx_top_k", F.col("coin_id"), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        filter_quotes_with_keys(stage)
        .groupBy(month_start("snapshot_date").alias("month_start"))
        .agg(top_coins.alias("frequent"), F.count("*").alias("month_rows"))
        .select(
            "month_start",
            F.inline("frequent").alias("coin_id", "estimated_rows"),
            "month_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("month_rows"))
    )

"""Data quality checks on each asset's history: date gaps, stale prices and price outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.evaluation import evaluate_once
from quotemart.functions.numbers import median_of_sorted
from quotemart.operators.joins import broadcast_join_by_date
from quotemart.operators.series import (
    ASSET_DAY_KEY,
    build_daily_series,
    history,
    add_date_index,
    previous_day_value,
)


def find_history_gaps(fact: DataFrame) -> DataFrame:
    """Return each range of missing dates between two consecutive snapshots of an asset.

    ``outage_days`` counts the days in the gap with no data for any asset, i.e. missed pipeline runs.
    """
    asset_window = Window.partitionBy("asset_key").orderBy("snapshot_date")
    asset_days = broadcast_join_by_date(
        fact.select(*ASSET_DAY_KEY).distinct(), add_date_index(fact, "run_number")
    )
    previous_date = F.lag("snapshot_date").over(asset_window)
    gap_days = F.datediff("snapshot_date", previous_date).cast("bigint") - 1
    runs_without_asset = (
        F.col("run_number") - F.lag("run_number").over(asset_window) - 1
    )
    return asset_days.select(
        "asset_key",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("snapshot_date", 1).alias("gap_end"),
        gap_days.alias("gap_days"),
        (gap_days - runs_without_asset).alias("outage_days"),
    ).filter(F.col("gap_days") > 0)


def find_stale_prices(fact: DataFrame, min_days: int = 5) -> DataFrame:
    """Return each run of at least ``min_days`` consecutive calendar days in which an asset's price is unchanged."""
    is_run_start = ~F.col("price").eqNullSafe(previous_day_value("price"))
    return (
        build_daily_series(fact, "price")
        .withColumn("first_date", F.when(is_run_start, F.col("snapshot_date")))
        .withColumn("first_date", F.max("first_date").over(history()))
        .groupBy("asset_key", "first_date")
        .agg(
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("run_days"),
            F.max("price").alias("price_usd"),
        )
        .filter(F.col("run_days") >= min_days)
    )


def find_price_outliers(
    fact: DataFrame, radius: int = 3, min_neighbours: int = 3, factor: float = 5.0
) -> DataFrame:
    """Return daily prices over ``factor`` times above or below the median of their neighbours within ``radius`` days."""
    price = F.col("price")

    def neighbour_price(offset: int) -> Column:
        days_apart = F.abs(F.lag("day", offset).over(history()) - F.col("day"))
        return F.when(days_apart <= radius, F.lag(price, offset).over(history()))

    def is_outlier(low: Column, high: Column) -> Column:
        return (price / low > factor) | (price / high < 1 / factor)

    median = F.col("local_median")
    return (
        build_daily_series(fact, "price")
        .withColumn(
            "neighbours",
            F.array(
                *(neighbour_price(lag) for lag in range(-radius, radius + 1) if lag)
            ),
        )
        # The median lies between the min and max, so this pre-filter drops nearly every row without a sort.
        .filter(is_outlier(F.array_min("neighbours"), F.array_max("neighbours")))
        .withColumn(
            "neighbours", evaluate_once(F.sort_array(F.array_compact("neighbours")))
        )
        .filter(F.size("neighbours") >= min_neighbours)
        .withColumn("local_median", median_of_sorted("neighbours"))
        .filter(is_outlier(median, median))
        .select(
            *ASSET_DAY_KEY,
            price.alias("price_usd"),
            median,
            (price / median).alias("ratio")
        )
    )

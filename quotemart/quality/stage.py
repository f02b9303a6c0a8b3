"""Data quality checks on the staging table. Each pre-aggregates by key, so a hot coin cannot skew a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.calendar import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_date,
)
from quotemart.functions.numbers import floor_divide, is_finite, sum_if
from quotemart.operators.joins import (
    broadcast_join_by_date,
    join_lookup,
    build_membership_lookup,
)
from quotemart.operators.ordering import preceding_sum
from quotemart.schemas import MEASURES
from quotemart.storage.scratch import materialize


def find_name_conflicts(stage: DataFrame) -> DataFrame:
    """Return the row count and date range of each (symbol, name) pair for coins that have more than one."""
    name_variants = materialize(
        stage.filter(F.col("coin_id").isNotNull())
        .groupBy("coin_id", "symbol", "name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
    conflicts = (
        name_variants.groupBy("coin_id")
        .agg(F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    return join_lookup(name_variants, conflicts, ["coin_id"])


def count_load_outcomes(
    stage: DataFrame, asset_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Count the staging rows a fact load would drop or accept given the current dimensions, by date and ``reason``."""
    coin_days = stage.groupBy("coin_id", "snapshot_date").agg(
        F.count("*").alias("row_count")
    )
    coins = build_membership_lookup(asset_dim, "coin_id", "known_coin")
    dates = build_membership_lookup(
        date_dim.withColumnRenamed("date", "snapshot_date"),
        "snapshot_date",
        "known_date",
    )
    is_unknown_coin = F.col("known_coin").isNull()
    is_unknown_date = F.col("known_date").isNull()
    reason = (
        F.when(F.col("coin_id").isNull(), "null_coin")
        .when(F.col("snapshot_date").isNull(), "null_date")
        .when(is_unknown_coin & is_unknown_date, "unknown_both")
        .when(is_unknown_coin, "unknown_asset")
        .when(is_unknown_date, "unknown_date")
        .otherwise("loadable")
    )
    return (
        broadcast_join_by_date(coin_days.join(coins, "coin_id", "left"), dates, "left")
        .groupBy("snapshot_date", reason.alias("reason"))
        .agg(F.sum("row_count").alias("row_count"), F.count("coin_id").alias("coins"))
    )


def load_delays(stage: DataFrame) -> DataFrame:
    """Return exact fetch-to-load latency percentiles in seconds and counts of late and misdated rows, per date.

    Percentiles come from a cumulative histogram, whose prefix sum is computed in slices, not in one task per date.
    """
    delay_seconds = floor_divide(
        micros_between("fetched_at", "loaded_at"), MICROS_PER_SECOND
    )
    is_misdated = utc_date("fetched_at") != F.col("snapshot_date")
    histogram = materialize(
        stage.filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", delay_seconds.alias("delay"))
        .agg(
            F.count("*").alias("rows"), F.count_if(is_misdated).alias("other_day_rows")
        )
    )
    totals = histogram.groupBy("snapshot_date").agg(F.sum("rows").alias("row_count"))
    cumulative = preceding_sum(
        histogram, ["snapshot_date"], ["delay"], F.col("rows"), "faster_rows"
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("faster_rows") + F.col("rows")) * 100 >= F.col(
            "row_count"
        ) * percent
        return F.min(F.when(reaches_percentile, F.col("delay")))

    return (
        broadcast_join_by_date(cumulative, totals)
        .groupBy("snapshot_date", "row_count")
        .agg(
            percentile(50).alias("median_delay"),
            percentile(99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
            sum_if(F.col("delay") > SECONDS_PER_DAY, "rows").alias("late_rows"),
            F.sum("other_day_rows").alias("other_day_rows"),
        )
    )


def measure_profile(stage: DataFrame) -> DataFrame:
    """Profile each measure per date: null, non-finite, zero, negative and distinct counts, plus the min and max."""
    measures = F.array(*(F.col(name).cast("double") for name in MEASURES))
    # Identify measures by index until the final step to keep the key of the only large shuffle small.
    value_counts = (
        stage.filter(F.col("snapshot_date").isNotNull())
        .select("snapshot_date", F.posexplode(measures).alias("measure", "value"))
        .groupBy("snapshot_date", "measure", "value")
        .agg(F.count("*").alias("rows"))
    )
    finite_value = F.when(is_finite("value"), F.col("value"))
    profile = value_counts.groupBy("snapshot_date", "measure").agg(
        F.sum("rows").alias("row_count"),
        sum_if(F.col("value").isNull(), "rows").alias("null_count"),
        sum_if(~is_finite("value"), "rows").alias("non_finite_count"),
        sum_if(finite_value == 0, "rows").alias("zero_count"),
        sum_if(finite_value < 0, "rows").alias("negative_count"),
        F.count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    return profile.withColumn("measure", F.lit(list(MEASURES))[F.col("measure")])

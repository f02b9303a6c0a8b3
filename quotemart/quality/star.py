"""Data quality checks on the star schema. Parquet enforces no constraints, so violations are counted from the data."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import sum_if
from quotemart.operators.joins import build_membership_lookup
from quotemart.operators.latest import COIN_DAY_KEY, daily_quotes
from quotemart.operators.series import ASSET_DAY_KEY

# The star schema's NOT NULL columns and the staging columns that feed them.
REQUIRED_COLUMNS = {
    "asset_dim": ("asset_key", "coin_id"),
    "date_dim": ("date_key", "date"),
    "snapshot_fact": ("date_key", "asset_key", "snapshot_date"),
    "raw_stage": ("coin_id", "snapshot_date"),
}


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count of each required column in the given tables, scanning each table once."""

    def count_table_nulls(table_name: str) -> DataFrame:
        column_counts = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
            )
            for column in REQUIRED_COLUMNS[table_name]
        ]
        return (
            tables[table_name]
            .agg(F.array(*column_counts).alias("counts"))
            .select(F.inline("counts"))
        )

    counts = functools.reduce(DataFrame.unionByName, map(count_table_nulls, tables))
    return counts.withColumn("passed", F.col("null_count") == 0)


def find_duplicate_keys(asset_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Return each duplicated natural or surrogate key and the number of distinct keys it maps to."""

    def unpivot_keys(
        dim: DataFrame, table_name: str, surrogate_key: str, natural_key: str
    ) -> DataFrame:
        key_pairs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("key_value"),
                F.col(paired_column).cast("string").alias("partner"),
            )
            for column, paired_column in (
                (surrogate_key, natural_key),
                (natural_key, surrogate_key),
            )
        ]
        return dim.select(
            F.lit(table_name).alias("table_name"), F.inline(F.array(*key_pairs))
        )

    return (
        unpivot_keys(asset_dim, "asset_dim", "asset_key", "coin_id")
        .unionByName(unpivot_keys(date_dim, "date_dim", "date_key", "date"))
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("partner").alias("partners"),
        )
        .filter(F.col("row_count") > 1)
    )


def partition_integrity(
    fact: DataFrame, asset_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Count orphaned foreign keys, mismatched date keys and duplicate asset rows for each fact date."""
    row_count = F.count("*").alias("rows")
    asset_checks = (
        fact.groupBy(*ASSET_DAY_KEY)
        .agg(row_count)
        .join(
            build_membership_lookup(asset_dim, "asset_key", "known"),
            "asset_key",
            "left",
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(F.col("known").isNull(), "rows").alias("orphan_assets"),
            F.sum(F.col("rows") - 1).alias("surplus_rows"),
        )
    )
    valid_keys = date_dim.select(
        "date_key", F.col("date").alias("snapshot_date"), F.lit(True).alias("fits")
    ).distinct()
    date_checks = (
        fact.groupBy("date_key", "snapshot_date")
        .agg(row_count)
        .join(
            build_membership_lookup(date_dim, "date_key", "known"), "date_key", "left"
        )
        .join(valid_keys, ["date_key", "snapshot_date"], "left")
        .groupBy("snapshot_date")
        .agg(
            sum_if(F.col("known").isNull(), "rows").alias("orphan_dates"),
            sum_if(F.col("known") & F.col("fits").isNull(), "rows").alias(
                "wrong_dates"
            ),
        )
    )
    return asset_checks.join(date_checks, "snapshot_date").select(
        "snapshot_date",
        "row_count",
        "orphan_assets",
        "orphan_dates",
        "wrong_dates",
        "surplus_rows",
    )


def reconcile_prices(
    stage: DataFrame, fact: DataFrame, asset_dim: DataFrame
) -> DataFrame:
    """Compare the latest staging and fact prices for each coin and date present in either table.

    ``status`` is ``equal``, ``differs``, ``stage_only`` or ``fact_only``.
    """
    latest_stage = daily_quotes(stage, ["price_usd"]).select(
        *COIN_DAY_KEY, F.struct("price_usd").alias("staged")
    )
    latest_fact = (
        fact.groupBy(*ASSET_DAY_KEY)
        .agg(F.max(F.struct("insert_ts", "price_usd")).alias("stored"))
        .join(asset_dim.select("asset_key", "coin_id").distinct(), "asset_key")
        .groupBy(*COIN_DAY_KEY)
        .agg(F.max("stored").alias("stored"))
    )
    stage_price = F.col("staged.price_usd")
    fact_price = F.col("stored.price_usd")
    status = (
        F.when(F.col("stored").isNull(), "stage_only")
        .when(F.col("staged").isNull(), "fact_only")
        .when(stage_price.eqNullSafe(fact_price), "equal")
        .otherwise("differs")
    )
    return latest_stage.join(latest_fact, list(COIN_DAY_KEY), "full").select(
        *COIN_DAY_KEY,
        stage_price.alias("stage_price"),
        fact_price.alias("fact_price"),
        status.alias("status")
    )

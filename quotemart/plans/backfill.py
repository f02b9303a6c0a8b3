"""Backfill the star schema from multiple days of staged data in a single batch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.concurrency import run_concurrently
from quotemart.functions.numbers import is_finite
from quotemart.operators.latest import filter_quotes_with_keys
from quotemart.plans.dimensions import NewMembers, upsert_assets_and_dates
from quotemart.plans.facts import replace_facts
from quotemart.plans.quarantine import quarantine_null_keys
from quotemart.storage.scratch import materialize
from quotemart.storage.warehouse import Warehouse


def backfill(
    stage: DataFrame,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
) -> NewMembers:
    """Load staged dates from ``start`` to ``end`` inclusive (default: all) and return the inserted assets.

    Produces the same dimensions, keys and facts as daily loads run in date order. Rows with a null coin ID
    or date are quarantined. Facts for dates absent from the stage are left unchanged.
    """
    snapshot_date = F.col("snapshot_date")
    if start is not None:
        stage = stage.filter(snapshot_date.isNull() | (snapshot_date >= start))
    if end is not None:
        stage = stage.filter(snapshot_date.isNull() | (snapshot_date <= end))
    quotes = filter_quotes_with_keys(stage)
    new_assets, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_assets_and_dates(quotes, warehouse),
        lambda: quarantine_null_keys(stage, warehouse, "coin_id", "snapshot_date"),
    )
    replace_facts(quotes, warehouse)
    return new_assets


def backfill_missed_runs(stage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Backfill the warehouse from the stage after missed runs and return a change report per fact date.

    ``action`` is ``kept`` for dates absent from the stage, otherwise ``added`` or ``replaced``.
    """
    counts_before = materialize(
        warehouse.fact.read()
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("rows_before"))
    )
    new_assets = backfill(stage, warehouse).rows

    staged_dates = (
        filter_quotes_with_keys(stage)
        .select("snapshot_date", F.lit(True).alias("covered"))
        .distinct()
    )
    new_asset_counts = new_assets.groupBy(
        F.col("first_seen").alias("snapshot_date")
    ).agg(F.count("*").alias("new_assets"))
    total_cap = F.sum(
        F.when(is_finite("market_cap_usd"), F.col("market_cap_usd"))
    ).alias("total_cap")
    report = (
        warehouse.fact.read()
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("rows_after"), total_cap)
    )
    for date_stats in (counts_before, staged_dates, new_asset_counts):
        report = report.join(date_stats, "snapshot_date", "left")
    action = (
        F.when(F.col("covered").isNull(), "kept")
        .when(F.col("rows_before") == 0, "added")
        .otherwise("replaced")
    )
    return report.fillna(0, ["rows_before", "new_assets"]).select(
        "snapshot_date",
        action.alias("action"),
        "rows_before",
        "rows_after",
        "new_assets",
        "total_cap",
    )

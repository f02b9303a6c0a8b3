"""Load the fact table, resolving each quote's coin ID and date to dimension surrogate keys."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import sum_if
from quotemart.operators.joins import (
    broadcast_join_by_date,
    join_lookup,
    build_membership_lookup,
)
from quotemart.operators.latest import COIN_DAY_KEY, daily_quotes
from quotemart.plans.dimensions import date_keys, key_map
from quotemart.schemas import MEASURES
from quotemart.storage.warehouse import Warehouse

FACT_REPORT_COLUMNS = (*COIN_DAY_KEY, "asset_key", "date_key", *MEASURES)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactLoad:
    """Row counts for one day's load. ``unmatched_rows`` counts stage rows with no matching dimension row."""

    run_date: date
    stage_rows: int
    unmatched_rows: int


def load_fact_day(stage: DataFrame, warehouse: Warehouse, run_date: date) -> FactLoad:
    """Overwrite the fact partition for ``run_date`` with its stage rows joined to the current dimensions.

    Nothing is deduplicated: duplicate stage rows are kept, and duplicate dimension members fan out the join.
    If no rows match, the partition is cleared so that no stale facts remain.
    """
    if not isinstance(run_date, date) or isinstance(run_date, datetime):
        raise TypeError(f"run_date must be a date, not {run_date!r}")
    quotes = stage.filter(F.col("snapshot_date") == run_date).select(
        *COIN_DAY_KEY, *MEASURES
    )
    assets = warehouse.asset_dim.read().select("coin_id", "asset_key")
    dates = warehouse.date_dim.read().select(
        F.col("date").alias("snapshot_date"), "date_key"
    )
    dates = dates.filter(F.col("snapshot_date") == run_date)

    coin_counts = (
        quotes.groupBy("coin_id")
        .count()
        .join(build_membership_lookup(assets, "coin_id", "known"), "coin_id", "left")
    )
    totals = coin_counts.agg(F.sum("count"), sum_if(F.col("known"), "count")).first()
    stage_rows, rows_with_asset = (count or 0 for count in totals)
    matched_rows = 0 if dates.isEmpty() else rows_with_asset
    if matched_rows:
        keyed_quotes = join_lookup(quotes, dates, ["snapshot_date"])
        warehouse.fact.overwrite(join_lookup(keyed_quotes, assets, ["coin_id"]))
    else:
        warehouse.fact.clear_partitions([run_date])

    unmatched_rows = stage_rows - matched_rows
    if unmatched_rows:
        _log.warning(
            "%d of %d stage rows of %s found no dimension row",
            unmatched_rows,
            stage_rows,
            run_date,
        )
    return FactLoad(run_date, stage_rows, unmatched_rows)


def latest_loadable_date(stage: DataFrame, date_dim: DataFrame) -> date | None:
    """Return the latest staged date that exists in the date dimension, or ``None``."""
    dates = stage.select(F.col("snapshot_date").alias("date")).distinct()
    return (
        dates.join(date_dim.select("date").distinct(), "date")
        .agg(F.max("date"))
        .first()[0]
    )


def replace_facts(stage: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the fact partition for each staged date with the most recently fetched quote per coin."""
    warehouse.fact.overwrite(
        with_surrogate_keys(daily_quotes(stage, MEASURES), warehouse)
    )


def with_surrogate_keys(quotes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``asset_key`` and ``date_key``. Expects one quote per coin and date, so ``coin_id`` is not skewed."""
    asset_keys = key_map(warehouse.asset_dim.read(), "coin_id", "asset_key")
    return broadcast_join_by_date(
        quotes.join(asset_keys, "coin_id"), date_keys(warehouse)
    )


def facts_by_coin(warehouse: Warehouse) -> DataFrame:
    """Read the facts joined to the coin ID, symbol and name from the asset dimension."""
    assets = warehouse.asset_dim.read().select("asset_key", "coin_id", "symbol", "name")
    return warehouse.fact.read().join(assets, "asset_key")

"""Insert new dimension members with gap-free surrogate keys. This module never updates existing rows.

Keys are assigned in first-seen date order, so a backfill produces the same keys as the equivalent daily runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.concurrency import run_concurrently
from quotemart.functions.calendar import CALENDAR_COLUMNS, calendar_attributes
from quotemart.operators.latest import Order, first_per_key, nulls_last
from quotemart.operators.series import add_date_index
from quotemart.operators.slices import add_global_row_number
from quotemart.plans.quarantine import quarantine_null_keys
from quotemart.storage.scratch import materialize
from quotemart.storage.table import Table
from quotemart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class NewMembers:
    """The ``rows`` inserted by an upsert. Their surrogate keys, in column ``key``, start after ``last_key``."""

    key: str
    last_key: int
    rows: DataFrame

    def is_new(self) -> Column:
        """Return a boolean column that flags the dimension rows inserted by this upsert."""
        return (F.col(self.key) > self.last_key).alias("is_new")


def upsert_assets(stage: DataFrame, warehouse: Warehouse) -> NewMembers:
    """Insert new staged coins into the asset dimension and quarantine rows with a null ``coin_id``."""
    new_assets, _ = run_concurrently(
        warehouse.spark,
        lambda: add_assets(stage.filter(F.col("coin_id").isNotNull()), warehouse),
        lambda: quarantine_null_keys(stage, warehouse, "coin_id"),
    )
    return new_assets


def upsert_dates(stage: DataFrame, warehouse: Warehouse) -> NewMembers:
    """Insert new staged dates into the date dimension and quarantine rows with a null ``snapshot_date``."""
    new_dates, _ = run_concurrently(
        warehouse.spark,
        lambda: add_dates(stage.filter(F.col("snapshot_date").isNotNull()), warehouse),
        lambda: quarantine_null_keys(stage, warehouse, "snapshot_date"),
    )
    return new_dates


def upsert_assets_and_dates(quotes: DataFrame, warehouse: Warehouse) -> NewMembers:
    """Insert new assets and dates, and return the new assets. Quotes must have a non-null coin ID and date."""
    new_assets, _ = run_concurrently(
        warehouse.spark,
        lambda: add_assets(quotes, warehouse),
        lambda: add_dates(quotes, warehouse),
    )
    return new_assets


def add_assets(quotes: DataFrame, warehouse: Warehouse) -> NewMembers:
    """Insert one row per new coin, with its symbol and name as of ``first_seen`` and no profile attributes."""
    name_variants = quotes.groupBy("coin_id", "symbol", "name").agg(
        F.min("snapshot_date").alias("first_seen")
    )
    sort_columns = ("first_seen", "symbol", "name")
    coins = first_per_key(
        name_variants, ["coin_id"], nulls_last(*sort_columns), sort_columns
    ).withColumn("category", F.lit(""))
    return insert_new_members(
        coins,
        warehouse.asset_dim,
        "coin_id",
        "asset_key",
        [F.asc_nulls_last("first_seen")],
    )


def add_dates(quotes: DataFrame, warehouse: Warehouse) -> NewMembers:
    """Insert one row per new snapshot date, with its calendar attributes."""
    table = warehouse.date_dim
    existing_dates = table.read().select(F.col("date").alias("snapshot_date"))
    new_dates = (
        quotes.select("snapshot_date")
        .distinct()
        .join(existing_dates, "snapshot_date", "left_anti")
    )
    numbered = add_date_index(new_dates, "position").withColumnRenamed(
        "snapshot_date", "date"
    )
    return _append_numbered(
        materialize(numbered.withColumns(calendar_attributes("date"))),
        table,
        "date_key",
    )


def insert_new_members(
    members: DataFrame,
    table: Table,
    natural_key: str,
    surrogate_key: str,
    order: Order = (),
) -> NewMembers:
    """Append ``members`` not yet in the dimension, numbered by ``order``, then natural key. Input must be distinct."""
    new_members = members.join(
        table.read().select(natural_key).distinct(), natural_key, "left_anti"
    )
    return _append_numbered(
        add_global_row_number(new_members, [*order, natural_key]), table, surrogate_key
    )


def max_surrogate_key(dimension: DataFrame, surrogate_key: str) -> int:
    """Return the maximum surrogate key, or 0 for an empty dimension."""
    return dimension.agg(F.zeroifnull(F.max(surrogate_key))).first()[0]


def key_map(dimension: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """Map each natural key to one surrogate key, using the smallest if earlier runs assigned several."""
    return dimension.groupBy(natural_key).agg(F.min(surrogate_key).alias(surrogate_key))


def date_keys(warehouse: Warehouse) -> DataFrame:
    """Return the date dimension's ``key_map`` from ``snapshot_date`` to ``date_key``."""
    return key_map(warehouse.date_dim.read(), "date", "date_key").withColumnRenamed(
        "date", "snapshot_date"
    )


def fill_calendar(stage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Extend the date dimension to every day of the years spanned by the dimension and the stage.

    Returns one row per day with its key, calendar attributes, ``is_new`` flag and ``stage_rows`` count.
    """
    dated_rows = stage.filter(F.col("snapshot_date").isNotNull())
    counts = materialize(
        dated_rows.groupBy(F.col("snapshot_date").alias("date")).agg(
            F.count("*").alias("stage_rows")
        )
    )
    all_dates = (
        warehouse.date_dim.read().select("date").unionByName(counts.select("date"))
    )
    years = all_dates.select(
        F.explode(F.sequence(F.year(F.min("date")), F.year(F.max("date")))).alias(
            "year"
        )
    )
    first_day, last_day = (
        F.make_date("year", F.lit(month), F.lit(day))
        for month, day in ((1, 1), (12, 31))
    )
    new_dates = add_dates(
        years.select(F.explode(F.sequence(first_day, last_day)).alias("snapshot_date")),
        warehouse,
    )
    return (
        key_map(warehouse.date_dim.read(), "date", "date_key")
        .withColumns(calendar_attributes("date"))
        .join(counts, "date", "left")
        .select(
            "date",
            "date_key",
            *CALENDAR_COLUMNS,
            new_dates.is_new(),
            F.zeroifnull("stage_rows").alias("stage_rows")
        )
    )


def _append_numbered(
    numbered: DataFrame, table: Table, surrogate_key: str
) -> NewMembers:
    last_key = max_surrogate_key(table.read(), surrogate_key)
    rows = numbered.withColumn(surrogate_key, F.col("position") + last_key)
    if not rows.isEmpty():
        table.append(rows)
    return NewMembers(surrogate_key, last_key, rows)

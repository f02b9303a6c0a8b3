"""Maintain asset metadata: profile enrichment, symbol and name changes, SCD Type 2 history, and categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.functions.text import fold_label
from quotemart.operators.joins import join_lookup
from quotemart.operators.latest import QUOTE_ORDER, daily_quotes, last_per_key
from quotemart.operators.slices import add_global_row_number
from quotemart.plans.dimensions import insert_new_members, max_surrogate_key
from quotemart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    optional,
    required,
)
from quotemart.sources.profiles import current_profiles
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.table import Table, TableSpec
from quotemart.storage.warehouse import Warehouse

ASSET_HISTORY = TableSpec(
    "asset_history",
    StructType(
        required(
            coin_id=STRING, version=BIGINT, symbol=STRING, name=STRING, valid_from=DATE
        )
        + optional(valid_to=DATE)
        + required(is_current=BOOLEAN)
    ),
    sort_by="coin_id",
)
CATEGORY_DIM = TableSpec(
    "category_dim",
    StructType(required(category_key=BIGINT, category=STRING, insert_ts=TIMESTAMP)),
)
CATEGORY_BRIDGE = TableSpec(
    "asset_category_bridge",
    StructType(
        required(coin_id=STRING, category_key=BIGINT, position=BIGINT, weight=DOUBLE)
    ),
    sort_by="coin_id",
)

CATEGORY_SEPARATOR = ", "
_NAME_COLUMNS = ("symbol", "name")


def enrich_assets(responses: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite each asset's category and launch date from its latest valid profile response.

    Coins with no valid response, or whose categories are not a list of strings, get '' and a null launch date.
    """
    profiles = current_profiles(
        responses, ["categories", "categories_valid", "launch_date"]
    )
    details = profiles.filter("categories_valid").select(
        "coin_id",
        F.array_join("categories", CATEGORY_SEPARATOR).alias("category"),
        "launch_date",
    )
    assets = warehouse.asset_dim
    with scratch_scope(), assets.rewriting() as stored:
        enriched = join_lookup(
            stored.drop("category", "launch_date"),
            materialize(details),
            ["coin_id"],
            "left",
        )
        assets.overwrite(enriched.fillna("", ["category"]))


def refresh_assets(stage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each coin's symbol and name from its latest quote in which both are non-null.

    Returns all rows of the dimension with an ``action`` column: ``unchanged``, ``updated`` or ``inserted``.
    """
    assets = warehouse.asset_dim
    stored = assets.read()
    latest = materialize(
        last_per_key(
            _filter_fully_named(stage), ["coin_id"], QUOTE_ORDER, _NAME_COLUMNS
        )
    )

    updates = latest.withColumnsRenamed({name: f"new_{name}" for name in _NAME_COLUMNS})
    is_unchanged = F.col("symbol").eqNullSafe(F.col("new_symbol")) & F.col(
        "name"
    ).eqNullSafe(F.col("new_name"))
    update_exprs = {name: F.coalesce(f"new_{name}", name) for name in _NAME_COLUMNS}
    update_exprs["action"] = F.when(
        F.col("new_name").isNull() | is_unchanged, "unchanged"
    ).otherwise("updated")
    existing = join_lookup(stored, updates, ["coin_id"], "left").withColumns(
        update_exprs
    )

    new_coins = add_global_row_number(
        latest.join(stored.select("coin_id").distinct(), "coin_id", "left_anti"),
        ["coin_id"],
    )
    inserted = new_coins.withColumns(
        {
            "asset_key": F.col("position") + max_surrogate_key(stored, "asset_key"),
            "category": F.lit(""),
            "insert_ts": F.current_timestamp(),
            "action": F.lit("inserted"),
        }
    )
    merged = materialize(
        existing.unionByName(inserted, allowMissingColumns=True).select(
            *stored.columns, "action"
        )
    )
    with assets.rewriting():
        assets.overwrite(merged)
    return merged


def build_asset_history(stage: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each coin's symbol and name; ``valid_to`` is exclusive.

    Reverting to an earlier symbol or name starts a new version. A day without quotes does not.
    """
    coin_window = Window.partitionBy("coin_id").orderBy("valid_from")
    attributes = F.struct(*_NAME_COLUMNS)
    daily = daily_quotes(_filter_fully_named(stage), _NAME_COLUMNS).withColumnRenamed(
        "snapshot_date", "valid_from"
    )
    versions = daily.withColumn(
        "starts", ~attributes.eqNullSafe(F.lag(attributes).over(coin_window))
    ).filter("starts")
    return versions.select(
        "coin_id",
        F.row_number().over(coin_window).cast("bigint").alias("version"),
        *_NAME_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(coin_window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def rebuild_asset_history(stage: DataFrame, warehouse: Warehouse) -> Table:
    """Fully rebuild the asset history table, since a late-arriving quote can split a much older version."""
    table = warehouse.table(ASSET_HISTORY)
    table.overwrite(build_asset_history(stage))
    return table


def coin_categories(responses: DataFrame) -> DataFrame:
    """Return one row per coin and normalized category, with its first ``position`` and an equal ``weight``."""
    labelled = current_profiles(responses, ["categories"]).select(
        "coin_id", F.transform("categories", fold_label).alias("labels")
    )
    exploded = labelled.withColumn(
        "distinct_labels", F.array_distinct(F.array_compact("labels"))
    ).withColumn("category", F.explode("distinct_labels"))
    return exploded.select(
        "coin_id",
        "category",
        F.array_position("labels", F.col("category")).alias("position"),
        (1 / F.size("distinct_labels")).alias("weight"),
    )


def rebuild_category_bridge(responses: DataFrame, warehouse: Warehouse) -> None:
    """Insert new categories into their dimension and rebuild the weighted coin-to-category bridge table."""
    category_dim = warehouse.table(CATEGORY_DIM)
    with scratch_scope():
        bridge_rows = materialize(coin_categories(responses))
        insert_new_members(
            bridge_rows.select("category").distinct(),
            category_dim,
            "category",
            "category_key",
        )
        category_keys = category_dim.read().select("category", "category_key")
        warehouse.table(CATEGORY_BRIDGE).overwrite(
            join_lookup(bridge_rows, category_keys, ["category"])
        )


def read_category_bridge(warehouse: Warehouse) -> DataFrame:
    """Read the bridge table joined to the category names."""
    categories = warehouse.table(CATEGORY_DIM).read().select("category_key", "category")
    bridge_rows = join_lookup(
        warehouse.table(CATEGORY_BRIDGE).read(), categories, ["category_key"]
    )
    return bridge_rows.select(
        "coin_id", "category", "category_key", "position", "weight"
    )


def _filter_fully_named(stage: DataFrame) -> DataFrame:
    return stage.filter(
        F.col("coin_id").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("name").isNotNull()
    )

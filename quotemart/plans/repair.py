"""Repair duplicate rows and inconsistent keys caused by append-mode reruns and concurrent runs.

Only affected date partitions are rewritten, and each is swapped atomically, so an interrupted repair loses no data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.operators.joins import broadcast_join_by_date, join_lookup
from quotemart.operators.latest import first_per_key, last_per_key, nulls_last
from quotemart.operators.series import ASSET_DAY_KEY
from quotemart.plans.dimensions import add_dates, date_keys
from quotemart.schemas import BIGINT, TIMESTAMP, required
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse

RETIRED_KEYS = TableSpec(
    "retired_asset_keys",
    StructType(required(asset_key=BIGINT, surviving_key=BIGINT, insert_ts=TIMESTAMP)),
)

# Deduplication keeps the highest row in this order per asset and day, breaking ties by the smallest date key.
_SURVIVOR_ORDER = (
    "insert_ts",
    "price_usd",
    "market_cap_usd",
    "volume_24h_usd",
    "price_change_percentage_24h",
    "market_cap_rank",
)


def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Keep the most recently inserted fact row per asset and day. Dates without duplicates are not rewritten.

    Returns the asset-day keys that had duplicates, with their original row count in ``copies``.
    """
    fact = warehouse.fact
    counts = fact.read().groupBy(*ASSET_DAY_KEY).agg(F.count("*").alias("copies"))
    duplicate_counts = materialize(counts.filter(F.col("copies") > 1))
    affected_facts = fact.read(fact.partitions_of(duplicate_counts))
    value_columns = [
        name for name in affected_facts.columns if name not in ASSET_DAY_KEY
    ]
    fact.overwrite(
        last_per_key(
            affected_facts,
            ASSET_DAY_KEY,
            [*_SURVIVOR_ORDER, F.bitwise_not("date_key")],
            value_columns,
        )
    )
    return duplicate_counts


def merge_asset_keys(warehouse: Warehouse) -> None:
    """Merge each coin's surrogate keys into one, remap its facts to that key, and drop exact duplicate facts.

    A key belongs to the first coin it was assigned to, and each coin keeps its smallest key. The dimension
    is rewritten last, so a repair interrupted before then derives the same key mapping when rerun.
    """
    assets, fact = warehouse.asset_dim, warehouse.fact
    attributes = [
        name for name in assets.read().columns if name not in ("asset_key", "coin_id")
    ]
    assignment_order = ["insert_ts", "coin_id", *nulls_last(*attributes)]
    with scratch_scope():
        key_owners = materialize(
            first_per_key(
                assets.read(), ["asset_key"], assignment_order, ["coin_id", *attributes]
            )
        )
        surviving_assets = first_per_key(
            key_owners, ["coin_id"], ["asset_key"], ["asset_key", *attributes]
        )
        surviving_keys = surviving_assets.select(
            "coin_id", F.col("asset_key").alias("surviving_key")
        )
        key_mapping = join_lookup(
            key_owners.select("coin_id", "asset_key"), surviving_keys, ["coin_id"]
        )
        retired_keys = materialize(
            key_mapping.filter(F.col("asset_key") != F.col("surviving_key")).drop(
                "coin_id"
            )
        )
        warehouse.table(RETIRED_KEYS).append_new(
            retired_keys, ["asset_key", "surviving_key"]
        )

        # Detect exact duplicates by row hash. A hash collision only causes an unnecessary partition rewrite.
        hash_counts = (
            fact.read()
            .groupBy("snapshot_date", F.xxhash64(*fact.read().columns))
            .count()
        )
        stale_dates = join_lookup(
            fact.read(), retired_keys, ["asset_key"], "left_semi"
        ).select("snapshot_date")
        if dates := fact.partitions_of(
            stale_dates.union(
                hash_counts.filter(F.col("count") > 1).select("snapshot_date")
            )
        ):
            remapped = join_lookup(
                fact.read(dates), retired_keys, ["asset_key"], "left"
            )
            remapped = remapped.withColumn(
                "asset_key", F.coalesce("surviving_key", "asset_key")
            ).drop("surviving_key")
            fact.overwrite(remapped.distinct())
        with assets.rewriting():
            assets.overwrite(surviving_assets)


def repair_date_keys(warehouse: Warehouse) -> DataFrame:
    """Remap each fact to the smallest key for its snapshot date, adding missing dates to the dimension.

    Returns the dates that had orphaned, duplicate or mismatched keys, with their ``repaired_rows`` count.
    Only these partitions are rewritten.
    """
    fact = warehouse.fact
    key_counts = materialize(
        fact.read()
        .groupBy("snapshot_date", F.col("date_key").alias("used_key"))
        .count()
    )
    add_dates(key_counts, warehouse)
    expected_keys = date_keys(warehouse)
    mismatched_keys = broadcast_join_by_date(key_counts, expected_keys).filter(
        F.col("used_key") != F.col("date_key")
    )
    repair_counts = materialize(
        mismatched_keys.groupBy("snapshot_date").agg(
            F.sum("count").alias("repaired_rows")
        )
    )
    affected_facts = fact.read(fact.partitions_of(repair_counts))
    fact.overwrite(
        broadcast_join_by_date(affected_facts.drop("date_key"), expected_keys),
        shuffle=False,
    )
    return repair_counts

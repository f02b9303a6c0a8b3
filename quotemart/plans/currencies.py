"""Star schema for listings in multiple fiat currencies. Adds a currency dimension; amounts are not converted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.concurrency import run_concurrently
from quotemart.operators.joins import join_lookup
from quotemart.operators.latest import COIN_DAY_KEY
from quotemart.operators.skew import repartition_small_input
from quotemart.plans.dimensions import (
    upsert_assets_and_dates,
    insert_new_members,
    key_map,
)
from quotemart.plans.facts import with_surrogate_keys
from quotemart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    optional,
    required,
)
from quotemart.sources.listings import latest_items, listing_items
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse

CURRENCY_DIM = TableSpec(
    "currency_dim",
    StructType(required(currency_key=BIGINT, currency=STRING, insert_ts=TIMESTAMP)),
)
CURRENCY_FACT = TableSpec(
    "currency_fact",
    StructType(
        required(
            currency_key=BIGINT,
            asset_key=BIGINT,
            date_key=BIGINT,
            snapshot_date=DATE,
            insert_ts=TIMESTAMP,
        )
        + optional(price=DOUBLE, market_cap=DOUBLE, volume_24h=DOUBLE)
    ),
    partition_by="snapshot_date",
    sort_by="asset_key",
)

_AMOUNTS = {
    "price_usd": "price",
    "market_cap_usd": "market_cap",
    "volume_24h_usd": "volume_24h",
}


def load_currency_facts(payloads: DataFrame, warehouse: Warehouse) -> None:
    """Write one fact per currency, coin and date. Pass all payloads for a run date, as its partition is overwritten."""
    items = (
        listing_items(repartition_small_input(payloads))
        .withColumn("currency", F.lower("vs_currency"))
        .withColumnsRenamed(_AMOUNTS)
    )
    currency_dim = warehouse.table(CURRENCY_DIM)
    with scratch_scope():
        quotes = materialize(
            latest_items(
                items,
                ["symbol", "name", *_AMOUNTS.values()],
                ["currency", *COIN_DAY_KEY],
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: upsert_assets_and_dates(quotes, warehouse),
            lambda: insert_new_members(
                quotes.select("currency").distinct(),
                currency_dim,
                "currency",
                "currency_key",
            ),
        )
        keyed_quotes = join_lookup(
            quotes,
            key_map(currency_dim.read(), "currency", "currency_key"),
            ["currency"],
        )
        warehouse.table(CURRENCY_FACT).overwrite(
            with_surrogate_keys(keyed_quotes, warehouse)
        )


def read_currency_facts(warehouse: Warehouse) -> DataFrame:
    """Read the currency facts with their natural keys: currency, coin ID and snapshot date."""
    currencies = warehouse.table(CURRENCY_DIM).read().select("currency_key", "currency")
    return (
        join_lookup(warehouse.table(CURRENCY_FACT).read(), currencies, ["currency_key"])
        .join(warehouse.asset_dim.read().select("asset_key", "coin_id"), "asset_key")
        .select(
            "currency",
            *COIN_DAY_KEY,
            "currency_key",
            "asset_key",
            "date_key",
            *_AMOUNTS.values()
        )
    )

"""Streaming ingestion of listings into the star schema and uploaded files into the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemart.concurrency import run_concurrently
from quotemart.functions.calendar import is_in_dates
from quotemart.operators.latest import last_per_key
from quotemart.operators.series import ASSET_DAY_KEY
from quotemart.plans.dimensions import upsert_assets_and_dates
from quotemart.plans.facts import with_surrogate_keys
from quotemart.plans.quarantine import quarantine_listings
from quotemart.plans.staging import load_uploads, stage_for_uploads
from quotemart.schemas import BIGINT, MEASURES, TIMESTAMP, optional
from quotemart.sources.listings import (
    DEFAULT_CURRENCY,
    ITEM_ORDER,
    flatten_listings,
    has_coin_id,
    latest_items,
)
from quotemart.storage.scratch import materialize
from quotemart.storage.warehouse import Warehouse
from quotemart.streaming.batches import AVAILABLE_NOW, Trigger, start_sink

# Track each fact's source item so that an older, late-arriving item cannot overwrite it.
_ITEM_LINEAGE = optional(fetched_at=TIMESTAMP, payload_id=BIGINT, position=BIGINT)


def start_star_load(
    payloads: DataFrame,
    warehouse: Warehouse,
    currency: str = DEFAULT_CURRENCY,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain one fact per coin and run date from the latest fetched item, tolerating late and duplicate data."""
    warehouse.fact.add_columns(_ITEM_LINEAGE)
    flattened = flatten_listings(payloads.filter(F.col("vs_currency") == currency))
    return [start_sink(flattened, warehouse, "star_load", merge_listings, trigger)]


def merge_listings(flattened: DataFrame, warehouse: Warehouse) -> None:
    """Merge a batch of ``flatten_listings`` output into the star schema, retaining coins from earlier pages.

    New coins are appended, and stale or duplicate items are skipped. A date partition is rewritten only if
    one of its existing facts is updated.
    """
    fact = warehouse.fact
    items = flattened.filter(has_coin_id())
    dates, *_ = run_concurrently(
        warehouse.spark,
        lambda: fact.partitions_of(items),
        lambda: upsert_assets_and_dates(items, warehouse),
        lambda: quarantine_listings(flattened, warehouse),
    )
    columns = ["date_key", *MEASURES, *ITEM_ORDER]
    keyed_df = with_surrogate_keys(
        latest_items(items, [*MEASURES, *ITEM_ORDER]), warehouse
    )
    version = F.struct(*ITEM_ORDER)
    existing_version = F.col("stored_item")
    target_df = (
        fact.read(dates)
        .groupBy(*ASSET_DAY_KEY)
        .agg(F.max(version).alias("stored_item"))
    )
    joined_df = last_per_key(keyed_df, ASSET_DAY_KEY, ITEM_ORDER, columns).join(
        target_df, list(ASSET_DAY_KEY), "left"
    )
    changes_df = materialize(
        joined_df.filter(existing_version.isNull() | (version > existing_version))
    )

    update_counts = dict(
        changes_df.groupBy("snapshot_date").agg(F.count(existing_version)).collect()
    )
    if append_dates := [day for day, count in update_counts.items() if not count]:
        fact.append(changes_df.filter(is_in_dates("snapshot_date", append_dates)))
    if upsert_dates := [day for day, count in update_counts.items() if count]:
        fact.upsert(
            changes_df.filter(is_in_dates("snapshot_date", upsert_dates)),
            ASSET_DAY_KEY,
            upsert_dates,
        )


def start_stage_load(
    uploads: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Keep the staging table in sync with each object's latest upload, regardless of arrival order."""
    stage_for_uploads(warehouse)
    return [start_sink(uploads, warehouse, "stage_load", load_uploads, trigger)]

"""The daily job: landed listings -> raw CSV snapshots -> stage -> dimensions -> facts.

The run date is passed to every step and never read from the system clock, so runs that cross midnight,
reruns and runs for past dates all behave the same. Each step overwrites its dates instead of appending.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.concurrency import run_concurrently
from quotemart.functions.calendar import is_in_dates
from quotemart.operators.latest import COIN_DAY_KEY
from quotemart.operators.ordering import top_per_group
from quotemart.operators.skew import repartition_small_input
from quotemart.plans.dimensions import upsert_assets_and_dates
from quotemart.plans.facts import FACT_REPORT_COLUMNS, with_surrogate_keys
from quotemart.plans.quarantine import quarantine_listings
from quotemart.schemas import MEASURES
from quotemart.sources.exports import export_snapshots
from quotemart.sources.listings import (
    DEFAULT_CURRENCY,
    flatten_listings,
    has_coin_id,
    latest_items,
    listing_items,
)
from quotemart.sources.snapshots import read_snapshots, write_snapshots
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.warehouse import Warehouse

DEFAULT_TOP_N = 10

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run: the loaded dates, the failed dates (no valid items), and the facts written."""

    loaded_dates: list[date]
    failed_dates: list[date]
    facts: DataFrame


def fetch_snapshots(
    payloads: DataFrame,
    folder: str,
    top_n: int | None = DEFAULT_TOP_N,
    currency: str = DEFAULT_CURRENCY,
    run_dates: Collection[date] | None = None,
) -> dict[date, int]:
    """Export the ``top_n`` coins by market cap for each of ``run_dates`` (default: all landed run dates).

    Returns the number of rows written per date. A date with no valid items keeps its existing snapshot.
    """
    filtered_payloads = (
        payloads
        if run_dates is None
        else payloads.filter(is_in_dates("run_date", run_dates))
    )
    items = listing_items(
        repartition_small_input(
            filtered_payloads.filter(F.col("vs_currency") == currency)
        )
    )
    with scratch_scope():
        rows_written = export_snapshots(_daily_snapshots(items, top_n), folder)
    _log.info("%d snapshot rows are in %s", sum(rows_written.values()), folder)
    return rows_written


def run_daily(
    payloads: DataFrame,
    warehouse: Warehouse,
    raw_folder: str,
    run_dates: Collection[date] | None = None,
    currency: str = DEFAULT_CURRENCY,
    top_n: int | None = None,
) -> DailyRun:
    """Load the listings for ``run_dates`` (default: all landed run dates) into the warehouse.

    Failed responses and items without an ID are quarantined. A date with no valid items is reported as
    failed, and its previously loaded data is left unchanged.
    """
    if run_dates is None:
        run_dates = [
            row.run_date for row in payloads.select("run_date").distinct().collect()
        ]
    filtered_payloads = payloads.filter(
        is_in_dates("run_date", run_dates) & (F.col("vs_currency") == currency)
    )

    with scratch_scope():
        flattened = materialize(
            flatten_listings(repartition_small_input(filtered_payloads))
        )
        loaded_dates, *_ = run_concurrently(
            warehouse.spark,
            lambda: sorted(
                warehouse.stage.partitions_of(flattened.filter(has_coin_id()))
            ),
            lambda: write_snapshots(_daily_snapshots(flattened, top_n), raw_folder),
            lambda: quarantine_listings(flattened, warehouse),
        )
        quotes = stage_snapshots(raw_folder, warehouse, loaded_dates)
        upsert_assets_and_dates(quotes, warehouse)
    facts = with_surrogate_keys(quotes, warehouse).select(*FACT_REPORT_COLUMNS)
    warehouse.fact.overwrite(facts)

    failed_dates = sorted(set(run_dates) - set(loaded_dates))
    for run_date in failed_dates:
        _log.warning(
            "the run for %s failed: no usable %s item was landed", run_date, currency
        )
    return DailyRun(loaded_dates, failed_dates, facts)


def stage_snapshots(
    raw_folder: str, warehouse: Warehouse, dates: Collection[date]
) -> DataFrame:
    """Overwrite the stage partitions for ``dates`` with their CSV snapshots and return the staged rows.

    Snapshots have no fetch timestamp, so ``fetched_at`` is set to the current time.
    """
    quotes = read_snapshots(warehouse.spark, raw_folder, dates)
    metadata_columns = {
        "row_id": F.xxhash64(*COIN_DAY_KEY),
        "fetched_at": F.current_timestamp(),
    }
    warehouse.stage.overwrite(quotes.withColumns(metadata_columns), shuffle=False)
    return warehouse.stage.read(dates)


def _daily_snapshots(items: DataFrame, top_n: int | None) -> DataFrame:
    """Return the latest quote per coin and date, optionally limited to each date's ``top_n`` by market cap."""
    quotes = latest_items(items, ["symbol", "name", *MEASURES])
    if top_n is None:
        return quotes
    return top_per_group(
        quotes,
        ["snapshot_date"],
        [F.desc_nulls_last("market_cap_usd"), "coin_id"],
        top_n,
    )

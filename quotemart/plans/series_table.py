"""Materialized daily series, bucketed by asset and incrementally refreshed from the fact table by month.

The fact table is partitioned by date, so every analysis of asset history must first clean and repartition it.
This table does both once. It uses the fact table's column names and can replace it as input to anything that
starts from ``build_daily_series``. Per-asset windows and aggregations then read their bucket without a shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quotemart.functions.calendar import is_in_dates, month_start
from quotemart.operators.series import ASSET_DAY_KEY, SOURCE_COLUMNS, build_daily_series
from quotemart.plans.freshness import refreshing
from quotemart.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, optional, required
from quotemart.storage.table import Table, TableSpec
from quotemart.storage.warehouse import Warehouse

DEFAULT_BUCKETS = 8

_SERIES_SCHEMA = StructType(
    required(asset_key=BIGINT, snapshot_date=DATE)
    + optional(**dict.fromkeys(SOURCE_COLUMNS.values(), DOUBLE))
    + required(insert_ts=TIMESTAMP, period=DATE)
)


def refresh_series(
    fact: DataFrame,
    warehouse: Warehouse,
    buckets: int = DEFAULT_BUCKETS,
    since: date | None = None,
) -> Table:
    """Refresh ``asset_series_<buckets>`` from the fact table, rewriting only the months that changed.

    Each bucket is read by one task, so size ``buckets`` for the cluster. Rows are deduplicated before bucketing,
    so heavily quoted assets do not cause skew. ``since`` limits change detection to later dates.
    """
    spec = TableSpec(
        f"asset_series_{buckets}",
        _SERIES_SCHEMA,
        "period",
        "asset_key",
        bucket_by="asset_key",
        buckets=buckets,
    )
    table = warehouse.table(spec)
    period = month_start("snapshot_date")
    with refreshing(
        fact.select(*ASSET_DAY_KEY, "insert_ts"),
        warehouse,
        f"{spec.name}_sources",
        since,
    ) as changed_dates:
        if changed_months := {day.replace(day=1) for day in changed_dates}:
            affected_facts = fact.withColumn("period", period).filter(
                is_in_dates("period", changed_months)
            )
            series = build_daily_series(
                affected_facts, *SOURCE_COLUMNS
            ).withColumnsRenamed(SOURCE_COLUMNS)
            table.replace_partitions(
                changed_months, series.withColumn("period", period)
            )
    return table

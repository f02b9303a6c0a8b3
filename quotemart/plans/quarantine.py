"""Quarantine tables for rejected input, so that nothing is silently dropped. Writes are idempotent."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotemart.functions.calendar import month_start, utc_date
from quotemart.schemas import (
    BIGINT,
    DATE,
    RAW_STAGE,
    SNAPSHOT_COLUMNS,
    STRING,
    optional,
    required,
)
from quotemart.sources.listings import has_coin_id
from quotemart.storage.table import Table, TableSpec
from quotemart.storage.warehouse import Warehouse


def _monthly_table_spec(name: str, fields: list[StructField]) -> TableSpec:
    """Build a spec partitioned by month, as rejects are low volume. Loads check only their own months for duplicates."""
    return TableSpec(
        name,
        StructType(fields + required(reason=STRING, month=DATE)),
        partition_by="month",
    )


REJECTED_QUOTES = _monthly_table_spec("rejected_quotes", RAW_STAGE.fields)
REJECTED_LISTINGS = _monthly_table_spec(
    "rejected_listings",
    required(payload_id=BIGINT, position=BIGINT, snapshot_date=DATE)
    + optional(raw_text=STRING),
)
REJECTED_RECORDS = _monthly_table_spec(
    "rejected_records",
    required(
        object_name=STRING, upload_id=BIGINT, record_number=BIGINT, raw_text=STRING
    ),
)


def quarantine_quotes(
    rejected: DataFrame, reason: Column, warehouse: Warehouse
) -> None:
    """Quarantine rejected stage rows, each with its ``reason``."""
    table = warehouse.table(REJECTED_QUOTES)
    _append_rejected(
        rejected.withColumn("reason", reason),
        utc_date("fetched_at"),
        table,
        ["row_id", "reason"],
    )


def quarantine_null_keys(stage: DataFrame, warehouse: Warehouse, *keys: str) -> None:
    """Quarantine stage rows with a null in any key column; the reason names the first null key."""
    has_null_key = functools.reduce(operator.or_, map(F.isnull, keys))
    reasons = [F.when(F.isnull(key), f"null_{key}") for key in keys]
    quarantine_quotes(stage.filter(has_null_key), F.coalesce(*reasons), warehouse)


def quarantine_listings(flattened: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine items without an ID and failed responses (at position 0) from ``flatten_listings``."""
    is_item = F.col("position").isNotNull()
    rejected = flattened.filter(~has_coin_id()).select(
        "payload_id",
        F.zeroifnull("position").alias("position"),
        "snapshot_date",
        F.when(is_item, "missing_id").otherwise(F.col("outcome")).alias("reason"),
        F.when(is_item, F.to_json(F.struct(*SNAPSHOT_COLUMNS)))
        .otherwise(F.col("body"))
        .alias("raw_text"),
    )
    _append_rejected(
        rejected.distinct(),
        F.col("snapshot_date"),
        warehouse.table(REJECTED_LISTINGS),
        ["payload_id", "position"],
    )


def quarantine_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine the files and records rejected by ``parse_uploads``, with their raw text."""
    rejected = records.filter(F.col("reason").isNotNull())
    _append_rejected(
        rejected,
        utc_date("uploaded_at"),
        warehouse.table(REJECTED_RECORDS),
        ["upload_id", "record_number"],
    )


def _append_rejected(
    rejected: DataFrame, date_column: Column, table: Table, dedup_keys: list[str]
) -> None:
    table.append_new(rejected.withColumn("month", month_start(date_column)), dedup_keys)

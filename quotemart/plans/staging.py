"""Load uploaded CSV files into the staging table and evolve its schema with additional source metrics."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quotemart.concurrency import run_concurrently
from quotemart.functions.calendar import month_start
from quotemart.operators.joins import join_lookup
from quotemart.operators.latest import last_per_key
from quotemart.plans.quarantine import quarantine_records
from quotemart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    optional,
    required,
)
from quotemart.sources.listings import deduplicate_payloads, listing_items
from quotemart.sources.uploads import (
    UPLOAD_ORDER,
    date_in_name,
    latest_uploads,
    parse_uploads,
)
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.table import Table, TableSpec
from quotemart.storage.warehouse import STAGE, Warehouse

# Lineage columns identify each staged row's source, so it is loaded only once and can be removed later.
_UPLOAD_LINEAGE = optional(object_name=STRING, upload_id=BIGINT, record_number=BIGINT)
_ITEM_LINEAGE = optional(payload_id=BIGINT, position=BIGINT)
# The log is partitioned by the month in the object name, if any, so all versions of an object share a partition.
_UPLOAD_LOG_SCHEMA = StructType(
    required(
        object_name=STRING,
        upload_id=BIGINT,
        uploaded_at=TIMESTAMP,
        dates=ArrayType(DATE),
    )
    + optional(named_month=DATE)
)


def load_uploads(
    uploads: DataFrame, warehouse: Warehouse, table: str = STAGE.name
) -> Table:
    """Append the valid records of each object's latest upload to the staging ``table`` and return the table.

    Rejected files and records are quarantined. Uploads may be repeated or out of order, within or across calls:
    the table ends up with exactly one copy of each object's latest records. Every upload is logged with its
    dates before the staging table is modified, so later loads can find the partitions to correct.
    """
    stage = stage_for_uploads(warehouse, table)
    upload_log = warehouse.table(
        TableSpec(f"{table}_uploads", _UPLOAD_LOG_SCHEMA, partition_by="named_month")
    )
    with scratch_scope():
        records = materialize(parse_uploads(latest_uploads(uploads)))
        run_concurrently(
            warehouse.spark,
            lambda: _stage_records(records, stage, upload_log),
            lambda: quarantine_records(records, warehouse),
        )
    return stage


def stage_for_uploads(warehouse: Warehouse, table: str = STAGE.name) -> Table:
    """Return the staging ``table``, adding any missing upload lineage columns."""
    stage = warehouse.table(dataclasses.replace(STAGE, name=table))
    stage.add_columns(_UPLOAD_LINEAGE)
    return stage


def load_with_metrics(
    payloads: DataFrame, warehouse: Warehouse, metrics: Sequence[str]
) -> None:
    """Add the numeric item fields ``metrics`` to the staging schema if missing, then append the payload items.

    Existing files are not rewritten and read as null in the new columns. Duplicate coins and items without an ID
    are kept. Rows are keyed by payload and position, so no item is staged twice, even after an interrupted call.
    """
    stage = warehouse.stage
    stage.add_columns(optional(**dict.fromkeys(metrics, DOUBLE)) + _ITEM_LINEAGE)
    with scratch_scope():
        items = materialize(listing_items(deduplicate_payloads(payloads), metrics))
        stage.append_new(
            items.withColumn("row_id", F.xxhash64("payload_id", "position")),
            ["payload_id", "position"],
        )


def _stage_records(records: DataFrame, stage: Table, upload_log: Table) -> None:
    is_valid = F.col("reason").isNull()
    named_month = month_start(date_in_name()).alias("named_month")
    dates_agg = F.collect_set(F.when(is_valid, F.col("snapshot_date"))).alias("dates")
    all_dates, months = records.agg(
        dates_agg, F.collect_set(F.struct(named_month))["named_month"]
    ).first()
    incoming_uploads = (
        records.groupBy("object_name", *UPLOAD_ORDER)
        .agg(dates_agg)
        .select("*", named_month)
    )
    upload_log.append_new(incoming_uploads, ["upload_id"], months)

    versions = upload_log.read(months).join(
        records.select("object_name").distinct(), "object_name", "left_semi"
    )
    latest_versions = last_per_key(
        versions, ["object_name"], UPLOAD_ORDER, ["upload_id"]
    )
    superseded_uploads = materialize(
        versions.join(latest_versions, "upload_id", "left_anti").select(
            "upload_id", "dates"
        )
    )
    _remove_uploads(superseded_uploads, stage)

    audit_columns = {
        "row_id": F.xxhash64("upload_id", "record_number"),
        "fetched_at": F.col("uploaded_at"),
    }
    quotes = (
        records.filter(is_valid)
        .join(superseded_uploads, "upload_id", "left_anti")
        .withColumns(audit_columns)
    )
    stage.append_new(quotes, ["upload_id", "record_number"], all_dates)


def _remove_uploads(superseded_uploads: DataFrame, stage: Table) -> None:
    dates = stage.partitions_of(
        superseded_uploads.select(F.explode("dates").alias("snapshot_date"))
    )
    if not dates:
        return
    # Earlier loads already removed most superseded uploads, so only rewrite partitions that still contain their rows.
    upload_ids = superseded_uploads.select("upload_id")
    if dates := stage.partitions_of(
        join_lookup(stage.read(dates), upload_ids, ["upload_id"], "left_semi")
    ):
        stage.replace_partitions(
            dates,
            join_lookup(stage.read(dates), upload_ids, ["upload_id"], "left_anti"),
        )

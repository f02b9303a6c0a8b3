"""Archival of old date partitions to keep the append-only staging table small."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.operators.joins import without
from quotemart.schemas import DATE, RAW_STAGE, required
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse

STAGE_ARCHIVE = TableSpec(
    "raw_stage_archive",
    StructType(RAW_STAGE.fields + required(archived_on=DATE)),
    partition_by="snapshot_date",
    sort_by="coin_id",
)
# A restaged date reuses its row IDs but gets a new load time, so the key needs both.
_ROW_KEY = ("row_id", "loaded_at")


def archive_stage(
    warehouse: Warehouse, run_date: date, retention_days: int = 3
) -> list[date]:
    """Archive staging partitions dated more than ``retention_days`` before ``run_date`` and return their dates.

    Late-arriving rows are appended to the archive, and rows with a null date stay in staging. A partition is cleared
    only after it is archived, and no row is archived twice, so the next run completes an interrupted one.
    """
    stage = warehouse.stage
    archive = warehouse.table(STAGE_ARCHIVE)
    dates = sorted(
        stage.partitions_of(
            stage.read().filter(
                F.col("snapshot_date") < run_date - timedelta(retention_days)
            )
        )
    )
    if dates:
        archive.add_columns(stage.read().schema)
        archive.append_new(
            stage.read(dates).withColumn("archived_on", F.lit(run_date)), _ROW_KEY
        )
        stage.clear_partitions(dates)
    return dates


def read_stage_history(warehouse: Warehouse) -> DataFrame:
    """Return the union of the archive and staging tables, without duplicates even after an interrupted run."""
    stage = warehouse.stage.read()
    archive = warehouse.table(STAGE_ARCHIVE)
    unarchived_df = without(stage, archive.read(archive.partitions_of(stage)), _ROW_KEY)
    return archive.read().unionByName(unarchived_df, allowMissingColumns=True)

"""Create a warehouse and import existing rows."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.concurrency import run_concurrently
from quotemart.storage.warehouse import ASSET_DIM, DATE_DIM, FACT, STAGE, Warehouse

CORE_TABLES = {spec.name: spec for spec in (STAGE, ASSET_DIM, DATE_DIM, FACT)}

_DATE_COLUMNS = {
    STAGE.name: "snapshot_date",
    ASSET_DIM.name: "launch_date",
    DATE_DIM.name: "date",
    FACT.name: "snapshot_date",
}


def set_up_warehouse(
    spark: SparkSession,
    database: str,
    location: str | None = None,
    existing: Mapping[str, DataFrame] | None = None,
) -> Warehouse:
    """Create the database and the staging, dimension and fact tables if missing, then import ``existing``."""
    warehouse = Warehouse(spark, database, location)
    for spec in CORE_TABLES.values():
        warehouse.table(spec)
    import_rows(existing or {}, warehouse)
    return warehouse


def import_rows(existing: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Copy rows unchanged into the core tables named in ``existing``, skipping non-empty tables."""

    def import_if_empty(name: str) -> None:
        table = warehouse.table(CORE_TABLES[name])
        if table.read().isEmpty():
            table.append(existing[name])

    run_concurrently(
        warehouse.spark,
        *(functools.partial(import_if_empty, name) for name in existing)
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct date count and date range of each core table."""
    summaries = [
        warehouse.table(CORE_TABLES[name])
        .read()
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(date_column).alias("date_count"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )
        for name, date_column in _DATE_COLUMNS.items()
    ]
    return functools.reduce(DataFrame.unionByName, summaries)

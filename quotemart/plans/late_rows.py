"""Incrementally merge newly staged rows, including late-arriving data, into the daily quotes table."""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.functions.calendar import is_in_dates, month_start, utc_date
from quotemart.operators.latest import (
    COIN_DAY_KEY,
    QUOTE_ORDER,
    filter_quotes_with_keys,
)
from quotemart.schemas import (
    BIGINT,
    DATE,
    MEASURE_FIELDS,
    MEASURES,
    STRING,
    TIMESTAMP,
    required,
)
from quotemart.storage.table import Table, TableSpec
from quotemart.storage.warehouse import Warehouse

DAILY_QUOTES = TableSpec(
    "daily_quotes",
    StructType(
        required(
            coin_id=STRING,
            snapshot_date=DATE,
            fetched_at=TIMESTAMP,
            row_id=BIGINT,
            writes=BIGINT,
        )
        + MEASURE_FIELDS
    ),
    partition_by="snapshot_date",
    sort_by="coin_id",
)
MERGE_PROGRESS = TableSpec(
    "daily_quotes_progress",
    StructType(required(merged_through=TIMESTAMP, insert_ts=TIMESTAMP)),
)


class Increment(NamedTuple):
    """A batch of stage ``rows``, their snapshot ``dates``, and the timestamp and UTC date of the latest load."""

    rows: DataFrame
    dates: list[date | None]
    loaded_through: Column
    last_day: date


def merge_new_rows(stage: DataFrame, warehouse: Warehouse) -> Table:
    """Merge the stage rows loaded since the last watermark, one UTC month of ``loaded_at`` at a time.

    Only the date partitions affected by each batch are read and written. Rows loaded exactly at the watermark
    are reprocessed, in case more rows with the same timestamp have arrived.
    """
    quotes = warehouse.table(DAILY_QUOTES)
    progress = warehouse.table(MERGE_PROGRESS)
    loaded_at = F.col("loaded_at")
    pending = filter_quotes_with_keys(stage)
    watermark = progress.read().agg(F.unix_micros(F.max("merged_through"))).first()[0]
    if watermark is not None:
        pending = pending.filter(loaded_at >= F.timestamp_micros(F.lit(watermark)))

    for increment in monthly_increments(pending):
        quotes.overwrite(merge_increment(quotes.read(increment.dates), increment.rows))
        progress.append(
            warehouse.spark.range(1).select(
                increment.loaded_through.alias("merged_through")
            )
        )
    return quotes


def monthly_increments(stage: DataFrame) -> Iterator[Increment]:
    """Yield one increment per UTC month of ``loaded_at``, oldest first, each pruned to its own date partitions."""
    loaded_at = F.col("loaded_at")
    months = stage.groupBy(month_start(utc_date(loaded_at))).agg(
        F.unix_micros(F.min(loaded_at)).alias("first"),
        F.unix_micros(F.max(loaded_at)).alias("last"),
        utc_date(F.max(loaded_at)).alias("last_day"),
        F.collect_set(F.struct("snapshot_date"))["snapshot_date"].alias("dates"),
    )
    for month in sorted(months.collect()):
        start_ts = F.timestamp_micros(F.lit(month.first))
        end_ts = F.timestamp_micros(F.lit(month.last))
        rows = stage.filter(
            is_in_dates("snapshot_date", month.dates)
            & loaded_at.between(start_ts, end_ts)
        )
        yield Increment(rows, month.dates, end_ts, month.last_day)


def merge_increment(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Return the stored quotes with the increment upserted, keeping the latest quote per coin and date.

    ``writes`` counts the increments that inserted or updated each row. There is no cutoff for late-arriving quotes.
    """
    columns = [*QUOTE_ORDER, *MEASURES]
    incoming = filter_quotes_with_keys(increment).select(
        *COIN_DAY_KEY, *columns, F.lit(0).alias("writes")
    )
    # Stored rows have writes >= 1, so they take precedence over redelivered duplicates.
    latest = F.max(F.struct(*QUOTE_ORDER, "writes", *MEASURES)).alias("winner")
    merged = (
        stored.unionByName(incoming)
        .groupBy(*COIN_DAY_KEY)
        .agg(latest, F.max("writes").alias("earlier_writes"))
    )
    writes = F.col("earlier_writes") + (F.col("writes") == 0).cast("bigint")
    return (
        merged.select(*COIN_DAY_KEY, "earlier_writes", "winner.*")
        .withColumn("writes", writes)
        .drop("earlier_writes")
    )

"""Entry points for the streaming jobs, each with the signature ``(spark, data_dir)``.

Each function replays an input table from ``data_dir`` into a sandbox warehouse in arrival order, restarts
the job after every batch, and returns the job's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemart.plans.facts import FACT_REPORT_COLUMNS, facts_by_coin
from quotemart.sources.inputs import read_input
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse
from quotemart.streaming import loads, quotes, retries
from quotemart.streaming.batches import await_all, replay

_ARRIVAL_TIMES = {
    "market_payloads": "fetched_at",
    "snapshot_files": "uploaded_at",
    "raw_stage": "loaded_at",
}


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listings into an empty star schema and return the facts joined to their coins."""
    warehouse = _run_replay(spark, data_dir, "market_payloads", loads.start_star_load)
    return facts_by_coin(warehouse).select(*FACT_REPORT_COLUMNS)


def stream_files_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads into an empty staging table and return row count and total market cap per object and date."""
    stage = _run_replay(spark, data_dir, "snapshot_files", loads.start_stage_load).stage
    return (
        stage.read()
        .groupBy("object_name", "snapshot_date", "upload_id")
        .agg(
            F.count("*").alias("row_count"), F.sum("market_cap_usd").alias("total_cap")
        )
    )


def stream_dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated quotes from the staging table."""
    return _rows(
        _run_replay(spark, data_dir, "raw_stage", quotes.start_deduplication),
        quotes.DISTINCT_QUOTES,
    )


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price and running high and low."""
    return _rows(
        _run_replay(spark, data_dir, "raw_stage", quotes.start_latest_quotes),
        quotes.LATEST_QUOTES,
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly open, high, low and close (OHLC) prices for each coin."""
    warehouse = _run_replay(spark, data_dir, "raw_stage", quotes.start_hourly_candles)
    return _rows(warehouse, quotes.HOURLY_CANDLES).drop("fetch_date")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes priced more than 20% above or below the coin's previous quote."""
    warehouse = _run_replay(spark, data_dir, "raw_stage", quotes.start_price_alerts)
    return _rows(warehouse, quotes.PRICE_ALERTS).drop("fetch_month")


def stream_retry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed fetch with its successful retry, if one arrived within the retry window."""
    warehouse = _run_replay(
        spark, data_dir, "market_payloads", retries.start_retry_matching
    )
    retries.finalize_pending_failures(warehouse)
    return _rows(warehouse, retries.RETRY_OUTCOMES)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_job: Callable[[DataFrame, Warehouse], list[StreamingQuery]],
) -> Warehouse:
    warehouse = Warehouse.sandbox(spark)
    for stream_df in replay(read_input(spark, data_dir, table), _ARRIVAL_TIMES[table]):
        await_all(start_job(stream_df, warehouse))
    return warehouse


def _rows(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return warehouse.table(spec).read().select(*spec.schema.fieldNames())

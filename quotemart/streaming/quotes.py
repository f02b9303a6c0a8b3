"""Streaming jobs over staged quotes: deduplication, latest prices, hourly candles and price alerts."""

import functools
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotemart.functions.calendar import micros_between, month_start, utc_date
from quotemart.functions.numbers import is_positive
from quotemart.operators.latest import QUOTE_ORDER, last_per_key
from quotemart.operators.ordering import preceding_max
from quotemart.plans.quarantine import quarantine_quotes
from quotemart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    SNAPSHOT,
    STRING,
    TIMESTAMP,
    optional,
    required,
)
from quotemart.storage.scratch import materialize
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse
from quotemart.streaming.batches import AVAILABLE_NOW, Trigger, start_sink

# Hash-partition by coin so that a batch rewrites only the buckets containing its coins.
_COIN_BUCKETS, _COIN_BUCKETS_PER_DAY = 32, 4
# Watermarks start at the Unix epoch and drop earlier events, so shift event time forward by a whole number of hours.
_WATERMARK_LEAD = timedelta(days=1_000_000) // timedelta(microseconds=1)

DISTINCT_QUOTES = TableSpec(
    "distinct_quotes",
    StructType(SNAPSHOT.fields + required(fetched_at=TIMESTAMP)),
    partition_by="snapshot_date",
    sort_by="coin_id",
)
LATEST_QUOTES = TableSpec(
    "latest_quotes",
    StructType(
        required(coin_id=STRING, row_id=BIGINT, fetched_at=TIMESTAMP)
        + optional(symbol=STRING)
        + required(price_usd=DOUBLE, high_price=DOUBLE, low_price=DOUBLE, quotes=BIGINT)
    ),
    sort_by="coin_id",
    split_by="coin_id",
    buckets=_COIN_BUCKETS,
)
HOURLY_CANDLES = TableSpec(
    "hourly_candles",
    StructType(
        required(coin_id=STRING, hour_start=TIMESTAMP)
        + required(
            open_price=DOUBLE, high_price=DOUBLE, low_price=DOUBLE, close_price=DOUBLE
        )
        + required(quotes=BIGINT, fetch_date=DATE)
    ),
    partition_by="fetch_date",
    sort_by="coin_id",
    split_by="coin_id",
    buckets=_COIN_BUCKETS_PER_DAY,
)
PRICE_ALERTS = TableSpec(
    "price_alerts",
    StructType(
        required(row_id=BIGINT, coin_id=STRING, fetched_at=TIMESTAMP)
        + required(
            price_usd=DOUBLE, previous_price=DOUBLE, ratio=DOUBLE, fetch_month=DATE
        )
    ),
    partition_by="fetch_month",
)
LAST_ACCEPTED = TableSpec(
    "last_accepted_quotes",
    StructType(
        required(
            coin_id=STRING,
            fetched_at=TIMESTAMP,
            loaded_at=TIMESTAMP,
            row_id=BIGINT,
            price_usd=DOUBLE,
        )
    ),
    split_by="coin_id",
    buckets=_COIN_BUCKETS,
)


def start_deduplication(
    quotes: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append the first occurrence of each quote. Duplicates differ only in ``row_id`` and ``loaded_at``.

    Duplicates can arrive arbitrarily far apart, so streaming state would grow without bound. Instead, each
    batch is deduplicated against the output table, reading only the date partitions present in the batch.
    """
    arrivals = quotes.select(*DISTINCT_QUOTES.schema.fieldNames())
    return [
        start_sink(
            arrivals, warehouse, DISTINCT_QUOTES.name, append_unseen_quotes, trigger
        )
    ]


def append_unseen_quotes(arrivals: DataFrame, warehouse: Warehouse) -> None:
    """Append new quotes, deduplicating within the batch and against existing rows in a single shuffle."""
    table = warehouse.table(DISTINCT_QUOTES)
    existing_df = table.read(table.partitions_of(arrivals)).withColumn(
        "seen", F.lit(True)
    )
    combined_df = arrivals.withColumn("seen", F.lit(False)).unionByName(existing_df)
    table.append(
        combined_df.groupBy(*arrivals.columns)
        .agg(F.max("seen").alias("seen"))
        .filter(~F.col("seen"))
    )


def start_latest_quotes(
    quotes: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain each coin's latest quote, price range and quote count. Late quotes never overwrite newer ones."""
    latest_df = (
        _filter_priced_quotes(quotes)
        .groupBy("coin_id")
        .agg(
            F.max(F.struct(*QUOTE_ORDER, "symbol", "price_usd")).alias("latest"),
            *_range_and_count(),
        )
        .select("coin_id", "latest.*", "high_price", "low_price", "quotes")
    )

    def upsert_batch(batch_df: DataFrame, target: Warehouse) -> None:
        target.table(LATEST_QUOTES).upsert(batch_df, ["coin_id"])

    return [
        start_sink(
            latest_df, warehouse, LATEST_QUOTES.name, upsert_batch, trigger, "update"
        )
    ]


def start_hourly_candles(
    quotes: DataFrame,
    warehouse: Warehouse,
    max_delay: timedelta = timedelta(hours=24),
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain OHLC candles per coin and UTC hour of ``fetched_at``. Quotes must arrive in load order.

    A second query quarantines quotes loaded before their fetch time or more than ``max_delay`` after it. Valid
    quotes never fall behind the watermark, which only evicts state for old windows. Candles are written in
    update mode, so recent hours are available without waiting for the watermark to advance.
    """
    delay_micros = micros_between("fetched_at", "loaded_at")
    is_too_late = delay_micros > max_delay // timedelta(microseconds=1)
    rejection_reason = F.when(delay_micros < 0, "loaded_before_fetch").when(
        is_too_late, "loaded_too_late"
    )
    quote = F.struct(*QUOTE_ORDER, "price_usd")
    candles_df = (
        _filter_priced_quotes(quotes)
        .filter(rejection_reason.isNull())
        .withColumn(
            "clock", F.timestamp_micros(F.unix_micros("fetched_at") + _WATERMARK_LEAD)
        )
        .withWatermark("clock", f"{max_delay.total_seconds()} seconds")
        .groupBy("coin_id", F.window("clock", "1 hour"))
        .agg(
            F.min(quote)["price_usd"].alias("open_price"),
            F.max(quote)["price_usd"].alias("close_price"),
            *_range_and_count(),
        )
        .withColumn(
            "hour_start",
            F.timestamp_micros(F.unix_micros("window.start") - _WATERMARK_LEAD),
        )
        .withColumn("fetch_date", utc_date("hour_start"))
        .drop("window")
    )
    rejected_df = _filter_priced_quotes(quotes).filter(rejection_reason.isNotNull())

    def upsert_batch(batch_df: DataFrame, target: Warehouse) -> None:
        target.table(HOURLY_CANDLES).upsert(batch_df, ["coin_id", "hour_start"])

    def quarantine_batch(batch_df: DataFrame, target: Warehouse) -> None:
        quarantine_quotes(batch_df, rejection_reason, target)

    return [
        start_sink(
            candles_df, warehouse, HOURLY_CANDLES.name, upsert_batch, trigger, "update"
        ),
        start_sink(
            rejected_df, warehouse, "mistimed_quotes", quarantine_batch, trigger
        ),
    ]


def start_price_alerts(
    quotes: DataFrame,
    warehouse: Warehouse,
    low: float = 0.8,
    high: float = 1.2,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Emit an alert when the ratio of a coin's new price to its previous price is outside ``[low, high]``.

    Quotes must arrive in load order. A quote is accepted only if it was fetched after all prior quotes for its coin.
    """
    batch_handler = functools.partial(raise_alerts, low=low, high=high)
    arrivals = _filter_priced_quotes(quotes).select(*LAST_ACCEPTED.schema.fieldNames())
    return [start_sink(arrivals, warehouse, PRICE_ALERTS.name, batch_handler, trigger)]


def raise_alerts(
    arrivals: DataFrame, warehouse: Warehouse, low: float, high: float
) -> None:
    """Write alerts for a batch by comparing it with each coin's last accepted quote, then update that state.

    The last accepted quote is the latest fetched so far, with ties broken by earliest arrival. Computing it as a
    running maximum distributes a skewed coin across many tasks, which per-key streaming state would not allow.
    The stored quote sorts before all rows in the batch, so reprocessing a batch accepts no new quotes.
    """
    state_table = warehouse.table(LAST_ACCEPTED)
    recency_order = ["fetched_at", -F.unix_micros("loaded_at"), F.bitwise_not("row_id")]
    state_df = state_table.beside(arrivals).select(*arrivals.columns)
    combined_df = state_df.unionByName(
        arrivals.withColumn("in_batch", F.lit(True)), allowMissingColumns=True
    )
    arrival_order = [F.asc_nulls_first("in_batch"), "loaded_at", "row_id"]
    alerts_df = (
        preceding_max(
            combined_df,
            ["coin_id"],
            arrival_order,
            F.struct(*recency_order, "price_usd"),
            "last",
        )
        .filter(F.col("fetched_at") > F.col("last.fetched_at"))
        .withColumn("previous_price", F.col("last.price_usd"))
        .withColumn("ratio", F.col("price_usd") / F.col("previous_price"))
        .filter(~F.col("ratio").between(low, high))
        .withColumn("fetch_month", month_start(utc_date("fetched_at")))
    )
    warehouse.table(PRICE_ALERTS).append_new(
        materialize(alerts_df.drop("last")), ["row_id"]
    )
    value_columns = [name for name in state_df.columns if name != "coin_id"]
    state_table.overwrite(
        last_per_key(combined_df, ["coin_id"], recency_order, value_columns)
    )


def _filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.col("coin_id").isNotNull() & is_positive("price_usd"))


def _range_and_count() -> list[Column]:
    return [
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.count("*").alias("quotes"),
    ]

"""Deduplicated daily time series from the fact table, and window helpers for them.

Re-runs can leave multiple fact rows per asset and day, so every time series job deduplicates them first.
Each asset then has at most one row per calendar day, which keeps per-asset windows small regardless of
the original row count.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemart.functions.numbers import is_positive

ASSET_DAY_KEY = ("asset_key", "snapshot_date")
# Maps each series measure to its source column in the fact table.
SOURCE_COLUMNS = {
    "price": "price_usd",
    "cap": "market_cap_usd",
    "volume": "volume_24h_usd",
}

# An absolute daily log return above this threshold is treated as a bad tick.
_MAX_LOG_RETURN = 1.0


def build_daily_series(fact: DataFrame, *measures: str) -> DataFrame:
    """Return one row per asset and date that has any of the requested measures (``price``, ``cap`` or ``volume``).

    Each measure independently takes its most recently inserted finite positive value, or the largest one
    on a tie. ``day`` is the number of days since the Unix epoch, for range windows over calendar days.
    """
    source_cols = [SOURCE_COLUMNS[measure] for measure in measures]
    has_valid_measure = functools.reduce(operator.or_, map(is_positive, source_cols))
    # Filter null keys here. Downstream joins would add these checks to only some branches, preventing shuffle reuse.
    valid_df = fact.filter(
        has_valid_measure
        & F.col("asset_key").isNotNull()
        & F.col("snapshot_date").isNotNull()
    )
    latest_values = [
        F.max(F.when(is_positive(source_col), F.struct("insert_ts", source_col)))[
            source_col
        ].alias(measure)
        for measure, source_col in zip(measures, source_cols, strict=True)
    ]
    return (
        valid_df.groupBy(*ASSET_DAY_KEY)
        .agg(*latest_values)
        .withColumn("day", F.unix_date("snapshot_date"))
    )


def compute_period_prices(fact: DataFrame, period: Column) -> DataFrame:
    """Compute the ``open`` and ``close`` price per asset and ``period``.

    The prices match those from ``build_daily_series``, but are aggregated directly from fact rows to save a shuffle.
    """
    day = F.unix_date("snapshot_date")
    open_close_exprs = [
        F.max(F.struct(sort_key, "insert_ts", "price_usd"))["price_usd"].alias(name)
        for name, sort_key in (("open", -day), ("close", day))
    ]
    return (
        fact.filter(is_positive("price_usd"))
        .groupBy("asset_key", period)
        .agg(*open_close_exprs)
    )


def get_latest_measure_date(fact: DataFrame, measure: str) -> Column:
    """Return a scalar subquery for the latest date on which any asset has a valid value for the measure."""
    return (
        fact.filter(is_positive(SOURCE_COLUMNS[measure]))
        .agg(F.max("snapshot_date"))
        .scalar()
    )


def history() -> WindowSpec:
    """Return a window partitioned by asset and ordered by day."""
    return Window.partitionBy("asset_key").orderBy("day")


def calendar_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-asset window between calendar day offsets ``start`` and ``end``. Negative offsets look back."""
    return history().rangeBetween(start, end)


def previous_day_value(column: str) -> Column:
    """Return the asset's value on the previous calendar day, or null if that day is missing."""
    return F.when(
        F.lag("day").over(history()) == F.col("day") - 1, F.lag(column).over(history())
    )


def with_log_return(series: DataFrame) -> DataFrame:
    """Add ``log_return`` to a price series. It is null for bad ticks and when the previous day's price is missing."""
    log_return = F.col("log_return")
    return series.withColumn(
        "log_return", F.log(F.col("price") / previous_day_value("price"))
    ).withColumn("log_return", F.when(F.abs(log_return) <= _MAX_LOG_RETURN, log_return))


def daily_returns(fact: DataFrame) -> DataFrame:
    """Return one row per asset and date with a non-null ``log_return``."""
    returns = with_log_return(build_daily_series(fact, "price"))
    return returns.filter(F.col("log_return").isNotNull()).select(
        *ASSET_DAY_KEY, "day", "log_return"
    )


def add_date_index(df: DataFrame, output_col: str) -> DataFrame:
    """Return distinct snapshot dates with a 1-based index. The unpartitioned window holds only one row per date."""
    dates = df.select("snapshot_date").distinct()
    return dates.withColumn(
        output_col, F.row_number().over(Window.orderBy("snapshot_date")).cast("bigint")
    )

"""Deduplication to one row per key.

These operators use aggregates rather than windows. Partial aggregation reduces each input partition to one row
per key before the shuffle, so a hot key costs no more to shuffle than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COIN_DAY_KEY = ("coin_id", "snapshot_date")
# Sort order for staged quotes, from oldest to newest.
QUOTE_ORDER = ("fetched_at", "row_id")

Order = Sequence[Column | str]


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the last row per key by ``order_by``. Null sorts first and NaN last."""
    return _select_one_per_key(df, key_cols, order_by, columns, F.max)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row per key by ``order_by``. Null sorts first and NaN last."""
    return _select_one_per_key(df, key_cols, order_by, columns, F.min)


def nulls_last(*names: str) -> list[Column]:
    """Build sort expressions that order by the named columns with nulls last."""
    return [expr for name in names for expr in (F.col(name).isNull(), F.col(name))]


def filter_quotes_with_keys(stage: DataFrame) -> DataFrame:
    """Return the staged rows with a non-null coin ID and snapshot date."""
    return stage.filter(
        F.col("coin_id").isNotNull() & F.col("snapshot_date").isNotNull()
    )


def daily_quotes(stage: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the most recently fetched staged row for each coin and date."""
    return last_per_key(
        filter_quotes_with_keys(stage), COIN_DAY_KEY, QUOTE_ORDER, columns
    )


def _select_one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Select one row per key. Structs compare field by field, so ``columns`` follow the sort keys and break ties."""
    sort_keys = [
        (F.col(expr) if isinstance(expr, str) else expr).alias(f"_{i}")
        for i, expr in enumerate(order_by)
    ]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*sort_keys, *columns)).alias("_chosen")
    )
    return deduplicated.select(*key_cols, *(f"_chosen.{name}" for name in columns))

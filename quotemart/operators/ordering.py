"""Skew-aware row numbering, ranking and running aggregates for groups of any size.

A window processes each group in a single task, which fails for large groups such as all coins on a date or all
quotes for the most active coin. Only groups that are small relative to a task use a plain window here. Hot groups
are split across tasks by ``slices``, with the same result.

Only the running aggregates support null group keys. End ``order_by`` with a unique column: ties cannot be split.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.operators.latest import Order
from quotemart.operators.skew import detect_hot_keys
from quotemart.operators.slices import (
    add_sums,
    row_number_in_slices,
    running_aggregate_in_slices,
    rank_in_slices,
)
from quotemart.storage.scratch import materialize


def number_rows(df: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``position``, the consecutive 1-based row number within each group, and ``group_size``."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "position": F.row_number().over(window).cast("bigint"),
        "group_size": F.count("*").over(full_window),
    }
    return _apply_skew_aware_window(
        materialize(df),
        group_by,
        window_exprs,
        lambda hot_df: row_number_in_slices(hot_df, group_by, order_by),
    )


def rank_descending(
    df: DataFrame, group_by: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``rank`` within each group by descending value. Ties share a rank and leave gaps; nulls get a null rank."""
    window_exprs = {
        "rank": F.rank()
        .over(Window.partitionBy(*group_by).orderBy(F.desc(value_col)))
        .cast("bigint")
    }
    ranked = _apply_skew_aware_window(
        materialize(df),
        group_by,
        window_exprs,
        lambda hot_df: rank_in_slices(hot_df, group_by, value_col, id_col),
    )
    return ranked.withColumn(
        "rank", F.when(F.col(value_col).isNotNull(), F.col("rank"))
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    For ``n`` up to the window group limit threshold, Spark keeps ``n`` rows per group and partition before shuffling.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        numbered = number_rows(df, group_by, order_by).drop("group_size")
    return numbered.filter(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("bigint")
    )


def preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none. ``df`` must be materialized."""
    return _aggregate_preceding(
        df, group_by, order_by, value, output_col, F.sum, add_sums
    )


def preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum non-null ``value`` over the group's preceding rows. ``df`` must be materialized."""
    return _aggregate_preceding(
        df, group_by, order_by, value, output_col, F.max, F.greatest
    )


def preceding_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum non-null ``value`` over the group's preceding rows. ``df`` must be materialized."""
    return _aggregate_preceding(
        df, group_by, order_by, value, output_col, F.min, F.least
    )


def _aggregate_preceding(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_exprs = {
        output_col: combine_fn(agg_fn(value).over(preceding_rows), F.lit(None))
    }
    return _apply_skew_aware_window(
        df,
        group_by,
        window_exprs,
        lambda hot_df: running_aggregate_in_slices(
            hot_df, group_by, order_by, value, output_col, agg_fn, combine_fn
        ),
    )


def _apply_skew_aware_window(
    df: DataFrame,
    group_by: Sequence[str],
    window_exprs: dict[str, Column],
    hot_group_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot_group_fn`` to hot groups and the equivalent ``window_exprs`` to the rest. Reads ``df`` three times."""
    group_hash = F.xxhash64(*group_by)
    hot_keys = list(detect_hot_keys(df, group_hash))
    if not hot_keys:
        return df.withColumns(window_exprs)
    is_hot = group_hash.isin(hot_keys)
    return (
        df.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(hot_group_fn(df.filter(is_hot)))
    )

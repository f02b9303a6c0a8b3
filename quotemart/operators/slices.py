"""Window functions for groups that are too large for one task.

Rows are range-partitioned by group and sort keys into slices of roughly equal size. Slices are processed
independently, then combined using a small table of per-slice aggregates. That table is broadcast, so pass
only a bounded number of groups, as ``ordering`` does.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.operators.joins import join_lookup
from quotemart.operators.latest import Order
from quotemart.operators.skew import shuffle_partitions
from quotemart.storage.scratch import materialize

_SLICE = "_slice"
_PART = "_part"
_SEQUENCE = "_sequence"
_CARRY = "_carry"


def add_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position``, a consecutive 1-based global row number. Only slice sizes are collected to the driver."""
    sliced = _sorted_slices(df, [], order_by)
    offsets, preceding_count = {}, 0
    for slice_stats in sorted(_slice_sizes(sliced, []).collect()):
        offsets[slice_stats[_SLICE]] = preceding_count + 1 - slice_stats.start
        preceding_count += slice_stats.rows
    offset_by_slice = F.lit(
        [offsets.get(slice_id, 0) for slice_id in range(max(offsets, default=0) + 1)]
    )
    return sliced.select(
        *df.columns,
        (F.col(_SEQUENCE) + offset_by_slice[F.col(_SLICE)]).alias("position")
    )


def row_number_in_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``position``, the consecutive 1-based row number within each group, and ``group_size``."""
    sliced = _sorted_slices(df, group_by, order_by)
    window = Window.partitionBy(*group_by)
    preceding_count = F.sum("rows").over(window.orderBy(_SLICE)) - F.col("rows")
    offsets = _slice_sizes(sliced, group_by).select(
        *group_by,
        _SLICE,
        (preceding_count + 1 - F.col("start")).alias(_CARRY),
        F.sum("rows").over(window).alias("group_size")
    )
    position = (F.col(_SEQUENCE) + F.col(_CARRY)).alias("position")
    return sliced.join(F.broadcast(offsets), [*group_by, _SLICE]).select(
        *df.columns, position, "group_size"
    )


def rank_in_slices(
    df: DataFrame, group_by: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``rank`` by descending value. Tied rows share their lowest position, even across slices."""
    numbered = row_number_in_slices(df, group_by, [F.desc(value_col), id_col])
    ties = (
        numbered.groupBy(*group_by, value_col)
        .agg(F.min("position").alias("tied_at"), F.count("*").alias("tied_rows"))
        .filter(F.col("tied_rows") > 1)
        .drop("tied_rows")
    )
    ranked = join_lookup(numbered, materialize(ties), [*group_by, value_col], "left")
    return ranked.select(*df.columns, F.coalesce("tied_at", "position").alias("rank"))


def running_aggregate_in_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the result of ``agg_fn`` over the group's preceding rows. ``combine_fn`` merges two partial aggregates."""
    sliced = materialize(_partition_by_range(df, group_by, order_by))
    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*group_by, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Wrap the join key in a struct so that null group keys match.
    join_key = F.struct(*group_by, _SLICE)
    prefix_aggregates = (
        sliced.groupBy(*group_by, _SLICE)
        .agg(agg_fn(value).alias(_CARRY))
        .select(
            join_key.alias(_PART),
            agg_fn(F.col(_CARRY)).over(preceding_slices).alias(_CARRY),
        )
    )
    # Partition by slice ID, since the window's hash partitioning would give some tasks several slices and others none.
    return (
        sliced.repartitionById(shuffle_partitions(df), _SLICE)
        .withColumn(output_col, agg_fn(value).over(preceding_rows))
        .join(F.broadcast(prefix_aggregates), join_key == F.col(_PART), "left")
        .select(
            *df.columns, combine_fn(F.col(output_col), F.col(_CARRY)).alias(output_col)
        )
    )


def running_sum_in_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    return running_aggregate_in_slices(
        df, group_by, order_by, value, output_col, F.sum, add_sums
    )


def add_sums(first: Column, second: Column) -> Column:
    """Add two partial sums, treating null (a sum over no rows) as 0."""
    return F.zeroifnull(first) + F.zeroifnull(second)


def _partition_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into slices. Boundaries are sampled, so materialize the result before reading it twice."""
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )


def _sorted_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return sorted, materialized slices with consecutive ``_SEQUENCE`` values within each slice."""
    sorted_df = _partition_by_range(df, group_by, order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    return materialize(sorted_df.withColumn(_SEQUENCE, F.monotonically_increasing_id()))


def _slice_sizes(sliced: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return sliced.groupBy(*group_by, _SLICE).agg(
        F.count("*").alias("rows"), F.min(_SEQUENCE).alias("start")
    )

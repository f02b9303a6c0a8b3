"""Sorted-neighbourhood comparison over a global sort order, using one full shuffle.

Rows are range-partitioned into slices, and each task scans its slice with only a few windows in memory. Only the
first and last window of each slice are passed to a second, small job that handles pairs crossing partition
boundaries, as in Kolb et al., "Parallel Sorted Neighborhood Blocking with MapReduce" (2011).
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemart.llm.expressions import quotient
from quotemart.storage.scratch import materialize

_WINDOWS_PER_BLOCK = 2
_SLICE_COLUMN = "_slice"


def compare_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    window_size: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to blocks covering every pair of rows in a group at most ``window_size`` positions apart.

    Each block holds rows from one group, with their sort ``position`` relative to an arbitrary origin. Blocks
    overlap, so a pair may be compared more than once. ``df`` must be materialized, have no null group keys and share
    no column names with ``schema``.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    sliced = sorted_df.withColumns(
        {
            _SLICE_COLUMN: F.spark_partition_id(),
            "position": F.monotonically_increasing_id(),
        }
    )
    result_schema = StructType.fromDDL(schema)
    scan_schema = StructType([*result_schema, *sliced.schema]).toNullable()
    empty_table = to_arrow_schema(scan_schema).empty_table()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in filter(
            len,
            _compare_slice_and_emit_boundaries(
                batches, group_cols, window_size, compare
            ),
        ):
            yield from pa.concat_tables(
                [empty_table, table], promote_options="default"
            ).to_batches()

    scanned = materialize(sliced.mapInArrow(scan_partition, scan_schema))
    is_boundary = F.col(_SLICE_COLUMN).isNotNull()
    boundary_rows = _assign_overlapping_blocks(
        _assign_global_positions(scanned.where(is_boundary).select(sliced.columns)),
        window_size,
    )
    boundary_results = boundary_rows.groupBy(*group_cols, "block").applyInArrow(
        compare, schema
    )
    return (
        scanned.where(~is_boundary).select(result_schema.names).union(boundary_results)
    )


def _compare_slice_and_emit_boundaries(
    batches: Iterator[pa.RecordBatch],
    group_cols: Sequence[str],
    window_size: int,
    compare: Callable[[pa.Table], pa.Table],
) -> Iterator[pa.Table]:
    """Yield the ``compare`` results for one slice, plus each row of its first and last window exactly once."""
    lookback = None
    rows_seen = 0
    step = _WINDOWS_PER_BLOCK * window_size
    for batch in batches:
        for start in range(0, len(batch), step):
            chunk = pa.table(batch.slice(start, step))
            block = chunk if lookback is None else pa.concat_tables([lookback, chunk])
            yield from (
                compare(group)
                for group in _split_by_group(block, group_cols)
                if len(group) > 1
            )
            yield chunk[: max(window_size - rows_seen, 0)]
            lookback = block[-window_size:]
            rows_seen = rows_seen + len(chunk)
    if rows_seen > window_size:
        yield lookback[window_size - rows_seen :]


def _split_by_group(block: pa.Table, group_cols: Sequence[str]) -> Iterator[pa.Table]:
    """Split a sorted block into one table per group."""
    key_changed = np.any(
        [
            pc.not_equal(block[name][1:], block[name][:-1]).to_numpy()
            for name in group_cols
        ],
        axis=0,
    )
    for start, end in itertools.pairwise(
        [0, *(np.flatnonzero(key_changed) + 1), len(block)]
    ):
        yield block[start:end]


def _assign_global_positions(boundary_rows: DataFrame) -> DataFrame:
    """Offset positions so they are contiguous across slices. Collects one row per slice to the driver."""
    bounds = boundary_rows.groupBy(_SLICE_COLUMN).agg(
        F.min("position"), F.max("position")
    )
    offsets, rows_before = {}, 0
    for slice_id, min_position, max_position in sorted(bounds.collect()):
        offsets[slice_id] = rows_before - min_position
        rows_before += max_position - min_position + 1
    offset_by_slice = F.lit(
        [offsets.get(slice_id, 0) for slice_id in range(max(offsets, default=0) + 1)]
    )
    return boundary_rows.withColumn(
        "position", F.col("position") + offset_by_slice[F.col(_SLICE_COLUMN)]
    )


def _assign_overlapping_blocks(df: DataFrame, window_size: int) -> DataFrame:
    """Assign rows to blocks by position, extending each block with the first window of the next."""
    position = F.col("position")
    block_size = _WINDOWS_PER_BLOCK * window_size
    block_ids = F.sequence(
        quotient(F.greatest(position - window_size, F.lit(0)), block_size),
        quotient(position, block_size),
    )
    return df.withColumn("block", F.explode(block_ids))

"""Cutting ordered rows into shards so that the largest is as small as possible and no group is split.

The groups are laid end to end in the order of their key, which gives each an end offset. A capacity is feasible
if greedy cuts, each at the last end within reach of the one before, arrive at the total. The smallest feasible
capacity is found by binary search.

The greedy check only ever looks at the ends next to its reaches, so the search need not hold them all. It runs on
an excerpt that is complete next to the expected reaches and thins out with distance, and is repeated with a
refined excerpt until every reach that decided it has been looked up in the whole table. The optimum is thus exact,
while the excerpt grows with the number of shards and only with the logarithm of the data. One task searches it,
which suits up to some thousands of shards; a shard may consist of any number of files.

Only built-in functions are used.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.evaluation import evaluate_once
from quotemart.llm.expressions import (
    last_at_most,
    last_true,
    let,
    quotient,
    unwrap,
    wrapped,
)
from quotemart.operators.slices import add_global_row_number, running_sum_in_slices
from quotemart.storage.scratch import materialize, scratch_scope

# An excerpt keeps two ends for each stretch of about this fraction of the distance to the nearest reach.
_EXCERPT_STEP = 1 / 32


def assign_shards(
    rows: DataFrame, group: Column, size: Column, row_order: Column, shards: int
) -> DataFrame:
    """Add ``shard``, from 0 to ``shards`` - 1, and ``slot``, the row's gapless place in its shard from 0.

    Shards and slots follow the order of ``group`` and then ``row_order``, nulls first. Rows of equal ``group``,
    null too, share a shard; even a group with a third of all rows is numbered by many tasks. A null or negative
    size counts as 0. Rows that tie or repeat get different slots. Shards stay empty only if there are too few
    groups to fill them, and no rows give no rows. Existing ``shard`` and ``slot`` columns are replaced.

    The rows are shuffled once, so leave out large columns that are not needed in the result.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    counted_size = F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    items = materialize(
        rows.select(
            wrapped(), group.alias("group"), row_order.alias("order"), counted_size
        )
    )
    with scratch_scope():
        shard_rows = _count_rows_per_shard(items, shards)
    starts = F.lit([0, *itertools.accumulate(shard_rows[:-1])])
    rows_before = F.col("position") - 1
    placed = add_global_row_number(items, ["group", "order"]).withColumn(
        "shard", last_at_most(starts, rows_before)
    )
    return unwrap(
        placed, shard=F.col("shard"), slot=rows_before - starts[F.col("shard")]
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write rows to new ``shard=N`` folders, whose files hold the slots in order when read by name."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(folder)


def _count_rows_per_shard(items: DataFrame, shards: int) -> list[int]:
    groups = items.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    laid_out = running_sum_in_slices(groups, [], ["group"], F.col("size"), "start")
    ends = materialize(
        laid_out.select((F.col("start") + F.col("size")).alias("end"), "rows")
    )
    starts = F.lit(_find_shard_offsets(ends, shards))
    shard = F.greatest(last_at_most(starts, F.col("end") - 1), F.lit(0))
    counts = dict(ends.groupBy(shard).agg(F.sum("rows")).collect())
    return [counts.get(number, 0) for number in range(shards)]


def _find_shard_offsets(ends: DataFrame, shards: int) -> list[int]:
    """The offset at which each shard begins, under the smallest feasible capacity."""
    total = ends.agg(F.max("end")).first()[0] or 0
    reaches = {total * number // shards for number in range(shards + 1)}
    looked_up = set()
    excerpt = ends.sparkSession.range(0, 1, numPartitions=1).toDF("end")
    while not reaches <= looked_up:
        excerpt = excerpt.union(
            materialize(
                _sample_candidate_boundaries(ends, sorted(reaches | {0, total}))
            )
        )
        looked_up |= reaches
        found = _search_optimal_cuts(excerpt, shards).first()
        reaches = {min(max(reach, 0), total) for reach in found.reaches}
    return found.cuts[:-1]


def _sample_candidate_boundaries(ends: DataFrame, reaches: list[int]) -> DataFrame:
    """Some ends between each two reaches: always the first and the last, and fewer the further from both."""
    marks = F.lit(reaches)
    end = F.col("end")
    gap = F.col("gap")
    stretch = F.floor(
        F.log((end - marks[gap]) / (marks[gap + 1] - end + 1)) / _EXCERPT_STEP
    )
    return (
        ends.filter(end > 0)
        .withColumn("gap", last_at_most(marks, end - 1))
        .groupBy("gap", stretch)
        .agg(F.array(F.min("end"), F.max("end")).alias("kept"))
        .select(F.explode("kept").alias("end"))
    )


def _search_optimal_cuts(excerpt: DataFrame, shards: int) -> DataFrame:
    """One row: the best ``cuts`` among these ends, and the ``reaches`` that show one byte less to be too little."""
    ends, capacity = F.col("ends"), F.col("capacity")

    def falls_short(tried: Column) -> Column:
        last_cut = F.aggregate(
            _make_iteration_array(shards),
            F.lit(0),
            lambda cut, _: _find_next_cut(ends, cut, tried),
        )
        return last_cut < F.size(ends) - 1

    too_little = last_true(F.lit(-1), F.element_at(ends, -1), falls_short, halvings=62)
    one_less = F.greatest(capacity - 1, F.lit(0))
    return (
        excerpt.agg(F.sort_array(F.collect_set("end")).alias("ends"))
        .withColumn("capacity", evaluate_once(too_little + 1))
        .select(
            F.transform(
                _compute_balanced_cuts(ends, capacity, shards), lambda cut: ends[cut]
            ).alias("cuts"),
            F.transform(
                _compute_greedy_cuts(ends, one_less, shards),
                lambda cut: ends[cut] + one_less,
            ).alias("reaches"),
        )
    )


def _make_iteration_array(count: int) -> Column:
    return F.array_repeat(F.lit(0), count)


def _find_next_cut(ends: Column, cut: Column, capacity: Column) -> Column:
    """Cuts are indexes into ``ends``. This is where a shard that begins at ``cut`` ends if it takes all that fits."""
    return last_at_most(ends, ends[cut] + capacity)


def _compute_greedy_cuts(ends: Column, capacity: Column, shards: int) -> Column:
    def extend(cuts: Column, _: Column) -> Column:
        return F.array_append(
            cuts, _find_next_cut(ends, F.element_at(cuts, -1), capacity)
        )

    return F.aggregate(_make_iteration_array(shards), F.lit([0]), extend)


def _compute_balanced_cuts(ends: Column, capacity: Column, shards: int) -> Column:
    """Cuts within a feasible capacity that share its slack, all of which greedy cuts would leave in the last shards.

    Each cut lies between the greedy one from the far end and the greedy one from the cut before, as near as it can
    be to an equal share of what is left.
    """

    def extend_backwards(cuts: Column, _: Column) -> Column:
        return F.array_prepend(
            cuts, last_at_most(ends, ends[cuts[0]] - capacity - 1) + 1
        )

    def extend(cuts: Column, earliest: Column) -> Column:
        previous = F.element_at(cuts, -1)
        shards_left = shards + 1 - F.size(cuts)
        aim = ends[previous] + quotient(
            F.element_at(ends, -1) - ends[previous], shards_left
        )
        nearest = let(
            last_at_most(ends, aim),
            lambda below: F.when(
                F.get(ends, below + 1) - aim < aim - ends[below], below + 1
            ).otherwise(below),
        )
        wanted = F.greatest(
            F.least(nearest, F.size(ends) - shards_left), previous + 1, earliest
        )
        return F.array_append(
            cuts, F.least(wanted, _find_next_cut(ends, previous, capacity))
        )

    earliest_cuts = F.aggregate(
        _make_iteration_array(shards - 1), F.array(F.size(ends) - 1), extend_backwards
    )
    return F.aggregate(earliest_cuts, F.lit([0]), extend)

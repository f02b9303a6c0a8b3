"""Bin packing of document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver, and its size is bounded by the sequence capacity. The resulting
plan maps the n-th piece of each length to a sequence and offset, so pieces are assigned by rank.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.expressions import quotient, unwrap, wrapped
from quotemart.llm.linear_grouping import Pattern, plan_bins
from quotemart.operators.ordering import number_rows

# The plan has a few entries per token of capacity, so this limit bounds the broadcast size.
MAX_CAPACITY = 65_536
_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    order: Sequence[str] = ("doc_id", "piece"),
    size_groups: int = 64,
) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and an ``offset`` to rows with ``length`` from 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0 and fit within the capacity. Increasing ``size_groups`` reduces
    rounding waste but increases planning time. Pieces of equal length are assigned by ``order``; those with tied or
    null sort keys still get distinct positions. A null or out-of-range length raises an error, empty input yields
    empty output, and existing ``sequence_id`` and ``offset`` columns are overwritten.

    Any long range of consecutive ids contains all packing patterns in roughly their overall proportions. Training
    in id order therefore preserves the source mixture, even when sources have different length distributions.
    """
    if not 1 <= capacity <= MAX_CAPACITY or size_groups < 1:
        raise ValueError(
            f"capacity must be from 1 to {MAX_CAPACITY}, and size_groups at least 1"
        )
    length = F.col("length").cast("bigint")
    length_or_zero = (
        F.when(length.between(1, capacity), length).otherwise(0).alias("length")
    )
    rows = pieces.select(wrapped(), length_or_zero, F.struct(*order).alias("order"))
    ranked = number_rows(rows, ["length"], ["order"]).withColumn(
        "rank", F.col("position") - 1
    )
    plan = plan_bins(
        dict(ranked.groupBy("length").count().collect()), capacity, size_groups
    )

    per_sequence = F.col("per_sequence")
    rank_in_run = F.col("rank") - F.col("first_rank")
    sequence_index = F.col("first_sequence") + quotient(rank_in_run, per_sequence)
    return unwrap(
        _join_runs(ranked, plan),
        sequence_id=_permute_by_golden_ratio(
            sequence_index, max(sum(plan.values()), 1)
        ),
        offset=F.col("first_offset") + rank_in_run % per_sequence * length,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per sequence, with ``n_tokens``, ``ids`` and their provenance.

    ``doc_ids``, ``pieces`` and ``offsets`` have one element per piece and define the attention mask boundaries.
    """
    piece = F.struct("offset", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("held"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("held.doc_id").alias("doc_ids"),
        F.col("held.piece").alias("pieces"),
        F.col("held.offset").alias("offsets"),
        F.aggregate(
            "held.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ).alias("ids"),
    )


def _permute_by_golden_ratio(index: Column, count: int) -> Column:
    """Permute indices 0 to ``count`` - 1 with a golden-ratio stride modulo ``count`` to spread them evenly."""
    stride = next(
        step
        for step in itertools.count(round(count / _GOLDEN_RATIO))
        if math.gcd(step, count) == 1
    )
    return (index.cast("decimal(18, 0)") * pow(stride, -1, count) % count).cast(
        "bigint"
    )


def _iter_plan_runs(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the plan as runs, each mapping a rank range of one length to consecutive sequences at the same offset."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, count in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def _join_runs(ranked: DataFrame, plan: Mapping[Pattern, int]) -> DataFrame:
    """Range-join pieces to plan runs by length and rank.

    Each length's ranks are bucketed into as many cells as it has runs, so a piece has about two candidate runs.
    """
    schema = pa.schema((name, pa.int64()) for name in _RUN_COLUMNS)
    table = pa.Table.from_struct_array(
        pa.array(_iter_plan_runs(plan), pa.struct(schema))
    )
    runs = ranked.sparkSession.createDataFrame(table)
    rank, first_rank, end_rank, width = map(
        F.col, ("rank", "first_rank", "end_rank", "cell_width")
    )
    widths = F.broadcast(
        runs.groupBy("length").agg(
            quotient(F.max(end_rank), F.count("*")).alias("cell_width")
        )
    )
    cells = F.sequence(quotient(first_rank, width), quotient(end_rank - 1, width))
    runs_by_cell = runs.join(widths, "length").select(
        *_RUN_COLUMNS, F.explode(cells).alias("cell")
    )
    return (
        ranked.join(widths, "length")
        .withColumn("cell", quotient(rank, width))
        .join(F.broadcast(runs_by_cell), ["length", "cell"])
        .filter((first_rank <= rank) & (rank < end_rank))
    )

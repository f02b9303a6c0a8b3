"""Helpers shared by both near-duplicate searches: exact deduplication and tiled pairwise comparison within groups.

Groups are split into tiles rather than collected in a single task, and no task emits every pair that it finds.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.expressions import quotient_up
from quotemart.operators.joins import join_lookup
from quotemart.storage.scratch import materialize

LINK_SCHEMA = "node bigint, root bigint"
# Number of possible values of the two-bit exemption mask.
_NUM_EXEMPTION_MASKS = 4


def mark_exact_duplicates(df: DataFrame, digest_columns: Sequence[str]) -> DataFrame:
    """Add each digest's minimum ``id`` as ``original`` and row count as ``copies`` to a materialized DataFrame."""
    digest_stats = df.groupBy(*digest_columns).agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    marked = join_lookup(
        df,
        materialize(digest_stats.filter(F.col("copies") > 1)),
        digest_columns,
        "left",
    )
    return marked.withColumns(
        {
            "original": F.coalesce("original", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` by joining on ``id``. Rows with a null id get a null component and are kept."""
    joined = join_lookup(df, components.withColumnRenamed("node", "id"), ["id"], "left")
    return joined.withColumns(
        {"component_id": F.coalesce("root", "id"), "kept": F.col("root").isNull()}
    ).drop("root")


def build_exemption_mask(first: Column, second: Column | None = None) -> Column:
    """Build the ``exempt`` bitmask. ``compare_in_tiles`` skips pairs whose members both meet the same condition."""
    return (
        first.cast("int") + (0 if second is None else 2 * second.cast("int"))
    ).alias("exempt")


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    tile_weight: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each pair of members in a group exactly once, skipping pairs that share an exemption bit.

    ``members`` holds materialized ``(group, id, weight, exempt)`` rows, and ``payloads`` holds the data to compare,
    keyed by ``id``. Each group is hash-partitioned into tiles with a total weight of about ``tile_weight``.
    ``compare`` receives the payloads of two tiles, or the same table object twice for comparisons within one tile.
    """
    exempt, tile = F.col("exempt"), F.col("tile")
    tile_count_exprs = {
        f"tiles_{mask}": quotient_up(
            F.sum(F.when(exempt == mask, F.col("weight")).otherwise(0)), tile_weight
        )
        for mask in range(_NUM_EXEMPTION_MASKS)
    }
    layout = members.groupBy("group").agg(
        *(count.alias(name) for name, count in tile_count_exprs.items())
    )
    tile_counts = F.array(*tile_count_exprs)

    def get_target_tiles(mask: int) -> Column:
        tile_ids = F.sequence(
            F.lit(mask),
            (tile_counts[mask] - 1) * _NUM_EXEMPTION_MASKS + mask,
            F.lit(_NUM_EXEMPTION_MASKS),
        )
        return F.when(
            (exempt.bitwiseAND(mask) == 0) & (tile_counts[mask] > 0), tile_ids
        ).otherwise(F.array())

    tile_assignments = join_lookup(members, materialize(layout), ["group"]).select(
        "group",
        "id",
        (
            F.pmod(F.xxhash64("id"), tile_counts[exempt]) * _NUM_EXEMPTION_MASKS
            + exempt
        ).alias("tile"),
        F.concat(*map(get_target_tiles, range(_NUM_EXEMPTION_MASKS))).alias("others"),
    )
    tile_pairs = tile_assignments.join(payloads, "id").withColumn(
        "other", F.explode("others")
    )
    tile_pairs = tile_pairs.select(
        "group",
        F.least(tile, "other").alias("low"),
        F.greatest(tile, "other").alias("high"),
        tile,
        *payloads.columns,
    )

    def compare_tile_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = key
        left = table.filter(pc.equal(table["tile"], low))
        return compare(
            left, left if low == high else table.filter(pc.equal(table["tile"], high))
        )

    return tile_pairs.groupBy("group", "low", "high").applyInArrow(
        compare_tile_pair, schema
    )


def build_spanning_forest(left_ids: np.ndarray, right_ids: np.ndarray) -> pa.Table:
    """Reduce the given pairs to at most one link per id while preserving connectivity."""
    ids, endpoints = np.unique(
        np.concatenate([left_ids, right_ids]), return_inverse=True
    )
    roots = find_local_roots(len(ids), *endpoints.reshape(2, -1))
    has_parent = roots != np.arange(len(ids))
    return pa.table({"node": ids[has_parent], "root": ids[roots[has_parent]]})


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each task-local node 0, 1, 2, ... to the smallest node in its connected component, using union-find."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

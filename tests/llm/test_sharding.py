"""Tests that shards are contiguous, never split a group, and minimize the maximum shard size."""

import random
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemart.llm import queries, sharding
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def run_assign_shards(spark, rows: list[tuple], num_shards: int):
    schema = pa.schema(
        [("number", pa.int64()), ("family", pa.int64()), ("bytes", pa.int64())]
    )
    df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
    )
    return sharding.assign_shards(
        with_conflicting_columns(df),
        *map(F.col, ("family", "bytes", "number")),
        num_shards,
    )


def count_required_shards(sizes: list[int], capacity: int) -> float:
    num_shards, shard_size = 1, 0
    for size in sizes:
        num_shards, shard_size = (
            (num_shards, shard_size + size)
            if shard_size + size <= capacity
            else (num_shards + 1, size)
        )
    return num_shards if max(sizes) <= capacity else float("inf")


@pytest.mark.parametrize(("shards", "hot_rows"), [(24, 0), (7, 200), (5, 1500)])
def test_minimizes_max_shard_size(spark, shards, hot_rows):
    rng = random.Random(shards)
    rows = [(row_id, row_id, int(rng.lognormvariate(6, 1.5))) for row_id in range(3000)]
    rows += [(3000 + i, 1234, 1000) for i in range(hot_rows)]
    # Coarse sampling forces this small input through as many refinement passes as a large table.
    with patch.object(sharding, "_EXCERPT_STEP", 1.0):
        assignments = collect_sorted_rows(
            run_assign_shards(spark, rows, shards),
            "shard",
            "slot",
            "family",
            "number",
            "bytes",
        )

    assert [
        (row_id, group_key, size) for *_, group_key, row_id, size in assignments
    ] == sorted(rows, key=lambda row: row[1])
    shard_sizes = Counter()
    group_sizes = Counter()
    row_counts = Counter()
    for shard, slot, group_key, _, size in assignments:
        assert slot == row_counts[shard]
        shard_sizes[shard], group_sizes[group_key], row_counts[shard] = (
            shard_sizes[shard] + size,
            group_sizes[group_key] + size,
            slot + 1,
        )
    assert len({(shard, group_key) for shard, _, group_key, *_ in assignments}) == len(
        group_sizes
    )
    assert list(shard_sizes) == list(range(shards))
    assert (
        count_required_shards(list(group_sizes.values()), max(shard_sizes.values()) - 1)
        > shards
    )


def test_spare_capacity_is_distributed_evenly_across_shards(spark):
    sharded_df = run_assign_shards(
        spark, [(row_id, row_id, 10) for row_id in range(25)], 12
    )
    assert Counter(Counter(collect_sorted_rows(sharded_df, "shard")).values()) == {
        2: 11,
        3: 1,
    }


def test_handles_nulls_duplicates_and_fewer_groups_than_shards(spark):
    rows = [
        (None, None, None),
        (None, None, None),
        (1, None, 5),
        (2, 7, -3),
        (2, 7, 4),
        (2, 7, 4),
    ]
    assert collect_sorted_rows(
        run_assign_shards(spark, rows, 4), "shard", "slot", "family"
    ) == [
        *((0, slot, None) for slot in range(3)),
        *((1, slot, 7) for slot in range(3)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_assign_shards(spark, [], 3).isEmpty()


def test_duplicate_texts_are_written_to_same_shard(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS * 2).write.parquet(f"{tmp_path}/documents.parquet")
    sharding.write_shards(
        queries.document_shards(spark, str(tmp_path)), f"{tmp_path}/shards"
    )
    assignments = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "size", "shard"
    )
    assert [size for _, size, _ in assignments] == [
        len((text or "").encode()) + 8 for text in EDGE_CASE_TEXTS * 2
    ]
    assert [row[1:] for row in assignments[: len(EDGE_CASE_TEXTS)]] == [
        row[1:] for row in assignments[len(EDGE_CASE_TEXTS) :]
    ]

"""Tests that compare the operators with brute-force results on skewed data, where one key has a third of the rows."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemart.concurrency import run_concurrently
from quotemart.operators import joins
from quotemart.operators.as_of import join_earliest_after, join_latest_before
from quotemart.operators.components import connected_components
from quotemart.operators.ordering import (
    number_rows,
    preceding_sum,
    rank_descending,
    top_per_group,
)
from quotemart.operators.skew import detect_hot_keys, repartition_small_input
from quotemart.operators.slices import add_global_row_number
from quotemart.sources.inputs import read_input
from tests.support import get_query_plan, collect_sorted_rows

LARGE_ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    columns = {
        "id": range(600),
        "key": [
            rng.choice(["hot"] * 20 + list("abc") * 7 + list("defghijklmnopqrstuv"))
            for _ in range(600)
        ],
        "value": [rng.choice([None, 5, 5, 5, rng.randint(0, 20)]) for _ in range(600)],
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def flooded(spark):
    """A skewed DataFrame in which identical rows for key 0 and for the null key each make up a third of the data."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, LARGE_ROW_COUNT, numPartitions=24).select(key.alias("key"))


def get_max_partition_row_count(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("as_if_large")
class TestGroupsThatSpanTasks:
    def test_global_row_number(self, rows):
        expected = rows.withColumn(
            "position", F.row_number().over(Window.orderBy("value", "id"))
        )
        assert collect_sorted_rows(
            add_global_row_number(rows, ["value", "id"])
        ) == collect_sorted_rows(expected)

    def test_row_number_per_group(self, rows):
        window = Window.partitionBy("key")
        position = F.row_number().over(window.orderBy(F.desc("value"), "id"))
        expected = rows.withColumns(
            {"position": position, "group_size": F.count("*").over(window)}
        )
        assert collect_sorted_rows(
            number_rows(rows, ["key"], [F.desc("value"), "id"])
        ) == collect_sorted_rows(expected)

    def test_ties_share_a_rank(self, rows):
        rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
        expected = rows.withColumn("rank", F.when(F.col("value").isNotNull(), rank))
        assert collect_sorted_rows(
            rank_descending(rows, ["key"], "value", "id")
        ) == collect_sorted_rows(expected)

    def test_running_sums(self, rows):
        input_rows = collect_sorted_rows(rows)
        expected = [
            (
                *row,
                sum(
                    value or 0
                    for row_id, key, value in input_rows
                    if key == row[1] and row_id < row[0]
                ),
            )
            for row in input_rows
        ]
        assert (
            collect_sorted_rows(
                preceding_sum(rows, ["key"], ["id"], F.col("value"), "total")
            )
            == expected
        )

    @pytest.mark.parametrize("n", [2, 5_000])
    def test_top_n_per_group_with_small_and_large_limits(self, rows, n):
        expected = rows.withColumn(
            "position", F.row_number().over(Window.partitionBy("key").orderBy("id"))
        )
        assert collect_sorted_rows(
            top_per_group(rows, ["key"], ["id"], n)
        ) == collect_sorted_rows(expected.filter(F.col("position") <= n))

    @pytest.mark.parametrize(
        ("join", "fits", "best"),
        [
            (join_latest_before, lambda right_ts, left_ts: right_ts <= left_ts, max),
            (join_earliest_after, lambda right_ts, left_ts: right_ts > left_ts, min),
        ],
    )
    def test_as_of_joins(self, rows, join, fits, best):
        left_df = rows.dropna().withColumn("key", F.nullif("key", F.lit("a")))
        right_df = left_df.filter("id % 3 = 0").withColumnRenamed("id", "candidate")
        right_rows = collect_sorted_rows(right_df.dropna())

        def find_expected_match(key, left_ts):
            return best(
                [
                    (right_ts, right_id)
                    for right_id, right_key, right_ts in right_rows
                    if right_key == key and fits(right_ts, left_ts)
                ],
                default=(0, None),
            )[1]

        joined_df = join(left_df, right_df, ["key"], "value", "id").select(
            "id", "match.candidate"
        )
        assert collect_sorted_rows(joined_df) == [
            (row_id, find_expected_match(key, left_ts))
            for row_id, key, left_ts in collect_sorted_rows(left_df)
        ]

    def test_connected_components_of_shuffled_chain_and_star_graphs(self, spark):
        chain = random.Random(5).sample(range(40), 40)
        edges = [
            *itertools.pairwise(chain),
            *((199, leaf) for leaf in range(100, 130)),
            (7, 7),
            (500, 500),
        ]
        edges_df = spark.createDataFrame(
            pa.table(list(zip(*edges, strict=True)), ["a", "b"])
        )
        expected = [(node, 0) for node in range(1, 40)] + [
            (node, 100) for node in (*range(101, 130), 199)
        ]
        assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == expected


def test_detect_hot_keys_returns_only_skewed_keys(flooded):
    assert set(detect_hot_keys(flooded, F.col("key"))) == {0, None}


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_identical_hot_key_rows_across_partitions(
    spark, flooded
):
    lookup_df = spark.range(LARGE_ROW_COUNT).select(
        F.col("id").cast("int").alias("key"), F.lit("x").alias("label")
    )
    joined_df = joins.salted_join(flooded, lookup_df, ["key"], "left")
    assert joined_df.agg(F.count("*"), F.count("label")).first() == (
        LARGE_ROW_COUNT,
        2 * LARGE_ROW_COUNT // 3,
    )
    assert get_max_partition_row_count(joined_df) < LARGE_ROW_COUNT // 3


@pytest.mark.usefixtures("as_if_large")
def test_running_sum_over_single_group_has_balanced_partitions(spark):
    summed_df = preceding_sum(
        spark.range(LARGE_ROW_COUNT).withColumn("key", F.lit(1)),
        ["key"],
        ["id"],
        F.lit(1),
        "total",
    )
    assert get_max_partition_row_count(
        summed_df.filter(F.col("total") == F.col("id"))
    ) == pytest.approx(LARGE_ROW_COUNT / 5, rel=0.3)


def test_lookup_is_broadcast_only_within_size_threshold(spark, flooded):
    def make_lookup_df(text_bytes):
        return spark.range(1_000).select(
            F.col("id").alias("key"), F.rpad("id", text_bytes, "x").alias("label")
        )

    assert "BroadcastHashJoin" in get_query_plan(
        joins.join_lookup(flooded, make_lookup_df(10), ["key"])
    )
    assert "Broadcast" not in get_query_plan(
        joins.join_lookup(flooded, make_lookup_df(100_000), ["key"])
    )


def test_input_is_repartitioned_only_when_read_from_few_files(
    spark, sample_dir, tmp_path
):
    repartitioned_df = repartition_small_input(
        read_input(spark, sample_dir, "market_payloads")
    )
    repartitioned_df.write.parquet(str(tmp_path / "files"))
    assert "Exchange" in get_query_plan(repartitioned_df)
    assert "Exchange" not in get_query_plan(
        repartition_small_input(spark.read.parquet(str(tmp_path / "files")))
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(7).count())
        )
    assert counts == [7]

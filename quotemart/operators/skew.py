"""Helpers for balancing tasks when a table has skewed keys or consists of a few large files."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hot keys are detected from a sample. Sampling affects only partitioning, never which rows are processed.
SAMPLE_SHARE = 0.01
MIN_HOT_ROWS = 10_000
_SHARES_PER_TASK = 4


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(df: DataFrame, key: Column) -> dict[object, int]:
    """Map each ``key`` value that exceeds a quarter of an average partition to the number of buckets to split it into.

    This threshold limits the result to fewer than four hot keys per shuffle partition.
    """
    num_buckets = _SHARES_PER_TASK * shuffle_partitions(df)
    sample = df.select(key.alias("key")).sample(SAMPLE_SHARE, seed=0)
    counts = sample.rollup("key").agg(
        F.count("*").alias("rows"), F.grouping("key").alias("is_total")
    )
    frequent_keys = counts.filter(F.col("rows") >= MIN_HOT_ROWS * SAMPLE_SHARE)
    total, *top_keys = frequent_keys.orderBy(F.desc("is_total"), F.desc("rows")).take(
        num_buckets
    ) or [None]
    hot_key_counts = {
        row.key: row.rows for row in top_keys if row.rows * num_buckets > total.rows
    }
    total_hot_rows = sum(hot_key_counts.values())
    return {
        value: math.ceil(num_buckets * count / total_hot_rows)
        for value, count in hot_key_counts.items()
    }


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the total source size, as a single number regardless of file count."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores if it has fewer files than cores, before expensive per-row work.

    A row group is read by a single task and can contain thousands of documents to parse. A large input
    already has a split for every core, so its files are not counted.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df)
        >= num_cores * df.sparkSession._jconf.filesMaxPartitionBytes()
    ):
        return df
    return df if len(df._jdf.inputFiles()) >= num_cores else df.repartition(num_cores)

"""Test that exactly the pairs within a sorted window are compared, regardless of partition and batch boundaries."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemart.llm.neighbours import compare_neighbours
from tests.support import collect_sorted_rows

ROWS, WINDOW = 120, 5


@pytest.mark.parametrize(
    ("slices", "batch_rows"), [(1, 1000), (3, 13), (16, 3), (60, 1000)]
)
def test_compares_all_pairs_within_window_without_crossing_groups(
    spark, slices, batch_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", slices)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    window = WINDOW

    def find_pairs_within_window(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        positions = block["position"].to_numpy()
        distances = np.subtract.outer(positions, positions)
        later, earlier = np.nonzero((distances > 0) & (distances <= window))
        return pa.table({"earlier": ids[earlier], "later": ids[later]})

    groups = ["hot"] * 80 + ["lone"] + ["pair"] * 2 + ["rest"] * 37
    df = session.range(ROWS).withColumn("group", F.lit(groups)[F.col("id")])
    pairs = compare_neighbours(
        df,
        ["group"],
        ["id"],
        window,
        find_pairs_within_window,
        "earlier bigint, later bigint",
    )
    assert collect_sorted_rows(pairs.distinct()) == [
        (earlier, later)
        for earlier in range(ROWS)
        for later in range(earlier + 1, min(earlier + window + 1, ROWS))
        if groups[earlier] == groups[later]
    ]

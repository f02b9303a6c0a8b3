"""Helpers for writing micro-batches to a warehouse and replaying a table as a stream."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemart.operators.skew import repartition_small_input
from quotemart.storage.scratch import unique_folder_path, materialize, scratch_scope
from quotemart.storage.warehouse import Warehouse

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, str | bool]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


def start_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame, Warehouse], object],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each non-empty micro-batch, resuming from the named checkpoint.

    Each batch is materialized first, so stateful operators run exactly once no matter how often it is read.
    This also lets the handler use the warehouse's session, with adaptive query execution, instead of the stream's.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            materialized_df = materialize(batch_df, warehouse.spark)
            if not materialized_df.isEmpty():
                batch_handler(materialized_df, warehouse)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation", f"{warehouse.location}/{checkpoint_name}.checkpoint"
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(
    df: DataFrame, arrival_column: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Write ``df`` to a landing directory in roughly equal batches, ordered by the ``arrival_column`` timestamp.

    After each batch, yield a file stream over the directory with the schema of ``df``. Running a job to
    completion on each yielded stream therefore restarts it from its checkpoint between batches.
    """
    spark = df.sparkSession
    landing_dir = unique_folder_path(spark, "landing")
    fractions = [
        batch_number / num_batches for batch_number in range(1, num_batches + 1)
    ]
    quantiles = (
        df.agg(
            F.percentile_approx(F.unix_micros(arrival_column), fractions, accuracy=100)
        ).first()[0]
        or []
    )
    boundaries = [
        F.timestamp_micros(F.lit(quantile)) for quantile in sorted(set(quantiles))[:-1]
    ]
    for lower_bound, upper_bound in zip(
        [None, *boundaries], [*boundaries, None], strict=True
    ):
        batch_df = (
            df
            if lower_bound is None
            else df.filter(F.col(arrival_column) > lower_bound)
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(F.col(arrival_column) <= upper_bound)
        )
        repartition_small_input(batch_df).write.parquet(landing_dir, mode="append")
        yield spark.readStream.schema(df.schema).parquet(landing_dir)

"""SparkSession factories with the settings the jobs are tuned for.

Results do not depend on these settings, so the library also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

_COMMON_SETTINGS = {
    "spark.app.name": "quotemart",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this type has statistics, so filters on load timestamps can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load runs many short jobs, and streaming repeats them every micro-batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_CLUSTER_SETTINGS = {
    # Streaming state grows with the number of coins, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing local directories on the driver is faster than starting a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Without its native library, Hadoop spawns a process for every local file, including checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session for a job launched by ``spark-submit``, which supplies the master and resources."""
    return _build_session(_CLUSTER_SETTINGS | dict(settings or {}))


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, configured so that small inputs still use every core."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _build_session(_LOCAL_SETTINGS | parallelism_settings | dict(settings or {}))


def _build_session(settings: dict[str, str]) -> SparkSession:
    return SparkSession.builder.config(map=_COMMON_SETTINGS | settings).getOrCreate()

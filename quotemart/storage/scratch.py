"""Intermediate tables in the folder that ``spark.checkpoint.dir`` names, where they outlive any executor."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from quotemart.storage.files import OwnedFolder, qualify_path

_active_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "quotemart_scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotemart-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root for output that must persist after the application exits."""
    return qualify_path(
        spark, OwnedFolder(spark, shared_root(spark), f"quotemart-{label}").path
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, using the ``spark`` session if given.

    This truncates the lineage, freezes nondeterministic results and gives the planner accurate size statistics.
    The files are deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    spark = spark or rows.sparkSession
    scratch_dir = OwnedFolder(spark, shared_root(spark), "quotemart-scratch")
    rows.write.parquet(scratch_dir.path)
    scope = _active_scope.get()
    if scope is None:
        scratch_dir.remove_at_exit()
    else:
        scope.append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so long-running jobs do not accumulate scratch files."""
    scratch_dirs: list[OwnedFolder] = []
    token = _active_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` in the caller's scope and delete its intermediate scratch files."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(materialize, compute())

"""Checkpointed loads that can resume after a failure at any point.

Each step is checkpointed per run date after its write, and a restart skips checkpointed steps. Steps are
idempotent, so one interrupted before its checkpoint is rerun without creating duplicate keys or facts.
"""

import logging
import time
from collections.abc import Callable, Collection
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.functions.calendar import is_in_dates
from quotemart.operators.latest import filter_quotes_with_keys
from quotemart.plans.dimensions import add_assets, add_dates
from quotemart.plans.facts import replace_facts
from quotemart.schemas import DATE, STRING, TIMESTAMP, required
from quotemart.storage.scratch import scratch_scope
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse

FINISHED_STEPS = TableSpec(
    "finished_steps",
    StructType(required(run_date=DATE, step=STRING, insert_ts=TIMESTAMP)),
)

_LOAD_STEPS = {"assets": add_assets, "dates": add_dates, "facts": replace_facts}
_log = logging.getLogger(__name__)

# Called with (step, "written") and then (step, "recorded"). Raising an exception aborts the attempt.
ProgressListener = Callable[[str, str], None]


def load_resumably(
    stage: DataFrame,
    warehouse: Warehouse,
    run_dates: Collection[date],
    retries: int = 1,
    retry_delay: timedelta = timedelta(0),
    on_progress: ProgressListener = lambda step, milestone: None,
) -> None:
    """Run the asset upsert, date upsert and fact load for ``run_dates``, skipping completed steps.

    A failed attempt is retried up to ``retries`` times, each time using only the persisted state.
    """
    for retries_left in range(retries, -1, -1):
        try:
            with scratch_scope():
                _run_pending_steps(
                    stage,
                    Warehouse(warehouse.spark, warehouse.database),
                    run_dates,
                    on_progress,
                )
            return
        except Exception as error:
            if not retries_left:
                raise
            _log.warning("the load stopped and will be resumed: %s", error)
            time.sleep(retry_delay.total_seconds())


def fail_once_at(step: str, milestone: str) -> ProgressListener:
    """Return a fault-injection listener that raises the first time ``step`` reaches ``milestone``."""
    pending_failures = {(step, milestone)}

    def listener(*event: str) -> None:
        if event in pending_failures:
            pending_failures.clear()
            raise InterruptedError(f"drill: stopped when {step} were {milestone}")

    return listener


def _run_pending_steps(
    stage: DataFrame,
    warehouse: Warehouse,
    run_dates: Collection[date],
    on_progress: ProgressListener,
) -> None:
    checkpoint_table = warehouse.table(FINISHED_STEPS)
    checkpoints = checkpoint_table.read().filter(is_in_dates("run_date", run_dates))
    completed = {
        (row.step, row.run_date)
        for row in checkpoints.select("step", "run_date").collect()
    }
    for step, run_step in _LOAD_STEPS.items():
        pending_dates = [
            run_date for run_date in run_dates if (step, run_date) not in completed
        ]
        if not pending_dates:
            continue
        run_step(
            filter_quotes_with_keys(stage).filter(
                is_in_dates("snapshot_date", pending_dates)
            ),
            warehouse,
        )
        on_progress(step, "written")
        new_checkpoints = warehouse.spark.createDataFrame(
            pa.table({"run_date": pending_dates})
        )
        checkpoint_table.append(new_checkpoints.withColumn("step", F.lit(step)))
        on_progress(step, "recorded")

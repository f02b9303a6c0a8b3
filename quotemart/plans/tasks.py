"""Run the daily job as four tasks with retries, a persistent attempt log and failure notices.

Each task processes its pending dates in one batch, reading the previous task's stored output. Tasks are idempotent,
so they can safely fail at any point. Retries run one date at a time, so a persistent failure blocks only that date.
"""

import functools
import time
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.functions.calendar import is_in_dates
from quotemart.operators.latest import filter_quotes_with_keys
from quotemart.plans.daily import fetch_snapshots
from quotemart.plans.dimensions import upsert_assets_and_dates
from quotemart.plans.facts import replace_facts
from quotemart.plans.staging import load_uploads
from quotemart.schemas import BIGINT, DATE, STRING, TIMESTAMP, optional, required
from quotemart.sources.exports import DEFAULT_DESTINATION, read_files
from quotemart.sources.listings import DEFAULT_CURRENCY
from quotemart.sources.snapshots import read_snapshots
from quotemart.storage.files import make_folder
from quotemart.storage.scratch import scratch_scope
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse

TASKS = ("fetch_and_upload", "load_raw_stage", "upsert_dimensions", "load_fact_table")
DEFAULT_RETRY_DELAY = timedelta(minutes=5)

_ATTEMPT_SCHEMA = StructType(
    required(
        run_date=DATE, task=STRING, attempt=BIGINT, state=STRING, insert_ts=TIMESTAMP
    )
    + optional(error=STRING)
)
# An attempt is recorded as "running" and then, unless the application crashes, as "success" or "failed".
TASK_ATTEMPTS = TableSpec("task_attempts", _ATTEMPT_SCHEMA)
FAILURE_NOTICES = TableSpec("failure_notices", _ATTEMPT_SCHEMA)

# Called per task and date after the write, before success is recorded. Raising an exception fails that attempt.
WriteListener = Callable[[str, date], None]


@dataclass(frozen=True)
class DailyJob:
    """The job's input, paths and settings. Each entry in ``TASKS`` names a method that returns its completed dates."""

    payloads: DataFrame
    warehouse: Warehouse
    lake: str
    currency: str = DEFAULT_CURRENCY
    top_n: int | None = None

    @property
    def snapshot_folder(self) -> str:
        return f"{self.lake}/{DEFAULT_DESTINATION}"

    def fetch_and_upload(self, dates: Collection[date]) -> Collection[date]:
        """Export the listings to the data lake. Dates with no valid items are omitted from the result."""
        return fetch_snapshots(
            self.payloads, self.snapshot_folder, self.top_n, self.currency, dates
        )

    def load_raw_stage(self, dates: Collection[date]) -> Collection[date]:
        """Sync the staging table with the data lake objects for ``dates``."""
        load_uploads(
            read_files(
                self.warehouse.spark, self.lake, f"{DEFAULT_DESTINATION}*", dates
            ),
            self.warehouse,
        )
        return dates

    def upsert_dimensions(self, dates: Collection[date]) -> Collection[date]:
        """Insert staged coins and dates that are missing from the dimensions."""
        upsert_assets_and_dates(
            filter_quotes_with_keys(self.warehouse.stage.read(dates)), self.warehouse
        )
        return dates

    def load_fact_table(self, dates: Collection[date]) -> Collection[date]:
        """Replace the facts for ``dates`` with their staged quotes."""
        replace_facts(self.warehouse.stage.read(dates), self.warehouse)
        return dates


def run_with_retries(
    job: DailyJob,
    run_dates: Collection[date],
    retries: int = 1,
    retry_delay: timedelta = DEFAULT_RETRY_DELAY,
    on_written: WriteListener = lambda task, run_date: None,
) -> list[date]:
    """Run the tasks that have not yet succeeded for each date, retrying failures, and return the dates that failed."""
    history = (
        job.warehouse.table(TASK_ATTEMPTS)
        .read()
        .filter(is_in_dates("run_date", run_dates))
        .collect()
    )
    completed = {
        (entry.task, entry.run_date) for entry in history if entry.state == "success"
    }
    active_dates = set(run_dates)
    for task in TASKS:
        attempts = Counter(
            entry.run_date
            for entry in history
            if (entry.task, entry.state) == (task, "running")
        )
        pending_dates = sorted(
            run_date for run_date in active_dates if (task, run_date) not in completed
        )
        errors = (
            _run_attempt(job, task, pending_dates, attempts, on_written)
            if pending_dates
            else {}
        )
        for _ in range(retries):
            if errors:
                time.sleep(retry_delay.total_seconds())
            for run_date in sorted(errors):
                del errors[run_date]
                errors |= _run_attempt(job, task, [run_date], attempts, on_written)
        if errors:
            _record_attempts(
                job.warehouse,
                FAILURE_NOTICES,
                task,
                attempts,
                dict.fromkeys(errors, "failed"),
                errors,
            )
        active_dates -= errors.keys()
    return sorted(set(run_dates) - active_dates)


def fail_once_after_write(
    failure_points: Collection[tuple[str, date]],
) -> WriteListener:
    """Return a fault-injection listener that raises after the first write for each given (task, date) pair."""
    pending_failures = set(failure_points)

    def listener(task: str, run_date: date) -> None:
        if (task, run_date) in pending_failures:
            pending_failures.remove((task, run_date))
            raise InterruptedError(f"drill: {task} broke after writing {run_date}")

    return listener


def task_report(job: DailyJob) -> DataFrame:
    """Return the final ``state``, ``attempts`` and ``stored_rows`` for each logged date and task.

    Depending on the task, ``stored_rows`` counts CSV records, staged rows, dimension rows (for the date and the
    coins first staged on it), or facts. A task that never started is reported as ``upstream_failed``.
    """
    warehouse = job.warehouse
    spark = job.warehouse.spark
    make_folder(spark, job.snapshot_folder)
    first_staged = (
        warehouse.stage.read()
        .groupBy("coin_id")
        .agg(F.min("snapshot_date").alias("snapshot_date"))
    )
    new_assets = (
        warehouse.asset_dim.read().join(first_staged, "coin_id").select("snapshot_date")
    )
    dimension_rows = new_assets.union(warehouse.date_dim.read().select("date"))
    outputs = (
        read_snapshots(spark, job.snapshot_folder),
        warehouse.stage.read(),
        dimension_rows,
        warehouse.fact.read(),
    )
    tagged_outputs = [
        df.select(F.col("snapshot_date").alias("run_date"), F.lit(task).alias("task"))
        for task, df in zip(TASKS, outputs, strict=True)
    ]
    join_keys = ["run_date", "task"]
    attempt_log = warehouse.table(TASK_ATTEMPTS).read()
    row_counts = (
        functools.reduce(DataFrame.union, tagged_outputs)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("stored_rows"))
    )
    last_state = F.max_by("state", F.struct("attempt", F.col("state") != "running"))
    outcomes = attempt_log.groupBy(*join_keys).agg(
        last_state.alias("state"), F.max("attempt").alias("attempts")
    )
    expected_tasks = (
        attempt_log.select("run_date")
        .distinct()
        .withColumn("task", F.explode(F.lit(list(TASKS))))
    )
    report = expected_tasks.join(outcomes, join_keys, "left").join(
        row_counts, join_keys, "left"
    )
    return report.fillna({"state": "upstream_failed", "attempts": 0, "stored_rows": 0})


def _run_attempt(
    job: DailyJob,
    task: str,
    dates: list[date],
    attempts: Counter[date],
    on_written: WriteListener,
) -> dict[date, str]:
    """Run and log one task attempt, and return the error message for each failed date."""
    attempts.update(dates)
    _record_attempts(
        job.warehouse,
        TASK_ATTEMPTS,
        task,
        attempts,
        dict.fromkeys(dates, "running"),
        {},
    )
    try:
        with scratch_scope():
            written_dates = getattr(job, task)(dates)
        errors = {
            run_date: f"no usable {job.currency} item"
            for run_date in dates
            if run_date not in written_dates
        }
    except Exception as error:
        written_dates, errors = [], dict.fromkeys(
            dates, f"{type(error).__name__}: {error}"
        )
    for run_date in written_dates:
        try:
            on_written(task, run_date)
        except Exception as error:
            errors[run_date] = f"{type(error).__name__}: {error}"
    states = {
        run_date: "failed" if run_date in errors else "success" for run_date in dates
    }
    _record_attempts(job.warehouse, TASK_ATTEMPTS, task, attempts, states, errors)
    return errors


def _record_attempts(
    warehouse: Warehouse,
    spec: TableSpec,
    task: str,
    attempts: Mapping[date, int],
    states: Mapping[date, str],
    errors: Mapping[date, str],
) -> None:
    entries = {
        "run_date": list(states),
        "attempt": [attempts[run_date] for run_date in states],
        "state": list(states.values()),
        "error": pa.array(map(errors.get, states), pa.string()),
    }
    warehouse.table(spec).append(
        warehouse.spark.createDataFrame(pa.table(entries)).withColumn(
            "task", F.lit(task)
        )
    )

"""Run a job's independent steps concurrently so that small steps do not leave the cluster idle."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that write to different tables in a thread pool and return their results in order.

    Each step inherits the caller's job group and scratch scope. Exceptions propagate only after all steps finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]

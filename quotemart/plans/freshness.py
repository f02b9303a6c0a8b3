"""Detect stale dates in tables derived from the fact table by comparing per-date fingerprints."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemart.functions.calendar import is_in_dates
from quotemart.schemas import BIGINT, DATE, required
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse

_FINGERPRINTS = StructType(
    required(snapshot_date=DATE, fact_rows=BIGINT, checksum=BIGINT)
)
_CHECKSUM_RANGE = 2**24


@contextmanager
def refreshing(
    sources: DataFrame,
    warehouse: Warehouse,
    record: str,
    since: date | None = None,
    full: bool = False,
) -> Iterator[list[date]]:
    """Yield the dates whose ``sources`` rows were inserted, updated or deleted since the last refresh.

    Fingerprints are saved to the state table named by ``record`` only if the block succeeds. ``since`` limits the
    scan to partitions on or after that date, and ``full`` also includes unchanged dates.
    """
    state_table = warehouse.table(TableSpec(record, _FINGERPRINTS))
    date_filter = F.lit(True) if since is None else F.col("snapshot_date") >= since
    checksum = F.sum(F.pmod(F.xxhash64(*sources.columns), _CHECKSUM_RANGE)).alias(
        "checksum"
    )
    with scratch_scope():
        current = (
            sources.filter(date_filter)
            .groupBy("snapshot_date")
            .agg(F.count("*").alias("fact_rows"), checksum)
        )
        current, previous = materialize(current), state_table.read().filter(date_filter)
        changed = (
            current.union(previous)
            if full
            else current.exceptAll(previous).union(previous.exceptAll(current))
        )
        stale_dates = sorted({row.snapshot_date for row in changed.collect()})
        yield stale_dates
        if stale_dates:
            is_stale = is_in_dates("snapshot_date", stale_dates)
            with state_table.rewriting() as stored:
                state_table.overwrite(
                    stored.filter(~is_stale).unionByName(current.filter(is_stale))
                )

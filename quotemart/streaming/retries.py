"""Match each failed fetch to its first successful retry.

A stream-stream join would match every failure for a page to every success, and could not finalize failures
still pending when the stream ends. Instead, the last few minutes of responses are buffered in a small state table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotemart.functions.calendar import micros_between
from quotemart.operators.as_of import join_earliest_after
from quotemart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    STRING,
    TIMESTAMP,
    optional,
    required,
)
from quotemart.sources.listings import succeeded
from quotemart.storage.scratch import materialize, scratch_scope
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import Warehouse
from quotemart.streaming.batches import AVAILABLE_NOW, Trigger, start_sink

_REQUEST = required(payload_id=BIGINT, run_date=DATE, vs_currency=STRING, page=INT)
RETRY_OUTCOMES = TableSpec(
    "retry_outcomes",
    StructType(_REQUEST + optional(retry_payload_id=BIGINT)),
    partition_by="run_date",
)
RECENT_RESPONSES = TableSpec(
    "recent_responses",
    StructType(_REQUEST + required(fetched_at=TIMESTAMP, succeeded=BOOLEAN)),
)

RETRY_DELAY = timedelta(minutes=5)
_WAIT_MICROS = 2 * RETRY_DELAY // timedelta(microseconds=1)
_PAGE_KEY = ("run_date", "vs_currency", "page")


def start_retry_matching(
    payloads: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Match each failed response to the first success for its page within twice the retry delay, or to null.

    Responses must arrive in ``fetched_at`` order. Each outcome is written once, after event time passes the end
    of the retry window. Call ``finalize_pending_failures`` to write those still pending when the stream ends.
    """
    responses = payloads.withColumn("succeeded", succeeded()).select(
        *RECENT_RESPONSES.schema.fieldNames()
    )
    return [
        start_sink(responses, warehouse, RETRY_OUTCOMES.name, match_retries, trigger)
    ]


def match_retries(arrivals: DataFrame, warehouse: Warehouse) -> None:
    """Finalize failures whose retry window expires in this batch and buffer the unexpired responses."""
    state_table = warehouse.table(RECENT_RESPONSES)
    responses = materialize(state_table.read().unionByName(arrivals).distinct())
    max_event_micros = responses.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    is_pending = F.unix_micros("fetched_at") + _WAIT_MICROS >= max_event_micros
    _record_outcomes(responses.filter(F.col("succeeded") | ~is_pending), warehouse)
    with state_table.rewriting():
        state_table.overwrite(responses.filter(is_pending))


def finalize_pending_failures(warehouse: Warehouse) -> None:
    """Write outcomes for all pending failures. Call only when no more responses will arrive."""
    with scratch_scope():
        _record_outcomes(warehouse.table(RECENT_RESPONSES).read(), warehouse)


def _record_outcomes(responses: DataFrame, warehouse: Warehouse) -> None:
    successes = responses.filter("succeeded").select(
        *_PAGE_KEY, "fetched_at", "payload_id"
    )
    matched = join_earliest_after(
        responses.filter(~F.col("succeeded")),
        successes,
        _PAGE_KEY,
        "fetched_at",
        "payload_id",
    )
    in_retry_window = micros_between("fetched_at", "match.fetched_at") <= _WAIT_MICROS
    outcomes = matched.withColumn(
        "retry_payload_id", F.when(in_retry_window, F.col("match.payload_id"))
    )
    warehouse.table(RETRY_OUTCOMES).append_new(outcomes, ["payload_id"])

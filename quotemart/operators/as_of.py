"""As-of joins that match each event to the nearest candidate in time with the same join key.

Both sides are unioned into one timeline per key and candidates are filled forward or backward, so cost scales with
the sum of the input sizes rather than their product. A hot key's timeline is split across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.ordering import preceding_max, preceding_min

_CANDIDATE_COLUMN = "_candidate"


def join_latest_before(
    events: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    time: str,
    event_id: str,
) -> DataFrame:
    """Add a ``match`` column with the latest candidate at or before the event time, or null if there is none.

    ``match`` is a struct of the candidate's time and other non-key columns. Ties resolve to the largest struct.
    """
    order_by = [F.asc(time), F.asc_nulls_first(event_id), _CANDIDATE_COLUMN]
    matched = preceding_max(
        _build_timeline(events, candidates, key, time),
        key,
        order_by,
        F.col(_CANDIDATE_COLUMN),
        "match",
    )
    return matched.filter(F.col(_CANDIDATE_COLUMN).isNull()).drop(_CANDIDATE_COLUMN)


def join_earliest_after(
    events: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    time: str,
    event_id: str,
) -> DataFrame:
    """Add a ``match`` column with the earliest candidate strictly after the event time, or null if there is none.

    ``match`` is a struct of the candidate's time and other non-key columns. Ties resolve to the smallest struct.
    """
    order_by = [F.desc(time), F.asc_nulls_last(event_id), _CANDIDATE_COLUMN]
    matched = preceding_min(
        _build_timeline(events, candidates, key, time),
        key,
        order_by,
        F.col(_CANDIDATE_COLUMN),
        "match",
    )
    return matched.filter(F.col(_CANDIDATE_COLUMN).isNull()).drop(_CANDIDATE_COLUMN)


def _build_timeline(
    events: DataFrame, candidates: DataFrame, key: Sequence[str], time: str
) -> DataFrame:
    payload_cols = [name for name in candidates.columns if name not in (*key, time)]
    packed = candidates.dropna(subset=list(key)).select(
        *key, time, F.struct(time, *payload_cols).alias(_CANDIDATE_COLUMN)
    )
    return events.unionByName(packed, allowMissingColumns=True)

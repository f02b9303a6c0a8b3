"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotemart.operators.skew import detect_hot_keys

# Broadcast size limit, in bytes of uncompressed rows.
_MAX_BROADCAST_BYTES = 64 * 1024**2
_BYTES_PER_FIELD = 16
_SALT_COLUMN = "_salt"


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join to a flat-schema lookup table that grows with the data, such as a dimension.

    The lookup's size is estimated first, and a small lookup is broadcast to avoid shuffling ``df``. If it is too
    large, or broadcasts are disabled for the session, the join is salted. Either side may be read twice, so
    ``materialize`` inputs that are expensive to compute.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and _estimate_size_bytes(lookup) <= _MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key (including null) in proportion to its row count.

    AQE skew handling does not apply when the lookup is aggregated on the join key. Only lookup rows with
    hot keys are replicated. The salt includes the input partition ID, so duplicate rows are distributed
    too, and it is deterministic, so a retried task sends each row to the same partition.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in join_keys)
    )
    hot_keys = detect_hot_keys(df, key_hash)
    if not hot_keys:
        return df.join(lookup.hint("merge"), list(join_keys), how)
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    num_buckets = F.when(
        key_hash.isin(list(hot_keys)), buckets_by_key[key_hash]
    ).otherwise(1)
    salted_df = df.withColumn(
        _SALT_COLUMN, F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_buckets)
    )
    salted_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(
        salted_lookup.hint("merge"), [*join_keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def broadcast_join_by_date(
    df: DataFrame, daily_metrics: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join a few metrics per snapshot date. Their size is bounded by the number of dates."""
    return df.join(F.broadcast(daily_metrics), "snapshot_date", how)


def build_membership_lookup(df: DataFrame, column: str, flag_col: str) -> DataFrame:
    """Return the column's distinct values with ``flag_col`` true, to test membership by left join without fan-out."""
    return df.select(column).distinct().withColumn(flag_col, F.lit(True))


def without(df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using a null-safe anti join."""
    other_keys = other_df.select(*join_keys).toDF(
        *(f"_other_{name}" for name in join_keys)
    )
    return df.join(
        other_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in join_keys],
        "left_anti",
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_count, *string_bytes = df.agg(
        F.count("*"), *(F.sum(F.octet_length(name)) for name in string_cols)
    ).first()
    return row_count * len(df.columns) * _BYTES_PER_FIELD + sum(
        filter(None, string_bytes)
    )

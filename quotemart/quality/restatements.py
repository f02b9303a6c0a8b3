"""Restatements of the daily total market cap caused by re-runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import is_positive
from quotemart.operators.joins import join_lookup
from quotemart.operators.ordering import number_rows, preceding_max, preceding_min
from quotemart.operators.series import ASSET_DAY_KEY
from quotemart.storage.scratch import materialize

_BLOCK_KEY = ["snapshot_date", "level", "block"]


def cap_revisions(fact: DataFrame) -> DataFrame:
    """Return point-in-time market cap totals per date and insert time, with each load numbered as a ``revision``.

    Each asset contributes its latest finite, positive cap as of that revision. Of these ``assets``, ``added``
    counts those with no cap at the previous revision and ``restated`` counts those whose cap changed.

    A running sum of deltas would lose small caps to rounding next to a huge cap that is later corrected. Instead,
    each cap is added to the few segment tree blocks (of 1, 2, 4, ... revisions) that cover its validity range,
    and each revision sums the blocks that contain it.
    """
    load_key = ["snapshot_date", "insert_ts"]
    loads = number_rows(
        fact.select(*load_key).distinct(), ["snapshot_date"], ["insert_ts"]
    )
    revisions = materialize(loads.withColumnRenamed("position", "revision"))
    valid_facts = fact.filter(is_positive("market_cap_usd"))
    caps = valid_facts.groupBy("asset_key", *load_key).agg(
        F.max("market_cap_usd").alias("cap")
    )
    versions = materialize(join_lookup(caps, revisions, load_key))
    versions = preceding_max(
        versions, ASSET_DAY_KEY, ["revision"], F.struct("revision", "cap"), "earlier"
    )
    versions = materialize(
        preceding_min(
            versions,
            ASSET_DAY_KEY,
            [F.desc("revision")],
            F.col("revision"),
            "replaced_at",
        )
    )

    change_counts = versions.groupBy("snapshot_date", "revision").agg(
        F.count_if(F.isnull("earlier")).alias("added"),
        F.count_if(F.col("earlier.cap") != F.col("cap")).alias("restated"),
    )
    validity_blocks = _blocks_between(
        F.col("revision"), F.coalesce("replaced_at", F.col("group_size") + 1)
    )
    block_totals = (
        versions.select("snapshot_date", "cap", F.inline(validity_blocks))
        .groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("assets"), F.sum("cap").alias("cap"))
    )
    revision_totals = (
        revisions.withColumn("level", F.explode(_tree_levels(F.col("group_size"))))
        .withColumn("block", _shift_right(F.col("revision"), F.col("level")))
        .join(block_totals, _BLOCK_KEY, "left")
        .groupBy("snapshot_date", "revision", "insert_ts")
        .agg(F.sum("assets").alias("assets"), F.sum("cap").alias("total_cap"))
    )
    count_columns = ["assets", "added", "restated"]
    report = revision_totals.join(
        change_counts, ["snapshot_date", "revision"], "left"
    ).fillna(0, count_columns)
    return report.select(
        "snapshot_date", "revision", "insert_ts", *count_columns, "total_cap"
    )


def _tree_levels(revision_count: Column) -> Column:
    return F.sequence(F.lit(0), F.ceil(F.log2(revision_count)).cast("int"))


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _blocks_between(start: Column, end: Column) -> Column:
    """Return the minimal set of segment tree blocks that exactly covers the revision range ``[start, end)``."""

    def blocks_at_level(level: Column) -> Column:
        left = _shift_right(start - 1, level) + 1
        right = _shift_right(end, level)
        boundary_blocks = (
            F.when(
                (left < right) & (bound % 2 == 1),
                F.struct(level.alias("level"), block.alias("block")),
            )
            for bound, block in ((left, left), (right, right - 1))
        )
        return F.array(*boundary_blocks)

    return F.array_compact(
        F.flatten(F.transform(_tree_levels(end - start), blocks_at_level))
    )

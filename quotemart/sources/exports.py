"""Export daily CSV snapshots as objects with stable names: ``crypto_snapshot_<date>_<shard>.csv``.

Names and contents are deterministic, so exporting, publishing and loading a day are idempotent.
When a new export of a day no longer includes a shard, that stale shard is truncated to its header. No files are
deleted: downstream steps see the truncated shard as a new version of the object, which retracts its rows.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.functions.calendar import is_in_dates
from quotemart.schemas import SNAPSHOT_COLUMNS
from quotemart.sources.lake import list_objects, read_as_uploads, store_objects
from quotemart.sources.snapshots import snapshot_record
from quotemart.sources.uploads import date_in_name
from quotemart.storage.files import exists, is_folder
from quotemart.storage.scratch import materialize, materialize_result

DEFAULT_DESTINATION = "raw/"
# Target shard size. Each shard is built by a single task and later parsed by a single task.
SHARD_BYTES = 16 * 1024**2

_NAME_FORMAT = "crypto_snapshot_%s_%05d.csv"
_NAME_UP_TO_SHARD = r"(?s)\A(.*crypto_snapshot_\d{4}-\d\d-\d\d)(?:_\d+)?\.csv\z"
_HEADER_LINE = ",".join(SNAPSHOT_COLUMNS) + "\n"


def export_snapshots(quotes: DataFrame, folder: str) -> dict[date, int]:
    """Overwrite the snapshots for the quotes' dates and return daily row counts. Expects one row per coin and date."""
    line = F.concat(snapshot_record(), F.lit("\n")).alias("line")
    lines = materialize(quotes.select("snapshot_date", "coin_id", line))
    aggs = F.count("*").alias("rows"), F.ceil(
        F.sum(F.octet_length("line")) / SHARD_BYTES
    ).alias("shards")
    daily_stats = lines.groupBy("snapshot_date").agg(*aggs).collect()
    dates = F.lit([stats.snapshot_date for stats in daily_stats]).cast("array<date>")
    num_shards = F.map_from_arrays(
        dates, F.lit([stats.shards for stats in daily_stats])
    )[F.col("snapshot_date")]
    name = F.format_string(
        _NAME_FORMAT,
        F.col("snapshot_date").cast("string"),
        F.pmod(F.xxhash64("coin_id"), num_shards),
    )
    content = F.concat(
        F.lit(_HEADER_LINE), F.array_join(F.sort_array(F.collect_list("line")), "")
    )
    _replace_snapshots(
        lines.groupBy(name.alias("object_name")).agg(content.alias("content")), folder
    )
    return {stats.snapshot_date: stats.rows for stats in daily_stats}


def publish_files(
    spark: SparkSession,
    source: str,
    lake: str,
    destination: str = DEFAULT_DESTINATION,
    pattern: str = "*",
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Copy matching files from ``source`` to the lake and return the stored objects with sizes and checksums.

    If ``destination`` is empty or ends in a slash, it is prefixed to each file's path relative to ``source``.
    Otherwise it is a single object name, and matching multiple files raises before anything is written.

    A source folder is assumed to hold complete days, so other shards of those days in the lake are truncated.
    Publishing individual files, by name or by ``pattern``, truncates nothing.
    """

    def publish() -> DataFrame:
        files = read_files(spark, source, pattern, dates)
        is_prefix = destination.endswith("/") or not destination
        if not is_prefix and files.count() > 1:
            raise ValueError(
                f"several files in {source} would all be stored as {destination}"
            )
        name = (
            F.concat(F.lit(destination), "object_name")
            if is_prefix
            else F.lit(destination)
        )
        has_complete_days = is_prefix and pattern == "*" and is_folder(spark, source)
        store_fn = _replace_snapshots if has_complete_days else store_objects
        return store_fn(files.select(name.alias("object_name"), "content"), lake)

    return materialize_result(publish)


def read_files(
    spark: SparkSession,
    path: str,
    pattern: str = "*",
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Read objects matching ``pattern`` as upload log rows, optionally keeping only names with one of ``dates``."""
    listing = list_objects(spark, path, pattern)
    if dates is not None:
        listing = (
            listing.withColumn("date", date_in_name())
            .filter(is_in_dates("date", dates))
            .drop("date")
        )
    return read_as_uploads(spark, path, listing)


def _replace_snapshots(objects: DataFrame, folder: str) -> DataFrame:
    """Store the objects and truncate stale shards of the same snapshots to their header."""
    if exists(objects.sparkSession, folder):
        incoming = materialize(objects.select("object_name", _snapshot_name()))
        existing = list_objects(objects.sparkSession, folder).select(
            "object_name", _snapshot_name()
        )
        stale_shards = existing.join(incoming, "snapshot", "left_semi").join(
            incoming, "object_name", "left_anti"
        )
        objects = objects.union(stale_shards.select("object_name", F.lit(_HEADER_LINE)))
    return store_objects(objects, folder)


def _snapshot_name() -> Column:
    """Extract the name prefix shared by a day's shards, or null if the object is not a snapshot."""
    return F.nullif(
        F.regexp_extract("object_name", _NAME_UP_TO_SHARD, 1), F.lit("")
    ).alias("snapshot")

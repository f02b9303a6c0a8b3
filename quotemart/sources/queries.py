"""Source and lake jobs with the signature ``(spark, data_dir)``. Files are written to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from quotemart.schemas import SNAPSHOT_COLUMNS
from quotemart.sources.inputs import read_input
from quotemart.sources.lake import publish_uploads
from quotemart.sources.listings import deduplicate_payloads, listing_items
from quotemart.sources.snapshots import read_snapshots, write_snapshots
from quotemart.storage.scratch import unique_folder_path


def payload_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each landed listing item to a typed, dated snapshot row."""
    items = listing_items(
        deduplicate_payloads(read_input(spark, data_dir, "market_payloads"))
    )
    return items.select("payload_id", "position", "vs_currency", *SNAPSHOT_COLUMNS)


def raw_lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded files to an empty lake and return the stored objects with their sizes and checksums."""
    return publish_uploads(
        read_input(spark, data_dir, "snapshot_files"), unique_folder_path(spark, "lake")
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging table as daily CSV snapshots and read the rows back."""
    folder = unique_folder_path(spark, "raw")
    write_snapshots(read_input(spark, data_dir, "raw_stage"), folder)
    return read_snapshots(spark, folder)

"""Read input tables stored as ``<folder>/<name>.parquet`` or, in a warehouse folder, as ``<folder>/<name>``."""

from pyspark.sql import DataFrame, SparkSession

from quotemart import schemas
from quotemart.storage.files import exists

INPUT_SCHEMAS = {
    "market_payloads": schemas.MARKET_PAYLOADS,
    "coin_profiles": schemas.COIN_PROFILES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "raw_stage": schemas.RAW_STAGE,
    "asset_dim": schemas.ASSET_DIM,
    "date_dim": schemas.DATE_DIM,
    "snapshot_fact": schemas.SNAPSHOT_FACT,
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or folder using its declared schema."""
    path = f"{folder}/{name}"
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        path if exists(spark, path) else f"{path}.parquet"
    )


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, folder, name) for name in names]

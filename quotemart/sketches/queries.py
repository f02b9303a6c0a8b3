"""Approximate queries with the signature ``(spark, data_dir)``, run on the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from quotemart.sketches import summaries, twins
from quotemart.sources.inputs import read_input
from quotemart.storage.warehouse import Warehouse


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct coins quoted over the trailing day, week and month from stored daily sketches."""
    sketch_table = summaries.store_coin_sketches(
        read_input(spark, data_dir, "raw_stage"), Warehouse.sandbox(spark)
    )
    return summaries.active_coins(sketch_table.read())


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each month's reported price changes."""
    return summaries.change_quantiles(read_input(spark, data_dir, "raw_stage"))


def approx_heavy_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coins whose repeated fetches make up a large share of each month's staging rows."""
    return summaries.heavy_hitter_coins(read_input(spark, data_dir, "raw_stage"))


def approx_twin_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset pairs with highly correlated daily returns."""
    return twins.find_correlated_assets(read_input(spark, data_dir, "snapshot_fact"))

"""Model entry points. Each takes ``(spark, data_dir)`` and trains and scores on the input tables in that directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemart.models import categories, delisting, garch, regimes, segments, volume
from quotemart.sources.inputs import read_input, read_inputs


def asset_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into five groups by drift, volatility and market cap."""
    return segments.cluster_assets_by_behaviour(
        read_input(spark, data_dir, "snapshot_fact")
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day volume forecasts and actuals for the last four weeks."""
    return volume.forecast_volumes(read_input(spark, data_dir, "snapshot_fact"))


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's delisting risk as of 30, 60 and 90 days ago, with the actual outcome."""
    return delisting.score_delisting_risk(read_input(spark, data_dir, "snapshot_fact"))


def category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each asset's primary category from its trading behaviour."""
    return categories.infer_categories(
        *read_inputs(spark, data_dir, "snapshot_fact", "asset_dim", "coin_profiles")
    )


def volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one volatility model per asset and forecast its volatility one step ahead."""
    return garch.fit_volatility_models(read_input(spark, data_dir, "snapshot_fact"))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day's market regime as calm or turbulent."""
    return regimes.label_regimes(read_input(spark, data_dir, "snapshot_fact"))

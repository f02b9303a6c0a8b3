"""Behavioural segmentation of assets with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import has_multiple_values
from quotemart.operators.series import build_daily_series, with_log_return
from quotemart.storage.scratch import materialize

_FEATURE_COLUMNS = ("mean_return", "volatility", "log_cap")


def cluster_assets_by_behaviour(
    fact: DataFrame, num_clusters: int = 5, min_returns: int = 30, seed: int = 0
) -> DataFrame:
    """Return each asset's drift, volatility and log market cap, and a k-means ``cluster`` based on their z-scores."""
    asset_features = materialize(
        with_log_return(build_daily_series(fact, "price", "cap"))
        .groupBy("asset_key")
        .agg(
            F.count("log_return").alias("returns"),
            F.avg("log_return").alias("mean_return"),
            F.stddev_samp("log_return").alias("volatility"),
            F.log(F.avg("cap")).alias("log_cap"),
        )
        .filter((F.col("returns") >= min_returns) & F.col("log_cap").isNotNull())
        .drop("returns")
    )
    feature_stats = asset_features.agg(
        *(
            F.when(has_multiple_values(name), F.struct(F.avg(name), F.stddev_pop(name)))
            for name in _FEATURE_COLUMNS
        )
    ).first()
    z_scores = [
        (F.col(name) - stats[0]) / stats[1]
        for name, stats in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
        if stats
    ]
    if not z_scores:
        return asset_features.withColumn("cluster", F.lit(0))
    training_df = asset_features.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    model = KMeans(
        k=num_clusters, predictionCol="cluster", maxIter=100, tol=5e-3, seed=seed
    ).fit(training_df)
    return model.transform(training_df).select(
        "asset_key", *_FEATURE_COLUMNS, "cluster"
    )

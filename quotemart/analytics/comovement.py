"""Co-movement of asset returns: market betas, correlations with the largest assets, and common factors."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import safe_corr, has_multiple_values
from quotemart.operators.joins import broadcast_join_by_date
from quotemart.operators.panels import (
    calendar_aligned,
    collect_distinct_days,
    compute_gram_matrix,
    pack_series,
)
from quotemart.operators.series import (
    daily_returns,
    build_daily_series,
    with_log_return,
)
from quotemart.storage.scratch import materialize


def compute_market_betas(fact: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit a least-squares regression of each asset's returns on the equal-weighted market return."""
    returns = materialize(daily_returns(fact))
    market_returns = returns.groupBy("snapshot_date").agg(
        F.avg("log_return").alias("market")
    )
    beta = F.when(
        has_multiple_values("market"),
        F.try_divide(F.covar_pop("log_return", "market"), F.var_pop("market")),
    )
    return (
        broadcast_join_by_date(returns, market_returns)
        .groupBy("asset_key")
        .agg(
            F.count("*").alias("observations"),
            beta.alias("beta"),
            (F.avg("log_return") - beta * F.avg("market")).alias("alpha"),
            (safe_corr("log_return", "market") ** 2).alias("r_squared"),
        )
        .filter(F.col("observations") >= min_returns)
    )


def compute_top_asset_correlations(
    fact: DataFrame, top_n: int = 10, min_days: int = 30
) -> DataFrame:
    """Correlate each asset's returns with those of the ``top_n`` largest assets, over their overlapping dates.

    Assets are ranked by all-time peak market cap. The top assets have at most ``top_n`` returns per date, so these
    are broadcast and each pair is partially aggregated without shuffling the full returns table.
    """
    series = materialize(
        with_log_return(build_daily_series(fact, "price", "cap")).drop("price", "day")
    )
    peak_caps = series.groupBy("asset_key").agg(F.max("cap").alias("peak")).dropna()
    top_assets = peak_caps.orderBy(F.desc("peak"), "asset_key").limit(top_n)
    returns = series.filter(F.col("log_return").isNotNull())
    top_asset_returns = returns.join(
        F.broadcast(top_assets), "asset_key", "left_semi"
    ).select(
        F.col("asset_key").alias("leader_key"),
        "snapshot_date",
        F.col("log_return").alias("leader_return"),
    )
    return (
        broadcast_join_by_date(returns, top_asset_returns)
        .filter(F.col("asset_key") != F.col("leader_key"))
        .groupBy("leader_key", "asset_key")
        .agg(
            F.count("*").alias("shared_days"),
            safe_corr("leader_return", "log_return").alias("correlation"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def compute_common_factors(fact: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute the top right singular vectors of the asset-by-date return matrix, treating missing returns as 0.

    The date-by-date Gram matrix is aggregated on the cluster. Only this matrix, whose size is independent of the
    number of assets, is decomposed on the driver. Each factor is signed so its largest-magnitude loading is positive.
    """
    packed = materialize(pack_series(daily_returns(fact), "log_return"))
    calendar = collect_distinct_days(packed)
    num_days = len(calendar)
    gram = compute_gram_matrix(
        packed, num_days, functools.partial(calendar_aligned, calendar=calendar)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    tolerance = eigenvalues.max(initial=0) * max(num_days, 100) * np.finfo(float).eps
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:num_factors]
    loadings = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[top_indices]
    ]
    columns = {
        "factor": np.repeat(np.arange(1, len(top_indices) + 1), num_days),
        "snapshot_date": pa.array(np.tile(calendar, len(top_indices)), pa.date32()),
        "loading": np.ravel(loadings),
        "explained_share": np.repeat(eigenvalues[top_indices] / gram.trace(), num_days),
    }
    return fact.sparkSession.createDataFrame(pa.table(columns))

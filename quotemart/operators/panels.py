"""Asset time series as NumPy matrices, for recurrences and linear algebra that SQL cannot express.

Spark packs each asset's daily values into one row, whose size is bounded by the number of dates. Tasks process
batches as matrices with one row per asset, so Python code runs per batch and day, never per asset or value.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSETS_PER_MATRIX = 512


def pack_series(series: DataFrame, value_col: str) -> DataFrame:
    """Aggregate a daily series into one row per asset, with ``days`` and ``values`` arrays sorted by day."""
    points = F.sort_array(F.collect_list(F.struct("day", value_col))).alias("points")
    packed = series.groupBy("asset_key").agg(points)
    return packed.select(
        "asset_key",
        F.col("points.day").alias("days"),
        F.col("points")[value_col].alias("values"),
    )


def collect_distinct_days(packed: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct days on which any asset has a value."""
    days = packed.select(F.explode("days").alias("day")).distinct()
    return np.sort(days.toArrow()["day"].to_numpy())


def map_assets(
    packed: DataFrame, batch_fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to packed assets in small batches to limit matrix size."""
    return packed.mapInPandas(
        lambda batches: map(batch_fn, _iter_chunks(batches)), schema
    )


def sum_over_assets(
    packed: DataFrame, matrix_fn: Callable[[pd.DataFrame], np.ndarray]
) -> DataFrame:
    """Sum the matrices that ``matrix_fn`` returns for each batch of assets, as ``(row, sums)`` records.

    Each task computes a partial sum over its assets, and the partial sums are aggregated by matrix row.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sum = sum(map(matrix_fn, _iter_chunks(batches)))
        if np.ndim(partial_sum):
            yield pd.DataFrame(
                {"row": np.arange(len(partial_sum)), "terms": list(partial_sum)}
            )

    partial_sums = packed.mapInPandas(sum_partition, "row int, terms array<double>")
    return partial_sums.groupBy("row").agg(
        vector_to_array(Summarizer.sum(array_to_vector(F.col("terms")))).alias("sums")
    )


def collect_matrix_sum(
    packed: DataFrame,
    shape: tuple[int, int],
    matrix_fn: Callable[[pd.DataFrame], np.ndarray],
) -> np.ndarray:
    """Collect the result of ``sum_over_assets`` to the driver as a matrix of the given shape."""
    total = np.zeros(shape)
    for row_index, sums in sum_over_assets(packed, matrix_fn).collect():
        total[row_index] = sums
    return total


def compute_gram_matrix(
    packed: DataFrame,
    num_features: int,
    feature_fn: Callable[[pd.DataFrame], np.ndarray],
) -> np.ndarray:
    """Compute ``X.T @ X``, where ``feature_fn`` returns each asset's ``num_features`` values in ``X``. NaN counts as 0."""

    def compute_batch_gram(assets: pd.DataFrame) -> np.ndarray:
        features = np.nan_to_num(feature_fn(assets))
        return features.T @ features

    return collect_matrix_sum(packed, (num_features, num_features), compute_batch_gram)


def to_padded_matrix(assets: pd.DataFrame) -> np.ndarray:
    """Return a matrix of each asset's values in date order, ignoring date gaps and right-padded with NaN."""
    lengths = assets["values"].map(len).to_numpy()
    matrix = np.full((len(assets), lengths.max()), np.nan)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
        assets["values"]
    )
    return matrix


def calendar_aligned(
    assets: pd.DataFrame, calendar: np.ndarray, suffix: str = ""
) -> np.ndarray:
    """Return a matrix with one row per asset and one column per ``calendar`` day, with NaN for missing values."""
    days = assets[f"days{suffix}"]
    values = assets[f"values{suffix}"]
    row_indices = np.repeat(np.arange(len(assets)), days.map(len))
    matrix = np.full((len(assets), len(calendar)), np.nan)
    matrix[row_indices, calendar.searchsorted(np.concatenate(days))] = np.concatenate(
        values
    )
    return matrix


def _iter_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _ASSETS_PER_MATRIX):
            yield batch.iloc[start : start + _ASSETS_PER_MATRIX].reset_index(drop=True)

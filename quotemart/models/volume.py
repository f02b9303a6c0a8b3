"""Next-day trading volume forecasts from a single linear model shared by all assets."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.calendar import is_weekend
from quotemart.functions.numbers import weighted_sum
from quotemart.operators.series import (
    ASSET_DAY_KEY,
    calendar_day_window,
    build_daily_series,
    get_latest_measure_date,
    previous_day_value,
)
from quotemart.storage.scratch import materialize

_LOOKBACK_DAYS = (3, 7, 28)
_L2_PENALTY = 1e-4


def forecast_volumes(fact: DataFrame, test_days: int = 28) -> DataFrame:
    """Return the ``actual``, ``previous`` and ``predicted`` log volume per asset and day for the last ``test_days``.

    The model predicts the day-over-day change from weekend indicators and the previous day's deviation from its
    moving averages. It is trained on earlier dates only and predicts no change if there is no training data.
    """
    examples = materialize(_build_examples(fact))
    last_date = (
        fact.sparkSession.range(1)
        .select(get_latest_measure_date(fact, "volume"))
        .first()[0]
    )
    is_test = (
        F.col("snapshot_date") > last_date - timedelta(days=test_days)
        if last_date
        else F.lit(True)
    )
    predicted = F.col("previous") + _fit_volume_change_model(examples.filter(~is_test))
    return examples.filter(is_test).select(
        *ASSET_DAY_KEY, "actual", "previous", predicted.alias("predicted")
    )


def _build_examples(fact: DataFrame) -> DataFrame:
    deviations = [
        F.avg("actual").over(calendar_day_window(-days, -1)) - F.col("previous")
        for days in _LOOKBACK_DAYS
    ]
    weekend_flags = [
        is_weekend(F.date_sub("snapshot_date", lag)).cast("double") for lag in range(3)
    ]
    return (
        build_daily_series(fact, "volume")
        .withColumn("actual", F.log("volume"))
        .withColumn("previous", previous_day_value("actual"))
        .select(
            *ASSET_DAY_KEY,
            "actual",
            "previous",
            F.array(*deviations, *weekend_flags).alias("features")
        )
        .filter(F.col("previous").isNotNull())
    )


def _fit_volume_change_model(training_df: DataFrame) -> Column:
    """Fit the model and return its prediction as a column expression over ``features``."""
    label = (F.col("actual") - F.col("previous")).alias("label")
    min_label, max_label = training_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=_L2_PENALTY).fit(
        training_df.select(label, array_to_vector(F.col("features")).alias("features"))
    )
    return weighted_sum("features", model.coefficients) + model.intercept

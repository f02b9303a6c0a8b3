"""Estimate the risk that an asset is delisted within a month, backtested on recent months.

History is split into 30-day periods, counting back from the last date. An asset is listed at the end of a period
if it has a row in that period's last week, and is delisted if it is no longer listed at the end of the next.
"""

import functools
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.concurrency import run_concurrently
from quotemart.functions.numbers import is_positive, weighted_sum
from quotemart.operators.series import ASSET_DAY_KEY
from quotemart.storage.scratch import materialize

_PERIOD_DAYS, _WEEK_DAYS = 30, 7
_L2_PENALTY = 0.01


def score_delisting_risk(fact: DataFrame, scoring_dates: int = 3) -> DataFrame:
    """Return each listed asset's delisting ``risk`` and actual outcome (``vanished``) for recent period ends.

    Each scoring date has its own model, trained only on periods whose outcome was known on that date.
    """
    last_date = fact.agg(F.max("snapshot_date")).first()[0] or date.max
    examples = materialize(_build_examples(fact, last_date))
    period = F.col("period")
    periods = range(1, scoring_dates + 1)
    fit_tasks = [
        functools.partial(_fit_risk_model, examples.filter(period > lag))
        for lag in periods
    ]
    risk_exprs = run_concurrently(fact.sparkSession, *fit_tasks)
    risk = F.coalesce(
        *(F.when(period == lag, risk_exprs[lag - 1]) for lag in periods)
    ).alias("risk")
    scoring_date = F.date_sub(F.lit(last_date), period * _PERIOD_DAYS).alias(
        "scoring_date"
    )
    return examples.filter(period.isin(*periods)).select(
        scoring_date, "asset_key", "vanished", risk
    )


def _build_examples(fact: DataFrame, last_date: date) -> DataFrame:
    """Build one example per listed asset and period, with features for declining trading activity and market size."""

    def mean_log(name: str) -> Column:
        return F.avg(F.when(is_positive(name), F.log(name)))

    age = F.datediff(F.lit(last_date), "snapshot_date")
    daily_stats = fact.groupBy(*ASSET_DAY_KEY).agg(
        mean_log("volume_24h_usd").alias("volume"),
        mean_log("market_cap_usd").alias("cap"),
    )
    daily_stats = daily_stats.withColumns(
        {"period": F.floor(age / _PERIOD_DAYS).cast("int"), "age": age % _PERIOD_DAYS}
    )
    is_recent = F.col("age") < 2 * _WEEK_DAYS
    period_stats = daily_stats.groupBy("asset_key", "period").agg(
        F.min("age").alias("days_silent"),
        F.count("*").alias("days_present"),
        F.avg(F.when(is_recent, F.col("volume"))).alias("recent_volume"),
        F.avg(F.when(~is_recent, F.col("volume"))).alias("early_volume"),
        F.avg("volume").alias("volume"),
        F.avg("cap").alias("cap"),
    )

    asset_window = Window.partitionBy("asset_key").orderBy("period")
    is_listed = F.col("days_silent") < _WEEK_DAYS
    baselines = [
        F.col("early_volume"),
        F.avg("volume").over(asset_window.rangeBetween(1, 1)),
        F.avg("volume").over(asset_window.rangeBetween(1, 4)),
        F.col("cap"),
    ]
    features = [
        *(F.col("recent_volume") - baseline for baseline in baselines),
        "cap",
        "days_silent",
        "days_present",
    ]
    return period_stats.select(
        "asset_key",
        "period",
        is_listed.alias("listed"),
        (F.count_if(is_listed).over(asset_window.rangeBetween(-1, -1)) == 0).alias(
            "vanished"
        ),
        F.array(*(F.zeroifnull(feature).cast("double") for feature in features)).alias(
            "features"
        ),
    ).filter("listed")


def _fit_risk_model(training: DataFrame) -> Column:
    """Return a fitted logistic regression as an expression, or the smoothed base rate if either class is missing."""
    num_examples, num_delisted = training.agg(
        F.count("*"), F.count_if("vanished")
    ).first()
    if num_delisted in (0, num_examples):
        return F.lit((num_delisted + 1) / (num_examples + 2))
    ml_columns = {
        "features": array_to_vector(F.col("features")),
        "label": F.col("vanished").cast("double"),
    }
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(
        training.withColumns(ml_columns)
    )
    return 1 / (
        1 + F.exp(-(weighted_sum("features", model.coefficients) + model.intercept))
    )

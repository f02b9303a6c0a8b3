"""Market-wide value at risk (VaR) using historical simulation."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import floor_divide
from quotemart.operators.joins import broadcast_join_by_date
from quotemart.operators.panels import (
    calendar_aligned,
    collect_distinct_days,
    pack_series,
    sum_over_assets,
)
from quotemart.operators.series import build_daily_series, with_log_return
from quotemart.storage.scratch import materialize


def value_at_risk(
    fact: DataFrame,
    lookback_days: int = 365,
    min_scenarios: int = 100,
    one_in_n: int = 20,
) -> DataFrame:
    """Compute VaR by applying returns from the past ``lookback_days`` to each date's cap-weighted portfolio.

    The tail is the worst ``1 / one_in_n`` of scenarios. ``value_at_risk`` is the smallest tail loss and
    ``expected_shortfall`` is the mean tail loss. ``next_loss`` is the portfolio's actual loss on the next day.
    Missing returns are treated as 0.
    """
    age, loss = F.col("age"), F.col("loss")
    daily_losses = (
        _compute_scenario_losses(fact, lookback_days)
        .groupBy("day")
        .agg(
            F.sort_array(F.collect_list(F.when(age >= 0, loss)), asc=False).alias(
                "losses"
            ),
            F.max(F.when(age < 0, loss)).alias("next_loss"),
        )
    )
    num_scenarios = F.size("losses")
    tail = F.slice(
        "losses", 1, floor_divide(num_scenarios + one_in_n - 1, one_in_n).cast("int")
    )
    return daily_losses.where(num_scenarios >= min_scenarios).select(
        F.date_from_unix_date("day").alias("snapshot_date"),
        num_scenarios.cast("bigint").alias("scenarios"),
        F.array_min(tail).alias("value_at_risk"),
        (F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + x) / F.size(tail)).alias(
            "expected_shortfall"
        ),
        "next_loss",
    )


def _compute_scenario_losses(fact: DataFrame, lookback_days: int) -> DataFrame:
    """Compute the ``loss`` of each ``day``'s portfolio on each date with returns, for ``-1 <= age < lookback_days``.

    The result is a diagonal band of the matrix product of weights and returns. Each task sums the band over its own
    assets, which avoids creating a row per asset and date pair.
    """
    series = materialize(with_log_return(build_daily_series(fact, "price", "cap")))
    aggregations = F.sum("cap").alias("market_cap"), F.count("log_return").alias(
        "returns"
    )
    daily_totals = materialize(series.groupBy("snapshot_date").agg(*aggregations))
    weight = F.col("cap") / F.col("market_cap")
    loss = 1 - F.exp("log_return")
    weight_and_loss = F.struct(
        F.zeroifnull(weight).alias("weight"), F.zeroifnull(loss).alias("loss")
    )
    packed = pack_series(
        broadcast_join_by_date(series, daily_totals).withColumn(
            "point", weight_and_loss
        ),
        "point",
    )
    assets = materialize(packed.select("days", "values.weight", "values.loss"))
    calendar = collect_distinct_days(assets)

    def compute_loss_band(batch: pd.DataFrame) -> np.ndarray:
        weights, losses = (
            np.nan_to_num(calendar_aligned(batch.assign(values=batch[name]), calendar))
            for name in ("weight", "loss")
        )
        sums = np.zeros((len(calendar), lookback_days + 1))
        for row, day in enumerate(calendar):
            scenario_slice = slice(
                *calendar.searchsorted([day - lookback_days + 1, day + 2])
            )
            sums[row, day + 1 - calendar[scenario_slice]] = (
                weights[:, row] @ losses[:, scenario_slice]
            )
        return sums

    day, age = F.col("day"), F.col("age")
    epoch_day = F.unix_date("snapshot_date")
    portfolio_days = daily_totals.where(F.col("market_cap").isNotNull()).select(
        epoch_day.alias("day")
    )
    scenario_days = daily_totals.where(F.col("returns") > 0).select(
        epoch_day.alias("scenario")
    )
    return (
        sum_over_assets(assets, compute_loss_band)
        .select(
            F.lit(calendar.tolist())[F.col("row")].cast("int").alias("day"),
            F.posexplode("sums"),
        )
        .select(day, (F.col("pos") - 1).alias("age"), F.col("col").alias("loss"))
        .join(F.broadcast(portfolio_days), "day")
        .join(F.broadcast(scenario_days), day - age == F.col("scenario"))
    )

"""Monthly cohort analysis: listing retention and momentum quintiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.calendar import month_start, calendar_months_between
from quotemart.functions.numbers import floor_divide
from quotemart.operators.ordering import number_rows
from quotemart.operators.series import get_latest_measure_date, compute_period_prices
from quotemart.storage.scratch import materialize

_NUM_QUINTILES = 5


def compute_listing_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of assets grouped by first-seen month, through the latest month.

    An asset is active in a month if it has at least one fact row in that month.
    """
    asset_months = fact.select(
        "asset_key", month_start("snapshot_date").alias("month")
    ).distinct()
    activity = materialize(
        asset_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("asset_key"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_assets"))
        .withColumn("months_since", calendar_months_between("cohort_month", "month"))
    )
    offsets = F.sequence(
        F.lit(0), calendar_months_between("cohort_month", "last_month")
    )
    cohorts = (
        activity.filter(F.col("months_since") == 0)
        .withColumn("last_month", activity.agg(F.max("month")).scalar())
        .select(
            "cohort_month",
            F.explode(offsets).alias("months_since"),
            F.col("active_assets").alias("cohort_size"),
        )
    )
    return (
        cohorts.join(activity.drop("month"), ["cohort_month", "months_since"], "left")
        .fillna(0, ["active_assets"])
        .withColumn("retention", F.col("active_assets") / F.col("cohort_size"))
    )


def compute_momentum_quintiles(fact: DataFrame) -> DataFrame:
    """Compute mean monthly growth per quintile, ranking assets by the previous month's growth (5 is highest)."""
    month_window = Window.partitionBy("asset_key").orderBy("month")
    is_consecutive = (
        calendar_months_between(F.lag("month").over(month_window), "month") == 1
    )
    monthly_growth = (
        compute_period_prices(fact, month_start("snapshot_date").alias("month"))
        .withColumn(
            "past_growth",
            F.when(is_consecutive, F.col("close") / F.lag("close").over(month_window)),
        )
        .select(
            "asset_key",
            F.add_months("month", 1).alias("month_start"),
            "past_growth",
            F.lead("past_growth").over(month_window).alias("growth"),
        )
        .filter(
            F.col("past_growth").isNotNull()
            & (F.col("month_start") <= get_latest_measure_date(fact, "price"))
        )
    )
    quintile = (
        floor_divide(_NUM_QUINTILES * (F.col("position") - 1), F.col("group_size")) + 1
    )
    return (
        number_rows(monthly_growth, ["month_start"], ["past_growth", "asset_key"])
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("assets"),
            F.count("growth").alias("survivors"),
            F.avg("growth").alias("mean_growth"),
        )
    )

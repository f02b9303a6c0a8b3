"""Market-wide reports. All use partial aggregation, so no single task has to process every asset for a date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.joins import broadcast_join_by_date, join_lookup
from quotemart.operators.ordering import number_rows
from quotemart.operators.series import build_daily_series, previous_day_value
from quotemart.sources.profiles import asset_profiles
from quotemart.storage.scratch import materialize

_PERIODS = ("year", "quarter", "month")


def daily_totals(fact: DataFrame) -> DataFrame:
    """Return daily total market cap and volume, with advancer and decliner counts versus the previous calendar day."""
    price = F.col("price")
    prev_price = F.col("previous_price")
    return (
        build_daily_series(fact, "price", "cap", "volume")
        .withColumn("previous_price", previous_day_value("price"))
        .groupBy("snapshot_date")
        .agg(
            F.count(price).alias("priced_assets"),
            F.sum("cap").alias("total_cap"),
            F.sum("volume").alias("total_volume"),
            F.count_if(price > prev_price).alias("advancers"),
            F.count_if(price < prev_price).alias("decliners"),
        )
    )


def calendar_totals(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Roll up volume and market cap by month, quarter, year and overall, each also split by weekend and weekday.

    Columns outside a row's grouping set are null.
    """
    attributes = (*_PERIODS, "is_weekend")
    calendar = date_dim.select(
        F.col("date").alias("snapshot_date"), *attributes
    ).distinct()
    # Pre-aggregate by asset and month so that far fewer rows are expanded across the eight grouping sets.
    asset_months = (
        join_lookup(
            build_daily_series(fact, "cap", "volume"), calendar, ["snapshot_date"]
        )
        .groupBy("asset_key", *attributes)
        .agg(
            F.count("*").alias("days"),
            F.sum("volume").alias("volume"),
            F.sum("cap").alias("cap"),
            F.count("cap").alias("cap_days"),
        )
    )
    rollup_levels = [_PERIODS[:depth] for depth in range(len(_PERIODS) + 1)]
    grouping_sets = [
        [*level, *split] for level in rollup_levels for split in ([], ["is_weekend"])
    ]
    return asset_months.groupingSets(grouping_sets, *attributes).agg(
        F.sum("days").alias("asset_days"),
        F.count_distinct("asset_key").alias("assets"),
        F.sum("volume").alias("total_volume"),
        F.try_divide(F.sum("cap"), F.sum("cap_days")).alias("avg_cap"),
    )


def concentration(fact: DataFrame) -> DataFrame:
    """Return each date's largest asset, its market cap share, the top-ten share, the HHI and the Gini coefficient."""
    ranked = number_rows(
        build_daily_series(fact, "cap").drop("day"),
        ["snapshot_date"],
        [F.desc("cap"), "asset_key"],
    )
    position = F.col("position")
    asset_count = F.col("group_size")
    share = F.col("cap") / F.col("market_cap")
    return (
        broadcast_join_by_date(ranked, _market_caps(ranked))
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("assets"),
            F.min_by("asset_key", position).alias("leader_key"),
            F.max(share).alias("leader_share"),
            F.sum(F.when(position <= 10, share)).alias("top10_share"),
            F.sum(share * share).alias("hhi"),
            F.sum((asset_count + 1 - 2 * position) * share / asset_count).alias("gini"),
        )
    )


def category_totals(
    fact: DataFrame, asset_dim: DataFrame, profile_responses: DataFrame
) -> DataFrame:
    """Return the asset count, total market cap and market share per date and category.

    An asset counts in full in each of its categories, so shares can sum to more than 1. Uncategorized assets
    are grouped under the empty string.
    """
    categories = F.array_distinct(F.array_compact("categories"))
    asset_categories = asset_profiles(
        asset_dim, profile_responses, ["categories"]
    ).select("asset_key", F.explode(categories).alias("category"))
    caps = build_daily_series(fact, "cap")
    totals = (
        caps.join(materialize(asset_categories), "asset_key", "left")
        .groupBy("snapshot_date", F.coalesce("category", F.lit("")).alias("category"))
        .agg(F.count("*").alias("assets"), F.sum("cap").alias("total_cap"))
    )
    with_market_cap = broadcast_join_by_date(totals, _market_caps(caps))
    return with_market_cap.withColumn(
        "share", F.col("total_cap") / F.col("market_cap")
    ).drop("market_cap")


def _market_caps(caps: DataFrame) -> DataFrame:
    return caps.groupBy("snapshot_date").agg(F.sum("cap").alias("market_cap"))

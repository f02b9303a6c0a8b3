"""Reports at fact or asset grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.calendar import CALENDAR_COLUMNS, month_start, week_start
from quotemart.operators.joins import join_lookup
from quotemart.operators.latest import first_per_key, nulls_last
from quotemart.operators.ordering import top_per_group
from quotemart.operators.series import (
    build_daily_series,
    get_latest_measure_date,
    compute_period_prices,
)
from quotemart.schemas import MEASURES

_ASSET_COLUMNS = ("asset_key", "coin_id", "symbol", "name", "category", "launch_date")


def denormalize_facts(
    fact: DataFrame, asset_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Join the fact table to both dimensions on their surrogate keys, without deduplication or cleaning."""
    measures = fact.select("asset_key", "date_key", *MEASURES)
    with_dates = join_lookup(
        measures, date_dim.select("date_key", "date", *CALENDAR_COLUMNS), ["date_key"]
    )
    denormalized = join_lookup(
        with_dates, asset_dim.select(*_ASSET_COLUMNS), ["asset_key"]
    )
    return denormalized.select(*_ASSET_COLUMNS, "date", *CALENDAR_COLUMNS, *MEASURES)


def asset_labels(asset_dim: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the asset dimension by asset key, keeping the first row ordered by ``columns``."""
    return first_per_key(asset_dim, ["asset_key"], nulls_last(*columns), columns)


def monthly_summary(fact: DataFrame, asset_dim: DataFrame) -> DataFrame:
    """Return OHLC prices, average market cap and total volume for each asset and month with a price."""
    aggregations = {
        "priced_days": F.count("price"),
        "open_price": F.min_by("price", "price_date"),
        "high_price": F.max("price"),
        "low_price": F.min("price"),
        "close_price": F.max_by("price", "price_date"),
        "avg_cap": F.avg("cap"),
        "total_volume": F.sum("volume"),
    }
    return (
        build_daily_series(fact, "price", "cap", "volume")
        .withColumn(
            "price_date", F.when(F.col("price").isNotNull(), F.col("snapshot_date"))
        )
        .groupBy("asset_key", month_start("snapshot_date").alias("month_start"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(F.col("priced_days") > 0)
        .join(asset_labels(asset_dim, "coin_id"), "asset_key", "left")
        .select("asset_key", "month_start", "coin_id", *aggregations)
    )


def asset_price_summary(fact: DataFrame, asset_dim: DataFrame) -> DataFrame:
    """Return each asset's last price, all-time high and days from its last price to the market's latest price date."""
    peak = F.min(F.struct((-F.col("price")).alias("negated"), "snapshot_date"))
    summary = (
        build_daily_series(fact, "price")
        .groupBy("asset_key")
        .agg(
            F.max("snapshot_date").alias("last_date"),
            F.max_by("price", "snapshot_date").alias("last_price"),
            peak["snapshot_date"].alias("peak_date"),
            F.max("price").alias("peak_price"),
        )
    )
    return summary.join(
        asset_labels(asset_dim, "coin_id", "name"), "asset_key", "left"
    ).select(
        "asset_key",
        "coin_id",
        "name",
        "last_date",
        "last_price",
        "peak_date",
        "peak_price",
        ((F.col("peak_price") - F.col("last_price")) / F.col("peak_price")).alias(
            "below_peak"
        ),
        F.datediff(get_latest_measure_date(fact, "price"), "last_date")
        .cast("bigint")
        .alias("days_silent"),
    )


def weekly_movers(fact: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` gainers and losers, ranked by the ratio of closing to opening price."""
    growth = F.col("growth")
    weekly_changes = (
        compute_period_prices(fact, week_start("snapshot_date").alias("week_start"))
        .withColumn("growth", F.col("close") / F.col("open"))
        .filter(growth != 1)
        .withColumn("side", F.when(growth > 1, "gainer").otherwise("loser"))
    )
    largest_move_first = F.when(growth > 1, -growth).otherwise(growth)
    movers = top_per_group(
        weekly_changes, ["week_start", "side"], [largest_move_first, "asset_key"], n
    )
    return movers.select("week_start", "side", "position", "asset_key", "growth")

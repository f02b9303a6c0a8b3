"""Reports built directly from the staging table, using each coin's latest quote per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.numbers import is_finite, is_positive
from quotemart.operators.latest import COIN_DAY_KEY, daily_quotes
from quotemart.operators.ordering import rank_descending, top_per_group


def top_coins_by_market_cap(stage: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` coins by finite market cap, breaking ties by ascending coin ID."""
    columns = ["symbol", "name", "price_usd", "market_cap_usd"]
    quotes = daily_quotes(stage, columns).filter(is_finite("market_cap_usd"))
    top_coins = top_per_group(
        quotes, ["snapshot_date"], [F.desc("market_cap_usd"), "coin_id"], n
    )
    return top_coins.select("snapshot_date", "position", "coin_id", *columns)


def compare_ranks(stage: DataFrame) -> DataFrame:
    """Compare each coin's derived daily market cap rank with the rank reported by the source.

    Tied caps share a rank. The derived rank is null for coins without a finite, positive cap.
    """
    quotes = daily_quotes(stage, ["market_cap_usd", "market_cap_rank"]).select(
        *COIN_DAY_KEY,
        F.when(is_positive("market_cap_usd"), F.col("market_cap_usd")).alias("cap"),
        F.col("market_cap_rank").alias("reported_rank"),
    )
    return rank_descending(quotes, ["snapshot_date"], "cap", "coin_id").select(
        *COIN_DAY_KEY,
        F.col("rank").alias("derived_rank"),
        "reported_rank",
        F.try_subtract("reported_rank", "rank").alias("rank_gap"),
    )


def compare_price_changes(stage: DataFrame) -> DataFrame:
    """Compare each coin's percentage price change since the previous calendar day with the reported change."""
    coin_window = Window.partitionBy("coin_id").orderBy("snapshot_date")
    is_consecutive_day = (
        F.datediff("snapshot_date", F.lag("snapshot_date").over(coin_window)) == 1
    )
    price = F.col("price_usd")
    prev_price = F.col("previous_price")
    change = F.when(
        is_positive("price_usd") & is_positive("previous_price"),
        100 * (price - prev_price) / prev_price,
    )
    return (
        daily_quotes(stage, ["price_usd", "price_change_percentage_24h"])
        .withColumn(
            "previous_price", F.when(is_consecutive_day, F.lag(price).over(coin_window))
        )
        .select(
            *COIN_DAY_KEY,
            price,
            prev_price,
            change.alias("derived_change"),
            F.col("price_change_percentage_24h").alias("reported_change"),
        )
    )

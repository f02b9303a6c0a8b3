"""Attribution of daily changes in total market cap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.numbers import is_positive
from quotemart.operators.joins import broadcast_join_by_date
from quotemart.operators.latest import last_per_key
from quotemart.operators.series import ASSET_DAY_KEY, add_date_index, previous_day_value


def compute_market_cap_attribution(fact: DataFrame) -> DataFrame:
    """Break down the change in total market cap for each market day after the first.

    Five totals form a waterfall: start from ``opening_cap``, remove exited assets (``after_exits``), apply price
    changes to the remaining assets (``after_prices``), update them to their current caps (``after_supply``), and add
    new assets (``closing_cap``). Uses the latest row with a valid price and cap for each asset and day.
    """
    valid_quotes = fact.filter(is_positive("price_usd") & is_positive("market_cap_usd"))
    latest_quotes = last_per_key(
        valid_quotes, ASSET_DAY_KEY, ["insert_ts"], ["price_usd", "market_cap_usd"]
    )
    # Index by market day rather than calendar day, so previous_day_value returns the previous market day's value.
    with_previous = broadcast_join_by_date(
        latest_quotes, add_date_index(valid_quotes, "day")
    ).withColumns(
        {
            "earlier_price": previous_day_value("price_usd"),
            "earlier_cap": previous_day_value("market_cap_usd"),
        }
    )
    previous_cap = F.col("earlier_cap")
    cap = F.col("market_cap_usd")
    steps = {
        "after_exits": previous_cap,
        "after_prices": previous_cap * (F.col("price_usd") / F.col("earlier_price")),
        "after_supply": F.when(previous_cap.isNotNull(), cap),
        "closing_cap": cap,
    }
    daily_totals = with_previous.groupBy("snapshot_date").agg(
        F.count("*").alias("assets"),
        F.count(previous_cap).alias("stayers"),
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in steps.items()),
    )
    date_window = Window.orderBy("snapshot_date")
    return daily_totals.select(
        "snapshot_date",
        F.lag("snapshot_date").over(date_window).alias("previous_date"),
        "stayers",
        (F.lag("assets").over(date_window) - F.col("stayers")).alias("exits"),
        (F.col("assets") - F.col("stayers")).alias("entries"),
        F.lag("closing_cap").over(date_window).alias("opening_cap"),
        *steps,
    ).filter(F.col("previous_date").isNotNull())

"""Implied exchange rates, derived from coins quoted in both USD and another currency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.numbers import midpoint
from quotemart.operators.joins import join_lookup
from quotemart.operators.latest import COIN_DAY_KEY, first_per_key, last_per_key
from quotemart.operators.ordering import number_rows
from quotemart.operators.skew import repartition_small_input
from quotemart.sources.listings import ITEM_ORDER, listing_items
from quotemart.storage.scratch import materialize

_USD = "usd"
_CURRENCY_DAY_KEY = ("snapshot_date", "vs_currency")
_AMOUNT_COLUMNS = ("price_usd", "market_cap_usd", "volume_24h_usd")


def compute_implied_rates(payloads: DataFrame) -> DataFrame:
    """Compute the exact median, minimum and maximum foreign-to-USD price ratio per run date and currency."""
    return _aggregate_rates(
        _get_latest_priced_quotes(payloads, ["price_usd"])
    ).withColumnRenamed("snapshot_date", "run_date")


def convert_quotes_to_usd(payloads: DataFrame) -> DataFrame:
    """Return one USD quote per coin and run date, even if the coin's USD listing page is missing.

    If there is no USD price, convert the quote in the alphabetically first currency with an implied rate for that
    date. ``source_currency`` records the currency used.
    """
    quotes = _get_latest_priced_quotes(payloads, _AMOUNT_COLUMNS)
    rates = materialize(
        _aggregate_rates(quotes).select(*_CURRENCY_DAY_KEY, "units_per_usd")
    )
    is_foreign = F.col("vs_currency") != _USD
    rate = F.when(is_foreign, F.col("units_per_usd")).otherwise(1.0)
    converted = (
        join_lookup(quotes, rates, _CURRENCY_DAY_KEY, "left")
        .filter(rate > 0)
        .withColumns({name: F.col(name) / rate for name in _AMOUNT_COLUMNS})
    )
    preferred = first_per_key(
        converted,
        COIN_DAY_KEY,
        [is_foreign, "vs_currency"],
        ["vs_currency", *_AMOUNT_COLUMNS],
    )
    return preferred.withColumnRenamed("vs_currency", "source_currency")


def _get_latest_priced_quotes(
    payloads: DataFrame, amount_columns: Sequence[str]
) -> DataFrame:
    """Return the latest item with a positive price per coin, date and currency. Amounts are not converted to USD."""
    priced = listing_items(repartition_small_input(payloads)).filter(
        F.col("coin_id").isNotNull() & (F.col("price_usd") > 0)
    )
    return materialize(
        last_per_key(
            priced, ["coin_id", *_CURRENCY_DAY_KEY], ITEM_ORDER, amount_columns
        )
    )


def _aggregate_rates(quotes: DataFrame) -> DataFrame:
    is_usd = F.col("vs_currency") == _USD
    usd_prices = quotes.filter(is_usd).select(
        *COIN_DAY_KEY, F.col("price_usd").alias("dollars")
    )
    ratios = (
        quotes.filter(~is_usd)
        .join(usd_prices, list(COIN_DAY_KEY))
        .select(
            *_CURRENCY_DAY_KEY,
            "coin_id",
            (F.col("price_usd") / F.col("dollars")).alias("ratio")
        )
    )
    middle_ratio = F.when(
        F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1, F.col("ratio")
    )
    return (
        number_rows(ratios, _CURRENCY_DAY_KEY, ["ratio", "coin_id"])
        .groupBy(*_CURRENCY_DAY_KEY)
        .agg(
            F.count("*").alias("coins"),
            midpoint(F.min(middle_ratio), F.max(middle_ratio)).alias("units_per_usd"),
            F.min("ratio").alias("low_ratio"),
            F.max("ratio").alias("high_ratio"),
        )
    )

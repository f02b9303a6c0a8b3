"""Analytics queries. Each takes ``(spark, data_dir)`` and reads its input tables from that directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemart.analytics import (
    attribution,
    cohorts,
    comovement,
    fx,
    identity,
    indexes,
    indicators,
    risk,
)
from quotemart.sources.inputs import read_input, read_inputs


def price_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series for each asset."""
    return indicators.filled_prices(read_input(spark, data_dir, "snapshot_fact"))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's trailing 7-, 30- and 90-day returns."""
    return indicators.returns_over(read_input(spark, data_dir, "snapshot_fact"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's 7- and 30-day moving averages and volume-weighted average price."""
    return indicators.price_averages(read_input(spark, data_dir, "snapshot_fact"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's annualised 30-day volatility."""
    return indicators.annualised_volatility(
        read_input(spark, data_dir, "snapshot_fact")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's largest peak-to-trough decline."""
    return indicators.worst_drawdowns(read_input(spark, data_dir, "snapshot_fact"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which an asset's volume was far above its trailing median."""
    return indicators.unusual_volumes(read_input(spark, data_dir, "snapshot_fact"))


def price_ema_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's exponential moving averages and relative strength index."""
    return indicators.trend_indicators(read_input(spark, data_dir, "snapshot_fact"))


def top_ten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's streaks in the top ten by market cap."""
    return indexes.find_top_n_streaks(read_input(spark, data_dir, "snapshot_fact"))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index of the ten largest assets."""
    return indexes.compute_chained_index(read_input(spark, data_dir, "snapshot_fact"))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily index weights, capped at 10% per asset."""
    return indexes.compute_capped_weights(read_input(spark, data_dir, "snapshot_fact"))


def asset_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's market beta."""
    return comovement.compute_market_betas(read_input(spark, data_dir, "snapshot_fact"))


def top_asset_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each asset's returns with those of the ten largest assets."""
    return comovement.compute_top_asset_correlations(
        read_input(spark, data_dir, "snapshot_fact")
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain the largest share of returns."""
    return comovement.compute_common_factors(
        read_input(spark, data_dir, "snapshot_fact")
    )


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of newly listed assets."""
    return cohorts.compute_listing_retention(
        read_input(spark, data_dir, "snapshot_fact")
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly growth by quintile of the previous month's growth."""
    return cohorts.compute_momentum_quintiles(
        read_input(spark, data_dir, "snapshot_fact")
    )


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coin ids that refer to the same asset across renames and id changes."""
    return identity.resolve_coin_identities(read_input(spark, data_dir, "raw_stage"))


def category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to its coin's category as of the fetch time."""
    return identity.join_categories_as_of(
        *read_inputs(spark, data_dir, "raw_stage", "coin_profiles")
    )


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily USD exchange rates implied by the listings."""
    return fx.compute_implied_rates(read_input(spark, data_dir, "market_payloads"))


def dollar_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily USD quote, converting from another currency if no USD quote was ingested."""
    return fx.convert_quotes_to_usd(read_input(spark, data_dir, "market_payloads"))


def market_cap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each day's change in total market cap to exits, price changes, supply changes and entries."""
    return attribution.compute_market_cap_attribution(
        read_input(spark, data_dir, "snapshot_fact")
    )


def market_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's daily 95% value at risk and expected shortfall, along with the actual next-day loss."""
    return risk.value_at_risk(read_input(spark, data_dir, "snapshot_fact"))

"""Report entry points. Each takes ``(spark, data_dir)`` and reads its input tables from that directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemart.plans.assets import rebuild_category_bridge
from quotemart.reports import assets, dashboard, market, quotes
from quotemart.sources.inputs import read_input, read_inputs
from quotemart.storage.warehouse import Warehouse


def star_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to both dimensions."""
    return assets.denormalize_facts(
        *read_inputs(spark, data_dir, "snapshot_fact", "asset_dim", "date_dim")
    )


def top_n_by_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten coins by market cap."""
    return quotes.top_coins_by_market_cap(read_input(spark, data_dir, "raw_stage"))


def cap_rank_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's derived daily market cap rank with the reported rank."""
    return quotes.compare_ranks(read_input(spark, data_dir, "raw_stage"))


def price_change_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's derived daily price change with the reported change."""
    return quotes.compare_price_changes(read_input(spark, data_dir, "raw_stage"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each asset's price, market cap and volume by month."""
    return assets.monthly_summary(
        *read_inputs(spark, data_dir, "snapshot_fact", "asset_dim")
    )


def latest_asset_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's last price and all-time high."""
    return assets.asset_price_summary(
        *read_inputs(spark, data_dir, "snapshot_fact", "asset_dim")
    )


def weekly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten gainers and losers."""
    return assets.weekly_movers(read_input(spark, data_dir, "snapshot_fact"))


def calendar_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and market cap by calendar period, with subtotals."""
    return market.calendar_totals(
        *read_inputs(spark, data_dir, "snapshot_fact", "date_dim")
    )


def market_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market size and breadth."""
    return market.daily_totals(read_input(spark, data_dir, "snapshot_fact"))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market cap concentration metrics."""
    return market.concentration(read_input(spark, data_dir, "snapshot_fact"))


def category_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily market cap and market share."""
    return market.category_totals(
        *read_inputs(spark, data_dir, "snapshot_fact", "asset_dim", "coin_profiles")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the category bridge and refresh the dashboard extract in a sandbox, then return the stored extract."""
    warehouse = Warehouse.sandbox(spark)
    rebuild_category_bridge(read_input(spark, data_dir, "coin_profiles"), warehouse)
    dashboard.refresh_dashboard(
        *read_inputs(spark, data_dir, "snapshot_fact", "asset_dim", "date_dim"),
        warehouse
    )
    return warehouse.table(dashboard.DASHBOARD).read()

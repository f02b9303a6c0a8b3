"""Data quality check entry points. Each takes ``(spark, data_dir)`` and reads its input tables from that directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemart.quality import backlog, landing, prices, restatements, stage, star
from quotemart.sources.inputs import read_input, read_inputs


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch outcomes and lost pages per day and currency."""
    return landing.fetch_outcomes(read_input(spark, data_dir, "market_payloads"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listing fields and their JSON types per day to track schema drift."""
    return landing.field_drift(read_input(spark, data_dir, "market_payloads"))


def csv_schema_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from its content."""
    return landing.detect_column_types(read_input(spark, data_dir, "snapshot_files"))


def spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins with more than one symbol or name in the staging table."""
    return stage.find_name_conflicts(read_input(spark, data_dir, "raw_stage"))


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows that a fact load would drop, by date and reason."""
    return stage.count_load_outcomes(
        *read_inputs(spark, data_dir, "raw_stage", "asset_dim", "date_dim")
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from fetch to staging load for each day's quotes."""
    return stage.load_delays(read_input(spark, data_dir, "raw_stage"))


def stage_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure in each staging partition."""
    return stage.measure_profile(read_input(spark, data_dir, "raw_stage"))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every required warehouse column."""
    return star.null_counts(
        {name: read_input(spark, data_dir, name) for name in star.REQUIRED_COLUMNS}
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the dimension tables."""
    return star.find_duplicate_keys(
        *read_inputs(spark, data_dir, "asset_dim", "date_dim")
    )


def fact_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys, mismatched date keys and duplicate rows in each fact partition."""
    return star.partition_integrity(
        *read_inputs(spark, data_dir, "snapshot_fact", "asset_dim", "date_dim")
    )


def stage_fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and fact prices per coin and day."""
    return star.reconcile_prices(
        *read_inputs(spark, data_dir, "raw_stage", "snapshot_fact", "asset_dim")
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each asset's history."""
    return prices.find_history_gaps(read_input(spark, data_dir, "snapshot_fact"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days in which an asset's price is unchanged."""
    return prices.find_stale_prices(read_input(spark, data_dir, "snapshot_fact"))


def bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily prices that are outliers relative to the surrounding days."""
    return prices.find_price_outliers(read_input(spark, data_dir, "snapshot_fact"))


def hop_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each date's progress through the pipeline, from the listing payloads to the fact table."""
    tables = read_inputs(
        spark,
        data_dir,
        "market_payloads",
        "snapshot_files",
        "raw_stage",
        "snapshot_fact",
    )
    return backlog.row_counts_by_hop(*tables)


def lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quoted coins whose profile is missing or stale."""
    return backlog.lookups_due(
        *read_inputs(spark, data_dir, "raw_stage", "coin_profiles")
    )


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's total market cap as of every load for that date."""
    return restatements.cap_revisions(read_input(spark, data_dir, "snapshot_fact"))

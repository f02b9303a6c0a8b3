"""Entry points for the load jobs, each with the signature ``(spark, data_dir)``.

Each job reads the input tables in ``data_dir``, writes to a sandbox, and returns the stored result.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators.latest import COIN_DAY_KEY, filter_quotes_with_keys
from quotemart.operators.series import ASSET_DAY_KEY
from quotemart.plans import (
    archive,
    assets,
    currencies,
    daily,
    dimensions,
    facts,
    repair,
    resume,
    setup,
    staging,
    tasks,
)
from quotemart.plans.backfill import backfill, backfill_missed_runs
from quotemart.plans.late_rows import merge_new_rows, monthly_increments
from quotemart.plans.quarantine import REJECTED_RECORDS, quarantine_records
from quotemart.plans.series_table import refresh_series
from quotemart.schemas import (
    MEASURES,
    RAW_STAGE,
    SNAPSHOT,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_FACT,
)
from quotemart.sources.exports import publish_files, read_files
from quotemart.sources.inputs import read_input, read_inputs
from quotemart.sources.lake import publish_uploads, read_as_uploads
from quotemart.sources.listings import DEFAULT_CURRENCY, has_coin_id, listing_items
from quotemart.sources.snapshots import read_snapshots
from quotemart.sources.uploads import latest_uploads, parse_uploads
from quotemart.storage.scratch import unique_folder_path
from quotemart.storage.table import TableSpec
from quotemart.storage.warehouse import STAGE, Warehouse

_STAR_TABLES = ("asset_dim", "date_dim", "snapshot_fact")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every landed date on a copy of the warehouse and return the facts it wrote."""
    payloads = read_input(spark, data_dir, "market_payloads")
    return daily.run_daily(
        payloads,
        _copy_warehouse(spark, data_dir, *_STAR_TABLES),
        unique_folder_path(spark, "raw"),
    ).facts


def fetch_top_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's top ten coins to a CSV snapshot and read the records back."""
    folder = unique_folder_path(spark, "raw")
    daily.fetch_snapshots(read_input(spark, data_dir, "market_payloads"), folder)
    return read_snapshots(spark, folder)


def fetch_publish_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, publish and load all listings twice, then the latest day's top ten coins, and return the staged rows."""
    payloads = read_input(spark, data_dir, "market_payloads")
    warehouse = Warehouse.sandbox(spark)
    export_path = unique_folder_path(spark, "raw")
    lake_path = unique_folder_path(spark, "lake")

    def run_pipeline(
        top_n: int | None = None, run_dates: list[date] | None = None
    ) -> list[date]:
        exported_dates = daily.fetch_snapshots(
            payloads, export_path, top_n, run_dates=run_dates
        )
        publish_files(spark, export_path, lake_path, dates=run_dates)
        staging.load_uploads(read_files(spark, lake_path, dates=run_dates), warehouse)
        return sorted(exported_dates)

    run_pipeline()
    dates = run_pipeline()
    run_pipeline(daily.DEFAULT_TOP_N, dates[-1:])
    return warehouse.stage.read().select(*SNAPSHOT_COLUMNS, "object_name")


def daily_task_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise retries by failing each daily task once, on a different date, and return outcomes by date and task."""
    payloads = read_input(spark, data_dir, "market_payloads")
    job = tasks.DailyJob(
        payloads, Warehouse.sandbox(spark), unique_folder_path(spark, "lake")
    )
    run_dates = [
        row.run_date for row in payloads.select("run_date").distinct().collect()
    ]
    coins = listing_items(payloads.filter(F.col("vs_currency") == job.currency)).filter(
        has_coin_id()
    )
    failure_points = list(
        zip(tasks.TASKS, sorted(job.warehouse.stage.partitions_of(coins)), strict=False)
    )
    tasks.run_with_retries(
        job,
        run_dates,
        retry_delay=timedelta(0),
        on_written=tasks.fail_once_after_write(failure_points),
    )
    return tasks.task_report(job)


def stage_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage monthly batches, archiving all but the last three days after each, and return archived and staged rows."""
    warehouse = Warehouse.sandbox(spark)
    for increment in monthly_increments(read_input(spark, data_dir, "raw_stage")):
        warehouse.stage.append(increment.rows)
        archive.archive_stage(warehouse, increment.last_day)
    return archive.read_stage_history(warehouse).select(
        *RAW_STAGE.fieldNames(), "archived_on"
    )


def csv_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV files into an empty staging table and return its rows."""
    stage = staging.load_uploads(
        read_input(spark, data_dir, "snapshot_files"), Warehouse.sandbox(spark)
    )
    return stage.read().select(*SNAPSHOT_COLUMNS)


def lake_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploads to a data lake, load those files into an empty staging table, and return its rows."""
    lake_path = unique_folder_path(spark, "lake")
    publish_uploads(read_input(spark, data_dir, "snapshot_files"), lake_path)
    stage = staging.load_uploads(
        read_as_uploads(spark, lake_path), Warehouse.sandbox(spark)
    )
    return stage.read().select(*SNAPSHOT_COLUMNS)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid uploaded files and records, and return each with its rejection reason and raw text."""
    warehouse = Warehouse.sandbox(spark)
    quarantine_records(
        parse_uploads(latest_uploads(read_input(spark, data_dir, "snapshot_files"))),
        warehouse,
    )
    return (
        warehouse.table(REJECTED_RECORDS)
        .read()
        .select("object_name", "record_number", "reason", "raw_text")
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run warehouse setup twice with the existing rows and return each table's row count and date range."""
    database = Warehouse.sandbox(spark).database
    existing = {name: read_input(spark, data_dir, name) for name in setup.CORE_TABLES}
    setup.set_up_warehouse(spark, database, existing=existing)
    return setup.describe_tables(
        setup.set_up_warehouse(spark, database, existing=existing)
    )


def asset_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new coins from staging into the asset dimension and return the full dimension."""
    warehouse = _copy_warehouse(spark, data_dir, "asset_dim")
    added = dimensions.upsert_assets(
        read_input(spark, data_dir, "raw_stage"), warehouse
    )
    return warehouse.asset_dim.read().select("*", added.is_new()).drop("insert_ts")


def date_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new dates from staging into the date dimension and return the full dimension."""
    warehouse = _copy_warehouse(spark, data_dir, "date_dim")
    added = dimensions.upsert_dates(read_input(spark, data_dir, "raw_stage"), warehouse)
    return warehouse.date_dim.read().select("*", added.is_new()).drop("insert_ts")


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to full years and return each date with its staged row count."""
    return dimensions.fill_calendar(
        read_input(spark, data_dir, "raw_stage"),
        _copy_warehouse(spark, data_dir, "date_dim"),
    )


def fact_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest staged date that exists in the date dimension and return its stored facts."""
    stage, date_dim = read_inputs(spark, data_dir, "raw_stage", "date_dim")
    warehouse = _copy_warehouse(spark, data_dir, *_STAR_TABLES)
    run_date = facts.latest_loadable_date(stage, date_dim)
    if run_date is not None:
        facts.load_fact_day(stage, warehouse, run_date)
    loaded_facts = warehouse.fact.read([] if run_date is None else [run_date])
    return loaded_facts.select("date_key", "asset_key", *MEASURES, "snapshot_date")


def star_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema from all staged rows and return the stored facts with their coin attributes."""
    warehouse = Warehouse.sandbox(spark)
    backfill(read_input(spark, data_dir, "raw_stage"), warehouse)
    return facts.facts_by_coin(warehouse).select(
        *COIN_DAY_KEY, "asset_key", "date_key", "symbol", "name", *MEASURES
    )


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed runs from staging into a copy of the warehouse and return the changes per date."""
    return backfill_missed_runs(
        read_input(spark, data_dir, "raw_stage"),
        _copy_warehouse(spark, data_dir, *_STAR_TABLES),
    )


def daily_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by failing each of the last three staged dates at a different load step, and return the facts."""
    stage = read_input(spark, data_dir, "raw_stage")
    warehouse = Warehouse.sandbox(spark)
    failure_points = [
        ("assets", "recorded"),
        ("dates", "recorded"),
        ("facts", "written"),
    ]
    dates = sorted(warehouse.fact.partitions_of(filter_quotes_with_keys(stage)))
    resume.load_resumably(stage, warehouse, dates[: -len(failure_points)])
    for run_date, failure_point in zip(
        dates[-len(failure_points) :], failure_points, strict=False
    ):
        resume.load_resumably(
            stage,
            warehouse,
            [run_date],
            on_progress=resume.fail_once_at(*failure_point),
        )
    return facts.facts_by_coin(warehouse).select(*facts.FACT_REPORT_COLUMNS)


def late_rows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged rows into a daily quote table in monthly batches and return its rows."""
    quotes = merge_new_rows(
        read_input(spark, data_dir, "raw_stage"), Warehouse.sandbox(spark)
    )
    return quotes.read().select(*COIN_DAY_KEY, "row_id", *MEASURES, "writes")


def multi_currency_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings in all currencies into a star schema with a currency dimension and return its facts."""
    warehouse = Warehouse.sandbox(spark)
    currencies.load_currency_facts(
        read_input(spark, data_dir, "market_payloads"), warehouse
    )
    return currencies.read_currency_facts(warehouse)


def stage_add_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three metrics to a nine-column staging table, load the listings, and return metric completeness per date."""
    history, payloads = read_inputs(spark, data_dir, "raw_stage", "market_payloads")
    warehouse = Warehouse.sandbox(spark)
    stage = warehouse.table(
        TableSpec(STAGE.name, SNAPSHOT, STAGE.partition_by, STAGE.sort_by)
    )
    stage.append(history)
    listings = payloads.filter(F.col("vs_currency") == DEFAULT_CURRENCY)
    staging.load_with_metrics(
        listings, warehouse, ["high_24h", "low_24h", "circulating_supply"]
    )
    return (
        stage.read()
        .filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count("high_24h").alias("with_high"),
            F.count("low_24h").alias("with_low"),
            F.count("circulating_supply").alias("with_supply"),
            F.max("high_24h").alias("max_high"),
        )
    )


def fact_dedup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table and return each stored row with the original row count for its key."""
    warehouse = _copy_warehouse(spark, data_dir, "snapshot_fact")
    duplicate_counts = repair.deduplicate_facts(warehouse)
    deduplicated = (
        warehouse.fact.read()
        .join(duplicate_counts, list(ASSET_DAY_KEY), "left")
        .fillna(1, ["copies"])
    )
    return deduplicated.select(
        *ASSET_DAY_KEY, "date_key", *MEASURES, "insert_ts", "copies"
    )


def asset_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each coin's surrogate keys into one and return the repaired facts."""
    warehouse = _copy_warehouse(spark, data_dir, "asset_dim", "snapshot_fact")
    repair.merge_asset_keys(warehouse)
    return warehouse.fact.read().select(*SNAPSHOT_FACT.fieldNames())


def date_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the fact table's date keys and return the stored key, row count and repaired row count per date."""
    warehouse = _copy_warehouse(spark, data_dir, "date_dim", "snapshot_fact")
    repair_counts = repair.repair_date_keys(warehouse)
    row_counts = (
        warehouse.fact.read()
        .groupBy("snapshot_date", "date_key")
        .agg(F.count("*").alias("row_count"))
    )
    return row_counts.join(repair_counts, "snapshot_date", "left").fillna(
        0, ["repaired_rows"]
    )


def asset_metadata_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the asset dimension with categories and launch dates from landed coin profiles and return its rows."""
    warehouse = _copy_warehouse(spark, data_dir, "asset_dim")
    assets.enrich_assets(read_input(spark, data_dir, "coin_profiles"), warehouse)
    return warehouse.asset_dim.read().drop("insert_ts")


def asset_dim_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert renamed and new coins (SCD Type 1) and return the asset dimension with each row's change type."""
    warehouse = _copy_warehouse(spark, data_dir, "asset_dim")
    return assets.refresh_assets(
        read_input(spark, data_dir, "raw_stage"), warehouse
    ).drop("insert_ts")


def asset_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each coin's naming history with validity periods (SCD Type 2) and return the history table."""
    return assets.rebuild_asset_history(
        read_input(spark, data_dir, "raw_stage"), Warehouse.sandbox(spark)
    ).read()


def asset_category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension and coin-category bridge table, and return the bridge with category names."""
    warehouse = Warehouse.sandbox(spark)
    assets.rebuild_category_bridge(
        read_input(spark, data_dir, "coin_profiles"), warehouse
    )
    return assets.read_category_bridge(warehouse)


def asset_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned daily series bucketed by asset, refresh it with the latest load, and return the stored rows."""
    fact = read_input(spark, data_dir, "snapshot_fact")
    warehouse = Warehouse.sandbox(spark)
    latest_load_micros = fact.agg(F.unix_micros(F.max("insert_ts"))).first()[0]
    refresh_series(
        fact.filter(F.unix_micros("insert_ts") < F.lit(latest_load_micros)), warehouse
    )
    return refresh_series(fact, warehouse).read().drop("insert_ts", "period")


def _copy_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    warehouse = Warehouse.sandbox(spark)
    setup.import_rows(
        {name: read_input(spark, data_dir, name) for name in tables}, warehouse
    )
    return warehouse

"""Run Quotemart jobs from a shell or a scheduler. Every command is safe to rerun."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart import schemas
from quotemart.analytics import indicators
from quotemart.catalog import discover_queries
from quotemart.plans import (
    archive,
    assets,
    backfill,
    daily,
    dimensions,
    facts,
    repair,
    resume,
    setup,
    staging,
    tasks,
)
from quotemart.plans.series_table import DEFAULT_BUCKETS, refresh_series
from quotemart.quality.star import null_counts, find_duplicate_keys
from quotemart.reports.dashboard import refresh_dashboard
from quotemart.session import cluster_session, local_session
from quotemart.sources.exports import DEFAULT_DESTINATION, publish_files, read_files
from quotemart.sources.inputs import read_input
from quotemart.sources.listings import DEFAULT_CURRENCY
from quotemart.storage.warehouse import Warehouse
from quotemart.streaming.batches import AVAILABLE_NOW, await_all
from quotemart.streaming.loads import start_star_load

# A command handler takes the session and parsed options. It returns True if it completed but detected a failure.
Command = Callable[[SparkSession, argparse.Namespace], bool | None]

_OPTIONS = {
    "database": {"required": True, "help": "the warehouse's database"},
    "location": {
        "help": "the warehouse's folder; needed each time if the catalog does not persist"
    },
    "import-from": {"help": "a folder with existing stage, dimension and fact tables"},
    "payloads": {"required": True, "help": "the landed listing responses, as Parquet"},
    "profiles": {"required": True, "help": "the landed per-coin responses, as Parquet"},
    "files": {
        "required": True,
        "help": "a CSV file or a folder; a file is known by its path below that folder",
    },
    "pattern": {
        "default": "*",
        "help": "take only the files whose path below the folder fits this shell pattern",
    },
    "destination": {
        "default": DEFAULT_DESTINATION,
        "help": "the object name for one file, or a prefix that ends in a slash (default: %(default)s)",
    },
    "lake": {"required": True, "help": "the folder to store the files in"},
    "raw-folder": {"required": True, "help": "the folder of daily CSV snapshots"},
    "table": {
        "default": "raw_stage",
        "help": "the staging table (default: %(default)s)",
    },
    "currency": {
        "default": DEFAULT_CURRENCY,
        "help": "the listings' fiat currency (default: %(default)s)",
    },
    "top": {
        "type": int,
        "help": "keep only so many coins a day, the largest by market cap",
    },
    "run-dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "as YYYY-MM-DD",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "only these run dates, as YYYY-MM-DD",
    },
    "run-date": {"type": date.fromisoformat, "required": True, "help": "as YYYY-MM-DD"},
    "keep-days": {
        "type": int,
        "default": 3,
        "help": "the earlier days that stay in the stage (default: %(default)s)",
    },
    "retries": {
        "type": int,
        "default": 1,
        "help": "how often to try a failed step again (default: %(default)s)",
    },
    "retry-delay": {
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "default": tasks.DEFAULT_RETRY_DELAY,
        "help": "the seconds to wait before that (default: %(default)s)",
    },
    "buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "the series table's buckets (default: %(default)s)",
    },
    "start": {"type": date.fromisoformat, "help": "the first date, as YYYY-MM-DD"},
    "end": {"type": date.fromisoformat, "help": "the last date, as YYYY-MM-DD"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "full": {"action": "store_true", "help": "extract unchanged dates too"},
    "data": {
        "required": True,
        "help": "a folder of input tables, or a warehouse's folder",
    },
    "out": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    },
}
_INDICATORS = {
    "filled-prices": indicators.filled_prices,
    "returns": indicators.returns_over,
    "averages": indicators.price_averages,
    "volatility": indicators.annualised_volatility,
    "drawdowns": indicators.worst_drawdowns,
    "volume-spikes": indicators.unusual_volumes,
    "trend": indicators.trend_indicators,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or (
        local_session(options.local_cores) if options.local_cores else cluster_session()
    )
    return 1 if options.command(spark, options) else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemart", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine, with settings for small data",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    warehouse_options = ("database", "location")
    retry_options = ("retries", "retry-delay")
    add_command("setup", _create_tables, *warehouse_options, "import-from")
    add_command(
        "daily",
        _run_daily,
        *warehouse_options,
        "payloads",
        "raw-folder",
        "run-dates",
        "currency",
        "top",
    )
    add_command(
        "daily-tasks",
        _run_tasks,
        *warehouse_options,
        "payloads",
        "lake",
        "run-dates",
        "currency",
        "top",
        *retry_options,
    )
    add_command(
        "fetch", _export_snapshots, "payloads", "raw-folder", "dates", "currency", "top"
    ).set_defaults(top=daily.DEFAULT_TOP_N)
    add_command("publish", _publish, "files", "pattern", "dates", "lake", "destination")
    add_command(
        "load-stage",
        _load_stage,
        *warehouse_options,
        "files",
        "pattern",
        "dates",
        "table",
    )
    add_command("archive", _archive_stage, *warehouse_options, "run-date", "keep-days")
    add_command("upsert-assets", _upsert_assets, *warehouse_options)
    add_command("upsert-dates", _upsert_dates, *warehouse_options)
    add_command("load-facts", _load_facts, *warehouse_options, "run-dates")
    add_command("backfill", _backfill, *warehouse_options, "start", "end")
    add_command("resume", _resume_load, *warehouse_options, "run-dates", *retry_options)
    add_command("enrich", _enrich_assets, *warehouse_options, "profiles")
    add_command("check", _run_quality_checks, *warehouse_options)
    add_command("repair", _repair, *warehouse_options)
    add_command(
        "refresh-dashboard", _refresh_dashboard, *warehouse_options, "start", "full"
    )
    add_command(
        "refresh-series", _refresh_series, *warehouse_options, "buckets", "start"
    )
    add_command(
        "indicator", _compute_indicator, *warehouse_options, "buckets", "start", "out"
    ).add_argument("name", choices=_INDICATORS)
    add_command("stream", _stream, *warehouse_options, "payloads", "currency", "every")
    add_command("query", _run_query, "data", "out").add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.location)


def _create_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the staging, dimension and fact tables if they do not exist."""
    table_names = setup.CORE_TABLES if options.import_from else ()
    existing_tables = {
        name: read_input(spark, options.import_from, name) for name in table_names
    }
    setup.describe_tables(
        setup.set_up_warehouse(
            spark, options.database, options.location, existing_tables
        )
    ).show()


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the daily pipeline from listings to the fact table. Fails if a run date has no valid records."""
    payloads_df = spark.read.schema(schemas.MARKET_PAYLOADS).parquet(options.payloads)
    warehouse = _open_warehouse(spark, options)
    result = daily.run_daily(
        payloads_df,
        warehouse,
        options.raw_folder,
        options.run_dates,
        options.currency,
        options.top,
    )
    print(f"{len(result.loaded_dates)} dates loaded, {len(result.failed_dates)} failed")
    return bool(result.failed_dates)


def _run_tasks(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load the run dates into the fact table via the data lake, retrying failed tasks and skipping completed ones."""
    payloads_df = spark.read.schema(schemas.MARKET_PAYLOADS).parquet(options.payloads)
    job = tasks.DailyJob(
        payloads_df,
        _open_warehouse(spark, options),
        options.lake,
        options.currency,
        options.top,
    )
    failed_dates = tasks.run_with_retries(
        job, options.run_dates, options.retries, options.retry_delay
    )
    print(
        f"{len(set(options.run_dates)) - len(failed_dates)} dates loaded, {len(failed_dates)} failed"
    )
    return bool(failed_dates)


def _export_snapshots(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export each landed day's top coins by market cap (ten by default) to CSV files named by date."""
    payloads_df = spark.read.schema(schemas.MARKET_PAYLOADS).parquet(options.payloads)
    row_counts = daily.fetch_snapshots(
        payloads_df, options.raw_folder, options.top, options.currency, options.dates
    )
    print(f"{sum(row_counts.values())} rows written")


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish files to the raw data lake, overwriting older versions and retiring each day's stale shards."""
    published_df = publish_files(
        spark,
        options.files,
        options.lake,
        options.destination,
        options.pattern,
        options.dates,
    )
    print(f"{published_df.count()} objects stored")


def _load_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV snapshots with headers into the staging table, quarantining invalid files and records."""
    uploads_df = read_files(spark, options.files, options.pattern, options.dates)
    stage_table = staging.load_uploads(
        uploads_df, _open_warehouse(spark, options), options.table
    )
    print(f"{stage_table.read().count()} rows in {options.table}")


def _archive_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move staging data older than the retention period to the archive."""
    print(
        f"{len(archive.archive_stage(_open_warehouse(spark, options), options.run_date, options.keep_days))} dates archived"
    )


def _upsert_assets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Insert new coins from the staging table into the asset dimension."""
    warehouse = _open_warehouse(spark, options)
    print(
        f"{dimensions.upsert_assets(warehouse.stage.read(), warehouse).rows.count()} assets added"
    )


def _upsert_dates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Insert new dates from the staging table into the date dimension."""
    warehouse = _open_warehouse(spark, options)
    print(
        f"{dimensions.upsert_dates(warehouse.stage.read(), warehouse).rows.count()} dates added"
    )


def _load_facts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite each run date's facts from the staging table, without updating the dimensions."""
    warehouse = _open_warehouse(spark, options)
    for run_date in options.run_dates:
        result = facts.load_fact_day(warehouse.stage.read(), warehouse, run_date)
        print(
            f"{run_date}: {result.stage_rows} stage rows, {result.unmatched_rows} without a dimension row"
        )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the dimension and fact tables in one batch from a range of staged dates (all by default)."""
    warehouse = _open_warehouse(spark, options)
    backfill.backfill(warehouse.stage.read(), warehouse, options.start, options.end)


def _resume_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the run dates from the staging table, skipping steps completed by a previous run."""
    warehouse = _open_warehouse(spark, options)
    resume.load_resumably(
        warehouse.stage.read(),
        warehouse,
        options.run_dates,
        options.retries,
        options.retry_delay,
    )


def _enrich_assets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Populate asset categories, launch dates and the category bridge table from the landed coin profiles."""
    profiles_df = spark.read.schema(schemas.COIN_PROFILES).parquet(options.profiles)
    warehouse = _open_warehouse(spark, options)
    assets.enrich_assets(profiles_df, warehouse)
    assets.rebuild_category_bridge(profiles_df, warehouse)


def _run_quality_checks(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Report nulls in required columns and duplicate dimension keys. Fails if any are found."""
    warehouse = _open_warehouse(spark, options)
    star_dfs = {
        table.spec.name: table.read()
        for table in (warehouse.asset_dim, warehouse.date_dim, warehouse.fact)
    }
    check_dfs = [
        null_counts(star_dfs).filter(~F.col("passed")),
        find_duplicate_keys(star_dfs["asset_dim"], star_dfs["date_dim"]),
    ]
    violation_dfs = [check_df for check_df in check_dfs if not check_df.isEmpty()]
    for violation_df in violation_dfs:
        violation_df.show(truncate=False)
    return bool(violation_dfs)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge duplicate asset keys, correct date keys and deduplicate facts by asset and date."""
    warehouse = _open_warehouse(spark, options)
    repair.merge_asset_keys(warehouse)
    repair.repair_date_keys(warehouse)
    repair.deduplicate_facts(warehouse)


def _refresh_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the dashboard extract from the fact table."""
    warehouse = _open_warehouse(spark, options)
    star_dfs = (
        table.read()
        for table in (warehouse.fact, warehouse.asset_dim, warehouse.date_dim)
    )
    print(
        f"{len(refresh_dashboard(*star_dfs, warehouse, options.start, options.full))} dates refreshed"
    )


def _refresh_series(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the cleaned daily series table, bucketed by asset, from the fact table."""
    print(
        f"{_refresh_and_read_series(spark, options).count()} rows in the series table"
    )


def _compute_indicator(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the series table, then compute an indicator for every asset."""
    _write_or_show(
        _INDICATORS[options.name](_refresh_and_read_series(spark, options)), options
    )


def _refresh_and_read_series(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    warehouse = _open_warehouse(spark, options)
    return refresh_series(
        warehouse.fact.read(), warehouse, options.buckets, options.start
    ).read()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally merge listings that landed since the last run into the star schema."""
    payloads_df = spark.readStream.schema(schemas.MARKET_PAYLOADS).parquet(
        options.payloads
    )
    trigger = {"processingTime": options.every} if options.every else AVAILABLE_NOW
    await_all(
        start_star_load(
            payloads_df, _open_warehouse(spark, options), options.currency, trigger
        )
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query without modifying its input tables."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show()

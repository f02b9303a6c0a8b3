"""End-to-end CLI tests, from ingesting landed listings to generating reports."""

import shutil
from unittest.mock import patch

import pytest

from quotemart.cli import main
from quotemart.definitions import render_sql
from quotemart.plans.facts import facts_by_coin
from quotemart.schemas import SNAPSHOT_COLUMNS
from quotemart.sources import exports
from tests.support import (
    assert_same_rows,
    asset,
    day,
    fact,
    make_lookup_row,
    make_payload_row,
    make_stage_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

LISTING_ITEMS = [
    {"id": "a", "current_price": 2, "market_cap": 20},
    {"id": "b", "current_price": 3, "market_cap": 10},
]


@pytest.fixture
def landed(tmp_path) -> str:
    return write_tables(
        tmp_path,
        market_payloads=[
            make_payload_row(1, LISTING_ITEMS),
            make_payload_row(1, [{"id": "b", "current_price": 2.5}], vs_currency="eur"),
        ],
        raw_stage=[
            make_stage_row("a", day_number, float(day_number))
            for day_number in (2, 3, 4)
        ],
        coin_profiles=[make_lookup_row("a", {"categories": ["Games", "Art"]})],
        asset_dim=[asset(1, "a"), asset(2, "a")],
        snapshot_fact=[fact(1, 1, 1.0), fact(2, 1, 2.0)],
    )


@pytest.fixture
def run(spark, warehouse):
    """Provide a function that runs a CLI command against the test warehouse and returns its exit code."""
    return lambda command, *options: main(
        [command, "--database", warehouse.database, *options], spark
    )


def test_individual_steps_load_daily_snapshot(spark, warehouse, landed, run, capsys):
    payloads_path = f"{landed}/market_payloads.parquet"
    raw_dir = f"{landed}/raw"
    lake_dir = f"{landed}/lake"
    assert (
        main(
            [
                "fetch",
                "--payloads",
                payloads_path,
                "--raw-folder",
                raw_dir,
                "--top",
                "1",
            ],
            spark,
        )
        == 0
    )
    assert main(["publish", "--files", raw_dir, "--lake", lake_dir], spark) == 0
    assert run("load-stage", "--files", lake_dir) == 0
    assert run("upsert-assets") == run("upsert-dates") == 0
    assert run("load-facts", "--run-dates", "2024-01-01") == 0
    assert collect_sorted_rows(
        facts_by_coin(warehouse), "coin_id", "snapshot_date", "price_usd"
    ) == [("a", day(1), 2.0)]
    assert (
        "2024-01-01: 1 stage rows, 0 without a dimension row" in capsys.readouterr().out
    )


def test_rerunning_individual_steps_does_not_drop_or_duplicate_dates(
    spark, warehouse, sample_dir, run, tmp_path
):
    payloads_path = f"{sample_dir}/market_payloads.parquet"
    lake_dir = str(tmp_path / "lake")
    for top_n, shard_bytes in (("30", 1000), ("10", exports.SHARD_BYTES)):
        raw_dir = str(tmp_path / f"top {top_n}")
        with patch.object(exports, "SHARD_BYTES", shard_bytes):
            assert (
                main(
                    [
                        "fetch",
                        "--payloads",
                        payloads_path,
                        "--raw-folder",
                        raw_dir,
                        "--top",
                        top_n,
                    ],
                    spark,
                )
                == 0
            )
        assert (
            main(["publish", "--files", raw_dir, "--lake", lake_dir], spark)
            == run("load-stage", "--files", lake_dir)
            == 0
        )
    expected = run_sql(sample_dir, render_sql("fetch_top_snapshot"))
    assert_same_rows(warehouse.stage.read().select(*SNAPSHOT_COLUMNS), expected)


def test_daily_tasks_load_data_for_indicators_and_archival(
    spark, warehouse, landed, run
):
    source_args = [
        "--payloads",
        f"{landed}/market_payloads.parquet",
        "--lake",
        f"{landed}/lake",
    ]
    assert (
        run(
            "daily-tasks",
            *source_args,
            "--run-dates",
            "2024-01-01",
            "2024-01-02",
            "--retry-delay",
            "0",
        )
        == 1
    )
    assert (
        run("indicator", "averages", "--out", f"{landed}/averages")
        == run("refresh-series")
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{landed}/averages"), "asset_key"
    ) == [(1,), (2,)]
    assert run("archive", "--run-date", "2024-01-02", "--keep-days", "0") == 0
    assert warehouse.stage.read().isEmpty()


def test_daily_command_fails_on_empty_date_but_loads_other_dates(
    spark, warehouse, landed, run
):
    source_args = [
        "--payloads",
        f"{landed}/market_payloads.parquet",
        "--raw-folder",
        f"{landed}/raw",
    ]
    assert run("daily", *source_args, "--run-dates", "2024-01-01", "2024-01-02") == 1
    assert run("enrich", "--profiles", f"{landed}/coin_profiles.parquet") == 0
    assert (
        main(
            [
                "query",
                "star_read",
                "--data",
                warehouse.location,
                "--out",
                f"{landed}/report",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{landed}/report"), "coin_id", "category"
    ) == [("a", "Games, Art"), ("b", "")]


def test_check_fails_until_warehouse_is_repaired(warehouse, landed, run):
    assert run("setup", "--import-from", landed) == 0
    assert [run(command) for command in ("check", "repair", "check")] == [1, 0, 0]
    assert collect_sorted_rows(warehouse.fact.read(), "asset_key", "price_usd") == [
        (1, 2.0)
    ]


def test_backfill_resume_and_dashboard_refresh_process_only_requested_dates(
    warehouse, landed, run, capsys
):
    assert run("setup", "--import-from", landed) == 0
    assert (
        run("backfill", "--start", "2024-01-04")
        == run("resume", "--run-dates", "2024-01-02")
        == 0
    )
    assert run("refresh-dashboard", "--start", "2024-01-02") == 0
    assert set(warehouse.fact.partitions_of(warehouse.fact.read())) == {
        day(1),
        day(2),
        day(4),
    }
    assert "2 dates refreshed" in capsys.readouterr().out


def test_stream_loads_selected_currency(warehouse, landed, run, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    shutil.copy(f"{landed}/market_payloads.parquet", landing_dir)
    assert run("stream", "--payloads", str(landing_dir), "--currency", "eur") == 0
    assert collect_sorted_rows(facts_by_coin(warehouse), "coin_id", "price_usd") == [
        ("b", 2.5)
    ]

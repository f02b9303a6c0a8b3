"""Tests for the warehouse state after load jobs, focusing on idempotency and recovery from partial failures."""

from datetime import timedelta
from unittest.mock import Mock, patch

import pytest

from quotemart.definitions import render_sql
from quotemart.plans import assets, repair, resume, tasks
from quotemart.plans.archive import archive_stage, read_stage_history
from quotemart.plans.backfill import backfill
from quotemart.plans.currencies import load_currency_facts, read_currency_facts
from quotemart.plans.daily import run_daily
from quotemart.plans.dimensions import upsert_assets, upsert_dates
from quotemart.plans.facts import FactLoad, facts_by_coin, load_fact_day
from quotemart.plans.late_rows import merge_new_rows
from quotemart.plans.quarantine import (
    REJECTED_LISTINGS,
    REJECTED_QUOTES,
    REJECTED_RECORDS,
)
from quotemart.plans.series_table import refresh_series
from quotemart.plans.setup import import_rows
from quotemart.plans.staging import load_uploads, load_with_metrics
from quotemart.sources.inputs import read_input
from quotemart.sources.lake import publish_uploads, read_as_uploads
from quotemart.storage.table import Table
from quotemart.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    asset,
    make_date_row,
    make_csv_content,
    day,
    fact,
    make_dataframe,
    make_timestamp,
    make_payload_row,
    make_stage_row,
    collect_sorted_rows,
    run_sql,
    make_upload_row,
)

KEYED_PRICE_COLUMNS = (
    "coin_id",
    "name",
    "snapshot_date",
    "asset_key",
    "date_key",
    "price_usd",
)
EXPECTED_STAR_ROWS = [
    ("a", "Name", day(2), 2, 2, 4.0),
    ("z", "First", day(1), 1, 1, 1.0),
    ("z", "First", day(2), 1, 2, None),
]


@pytest.fixture(scope="module")
def stage(spark):
    """Two days of staged rows, including a renamed coin, a duplicate quote and two rows with a null key."""
    rows = [
        make_stage_row("z", 1, name="First"),
        make_stage_row("z", 2, 2.0, name="Another"),
        make_stage_row("z", 2, None),
        make_stage_row("a", 2, 4.0),
    ]
    return make_dataframe(
        spark, "raw_stage", [*rows, make_stage_row(None, 1), make_stage_row("a", None)]
    )


def populate_warehouse(warehouse, **tables) -> None:
    import_rows(
        {
            name: make_dataframe(warehouse.spark, name, rows)
            for name, rows in tables.items()
        },
        warehouse,
    )


def get_data_files(table, *partitions) -> set[str]:
    return set(table.read(partitions or None).inputFiles())


def test_daily_run_is_idempotent_and_preserves_facts_for_failed_dates(
    spark, warehouse, tmp_path
):
    populate_warehouse(
        warehouse,
        asset_dim=[asset(9, "a"), asset(4, "a")],
        snapshot_fact=[fact(4, day_num, 0.5) for day_num in (1, 2, 3)],
    )
    items = [
        {"id": "a", "market_cap": 2},
        {"id": "b", "market_cap": 3},
        {"id": "small"},
        {"name": "No id"},
    ]
    payload_rows = [
        make_payload_row(2, items),
        make_payload_row(3, "busy", http_status=503),
        make_payload_row(4, items),
    ]
    for _ in range(2):
        run = run_daily(
            make_dataframe(spark, "market_payloads", payload_rows),
            warehouse,
            str(tmp_path),
            [day(2), day(3)],
            top_n=2,
        )

    assert (run.loaded_dates, run.failed_dates) == ([day(2)], [day(3)])
    assert collect_sorted_rows(warehouse.stage.read(), "coin_id") == [("a",), ("b",)]
    assert collect_sorted_rows(
        warehouse.fact.read(), "snapshot_date", "asset_key", "market_cap_usd"
    ) == [
        (day(1), 4, None),
        (day(2), 4, 2.0),
        (day(2), 10, 3.0),
        (day(3), 4, None),
    ]
    assert collect_sorted_rows(warehouse.table(REJECTED_LISTINGS).read(), "reason") == [
        ("http_error",),
        ("missing_id",),
    ]


def test_daily_run_facts_match_reference_sql(spark, warehouse, sample_dir, tmp_path):
    import_rows(
        {
            name: read_input(spark, sample_dir, name)
            for name in ("asset_dim", "date_dim")
        },
        warehouse,
    )
    run_daily(
        read_input(spark, sample_dir, "market_payloads"), warehouse, str(tmp_path)
    )
    expected = run_sql(sample_dir, render_sql("daily_run")).drop_columns("coin_id")
    assert_same_rows(warehouse.fact.read().select(*expected.column_names), expected)


def test_persistent_failure_is_isolated_to_its_date_and_recovered_on_rerun(
    spark, warehouse, tmp_path
):
    payloads = make_dataframe(
        spark,
        "market_payloads",
        [
            make_payload_row(day_num, [{"id": "a", "current_price": day_num}])
            for day_num in (1, 2)
        ],
    )
    job = tasks.DailyJob(payloads, warehouse, str(tmp_path))
    dates = [day(1), day(2)]
    listener = Mock()
    original_upsert = job.upsert_dimensions

    def fail_on_first_day(pending_dates):
        if day(1) in pending_dates:
            raise OSError("unreadable")
        return original_upsert(pending_dates)

    with patch.object(
        tasks.DailyJob, "upsert_dimensions", side_effect=fail_on_first_day
    ):
        assert tasks.run_with_retries(job, dates, retry_delay=timedelta(0)) == [day(1)]
    assert collect_sorted_rows(warehouse.fact.read(), "price_usd") == [(2.0,)]

    assert tasks.run_with_retries(job, dates, on_written=listener) == []
    assert [call.args for call in listener.call_args_list] == [
        (task, day(1)) for task in tasks.TASKS[2:]
    ]
    assert collect_sorted_rows(warehouse.fact.read(), "price_usd") == [(1.0,), (2.0,)]
    assert collect_sorted_rows(
        warehouse.table(tasks.FAILURE_NOTICES).read(),
        "run_date",
        "task",
        "attempt",
        "error",
    ) == [(day(1), "upsert_dimensions", 2, "OSError: unreadable")]


def test_backfill_matches_incremental_loads(spark, warehouse, stage):
    incremental_warehouse = Warehouse.sandbox(spark)
    backfill(stage, warehouse)
    for day_num in (1, 2, 1):
        backfill(stage, incremental_warehouse, day(day_num), day(day_num))
    for target in (warehouse, incremental_warehouse):
        assert (
            collect_sorted_rows(facts_by_coin(target), *KEYED_PRICE_COLUMNS)
            == EXPECTED_STAR_ROWS
        )
        assert collect_sorted_rows(target.table(REJECTED_QUOTES).read(), "reason") == [
            ("null_coin_id",),
            ("null_snapshot_date",),
        ]


@pytest.mark.parametrize(
    ("upsert", "dimension"), [(upsert_assets, "asset_dim"), (upsert_dates, "date_dim")]
)
def test_repeated_upsert_writes_nothing(warehouse, stage, upsert, dimension):
    assert upsert(stage, warehouse).rows.count() == 2
    files_before = get_data_files(getattr(warehouse, dimension))
    assert upsert(stage, warehouse).rows.count() == 0
    assert get_data_files(getattr(warehouse, dimension)) == files_before


def test_fact_load_reports_unmatched_rows_and_overwrites_only_its_partition(
    warehouse, stage
):
    populate_warehouse(
        warehouse,
        asset_dim=[asset(5, "a")],
        date_dim=[make_date_row(2)],
        snapshot_fact=[fact(1, 1), fact(1, 2)],
    )
    for _ in range(2):
        assert load_fact_day(stage, warehouse, day(2)) == FactLoad(
            day(2), stage_rows=3, unmatched_rows=2
        )
    assert collect_sorted_rows(warehouse.fact.read(), "asset_key", "snapshot_date") == [
        (1, day(1)),
        (5, day(2)),
    ]

    assert load_fact_day(stage, warehouse, day(1)) == FactLoad(
        day(1), stage_rows=2, unmatched_rows=2
    )
    assert collect_sorted_rows(warehouse.fact.read(), "asset_key", "snapshot_date") == [
        (5, day(2))
    ]


@pytest.mark.parametrize("run_date", ["2024-01-01", make_timestamp(1)])
def test_fact_load_rejects_non_date_arguments(warehouse, stage, run_date):
    with pytest.raises(TypeError):
        load_fact_day(stage, warehouse, run_date)


def test_resumed_load_skips_checkpointed_steps(warehouse, stage):
    dates, listener = [day(1), day(2)], Mock()
    with pytest.raises(InterruptedError):
        resume.load_resumably(
            stage,
            warehouse,
            dates,
            retries=0,
            on_progress=resume.fail_once_at("dates", "written"),
        )
    resume.load_resumably(stage, warehouse, dates, on_progress=listener)
    assert {call.args[0] for call in listener.call_args_list} == {"dates", "facts"}
    assert (
        collect_sorted_rows(facts_by_coin(warehouse), *KEYED_PRICE_COLUMNS)
        == EXPECTED_STAR_ROWS
    )


def test_late_row_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    rows = [
        make_stage_row("a", 1, 1.0),
        make_stage_row("a", 2, 2.0),
        make_stage_row("b", 2, 3.0, loaded_at=make_timestamp(3)),
    ]
    unaffected_files = get_data_files(
        merge_new_rows(make_dataframe(spark, "raw_stage", rows), warehouse), day(1)
    )
    rows += [
        make_stage_row(
            "a",
            2,
            9.0,
            fetched_at=make_timestamp(2, hours=5),
            loaded_at=make_timestamp(20),
        )
    ]
    rows += [
        make_stage_row(
            "b", 2, 8.0, fetched_at=make_timestamp(2), loaded_at=make_timestamp(20)
        )
    ]
    for _ in range(2):
        quotes = merge_new_rows(make_dataframe(spark, "raw_stage", rows), warehouse)
    assert collect_sorted_rows(quotes.read(), "coin_id", "price_usd", "writes") == [
        ("a", 1.0, 1),
        ("a", 9.0, 2),
        ("b", 3.0, 1),
    ]
    assert get_data_files(quotes, day(1)) == unaffected_files


def test_newer_upload_supersedes_older_upload_even_after_replay(spark, warehouse):
    # The short record is intentionally malformed.
    older_upload = make_upload_row(
        "a.csv",
        make_csv_content("old,,,,,,,,2024-01-01", "old,,,,,,,,2024-01-02", "too,short"),
        on=1,
    )
    other_upload = make_upload_row(
        "b.csv", make_csv_content("other,,,,,,,,2024-01-02"), on=1
    )
    newer_upload = make_upload_row(
        "a.csv", make_csv_content("new,,,,,,,,2024-01-03"), on=2
    )
    for uploads in (
        [older_upload, other_upload],
        [newer_upload],
        [older_upload, other_upload],
    ):
        stage = load_uploads(
            make_dataframe(spark, "snapshot_files", uploads), warehouse, "second_stage"
        )
    assert collect_sorted_rows(stage.read(), "coin_id") == [("new",), ("other",)]
    assert collect_sorted_rows(
        warehouse.table(REJECTED_RECORDS).read(), "reason", "raw_text"
    ) == [("cell_count", "too,short")]


def test_empty_reupload_is_quarantined_and_deletes_previously_staged_rows(
    spark, warehouse, tmp_path
):
    for content, expected_count in (
        (make_csv_content("a,,,,,,,,2024-01-01"), 1),
        ("", 0),
    ):
        publish_uploads(
            make_dataframe(
                spark, "snapshot_files", [make_upload_row("raw/a.csv", content)]
            ),
            str(tmp_path),
        )
        assert (
            load_uploads(read_as_uploads(spark, str(tmp_path)), warehouse)
            .read()
            .count()
            == expected_count
        )
    assert collect_sorted_rows(
        warehouse.table(REJECTED_RECORDS).read(), "object_name", "raw_text"
    ) == [("raw/a.csv", "")]


def test_archive_failure_before_stage_cleanup_creates_no_duplicates(warehouse):
    populate_warehouse(
        warehouse,
        raw_stage=[
            make_stage_row("old", 1),
            make_stage_row("recent", 2),
            make_stage_row("undated", None),
        ],
    )
    retained_files = get_data_files(warehouse.stage, day(2), None)
    expected_history = [("old", day(5)), ("recent", None), ("undated", None)]
    with patch.object(Table, "clear_partitions", side_effect=OSError), pytest.raises(
        OSError
    ):
        archive_stage(warehouse, day(5))
    assert (
        collect_sorted_rows(read_stage_history(warehouse), "coin_id", "archived_on")
        == expected_history
    )
    assert [archive_stage(warehouse, day(5)) for _ in range(2)] == [[day(1)], []]
    assert (
        collect_sorted_rows(read_stage_history(warehouse), "coin_id", "archived_on")
        == expected_history
    )
    assert get_data_files(warehouse.stage, day(2), None) == retained_files


def test_series_refresh_syncs_with_facts_and_rewrites_only_changed_months(
    spark, warehouse
):
    rows = [fact(1, 1, 1.0), fact(1, 40, 2.0), fact(1, 70, 3.0)]
    january_files = get_data_files(
        refresh_series(make_dataframe(spark, "snapshot_fact", rows), warehouse), day(1)
    )
    rows = [
        *rows[:2],
        fact(1, 40, 4.0, insert_ts=make_timestamp(99)),
        fact(2, 100, 5.0),
    ]
    series = refresh_series(make_dataframe(spark, "snapshot_fact", rows), warehouse)
    assert collect_sorted_rows(series.read(), "snapshot_date", "price_usd") == [
        (day(1), 1.0),
        (day(40), 4.0),
        (day(100), 5.0),
    ]
    assert get_data_files(series, day(1)) == january_files


def test_loading_extra_metrics_is_idempotent_and_preserves_existing_files(
    spark, warehouse
):
    populate_warehouse(warehouse, raw_stage=[make_stage_row("a", 1)])
    old_files = get_data_files(warehouse.stage)
    payloads = make_dataframe(
        spark, "market_payloads", [make_payload_row(1, [{"id": "b", "ath": 7}])]
    )
    original_append = Table.append

    def append_then_fail(table, df):
        original_append(table, df)
        raise InterruptedError

    with patch.object(Table, "append", append_then_fail), pytest.raises(
        InterruptedError
    ):
        load_with_metrics(payloads, warehouse, ["ath"])
    for _ in range(2):
        load_with_metrics(payloads, warehouse, ["ath"])
    assert collect_sorted_rows(warehouse.stage.read(), "coin_id", "ath") == [
        ("a", None),
        ("b", 7.0),
    ]
    assert old_files < get_data_files(warehouse.stage)


def test_adding_currency_preserves_surrogate_keys(spark, warehouse):
    payload_rows = [make_payload_row(1, [{"id": "a", "current_price": 2}])]
    load_currency_facts(
        make_dataframe(spark, "market_payloads", payload_rows), warehouse
    )
    payload_rows.append(
        make_payload_row(1, [{"id": "a", "current_price": 1.5}], vs_currency="EUR")
    )
    load_currency_facts(
        make_dataframe(spark, "market_payloads", payload_rows), warehouse
    )
    assert collect_sorted_rows(
        read_currency_facts(warehouse), "currency", "currency_key", "asset_key", "price"
    ) == [
        ("eur", 2, 1, 1.5),
        ("usd", 1, 1, 2.0),
    ]


def test_asset_refresh_is_idempotent_and_preserves_insert_timestamps(warehouse, stage):
    populate_warehouse(warehouse, asset_dim=[asset(3, "z", name="Old")])
    assert collect_sorted_rows(
        assets.refresh_assets(stage, warehouse), "asset_key", "action"
    ) == [(3, "updated"), (4, "inserted")]
    refreshed = collect_sorted_rows(warehouse.asset_dim.read())
    assert refreshed[0] == (3, "z", "sym", "Name", "", None, make_timestamp(1))
    assert (
        collect_sorted_rows(assets.refresh_assets(stage, warehouse), "action")
        == [("unchanged",)] * 2
    )
    assert collect_sorted_rows(warehouse.asset_dim.read()) == refreshed


@pytest.mark.parametrize(
    ("mend", "expected"),
    [
        (repair.deduplicate_facts, [(1, 1.0), (77, 3.0)]),
        (repair.repair_date_keys, [(1, 1.0), (2, 2.0), (2, 3.0)]),
    ],
)
def test_repair_rewrites_only_affected_partitions(warehouse, mend, expected):
    invalid_rows = [fact(1, 2, 2.0), fact(1, 2, 3.0, date_key=77)]
    populate_warehouse(
        warehouse,
        date_dim=[make_date_row(1)],
        snapshot_fact=[fact(1, 1), *invalid_rows],
    )
    unaffected_files = get_data_files(warehouse.fact, day(1))
    assert [mend(warehouse).count() for _ in range(2)] == [1, 0]
    assert (
        collect_sorted_rows(warehouse.fact.read(), "date_key", "price_usd") == expected
    )
    assert get_data_files(warehouse.fact, day(1)) == unaffected_files


def test_key_merge_deduplicates_dimension_and_records_retired_keys(warehouse):
    populate_warehouse(
        warehouse,
        asset_dim=[asset(1, "a"), asset(1, "a"), asset(2, "a")],
        snapshot_fact=[fact(1, 1), fact(2, 1)],
    )
    for _ in range(2):
        repair.merge_asset_keys(warehouse)
    assert collect_sorted_rows(facts_by_coin(warehouse), "asset_key", "coin_id") == [
        (1, "a")
    ]
    assert collect_sorted_rows(
        warehouse.table(repair.RETIRED_KEYS).read(), "asset_key", "surviving_key"
    ) == [(2, 1)]


def test_key_merge_is_idempotent_and_rewrites_only_affected_partitions(warehouse):
    facts = [fact(1, 1), fact(2, 2), fact(1, 3), fact(1, 3)]
    populate_warehouse(
        warehouse, asset_dim=[asset(1, "a"), asset(2, "a")], snapshot_fact=facts
    )
    files_before = get_data_files(warehouse.fact)
    repair.merge_asset_keys(warehouse)
    files_after = get_data_files(warehouse.fact)
    assert files_before & files_after == get_data_files(warehouse.fact, day(1))
    repair.merge_asset_keys(warehouse)
    assert get_data_files(warehouse.fact) == files_after

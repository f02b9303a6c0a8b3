"""Tests that streaming output is independent of arrival order and that batch replay is idempotent."""

import random
from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemart.definitions import get_query_sql, render_sql
from quotemart.plans.facts import facts_by_coin
from quotemart.plans.quarantine import REJECTED_QUOTES
from quotemart.schemas import MEASURES, SNAPSHOT_COLUMNS
from quotemart.sources.inputs import INPUT_SCHEMAS
from quotemart.storage.files import OwnedFolder
from quotemart.storage.table import Table
from quotemart.streaming import loads, queries, quotes, retries
from quotemart.streaming.batches import await_all
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    make_timestamp,
    make_payload_row,
    make_stage_row,
    read_rows,
    collect_sorted_rows,
    run_sql,
)

FACT_COLUMNS = ("coin_id", "snapshot_date", *MEASURES)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to a new input file and runs a stream from its checkpoint to completion."""

    def write_and_run_stream(start_stream, table_name: str, rows) -> None:
        if rows:
            pq.write_table(
                make_arrow_table(table_name, rows),
                tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet",
            )
        await_all(
            start_stream(
                spark.readStream.schema(INPUT_SCHEMAS[table_name]).parquet(
                    str(tmp_path)
                ),
                warehouse,
            )
        )

    return write_and_run_stream


def split_into_overlapping_batches(rows: list) -> list[list]:
    shuffled = random.Random(2).sample(rows, len(rows))
    return [shuffled[: len(rows) * 3 // 5], shuffled[len(rows) * 2 // 5 :]]


def assert_keys_are_dense(facts) -> None:
    for natural_key, surrogate_key in (
        ("coin_id", "asset_key"),
        ("snapshot_date", "date_key"),
    ):
        key_pairs = set(collect_sorted_rows(facts, natural_key, surrogate_key))
        assert sorted(dict(key_pairs).values()) == list(range(1, len(key_pairs) + 1))


def test_snapshot_stream_returns_latest_record_per_coin_and_date(spark, sample_dir):
    facts = queries.snapshot_stream(spark, sample_dir).toArrow()
    assert_same_rows(
        facts.select(FACT_COLUMNS), run_sql(sample_dir, render_sql("streamed_facts"))
    )
    assert_keys_are_dense(facts)


def test_star_load_handles_out_of_order_and_duplicate_listings(
    warehouse, deliver, awkward_dir
):
    assets_after_batch = []
    for rows in split_into_overlapping_batches(
        read_rows(awkward_dir, "market_payloads")
    ):
        deliver(loads.start_star_load, "market_payloads", rows)
        assets_after_batch.append(set(collect_sorted_rows(warehouse.asset_dim.read())))
    facts = facts_by_coin(warehouse).toArrow()
    assert_same_rows(
        facts.select(FACT_COLUMNS), run_sql(awkward_dir, render_sql("streamed_facts"))
    )
    assert_keys_are_dense(facts)
    assert assets_after_batch[0] <= assets_after_batch[1]


def test_stage_load_handles_out_of_order_and_duplicate_uploads(
    warehouse, deliver, awkward_dir
):
    for rows in split_into_overlapping_batches(
        read_rows(awkward_dir, "snapshot_files")
    ):
        deliver(loads.start_stage_load, "snapshot_files", rows)
    expected = run_sql(awkward_dir, render_sql("loadable_records"))
    assert_same_rows(warehouse.stage.read().select(*SNAPSHOT_COLUMNS), expected)


def test_deduplication_handles_out_of_order_and_duplicate_quotes(
    warehouse, deliver, awkward_dir
):
    for rows in split_into_overlapping_batches(read_rows(awkward_dir, "raw_stage")):
        deliver(quotes.start_deduplication, "raw_stage", rows)
    expected = run_sql(awkward_dir, get_query_sql(queries.stream_dedup_quotes))
    assert_same_rows(
        warehouse.table(quotes.DISTINCT_QUOTES).read().select(*expected.column_names),
        expected,
    )


def test_failure_between_write_and_commit_does_not_double_count_quotes(
    warehouse, deliver
):
    deliver(quotes.start_latest_quotes, "raw_stage", [make_stage_row("a", 2, 5.0)])
    with patch.object(
        OwnedFolder, "remove", side_effect=OSError("stopped")
    ), pytest.raises(StreamingQueryException):
        deliver(
            quotes.start_latest_quotes,
            "raw_stage",
            [make_stage_row("a", 1, 9.0), make_stage_row("b", 1, 1.0)],
        )
    deliver(quotes.start_latest_quotes, "raw_stage", [])
    latest_df = warehouse.table(quotes.LATEST_QUOTES).read()
    assert collect_sorted_rows(
        latest_df, "coin_id", "price_usd", "high_price", "quotes"
    ) == [("a", 5.0, 9.0, 2), ("b", 1.0, 1.0, 1)]


@pytest.mark.parametrize(
    ("start", "spec"),
    [
        (quotes.start_latest_quotes, quotes.LATEST_QUOTES),
        (quotes.start_hourly_candles, quotes.HOURLY_CANDLES),
        (quotes.start_price_alerts, quotes.LAST_ACCEPTED),
    ],
)
def test_single_coin_batch_rewrites_one_bucket_without_backup(
    warehouse, deliver, start, spec
):
    deliver(start, "raw_stage", [make_stage_row(f"coin-{i}", 1) for i in range(20)])
    files_before = set(warehouse.table(spec).read().inputFiles())
    with patch.object(Table, "rewriting", side_effect=AssertionError):
        deliver(
            start,
            "raw_stage",
            [
                make_stage_row(
                    "coin-0", 1, 2.0, fetched_at=make_timestamp(1, minutes=61)
                )
            ],
        )
    result_df = warehouse.table(spec).read()
    assert len(files_before - set(result_df.inputFiles())) == 1 < len(files_before)
    assert result_df.count() == 20


def test_star_load_appends_late_page_and_skips_duplicate_page(warehouse, deliver):
    pages = [make_payload_row(1, [{"id": coin_id}]) for coin_id in "ab"]
    files_after_batch = []
    for page in (*pages, pages[0]):
        deliver(loads.start_star_load, "market_payloads", [page])
        files_after_batch.append(set(warehouse.fact.read().inputFiles()))
    assert files_after_batch[0] < files_after_batch[1] == files_after_batch[2]


def test_hourly_candles_support_pre_epoch_timestamps(warehouse, deliver):
    hours = [datetime(year, 1, 1, tzinfo=UTC) for year in (1950, 1969, 1970)]
    for hour in hours:
        deliver(
            quotes.start_hourly_candles,
            "raw_stage",
            [make_stage_row("a", 1, fetched_at=hour)],
        )
    assert collect_sorted_rows(
        warehouse.table(quotes.HOURLY_CANDLES).read(), "hour_start"
    ) == [(hour,) for hour in hours]


def test_hourly_candles_accept_quote_at_lateness_limit_and_quarantine_out_of_range_quotes(
    warehouse, deliver
):
    def make_quote(price, fetched_at, loaded_at):
        return make_stage_row("a", 1, price, fetched_at=fetched_at, loaded_at=loaded_at)

    now = make_timestamp(2, minutes=59)
    deliver(
        quotes.start_hourly_candles,
        "raw_stage",
        [
            make_quote(2.0, make_timestamp(1), make_timestamp(1)),
            make_quote(7.0, now, now),
        ],
    )
    late_batch = [
        make_quote(3.0, make_timestamp(1, minutes=59), now),
        make_quote(9.0, make_timestamp(1), now),
        make_quote(9.0, make_timestamp(3), now),
    ]
    deliver(quotes.start_hourly_candles, "raw_stage", late_batch)
    assert collect_sorted_rows(
        warehouse.table(quotes.HOURLY_CANDLES).read(),
        "hour_start",
        "open_price",
        "close_price",
    ) == [
        (make_timestamp(1), 2.0, 3.0),
        (make_timestamp(2), 7.0, 7.0),
    ]
    reasons = collect_sorted_rows(warehouse.table(REJECTED_QUOTES).read(), "reason")
    assert reasons == [("loaded_before_fetch",), ("loaded_too_late",)]


def test_replayed_batch_does_not_duplicate_alerts(spark, warehouse):
    first_batch = [make_stage_row("a", 2, 10.0)]
    second_batch = [
        make_stage_row("a", 1, 99.0, loaded_at=make_timestamp(3)),
        make_stage_row("a", 3, 10.0),
        make_stage_row("a", 4, 20.0),
    ]
    for batch in (first_batch, second_batch, second_batch):
        batch_df = make_dataframe(spark, "raw_stage", batch).select(
            *quotes.LAST_ACCEPTED.schema.fieldNames()
        )
        quotes.raise_alerts(batch_df, warehouse, low=0.8, high=1.2)
    assert collect_sorted_rows(
        warehouse.table(quotes.PRICE_ALERTS).read(), "price_usd", "previous_price"
    ) == [(20.0, 10.0)]


def test_failed_request_is_matched_to_retry_across_batches(warehouse, deliver):
    failure = make_payload_row(1, None, http_status=None, fetched_at=make_timestamp(1))
    unmatched_failure = make_payload_row(
        1, "busy", http_status=429, page=2, fetched_at=make_timestamp(1, minutes=10)
    )
    retry = make_payload_row(1, [], fetched_at=make_timestamp(1, minutes=10))
    for batch in ([failure, failure, unmatched_failure], [retry, unmatched_failure]):
        deliver(retries.start_retry_matching, "market_payloads", batch)
    retries.finalize_pending_failures(warehouse)
    assert collect_sorted_rows(
        warehouse.table(retries.RETRY_OUTCOMES).read(), "payload_id", "retry_payload_id"
    ) == [
        (failure["payload_id"], retry["payload_id"]),
        (unmatched_failure["payload_id"], None),
    ]

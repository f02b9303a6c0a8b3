"""Tests for physical plan properties that have little effect on small tables but are essential at scale."""

import re
from unittest.mock import patch

import pytest

from quotemart.analytics import indicators
from quotemart.analytics.queries import moving_averages, volume_spikes
from quotemart.plans.late_rows import monthly_increments
from quotemart.plans.series_table import refresh_series
from quotemart.reports.queries import star_read, top_n_by_cap
from quotemart.sources import listings
from quotemart.sources.inputs import read_input
from quotemart.sources.listings import has_coin_id, listing_items
from quotemart.sources.uploads import latest_uploads, parse_uploads
from tests.support import (
    assert_same_rows,
    day,
    fact,
    make_dataframe,
    get_query_plan,
    make_stage_row,
)


def test_read_by_date_prunes_partitions(spark, warehouse):
    warehouse.fact.append(
        make_dataframe(
            spark,
            "snapshot_fact",
            [fact(key, day_num) for key in range(9) for day_num in (1, 2, 3)],
        )
    )
    (file,) = warehouse.fact.read([day(2)]).inputFiles()
    assert "/snapshot_date=2024-01-02/" in file


def test_star_read_broadcasts_small_dimensions_without_shuffling_facts(
    spark, sample_dir
):
    plan = get_query_plan(star_read(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_star_read_salts_hot_asset_key_when_dimensions_are_large(spark, sample_dir):
    assert re.search(
        r"hashpartitioning\(asset_key#\w+, _salt",
        get_query_plan(star_read(spark, sample_dir)),
    )


def test_series_prunes_columns_and_aggregates_before_shuffling_by_asset(
    spark, sample_dir
):
    plan = get_query_plan(moving_averages(spark, sample_dir))
    steps = re.findall(
        r"Exchange hashpartitioning\([^)]*|partial_max|FileScan",
        re.sub(r"#\w+|, \d+", "", plan),
    )
    assert list(dict.fromkeys(reversed(steps))) == [
        "FileScan",
        "partial_max",
        "Exchange hashpartitioning(asset_key, snapshot_date",
        "Exchange hashpartitioning(asset_key",
    ]
    assert "market_cap" not in plan


def test_indicators_avoid_shuffle_on_table_bucketed_by_asset(
    spark, warehouse, awkward_dir
):
    facts = read_input(spark, awkward_dir, "snapshot_fact")
    series = refresh_series(facts, warehouse, buckets=4).read()
    for indicator in (
        indicators.price_averages,
        indicators.worst_drawdowns,
        indicators.trend_indicators,
    ):
        assert "Exchange" not in get_query_plan(indicator(series))
        assert_same_rows(indicator(series), indicator(facts).toArrow())


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_query_plan(top_n_by_cap(spark, sample_dir)),
    )


def test_listing_is_parsed_once_despite_downstream_filter(spark, sample_dir):
    plan = get_query_plan(
        listing_items(read_input(spark, sample_dir, "market_payloads")).filter(
            has_coin_id()
        )
    )
    (parsing_step,) = (step for step in plan.splitlines() if "from_json" in step)
    assert len(re.findall(r"from_json\([^ ]*VariantType", parsing_step)) == 1
    assert "LessThan(http_status,400)" in plan


def test_filter_pushdown_does_not_duplicate_record_split_or_median_sort(
    spark, sample_dir
):
    records = parse_uploads(read_input(spark, sample_dir, "snapshot_files"))
    assert get_query_plan(records.filter("reason IS NULL")).count("split(text") == 1
    assert get_query_plan(volume_spikes(spark, sample_dir)).count("sort_array") == 1


def test_latest_uploads_does_not_shuffle_file_content(spark, sample_dir):
    assert "hashpartitioning" not in get_query_plan(
        latest_uploads(read_input(spark, sample_dir, "snapshot_files"))
    )


@pytest.mark.parametrize(
    ("listed_ids", "choice"),
    [(10_000, r"Filter payload_id#\w+ IN"), (1, r"Filter .*repeated#")],
)
def test_deduplication_shuffles_only_redelivered_payloads(
    spark, sample_dir, listed_ids, choice
):
    payloads = read_input(spark, sample_dir, "market_payloads")
    with patch.object(listings, "_MAX_LISTED_IDS", listed_ids):
        deduplicated_df = listings.deduplicate_payloads(payloads)
    _, pre_shuffle_plan = get_query_plan(deduplicated_df).split(
        "Exchange hashpartitioning"
    )
    assert re.search(choice, pre_shuffle_plan)
    assert_same_rows(deduplicated_df, payloads.distinct().toArrow())


def test_monthly_increments_prune_stage_partitions(spark, warehouse):
    warehouse.stage.append(
        make_dataframe(
            spark,
            "raw_stage",
            [make_stage_row("a", day_num) for day_num in (1, 2, None, 40)],
        )
    )
    assert [
        len(increment.rows.inputFiles())
        for increment in monthly_increments(warehouse.stage.read())
    ] == [3, 1]

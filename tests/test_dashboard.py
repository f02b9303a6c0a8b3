"""Tests that the dashboard extract matches the reports and a refresh recomputes only changed dates."""

from pyspark.sql import functions as F

from quotemart.definitions import render_sql
from quotemart.plans.assets import rebuild_category_bridge
from quotemart.reports.dashboard import (
    DASHBOARD,
    dashboard_labels,
    dashboard_panels,
    refresh_dashboard,
)
from quotemart.reports.queries import dashboard_refresh
from tests.support import (
    assert_same_rows,
    asset,
    make_date_row,
    day,
    fact,
    make_dataframe,
    make_lookup_row,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
)


def test_panel_totals_and_leaders_match_sql_definitions(spark, any_dir):
    extract_df = dashboard_refresh(spark, any_dir)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("assets", "total_cap", "total_volume")
    ]
    for panel in ("market", "category"):
        totals_df = (
            extract_df.filter(F.col("panel") == panel)
            .groupBy("snapshot_date")
            .agg(*sum_exprs)
        )
        assert_same_rows(totals_df, run_sql(any_dir, render_sql("dashboard_totals")))

    leaders_df = extract_df.filter(F.col("panel") == "leader").select(
        "snapshot_date", "position", "cap_share"
    )
    assert_same_rows(leaders_df, run_sql(any_dir, render_sql("dashboard_leaders")))


def test_refresh_detects_added_reloaded_and_removed_dates(spark, warehouse):
    dimensions = make_dataframe(spark, "asset_dim", [asset(1, "a")]), make_dataframe(
        spark, "date_dim", [make_date_row(1)]
    )
    initial_rows = [fact(1, day_number, market_cap_usd=5.0) for day_number in (1, 2, 3)]
    updated_df = make_dataframe(
        spark,
        "snapshot_fact",
        [
            initial_rows[0],
            fact(1, 2, market_cap_usd=6.0, insert_ts=make_timestamp(9)),
            fact(2, 4),
        ],
    )

    assert refresh_dashboard(
        make_dataframe(spark, "snapshot_fact", initial_rows), *dimensions, warehouse
    ) == [day(1), day(2), day(3)]
    assert refresh_dashboard(updated_df, *dimensions, warehouse, since=day(3)) == [
        day(3),
        day(4),
    ]
    assert refresh_dashboard(updated_df, *dimensions, warehouse) == [day(2)]
    assert refresh_dashboard(updated_df, *dimensions, warehouse) == []
    full_rebuild_df = dashboard_panels(
        updated_df, dashboard_labels(dimensions[0]), dimensions[1]
    )
    assert_same_rows(warehouse.table(DASHBOARD).read(), full_rebuild_df.toArrow())


def test_refresh_detects_primary_category_changes_in_dimension_and_bridge(
    spark, warehouse
):
    facts = make_dataframe(spark, "snapshot_fact", [fact(1, 1), fact(2, 2)])
    dates = make_dataframe(spark, "date_dim", [])

    def refresh_with_category(category: str) -> tuple:
        assets = make_dataframe(
            spark, "asset_dim", [asset(1, "a", category=category), asset(2, "b")]
        )
        refreshed_dates = refresh_dashboard(facts, assets, dates, warehouse)
        panel_df = warehouse.table(DASHBOARD).read().filter("panel = 'category'")
        return refreshed_dates, [
            label
            for _, label in collect_sorted_rows(panel_df, "snapshot_date", "label")
        ]

    assert refresh_with_category("") == ([day(1), day(2)], ["(none)", "(none)"])
    assert refresh_with_category("Games, Art") == ([day(1)], ["games", "(none)"])
    rebuild_category_bridge(
        make_dataframe(
            spark,
            "coin_profiles",
            [make_lookup_row("b", {"categories": ["Oil, Gas", "AI"]})],
        ),
        warehouse,
    )
    assert refresh_with_category("Games, Art") == ([day(2)], ["games", "oil, gas"])

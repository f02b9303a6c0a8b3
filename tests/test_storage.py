"""Tests that warehouse tables preserve data after rejected writes, failed rewrites and catalog loss."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotemart.schemas import DOUBLE, optional
from quotemart.storage.scratch import materialize, scratch_scope, shared_root
from quotemart.storage.warehouse import Warehouse
from tests.support import (
    asset,
    day,
    fact,
    make_dataframe,
    make_timestamp,
    make_stage_row,
    collect_sorted_rows,
)

PRICE_COLUMNS = ("asset_key", "snapshot_date", "price_usd")
TWO_DAY_PRICE_ROWS = [(1, day(1), 1.0), (1, day(2), 2.0)]


@pytest.fixture
def facts(spark, warehouse):
    warehouse.fact.append(
        make_dataframe(spark, "snapshot_fact", [fact(1, 1, 1.0), fact(1, 2, 2.0)])
    )
    return warehouse.fact


def test_overwrite_preserves_other_partitions(spark, facts):
    facts.overwrite(make_dataframe(spark, "snapshot_fact", [fact(7, 2, 9.0)]))
    assert collect_sorted_rows(facts.read(), *PRICE_COLUMNS) == [
        (1, day(1), 1.0),
        (7, day(2), 9.0),
    ]
    facts.clear_partitions([day(1)])
    assert collect_sorted_rows(facts.read(), *PRICE_COLUMNS) == [(7, day(2), 9.0)]


def test_rejects_table_without_dynamic_partition_overwrite(spark, warehouse):
    make_dataframe(spark, "snapshot_fact", [fact(1, 1)]).write.saveAsTable(
        f"{warehouse.database}.snapshot_fact", partitionBy="snapshot_date"
    )
    with pytest.raises(RuntimeError, match="partitionOverwriteMode"):
        warehouse.fact.overwrite(make_dataframe(spark, "snapshot_fact", [fact(1, 2)]))


@pytest.mark.parametrize("column", ["asset_key", "date_key", "snapshot_date"])
def test_null_in_required_column_aborts_entire_write(spark, facts, column):
    with pytest.raises(PySparkException, match=f"{column} must not be null"):
        facts.overwrite(
            make_dataframe(
                spark, "snapshot_fact", [fact(2, 1), fact(3, 1) | {column: None}]
            )
        )
    assert collect_sorted_rows(facts.read(), *PRICE_COLUMNS) == TWO_DAY_PRICE_ROWS


def test_insert_ts_default_applies_only_when_omitted(spark, warehouse):
    asset_table = warehouse.asset_dim
    asset_table.append(make_dataframe(spark, "asset_dim", [asset(1, "given")]))
    asset_table.append(
        make_dataframe(spark, "asset_dim", [asset(2, "left out")]).drop("insert_ts")
    )
    spark.sql(
        f"INSERT INTO {asset_table.name} (asset_key, coin_id) VALUES (3, 'left out in SQL')"
    )
    explicit_timestamp, *default_timestamps = (
        ts
        for _, ts in collect_sorted_rows(asset_table.read(), "asset_key", "insert_ts")
    )
    assert explicit_timestamp == make_timestamp(1)
    assert [ts > make_timestamp(365) for ts in default_timestamps] == [True, True]


def test_undated_stage_rows_are_stored_in_null_partition(spark, warehouse):
    warehouse.stage.append(
        make_dataframe(
            spark,
            "raw_stage",
            [make_stage_row("dated", 1), make_stage_row("undated", None)],
        )
    )
    assert collect_sorted_rows(warehouse.stage.read([None]), "coin_id") == [
        ("undated",)
    ]


def test_upsert_updates_matching_keys_and_inserts_new_rows(spark, facts):
    facts.upsert(
        make_dataframe(spark, "snapshot_fact", [fact(1, 2, 5.0), fact(2, 1, 6.0)]),
        ["asset_key", "snapshot_date"],
    )
    assert collect_sorted_rows(facts.read(), *PRICE_COLUMNS) == [
        (1, day(1), 1.0),
        (1, day(2), 5.0),
        (2, day(1), 6.0),
    ]


def test_failed_rewrite_is_rolled_back(spark, warehouse):
    asset_table = warehouse.asset_dim
    asset_table.append(make_dataframe(spark, "asset_dim", [asset(1, "a")]))
    with pytest.raises(PySparkException), asset_table.rewriting() as existing_df:
        asset_table.overwrite(existing_df.withColumn("coin_id", F.col("name")))
    assert collect_sorted_rows(asset_table.read(), "asset_key", "coin_id") == [(1, "a")]


def test_interrupted_rewrite_is_rolled_back_once_on_reopen(spark, warehouse, facts):
    with pytest.raises(SystemExit), facts.rewriting([day(2)]):
        facts.clear_partitions([day(2)])
        raise SystemExit
    reopened = Warehouse(spark, warehouse.database)
    assert (
        collect_sorted_rows(reopened.fact.read(), *PRICE_COLUMNS) == TWO_DAY_PRICE_ROWS
    )

    reopened.fact.overwrite(make_dataframe(spark, "snapshot_fact", [fact(1, 2, 3.0)]))
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.database).fact.read(), "price_usd"
    ) == [(1.0,), (3.0,)]


def test_interrupted_partition_swap_is_completed_once_on_reopen(
    spark, warehouse, facts
):
    staged_df = make_dataframe(
        spark, "snapshot_fact", [fact(1, 2, 5.0), fact(1, 3, 6.0)]
    )
    staged_df.write.partitionBy("snapshot_date").parquet(
        f"{facts.location}/.spark-staging-interrupted"
    )
    facts.clear_partitions([day(2)])
    reopened = Warehouse(spark, warehouse.database)
    assert collect_sorted_rows(reopened.fact.read(), "price_usd") == [
        (1.0,),
        (5.0,),
        (6.0,),
    ]

    reopened.fact.overwrite(make_dataframe(spark, "snapshot_fact", [fact(1, 2, 3.0)]))
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.database).fact.read(), "price_usd"
    ) == [(1.0,), (3.0,), (6.0,)]


def test_tables_are_recovered_from_location_with_added_columns(spark, warehouse, facts):
    facts.add_columns(optional(supply=DOUBLE))
    facts.append(
        make_dataframe(spark, "snapshot_fact", [fact(1, 3, 3.0)]).withColumn(
            "supply", F.lit(21.0)
        )
    )
    assert warehouse.asset_dim.read().isEmpty()
    reopened = Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    assert collect_sorted_rows(reopened.fact.read(), "price_usd", "supply") == [
        (1.0, None),
        (2.0, None),
        (3.0, 21.0),
    ]
    assert reopened.asset_dim.read().isEmpty()


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "a` CASCADE")


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with scratch_scope():
        materialized_df = materialize(spark.range(5))
        scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert materialized_df.count() == 5
        assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_dir.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)

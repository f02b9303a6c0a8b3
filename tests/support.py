"""Test data builders and result comparison helpers. All coins, names and prices are synthetic."""

import io
import itertools
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from quotemart.operators import skew
from quotemart.schemas import SNAPSHOT_COLUMNS
from quotemart.sources.inputs import INPUT_SCHEMAS

CSV_HEADER = ",".join(SNAPSHOT_COLUMNS)

_ids = itertools.count(1)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def make_timestamp(day_number: int, **offset: float) -> datetime:
    """Return midnight UTC on the given day, plus the offset."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_number - 1, **offset)


def make_stage_row(coin_id, on, price=1.0, **columns) -> dict:
    """Build a staging row for day number ``on``, or with a null snapshot date if ``on`` is None."""
    fetched_at = columns.get("fetched_at", make_timestamp(on or 1, hours=1))
    return {
        "row_id": next(_ids),
        "coin_id": coin_id,
        "symbol": "sym",
        "name": "Name",
        "price_usd": price,
        "snapshot_date": None if on is None else day(on),
        "fetched_at": fetched_at,
        "loaded_at": fetched_at + timedelta(minutes=1),
    } | columns


def fact(asset_key, on, price=1.0, **columns) -> dict:
    keys = {"date_key": on, "asset_key": asset_key, "snapshot_date": day(on)}
    return keys | {"price_usd": price, "insert_ts": make_timestamp(on)} | columns


def asset(asset_key, coin_id, **columns) -> dict:
    return {
        "asset_key": asset_key,
        "coin_id": coin_id,
        "category": "",
        "insert_ts": make_timestamp(1),
    } | columns


def make_date_row(on, **columns) -> dict:
    """Build a date dimension row keyed by day number."""
    calendar_date = day(on)
    return {
        "date_key": on,
        "date": calendar_date,
        "year": calendar_date.year,
        "quarter": (calendar_date.month + 2) // 3,
        "month": calendar_date.month,
        "day": calendar_date.day,
        "day_of_week": int(calendar_date.strftime("%w")) + 1,
        "week": int(calendar_date.strftime("%U")),
        "is_weekend": calendar_date.weekday() >= 5,
        "insert_ts": make_timestamp(1),
    } | columns


def make_payload_row(on, body, **columns) -> dict:
    """Build a listing response row. The body is serialized as JSON unless it is a string or None."""
    return {
        "payload_id": next(_ids),
        "run_date": day(on),
        "vs_currency": "usd",
        "page": 1,
        "fetched_at": make_timestamp(on, minutes=1),
        "http_status": 200,
        "body": _serialize_body(body),
    } | columns


def make_lookup_row(coin_id, body, **columns) -> dict:
    """Build a per-coin response row. The body is serialized as JSON unless it is a string or None."""
    request = {
        "request_id": next(_ids),
        "coin_id": coin_id,
        "fetched_at": make_timestamp(1),
    }
    return request | {"http_status": 200, "body": _serialize_body(body)} | columns


def make_upload_row(object_name, content, on=1) -> dict:
    return {
        "upload_id": next(_ids),
        "object_name": object_name,
        "uploaded_at": make_timestamp(on),
        "content": content,
    }


def make_csv_content(*records: str) -> str:
    return "\r\n".join([CSV_HEADER, *records, ""])


def make_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name].toNullable())
    )


def make_dataframe(spark, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from the rows using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table_name} AS FROM read_parquet(?)",
                [f"{data_dir}/{table_name}.parquet"],
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles use a tolerance because summation order varies."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual_rows = collect_sorted_rows(actual, *sort_columns)
    expected_rows = collect_sorted_rows(expected, *sort_columns)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} is not {expected_row}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


@contextmanager
def plans_of_large_tables(spark) -> Iterator[None]:
    """Force large-table plans on small inputs: disable auto-broadcast joins and spread hot keys across tasks."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        with patch.multiple(skew, SAMPLE_SHARE=1.0, MIN_HOT_ROWS=10):
            yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _serialize_body(body) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def _sort_key(value) -> tuple:
    if value is None:
        return (0, 0)
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

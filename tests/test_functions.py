"""Tests that column expressions match Python's calendar, CSV and JSON handling."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemart.functions.calendar import (
    calendar_attributes,
    is_in_dates,
    utc_date,
    week_start,
)
from quotemart.functions.csv_text import csv_cells, split_csv_records
from quotemart.functions.json_values import as_integer, as_number, as_string, with_json
from quotemart.functions.numbers import floor_divide, median_of_sorted
from quotemart.functions.text import parse_decimal, parse_integer, parse_iso_date
from tests.support import day, collect_sorted_rows

VALUE_COLUMN = "value"


def make_single_column_df(spark, values):
    return spark.createDataFrame(pa.table({VALUE_COLUMN: list(values)}))


def evaluate(spark, expression, values) -> list:
    return (
        make_single_column_df(spark, values)
        .select(expression.alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def test_calendar_attributes_match_python_from_1970_to_2100(spark):
    dates = [date(1970, 1, 1) + timedelta(days=offset) for offset in range(47_847)]
    calendar_df = make_single_column_df(spark, dates).withColumns(
        calendar_attributes(VALUE_COLUMN)
    )
    assert collect_sorted_rows(calendar_df) == [
        (
            dt,
            dt.year,
            (dt.month + 2) // 3,
            dt.month,
            dt.day,
            int(f"{dt:%w}") + 1,
            int(f"{dt:%U}"),
            dt.weekday() >= 5,
        )
        for dt in dates
    ]


def test_week_starts_on_sunday_across_year_boundary(spark):
    assert evaluate(spark, week_start(VALUE_COLUMN), [day(0), day(6), day(7)]) == [
        day(0),
        day(0),
        day(7),
    ]


def test_timestamp_to_date_uses_utc(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC),
    ]
    assert evaluate(spark, utc_date(VALUE_COLUMN), timestamps) == [
        ts.date() for ts in timestamps
    ]


@pytest.mark.parametrize("wanted", [[], [None], [day(2)], [None, day(1), day(2)]])
def test_date_filter_supports_null(spark, wanted):
    dates_df = make_single_column_df(spark, [None, day(1), day(2), day(3)])
    assert collect_sorted_rows(dates_df.filter(is_in_dates(VALUE_COLUMN, wanted))) == [
        (dt,) for dt in wanted
    ]


def test_floor_divide_rounds_down_and_is_exact_for_large_integers(spark):
    numbers = [-8, -7, -1, 0, 6, 7, 2**62 + 1]
    assert evaluate(spark, floor_divide(F.col(VALUE_COLUMN), 7), numbers) == [
        number // 7 for number in numbers
    ]


def test_median_of_sorted_values(spark):
    arrays = [[], [1.0], [1.0, 2.0], [1.0, 2.0, 9.0], [1.6e308, 1.6e308]]
    assert evaluate(spark, median_of_sorted(VALUE_COLUMN), arrays) == [
        None,
        1.0,
        1.5,
        2.0,
        1.6e308,
    ]


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parse_integer,
            {"007": 7, "+2": 2, str(-(2**63)): -(2**63)},
            ["", " 1", "1\n", "1.0", str(2**63), "١"],
        ),
        (
            parse_decimal,
            {"1.2e-05": 0.000012, ".5": 0.5, "-3.": -3.0},
            ["", "NaN", "Infinity", "1d", "0x1p3", "1e"],
        ),
        (
            parse_iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2015", "2024-1-1", "2024-01-01T00"],
        ),
    ],
)
def test_text_is_parsed_strictly(spark, parse, accepted, refused):
    assert evaluate(spark, parse(F.col(VALUE_COLUMN)), [*accepted, *refused]) == [
        *accepted.values()
    ] + [None] * len(refused)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_parsing_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(1)
    tables = [
        [
            ["".join(rng.choices('a ,"\n\r\\é', k=rng.randint(0, 4))) for _ in range(3)]
            for _ in range(4)
        ]
    ]
    tables += [
        [rng.sample(sum(tables[0], []), 3) for _ in range(4)] for _ in range(100)
    ]
    buffers = [io.StringIO() for _ in tables]
    for buffer, table in zip(buffers, tables, strict=True):
        csv.writer(buffer, quoting=quoting).writerows(table)
    assert (
        evaluate(
            spark,
            F.transform(split_csv_records(VALUE_COLUMN), csv_cells),
            [buffer.getvalue() for buffer in buffers],
        )
        == tables
    )


def test_csv_parsing_preserves_very_long_quoted_cell(spark):
    cell = 'a "b",\n' * 200_000
    content = '"' + cell.replace('"', '""') + '",x\n'
    assert evaluate(
        spark, F.transform(split_csv_records(VALUE_COLUMN), csv_cells), [content]
    ) == [[[cell, "x"]]]


def test_json_must_be_single_complete_value_matching_schema(spark):
    # All inputs except the first are intentionally invalid.
    texts = [
        ' [{"a": 1}] ',
        '{"a": 1}',
        '[{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}], "b": [2]',
        "[{'a': 1}]",
        "",
        None,
    ]
    parsed_df = with_json(
        make_single_column_df(spark, texts),
        "items",
        F.col(VALUE_COLUMN),
        "array<struct<a: variant>>",
    )
    assert collect_sorted_rows(
        parsed_df.filter(F.col("items").isNotNull()).select(VALUE_COLUMN)
    ) == [(texts[0],)]


def test_json_accessors_return_null_on_type_mismatch(spark):
    texts = ['"5"', "5", "5.5", "1e-7", "true", "null", "[5]", '{"a": 5}']
    value = F.parse_json(VALUE_COLUMN)
    assert evaluate(spark, as_string(value), texts) == ["5"] + [None] * 7
    assert evaluate(spark, as_integer(value), texts) == [None, 5] + [None] * 6
    assert (
        evaluate(spark, as_number(value), texts) == [None, 5.0, 5.5, 1e-7] + [None] * 4
    )

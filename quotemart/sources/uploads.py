"""Parse uploaded CSV snapshots. Each upload log row holds the full content of one version of a file."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.csv_text import csv_cells, split_csv_records
from quotemart.functions.evaluation import evaluate_once
from quotemart.functions.text import parse_decimal, parse_integer, parse_iso_date
from quotemart.operators.joins import join_lookup
from quotemart.operators.skew import repartition_small_input
from quotemart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    MEASURES,
    SNAPSHOT,
    SNAPSHOT_COLUMNS,
    STRING,
)
from quotemart.storage.scratch import materialize

# Sort key that orders an object's versions from oldest to newest.
UPLOAD_ORDER = ("uploaded_at", "upload_id")

_CELL_PARSERS = {
    STRING: lambda cell: F.nullif(cell, F.lit("")),
    DOUBLE: parse_decimal,
    BIGINT: parse_integer,
    DATE: parse_iso_date,
}


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest version of each object, with its version count in ``uploads``.

    The latest version is selected without reading any content. Only re-uploaded names are joined back,
    so the join does not shuffle file contents as long as there are few of those names.
    """
    current_id = F.max_by("upload_id", F.struct(*UPLOAD_ORDER)).alias("current_id")
    versions = uploads.groupBy("object_name").agg(
        current_id, F.count("*").alias("uploads")
    )
    reuploaded = materialize(versions.filter(F.col("uploads") > 1))
    return (
        join_lookup(
            repartition_small_input(uploads), reuploaded, ["object_name"], "left"
        )
        .filter(F.col("upload_id") == F.coalesce("current_id", "upload_id"))
        .select(*uploads.columns, F.coalesce("uploads", F.lit(1)).alias("uploads"))
    )


def date_in_name() -> Column:
    """Extract the first ISO date in ``object_name``, or null if there is none."""
    return parse_iso_date(F.regexp_extract("object_name", r"\d{4}-\d\d-\d\d", 0))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per record using the snapshot schema. ``reason`` is null for valid records.

    ``record_number`` starts at 1 after the header. A rejected record keeps its ``raw_text`` and gets the first
    matching reason of ``cell_count``, ``missing_key``, ``bad_date`` and ``bad_number``. A file-level
    rejection (``bad_header`` or ``no_records``) yields one row with record number 0 and the full file content.
    """
    records = F.col("records")
    has_valid_header = csv_cells(F.get(records, 0)).eqNullSafe(
        F.lit(list(SNAPSHOT_COLUMNS))
    )
    file_error = F.when(~has_valid_header, "bad_header").when(
        F.size(records) == 1, "no_records"
    )
    is_file_rejected = F.col("file_fault").isNotNull()
    texts = F.when(is_file_rejected, F.array("content")).otherwise(records)
    exploded = (
        uploads.withColumn("records", split_csv_records("content"))
        .withColumn("file_fault", file_error)
        .select(
            "object_name",
            "upload_id",
            "uploaded_at",
            "file_fault",
            F.posexplode(texts).alias("number", "text"),
        )
        .filter(is_file_rejected | (F.col("number") > 0))
        .withColumn(
            "cells", evaluate_once(F.when(~is_file_rejected, csv_cells(F.col("text"))))
        )
    )
    typed = exploded.withColumns(
        {
            field.name: _CELL_PARSERS[field.dataType](_cell(field.name))
            for field in SNAPSHOT
        }
    )
    return typed.withColumn(
        "reason", F.coalesce("file_fault", _record_rejection_reason())
    ).select(
        "object_name",
        "upload_id",
        "uploaded_at",
        F.col("number").cast("bigint").alias("record_number"),
        *SNAPSHOT_COLUMNS,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("text")).alias("raw_text"),
    )


def _cell(name: str) -> Column:
    return F.get("cells", SNAPSHOT_COLUMNS.index(name))


def _record_rejection_reason() -> Column:
    parse_failures = [(_cell(name) != "") & F.col(name).isNull() for name in MEASURES]
    return (
        F.when(F.size("cells") != len(SNAPSHOT_COLUMNS), "cell_count")
        .when((_cell("coin_id") == "") | (_cell("snapshot_date") == ""), "missing_key")
        .when(F.col("snapshot_date").isNull(), "bad_date")
        .when(functools.reduce(operator.or_, parse_failures), "bad_number")
    )

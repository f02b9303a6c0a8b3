"""Data quality checks on landed data before it is loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.csv_text import csv_cells, split_csv_records
from quotemart.functions.json_values import tag_strings, get_tagged_json_type, untag
from quotemart.functions.text import parse_decimal, parse_integer, parse_iso_date
from quotemart.operators.skew import repartition_small_input
from quotemart.sources.listings import (
    deduplicate_payloads,
    parse_responses,
    succeeded,
    with_items,
)
from quotemart.storage.scratch import materialize

_OUTCOME_COUNTS = {
    "timeouts": "timeout",
    "http_errors": "http_error",
    "malformed": "malformed",
    "empty": "empty",
    "good": "good",
}
# Candidate types for CSV schema inference, narrowest first.
_CELL_TYPES = {"bigint": parse_integer, "double": parse_decimal, "date": parse_iso_date}


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Count fetch outcomes and pages with no valid response, per run date and currency."""
    page_key = ("run_date", "vs_currency", "page")
    item_count = F.zeroifnull(F.array_size("items")).alias("item_count")
    # Deduplicate redelivered payloads after parsing to avoid shuffling response bodies.
    responses = (
        parse_responses(repartition_small_input(payloads))
        .select("payload_id", *page_key, "outcome", item_count)
        .distinct()
    )
    page_counts = responses.groupBy(*page_key).agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in _OUTCOME_COUNTS.items()
        ),
        F.sum("item_count").alias("item_count"),
    )
    return page_counts.groupBy("run_date", "vs_currency").agg(
        *(F.sum(name).alias(name) for name in (*_OUTCOME_COUNTS, "item_count")),
        F.count("*").alias("pages"),
        F.count_if(F.col("good") == 0).alias("pages_lost"),
    )


def field_drift(payloads: DataFrame) -> DataFrame:
    """Report schema drift as item counts per run date, field and JSON type, with each field's first-seen date.

    Fields are inferred from all items across all dates. Items without a field are counted as ``missing``.
    """
    responses = deduplicate_payloads(payloads.filter(succeeded()))
    listings = with_items(responses, tag_strings(F.col("body")), "map<string,string>")
    counts = materialize(
        _item_fields(listings)
        .groupBy("run_date", "field", "json_type")
        .agg(F.count("*").alias("item_count"), F.count_if("ends_item").alias("items"))
    )
    present = counts.filter(F.col("field").isNotNull()).drop("items")
    # Report every field for every run date. The collected array stays small, with at most one entry per calendar day.
    daily_counts = counts.groupBy("run_date").agg(F.sum("items").alias("item_count"))
    daily_counts_array = daily_counts.agg(
        F.collect_list(F.struct("run_date", "item_count"))
    ).scalar()
    expected = (
        present.select("field")
        .distinct()
        .withColumn("days", daily_counts_array)
        .select("field", F.inline("days"))
    )
    missing = (
        expected.unionByName(
            present.select(
                "field", "run_date", (-F.col("item_count")).alias("item_count")
            )
        )
        .groupBy("run_date", "field")
        .agg(
            F.lit("missing").alias("json_type"), F.sum("item_count").alias("item_count")
        )
        .filter(F.col("item_count") > 0)
    )
    seen_date = F.when(F.col("json_type") != "missing", F.col("run_date"))
    return present.unionByName(missing).withColumn(
        "first_seen", F.min(seen_date).over(Window.partitionBy("field"))
    )


def detect_column_types(uploads: DataFrame) -> DataFrame:
    """Count non-empty values and infer the narrowest type that fits them all, per upload and column.

    The first record is always treated as the header. Records with a different column count are ignored.
    """
    records = (
        repartition_small_input(uploads)
        .select("upload_id", split_csv_records("content").alias("records"))
        .withColumn("header", csv_cells(F.get("records", 0)))
        .select(
            "upload_id",
            "header",
            F.posexplode_outer("records").alias("record_number", "text"),
        )
        .withColumn("cells", csv_cells(F.col("text")))
    )
    named_cells = F.when(
        F.size("cells") == F.size("header"), F.arrays_zip("header", "cells")
    )
    cells = records.select(
        "upload_id", "record_number", F.posexplode(named_cells).alias("place", "named")
    )
    cell = F.when(
        (F.col("record_number") > 0) & (F.col("named.cells") != ""),
        F.col("named.cells"),
    )
    position = (F.col("place").cast("bigint") + 1).alias("position")
    column_stats = cells.groupBy(
        "upload_id", position, F.col("named.header").alias("column_name")
    ).agg(
        F.count(cell).alias("filled_cells"),
        *(F.count(parse(cell)).alias(name) for name, parse in _CELL_TYPES.items()),
    )
    non_empty_count = F.col("filled_cells")
    matching_types = [
        F.when(F.col(name) == non_empty_count, name) for name in _CELL_TYPES
    ]
    detected_type = F.coalesce(
        F.when(non_empty_count == 0, "empty"), *matching_types, F.lit("string")
    )
    return column_stats.withColumn("detected_type", detected_type).drop(*_CELL_TYPES)


def _item_fields(listings: DataFrame) -> DataFrame:
    """Explode items to one row per field, keeping the last of any duplicate keys. ``ends_item`` flags one row per item."""
    field_names = F.col("names")
    items = (
        listings.select("run_date", F.explode("items").alias("item"))
        .withColumn("names", F.map_keys("item"))
        .withColumn(
            "repeats", F.size(F.array_distinct(field_names)) < F.size(field_names)
        )
    )
    remaining_names = F.slice(field_names, F.col("pos") + 2, F.size(field_names))
    return (
        items.select("run_date", field_names, "repeats", F.posexplode_outer("item"))
        .filter(~F.col("repeats") | ~F.array_contains(remaining_names, F.col("key")))
        .select(
            "run_date",
            untag(F.col("key")).alias("field"),
            get_tagged_json_type(F.col("value")).alias("json_type"),
            (F.coalesce(F.col("pos") + 1, F.lit(0)) == F.size(field_names)).alias(
                "ends_item"
            ),
        )
    )

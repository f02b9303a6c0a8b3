"""Read and write daily CSV snapshots at ``<folder>/date=YYYY-MM-DD/*.csv``. Each file is UTF-8 with a header."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.schemas import DOUBLE, SNAPSHOT, SNAPSHOT_COLUMNS

# Quote characters are escaped by doubling. An explicit lineSep stops the reader from normalizing embedded newlines.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so a large date partition is written as multiple files.
_RECORDS_PER_FILE = 2_000_000


def write_snapshots(quotes: DataFrame, folder: str) -> None:
    """Write quotes with a non-null date, overwriting only their date partitions. Nulls are written as empty cells."""
    dated_quotes = quotes.filter(F.col("snapshot_date").isNotNull())
    (
        dated_quotes.select(*SNAPSHOT_COLUMNS, F.col("snapshot_date").alias("date"))
        .hint("rebalance", "date")
        .write.partitionBy("date")
        .options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=_RECORDS_PER_FILE,
            emptyValue="",
            **_CSV_OPTIONS,
        )
        .csv(folder, mode="overwrite")
    )


def snapshot_record() -> Column:
    """Serialize a quote as a snapshot CSV record. Infinity is written as ``1e999``, which parses back to infinity."""

    def format_double(name: str) -> Column:
        return F.regexp_replace(F.col(name).cast("string"), "Infinity", "1e999")

    cells = [
        format_double(field.name) if field.dataType == DOUBLE else field.name
        for field in SNAPSHOT
    ]
    return F.to_csv(
        F.struct(*cells),
        {name: str(value) for name, value in _CSV_OPTIONS.items()} | {"emptyValue": ""},
    )


def read_snapshots(
    spark: SparkSession, folder: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Read all snapshots, or only those for ``dates``. Fails on a missing snapshot, bad header or malformed record.

    Values written by ``write_snapshots`` round-trip unchanged, except that empty strings become null.
    """
    paths = (
        [folder]
        if dates is None
        else [f"{folder}/date={day.isoformat()}" for day in dates]
    )
    reader = spark.read.schema(SNAPSHOT).options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(paths).select(*SNAPSHOT_COLUMNS)

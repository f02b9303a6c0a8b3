"""Parse RFC 4180 CSV text stored in a column.

``from_csv`` parses a single record and does not expose its cell count, so whole files are split with regular
expressions instead. All quantifiers are possessive, so matching runs in linear time without growing the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional quoted part, which may span lines, followed by unquoted text up to a comma or line ending.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_csv_records(content: Column | str) -> Column:
    """Split CSV content with LF or CRLF line endings into raw records, skipping blank lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def csv_cells(record: Column) -> Column:
    """Split a record into unquoted, untrimmed cells. Empty cells become empty strings."""
    quoted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'\A"|"\z', "")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)

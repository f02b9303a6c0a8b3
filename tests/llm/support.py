"""Helpers for building small corpus tables. All texts, languages and addresses are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemart.llm.tables import CORPUS_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "7",
    "é",
    "ÉΣ İ\u00a0x\u2003y\x1cz",
    "😀 \0 😀",
]
EDGE_CASE_TEXTS += ["a\r\nb\r\n\r\nb\r\n", "x" * 70_000]
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "size",
        "group",
        "order",
        "start",
        "end",
        "position",
        "count",
        "rank",
        "key",
        "weight",
        "_slice",
    ),
    *(
        "score",
        "Kept",
        "slot",
        "offset",
        "rule",
        "host",
        "root",
        "block",
        "tokens",
        "system",
        "odd.name",
    ),
)


def table(spark, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi nu pe ra so ti vu be da fo",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component = {node: {node} for node in nodes}
    for left, right in edges:
        if component[left] is not component[right]:
            merged = component[left] | component[right]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def run_sql_on_dataframes(statement: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()

"""Spark expression helpers for integer division, binary search and struct columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact floor division of non-negative integers."""
    return F.call_function("div", dividend, F.lit(divisor))


def quotient_up(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact ceiling division of non-negative integers."""
    return quotient(dividend + divisor - 1, divisor)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def last_true(
    low: Column, high: Column, predicate: Callable[[Column], Column], halvings: int
) -> Column:
    """Binary search for the largest integer up to ``high`` that satisfies ``predicate``, assumed true at ``low``."""

    def bisect_step(bounds: Column, _: Column) -> Column:
        mid = F.shiftright(bounds[0] + bounds[1] + 1, 1)
        return (
            F.when(bounds[0] >= bounds[1], bounds)
            .when(predicate(mid), F.array(mid, bounds[1]))
            .otherwise(F.array(bounds[0], mid - 1))
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), halvings), F.array(low, high), bisect_step
    )[0]


def last_at_most(sorted_array: Column, limit: Column) -> Column:
    """Return the index of the last element of an ascending array that is at most ``limit``, or -1 if there is none."""
    return last_true(
        F.lit(-1),
        F.size(sorted_array) - 1,
        lambda index: sorted_array[index] <= limit,
        halvings=31,
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated once per row."""
    expanded_df = df.select("*", F.inline(F.array(struct)))
    field_names = {name.lower() for name in expanded_df.columns[len(df.columns) :]}
    return expanded_df.drop(
        *(df[name] for name in df.columns if name.lower() in field_names)
    )


def wrapped() -> Column:
    """Pack all columns into a ``row`` struct, so input column names cannot collide with an operator's own."""
    return F.struct("*").alias("row")


def unwrap(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct built by ``wrapped`` and add ``extra_columns``, replacing any with the same names."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in extra_columns.items())
    )

"""Calendar expressions. Weeks start on Sunday, and results are independent of the session time zone."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemart.functions.numbers import floor_divide

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
CALENDAR_COLUMNS = (
    "year",
    "quarter",
    "month",
    "day",
    "day_of_week",
    "week",
    "is_weekend",
)

_SUNDAY, _SATURDAY = 1, 7


def is_in_dates(col_name: str, dates: Collection[datetime.date | None]) -> Column:
    """Return true if the column value is in ``dates``, where None matches null. Supports partition pruning."""
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in dates if day is not None
    )
    predicate = (
        F.expr(f"`{col_name}` IN ({date_literals})") if date_literals else F.lit(False)
    )
    return predicate | F.col(col_name).isNull() if None in dates else predicate


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.dayofweek(date).isin(_SUNDAY, _SATURDAY)


def sunday_week(date: Column | str) -> Column:
    """Return the week of the year (0 to 53). Unlike in ``weekofyear``, days before the first Sunday are week 0."""
    return floor_divide(F.dayofyear(date) + 7 - F.dayofweek(date), 7)


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return expressions for the date dimension's ``CALENDAR_COLUMNS``, for use with ``withColumns``."""
    extractors = (F.year, F.quarter, F.month, F.dayofmonth, F.dayofweek, sunday_week)
    values = [extractor(date).cast("bigint") for extractor in extractors] + [
        is_weekend(date)
    ]
    return dict(zip(CALENDAR_COLUMNS, values, strict=True))


def week_start(date: Column | str) -> Column:
    """Return the Sunday on or before the date."""
    return F.date_sub(date, F.dayofweek(date) - _SUNDAY)


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "bigint"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_divide(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)

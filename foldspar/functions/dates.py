"""Strict timestamp parsing and calendar features, independent of the session time zone."""

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    cos,
    date_format,
    dayofmonth,
    dayofyear,
    hour,
    last_day,
    lit,
    month,
    quarter,
    raise_error,
    regexp_replace,
    sin,
    try_divide,
    try_subtract,
    weekday,
    weekofyear,
    when,
    year,
)

from foldspar.functions.columns import ColumnLike, column, first_match

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_TIME = "dd/MM/yyyy HH:mm"

SECONDS_PER_WEEK = 7 * 24 * 3600

_FIELD = re.compile("yyyy|MM|dd|HH|mm|ss")

CALENDAR_PARTS: dict[str, Callable[[Column], Column]] = {
    "date": lambda timestamp: timestamp.cast("date").cast("string"),
    "year": year,
    "quarter": quarter,
    "month": month,
    "iso_week": weekofyear,
    "day": dayofmonth,
    "day_of_year": dayofyear,
    "hour": hour,
    "weekday": weekday,
    "day_name": lambda timestamp: date_format(timestamp.cast("date"), "EEEE"),
}

CALENDAR_FLAGS: dict[str, Callable[[Column], Column]] = {
    "month_start": lambda timestamp: dayofmonth(timestamp) == 1,
    "month_end": lambda timestamp: timestamp.cast("date") == last_day(timestamp),
    "weekend": lambda timestamp: weekday(timestamp) >= 5,
    "day_5_to_9": lambda timestamp: dayofmonth(timestamp).between(5, 9),
}


def _to_iso_format(text: Column, fmt: str) -> tuple[Column, Column]:
    """Return whether the text exactly matches ``fmt``, and the text converted to ISO format."""
    fields = _FIELD.findall(fmt)
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"a layout needs yyyy, MM and dd: {fmt!r}")
    format_regex = _FIELD.sub(
        lambda match: "(?!0000)([0-9]{4})" if match[0] == "yyyy" else "([0-9]{2})",
        re.escape(fmt),
    )
    pattern = rf"^{format_regex}\z"
    if fmt in (ISO_DATE, ISO_TIME):
        return text.rlike(pattern), text
    replacement = _FIELD.sub(
        lambda match: f"${fields.index(match[0]) + 1}" if match[0] in fields else "00",
        ISO_TIME,
    )
    return text.rlike(pattern), regexp_replace(text, pattern, replacement)


def parse_timestamp(
    text: ColumnLike, formats: Sequence[str], strict: bool = False
) -> Column:
    """Parse a ``timestamp_ntz`` using the first format that matches the entire string.

    Formats consist of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and separators. Unmatched strings and
    invalid dates return null, or raise an error when ``strict``. Day/month order is never inferred.
    """
    col = column(text)
    parsed = first_match(_to_iso_format(col, fmt) for fmt in formats).try_cast(
        "timestamp_ntz"
    )
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("unreadable timestamp: "), col))
    return when(col.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def calendar_parts(
    timestamp: ColumnLike, parts: Sequence[str], prefix: str = ""
) -> dict[str, Column]:
    """Return the requested ``CALENDAR_PARTS`` as columns named ``prefix + part``. Weekdays start at Monday = 0."""
    return _build_calendar_columns(CALENDAR_PARTS, column(timestamp), parts, prefix)


def calendar_flags(
    timestamp: ColumnLike, flags: Sequence[str], prefix: str = "is_"
) -> dict[str, Column]:
    """Return the requested ``CALENDAR_FLAGS`` as 0/1 columns named ``prefix + flag``."""
    return {
        name: flag.cast("int")
        for name, flag in _build_calendar_columns(
            CALENDAR_FLAGS, column(timestamp), flags, prefix
        ).items()
    }


def _build_calendar_columns(
    extractors: Mapping[str, Callable[[Column], Column]],
    timestamp: Column,
    names: Sequence[str],
    prefix: str,
) -> dict[str, Column]:
    if unknown := [name for name in names if name not in extractors]:
        raise ValueError(
            f"unknown calendar features {unknown}; choose from {list(extractors)}"
        )
    return {prefix + name: extractors[name](timestamp) for name in names}


def cyclical_encode(
    value: ColumnLike, period: float | None, name: str
) -> dict[str, Column]:
    """Encode a periodic value as ``sin_<name>`` and ``cos_<name>``. Both are null if ``period`` is None or 0."""
    angle = try_divide(column(value) * (2 * math.pi), lit(period).cast("double"))
    return {f"sin_{name}": sin(angle), f"cos_{name}": cos(angle)}


def months_before_latest_year(timestamp: ColumnLike, latest_year: int | None) -> Column:
    """Count months from the end of the row's month to the start of ``latest_year`` (negative within that year)."""
    col = column(timestamp)
    return (lit(latest_year).cast("int") - year(col)) * 12 - month(col)


def duration_weeks(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of weeks from ``start`` to ``end``, rounded half to even."""
    seconds = (column(end) - column(start)).cast("interval second").cast("bigint")
    return bround(seconds / SECONDS_PER_WEEK).cast("int")


def age_at(timestamp: ColumnLike, birth_year: ColumnLike) -> Column:
    """Return the age reached in the calendar year of ``timestamp``."""
    return try_subtract(year(column(timestamp)), column(birth_year))

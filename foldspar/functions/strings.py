"""Parsing of structured string columns and normalization of free text."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    element_at,
    get,
    instr,
    length,
    lit,
    lower,
    nullifzero,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    translate,
    trim,
    when,
)

from foldspar.functions.columns import ColumnLike, column, first_match, fill_null, total

# Matches a full sequence of ASCII digits. The lookbehind keeps matching linear on very long sequences.
_NUMBER = "(?<![0-9])([0-9]++)"

# A curly opening quote whose UTF-8 bytes were decoded as Windows-1252.
MOJIBAKE_QUOTE = "â€˜"


class ParsedRange(NamedTuple):
    """The bounds of a range and its midpoint or representative value."""

    low: Column
    high: Column
    middle: Column


def regex_category(
    text: ColumnLike, rules: Mapping[str, Any], default: Any = None
) -> Column:
    """Return the category of the first pattern that matches anywhere in the text, or ``default``."""
    col = column(text)
    return first_match(
        ((col.rlike(pattern), value) for pattern, value in rules.items()), default
    )


def extract_quantity(text: ColumnLike, unit: str, data_type: str = "bigint") -> Column:
    """Extract the first number directly before the regex ``unit``. Return 0 if there is none, or null on overflow."""
    digits = regexp_extract(column(text), f"{_NUMBER}(?:{unit})", 1)
    return concat(lit("0"), digits).try_cast(data_type)


def extract_amounts(
    text: ColumnLike, suffix: str, max_amounts: int = 3
) -> list[Column]:
    """Extract the numbers directly before ``suffix`` into ``max_amounts`` columns, left-padded with zeros.

    Text with more than ``max_amounts`` matches is ambiguous and returns all zeros.
    """
    amounts = regexp_extract_all(column(text), lit(f"{_NUMBER}(?:{suffix})"), 1)
    n_amounts = size(amounts)
    return [
        when(
            n_amounts.between(offset, max_amounts),
            element_at(amounts, -offset).try_cast("bigint"),
        ).otherwise(0)
        for offset in range(max_amounts, 0, -1)
    ]


def string_length(text: ColumnLike) -> Column:
    """Return the length in code points, or 0 for null."""
    return length(fill_null(text, ""))


def prefix_ordinal(text: ColumnLike, letters: str, strict: bool = False) -> Column:
    """Return the first character's 1-based position in ``letters``. If absent, return null or raise when ``strict``."""
    col = column(text)
    position = nullifzero(when(col != "", instr(lit(letters), substring(col, 1, 1))))
    if not strict:
        return position
    message = concat(
        lit(f"expected a first letter out of {letters}: "), fill_null(col, "null")
    )
    return when(position.isNull(), raise_error(message)).otherwise(position)


def parse_range(text: ColumnLike, open_midpoint: float) -> ParsedRange:
    """Parse a range such as ``3-6 month``.

    Text with one number, such as ``> 24 month``, or more than two is treated as an open-ended range from 0 to
    the first number, with ``open_midpoint`` as its representative value. Text with no numbers returns nulls.
    """
    numbers = regexp_extract_all(column(text), lit("[0-9]+"), 0).cast("array<double>")
    first = get(numbers, 0)
    second = get(numbers, 1)
    is_closed = size(numbers) == 2
    has_number = first.isNotNull()
    return ParsedRange(
        low=when(is_closed, first).when(has_number, 0.0),
        high=when(is_closed, second).otherwise(first),
        middle=when(is_closed, (first + second) / 2).when(
            has_number, float(open_midpoint)
        ),
    )


def parse_percent_band(text: ColumnLike) -> ParsedRange:
    """Parse a range such as ``50 - 59 %``. A single number sets only ``middle``; other input returns all zeros."""
    cleaned = translate(fill_null(text, ""), " %", "")

    def extract_number(pattern: str) -> Column:
        return concat(lit("0"), regexp_extract(cleaned, pattern, 1)).cast("double")

    low = extract_number(r"^([0-9]*)-[0-9]+\z")
    high = extract_number(r"^[0-9]*-([0-9]+)\z")
    return ParsedRange(low, high, (low + high) / 2 + extract_number(r"^([0-9]+)\z"))


def count_bands(texts: Sequence[ColumnLike], bands: Collection[str]) -> Column:
    """Count the columns in each row whose value exactly matches one of ``bands``."""
    return total(when(column(text).isin(*bands), 1).otherwise(0) for text in texts)


def split_once(text: ColumnLike, separator: str) -> tuple[Column, Column]:
    """Split on the first separator without trimming. The second part is null if the separator is not found."""
    parts = split(column(text), rf"\Q{separator}\E", 2)
    return get(parts, 0), get(parts, 1)


def _replace_with_space(text: Column, pattern: str) -> Column:
    return trim(regexp_replace(text, pattern, " "))


def clean_social_text(text: ColumnLike) -> Column:
    """Lowercase a post, remove mojibake quotes and collapse whitespace. Null becomes an empty string."""
    return _replace_with_space(
        replace(lower(fill_null(text, "")), lit(MOJIBAKE_QUOTE)), r"(?U)\s+"
    )


def normalize_ascii(text: ColumnLike) -> Column:
    """Lowercase and keep only words of ``a-z`` and apostrophes, separated by single spaces."""
    return _replace_with_space(lower(column(text)), "[^a-z']+")


def strip_punctuation(text: ColumnLike) -> Column:
    """Lowercase and collapse Unicode punctuation and whitespace into single spaces, preserving symbols."""
    return _replace_with_space(lower(column(text)), r"(?U)[\p{P}\s]+")


def keep_alphanumeric(text: ColumnLike) -> Column:
    """Lowercase, keep only letters, digits and whitespace, and trim. Internal whitespace is not collapsed."""
    cleaned = regexp_replace(lower(column(text)), r"(?U)[^\p{L}\p{N}\s]+", "")
    return regexp_replace(cleaned, r"(?U)^\s+|(?<!\s)\s++\z", "")


def words(text: ColumnLike, separator: str = " ") -> Column:
    """Split the text on ``separator`` and drop empty tokens."""
    return array_remove(split(column(text), rf"\Q{separator}\E"), "")


def terms(text: ColumnLike, stop_words: Collection[str] = ()) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores, in order, excluding stop words."""
    tokens = regexp_extract_all(
        lower(fill_null(text, "")), lit(r"[\p{L}\p{N}_]{2,}"), 0
    )
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )

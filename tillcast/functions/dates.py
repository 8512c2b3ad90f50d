"""Date parsing and calendar arithmetic. Months are always represented by their month-end date."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat_ws,
    cos,
    last_day,
    lit,
    pmod,
    regexp_extract,
    replace,
    rlike,
    sin,
    substring_index,
    when,
)

MONTHS_PER_YEAR = 12

_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

DEFAULT_DATE_FORMAT = "M/d/yyyy"
KNOWN_DATE_FORMATS = (DEFAULT_DATE_FORMAT, "yyyy-MM-dd", "M/d/yy")

# Regex quantifier for the number of digits in each date format field.
_FIELD_DIGITS = {
    "M": "{1,2}",
    "MM": "{2}",
    "d": "{1,2}",
    "dd": "{2}",
    "yy": "{2}",
    "yyyy": "{4}",
}

# Two-digit years map to the 100-year range starting at this year, as in POSIX.
_TWO_DIGIT_YEAR_START = 1969


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict M/d/yyyy format, returning null for any other input.

    The string is rearranged and cast because, unlike parsing with a format pattern, this does not depend on the
    session's parser policy or time zone.
    """
    year = substring_index(text, "/", -1)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return when(
        rlike(text, lit(_MONTH_DAY_YEAR)),
        concat_ws("-", year, month_and_day).try_cast("date"),
    )


def parse_date_as(text: Column | str, date_format: str) -> Column:
    """Parse a date that exactly matches ``date_format``, returning null for any other input.

    The format must contain one each of M or MM, d or dd, and yy or yyyy. Non-letters are matched literally.
    """
    if date_format == DEFAULT_DATE_FORMAT:
        return parse_date(text)
    tokens = re.findall(r"(?s)M+|d+|y+|.", date_format)
    fields = [token for token in tokens if token.isascii() and token.isalpha()]
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or not set(
        fields
    ) <= set(_FIELD_DIGITS):
        raise ValueError(
            f"The date format {date_format!r} must have one each of M or MM, d or dd, and yy or yyyy."
        )
    pattern = "".join(
        f"([0-9]{_FIELD_DIGITS[token]})" if token in fields else re.escape(token)
        for token in tokens
    )
    digits = {
        field[0]: regexp_extract(text, rf"\A{pattern}\z", group)
        for group, field in enumerate(fields, 1)
    }
    if "yy" in fields:
        digits["y"] = _TWO_DIGIT_YEAR_START + pmod(
            digits["y"].try_cast("int") - _TWO_DIGIT_YEAR_START, 100
        )
    normalised = concat_ws("/", digits["M"], digits["d"], digits["y"])
    return when(rlike(text, lit(rf"\A{pattern}\z")), parse_date(normalised))


def parse_first_matching_format(
    text: Column | str, formats: Sequence[str]
) -> tuple[Column, Column]:
    """Try ``formats`` in order and return the parsed date and the matching format. Both are null if none matches."""
    if not formats:
        raise ValueError("At least one date format is needed.")
    dates = [parse_date_as(text, date_format) for date_format in formats]
    return coalesce(*dates), coalesce(
        *(when(date.isNotNull(), fmt) for date, fmt in zip(dates, formats))
    )


def month_end(date: Column | str) -> Column:
    """Return the last day of the month containing ``date``."""
    return last_day(date)


def shift_month(month: Column | str, months: Column | int) -> Column:
    """Return the month-end date ``months`` calendar months after ``month``."""
    return last_day(add_months(month, months))


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Return the number of calendar months from ``earlier`` to ``later``, ignoring the day of the month."""
    return (
        (F.year(later) - F.year(earlier)) * MONTHS_PER_YEAR
        + F.month(later)
        - F.month(earlier)
    )


def calendar_parts(date: Column | str) -> list[Column]:
    """Extract the ``order_month`` (1 to 12) and ``order_year`` columns from a date."""
    return [F.month(date).alias("order_month"), F.year(date).alias("order_year")]


def cyclic_encode(date: Column | str) -> list[Column]:
    """Encode the month as ``month_sin`` and ``month_cos``, so that December and January are adjacent."""
    angle = 2 * math.pi * F.month(date) / MONTHS_PER_YEAR
    return [sin(angle).alias("month_sin"), cos(angle).alias("month_cos")]

"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs unterminated quotes and requires one schema for all files. Validation must
detect these malformed lines, and column order varies between files, so it operates on the raw text of each line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# Field values that are parsed as null.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_BARE_FIELD = r'(?!")[^",]*+(?:"[^",]*+"[^",]*+)*+'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. A malformed field ends at the next comma and is returned empty."""
    pattern = f"(?:({_BARE_FIELD}|{_QUOTED_FIELD})|[^,]*+),"
    return regexp_extract_all(concat(line, lit(",")), lit(pattern), 1)


def has_valid_quoting(line: Column, fields: Column) -> Column:
    """Check that all quotes are properly closed by comparing the rejoined ``split_fields`` output to the line."""
    return concat_ws(",", fields) == line


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def parse_field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is a quoted or unquoted missing-value marker."""
    null_markers = [*MISSING_MARKERS, *(f'"{marker}"' for marker in MISSING_MARKERS)]
    return when(~field.isin(null_markers), unquote(field))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a plain number (no exponent, plus sign or spaces) as ``data_type``; return null if invalid or out of range."""
    number = text.try_cast(data_type)
    is_valid = text.rlike(
        _INTEGER_PATTERN if data_type == "bigint" else _DECIMAL_PATTERN
    )
    if data_type == "double":
        is_valid &= F.abs(number) < float("inf")
    return when(is_valid, number)


def is_latin1_encodable(text: Column) -> Column:
    """Check whether the text can be encoded as Latin-1."""
    return ~text.rlike(r"[^\x00-\xFF]")

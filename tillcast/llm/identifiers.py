"""PII detection with Spark SQL expressions: email addresses, IP addresses, card numbers and phone numbers."""

import re
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    forall,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.expressions import WORD_PATTERN, bind, total
from tillcast.llm.rows import ROW_KEY

# Context widths beside a match, in code points, tried in order until one has enough words. The last covers any text.
_REACHES = [2**power - 1 for power in range(7, 32, 4)]


class Kind(NamedTuple):
    """An identifier type. ``value`` normalises a match of ``pattern``, returning null if it is invalid.

    ``hint`` is a cheap prefilter regex: only texts that match it are searched.
    """

    name: str
    hint: str
    pattern: str
    value: Callable[[Column], Column]


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _validate_ip_address(match: Column) -> Column:
    return when(
        forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255), match
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    return total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def _normalise_card_number(match: Column) -> Column:
    return bind(
        _digits(match),
        lambda digits: when(
            length(digits).between(12, 19) & _passes_luhn(digits), digits
        ),
    )


def _normalise_phone_number(match: Column) -> Column:
    return bind(
        _digits(match), lambda digits: when(length(digits).between(9, 15), digits)
    )


# The lookbehinds and possessive quantifiers do not change the matches. They keep the search linear and prevent stack
# overflows on very long runs of letters or digits.
IDENTIFIER_KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lower,
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _validate_ip_address,
    ),
    Kind(
        "card",
        r"[0-9][\x20-]?[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        _normalise_card_number,
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _normalise_phone_number),
)


def make_named_entity_kind(names: Sequence[str]) -> Kind:
    """Build an ``entity`` kind that matches names or phrases as whole words, case-insensitively and longest first."""
    alternation = "|".join(
        re.escape(name) for name in sorted(names, key=len, reverse=True)
    )
    word_char = WORD_PATTERN.removesuffix("+")
    return Kind(
        "entity",
        f"(?iu){alternation}",
        f"(?iu)(?<!{word_char})(?:{alternation})(?!{word_char})",
        lower,
    )


def extract_matches(pattern: str) -> Column:
    """Extract the leftmost non-overlapping matches in ``text``. ``before`` holds the text since the previous match."""

    def zip_with_matches(gaps: Column) -> Column:
        pairs = arrays_zip(F.slice(gaps, 1, size(gaps) - 1), matches)
        return pairs.cast("array<struct<before: string, match: string>>")

    matches = regexp_extract_all("text", lit(pattern), 0)
    return bind(split("text", pattern), zip_with_matches)


def match_end_delta(match_struct: Column) -> Column:
    """Return the number of code points from the end of the previous match to the end of this one."""
    return length(match_struct["before"]) + length(match_struct["match"])


def with_offsets(matches: DataFrame) -> DataFrame:
    """Convert each match's ``number``, ``advance`` and ``length`` to ``start`` and ``end`` offsets in code points.

    Matches are numbered per ``ROW_KEY`` and ``kind``. Duplicate rows are dropped.
    """
    running_window = (
        Window.partitionBy(*ROW_KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches.distinct()
        .withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .withColumn("start", col("end") - col("length"))
        .drop("number", "advance", "length")
    )


def find_identifiers(texts: DataFrame, kinds: Sequence[Kind]) -> DataFrame:
    """Return one row per valid match in ``texts``, with ``ROW_KEY``, ``kind``, ``start``, ``end`` and ``entity``.

    ``kind`` is an index into ``kinds``, and ``entity`` is a hash of the normalised value.
    """
    matches_by_kind = array(
        *(
            when(col("text").rlike(kind.hint), extract_matches(kind.pattern))
            for kind in kinds
        )
    )
    normalised_values = [
        when(col("kind") == i, kind.value(col("found.match")))
        for i, kind in enumerate(kinds)
    ]
    is_valid = col("value").isNotNull()
    matches = (
        texts.select(*ROW_KEY, posexplode(matches_by_kind).alias("kind", "matches"))
        .select(*ROW_KEY, "kind", posexplode("matches").alias("number", "found"))
        .withColumn("value", coalesce(*normalised_values))
    )
    derived_cols = {
        "advance": match_end_delta(col("found")),
        "length": length("found.match"),
        "entity": when(is_valid, xxhash64("kind", "value")),
    }
    return with_offsets(
        matches.withColumns(derived_cols).drop("found", "value")
    ).filter("entity IS NOT NULL")


def term_hash(word: Column) -> Column:
    """Return the case-insensitive hash used as a word's key in the corpus statistics."""
    return xxhash64(lower(word))


def between(utf32_text: Column, start: Column, end: Column) -> Column:
    """Decode the substring from ``start`` to ``end``. UTF-32 is fixed-width, so seeking needs no scan."""
    span_bytes = substring(utf32_text, 4 * start + 1, 4 * greatest(end - start, lit(0)))
    return decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")


def context_term_hashes(
    utf32_text: Column, start: Column, end: Column, n_words: int
) -> Column:
    """Return the ``term_hash`` of up to ``n_words`` words on each side of a span in UTF-32 encoded text."""

    def extract_words(span_start: Column, span_end: Column) -> Column:
        return regexp_extract_all(
            between(utf32_text, span_start, span_end), lit(WORD_PATTERN), 0
        )

    def find_nearest_words(
        max_width: Column, get_words: Callable[[Column], Column]
    ) -> Column:
        def expand_search(acc: Column, width: Column) -> Column:
            # The furthest word may be truncated, so require one extra word unless the search hit the text boundary.
            def take_if_complete(words: Column) -> Column:
                return when(
                    (size(words) > n_words) | (width >= max_width),
                    F.slice(words, 1, n_words),
                )

            return coalesce(
                acc, bind(get_words(least(width, max_width)), take_if_complete)
            )

        return aggregate(lit(_REACHES), lit(None).cast("array<string>"), expand_search)

    before = find_nearest_words(
        start, lambda width: reverse(extract_words(start - width, start))
    )
    after = find_nearest_words(
        (length(utf32_text) / 4).cast("int") - end,
        lambda width: extract_words(end, end + width),
    )
    return transform(concat(before, after), term_hash)

"""Text column expressions for the operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

# A run of letters, combining marks and digits of any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def hash_to_bit(hash_value: Column) -> Column:
    """Map a hash to a 64-bit mask with a single bit set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def lowercase_words(text: Column | str) -> Column:
    """Split text into lowercase words, dropping punctuation. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def shingle_hashes(text: Column | str, size: int) -> Column:
    """Return a 64-bit hash for each shingle of ``size`` consecutive ``lowercase_words``, indexed by start position."""

    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0)))
        return transform(
            first_words,
            lambda word, i: xxhash64(word, *(words[i + j] for j in range(1, size))),
        )

    return bind(lowercase_words(text), hash_shingles)

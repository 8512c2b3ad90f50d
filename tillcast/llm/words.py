"""Finding and hashing the words of many texts at once, on their UTF-8 bytes. For use inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time. The work arrays are some 30 times as large.
SLICE_BYTES = 2 * 1024 * 1024

# Which bytes belong to a word: all but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_WHITESPACE = np.array(
    [byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)]
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for every pair, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions of the rows that differ from the row before."""
    is_new = np.ones(len(columns[0]), bool)
    is_new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(is_new)


def release_memory() -> None:
    """Hand Arrow's free pages back. A Python worker outlives its task and would otherwise keep them from the JVM."""
    pa.default_memory_pool().release_unused()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of ``text``. A longer text stays whole."""
    for batch in batches:
        before = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        cuts = [*find_run_starts(before // SLICE_BYTES), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
            release_memory()


def texts_to_buffers(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between the texts. Null counts as empty."""
    filled = texts.cast(pa.large_string()).fill_null("")
    whole = filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled
    _, offset_buffer, data = whole.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(whole) + 1, 8 * whole.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts between the offsets, without copying them."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, which is read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_at = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        eight_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    if len(long):
        counts = (lengths[long] - 1) // 8
        owner = np.repeat(long, counts)
        skipped = 8 * concat_ranges(1, counts)
        parts = (
            eight_at[starts[owner] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix64(mix64(parts) + skipped.astype(np.uint64)),
            counts_to_offsets(counts)[:-1],
        )
    return mix64(hashes)


class WordSpans(NamedTuple):
    """The words of some texts as spans of ``data``. Text i has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(
    texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_WHITESPACE
) -> WordSpans:
    """The longest runs of ``word_bytes`` in each text."""
    data, bounds = texts_to_buffers(texts)
    inside = word_bytes.take(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    return WordSpans(data, starts, lasts + 1 - starts, np.searchsorted(starts, bounds))


def hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, by starting position."""
    count = max(0, len(words) - size + 1)
    grams = words[:count].copy()
    for step in range(1, size):
        grams *= GOLDEN_RATIO_64
        grams += words[step : step + count]
    return mix64(grams)

"""Shingle sets and their parity sketches, for use inside tasks.

Every shingle flips the one bit of a 2**64-bit sketch that its hash names. Shingles that two sets share cancel, so
the Hamming distance of two sketches never exceeds the symmetric difference. The sketch is used in two compact forms:

- cut into *blocks*, each known by the XOR of its hashes: no more blocks differ than bits;
- *folded* onto itself by XOR, which can only lower the distance.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.words import (
    hash_ngrams,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
)

_MIN_BLOCK_BITS = 8
_FOLDED_BITS_PER_SHINGLE = 16


class ShingleSets(NamedTuple):
    """Set i is ``hashes[offsets[i] : offsets[i + 1]]``, sorted and distinct."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def members(self, index: int) -> np.ndarray:
        """The hashes of one set."""
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> ShingleSets:
    """The distinct runs of ``size`` words of each text, with A-Z lower-cased. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    counts = words.counts()
    # Zeros after each text complete the shingle of a short one.
    starts = counts_to_offsets(counts + size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes()
    shingles = np.maximum(counts - size + 1, counts > 0)
    hashes = hash_ngrams(padded, size)[concat_ranges(starts[:-1], shingles)]
    bounds = counts_to_offsets(shingles)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    distinct = find_run_starts(hashes, np.repeat(np.arange(len(counts)), shingles))
    return ShingleSets(hashes[distinct], np.searchsorted(distinct, bounds))


def max_symmetric_difference(
    size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    """The largest symmetric difference at which sets of these sizes still have a Jaccard similarity of ``percent``."""
    return (size + other_size) * (100 - percent) // (100 + percent)


class SketchBlocks(NamedTuple):
    """The non-empty blocks of each set's sketch in each of its size bands.

    Sketch i is that of set ``owner[i]`` in ``band[i]``, with the blocks ``keys[offsets[i] : offsets[i + 1]]``. It
    differs from the sketch of a similar set in at most ``tolerance[i]`` blocks.
    """

    owner: np.ndarray
    band: np.ndarray
    tolerance: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray


def build_sketch_blocks(sets: ShingleSets, percent: int) -> SketchBlocks:
    """Cut the sketches into blocks. Band b holds the sizes of b binary digits and has about 2**(b-1) blocks.

    A pair meets in the band of its larger set, so a set also enters the next band if a partner can lie there.
    """
    sizes = sets.sizes()
    largest_partner = sizes * 100 // percent
    own_band, last_band = (
        np.frexp(values)[1].astype(np.int64) for values in (sizes, largest_partner)
    )
    at_home = np.flatnonzero(sizes)
    visiting = np.flatnonzero(last_band > own_band)
    owner = np.concatenate([at_home, visiting])
    band = np.concatenate([own_band[at_home], last_band[visiting]])
    tolerance = max_symmetric_difference(
        sizes[owner], np.minimum(largest_partner[owner], 2**band - 1), percent
    )

    hashes = sets.hashes[concat_ranges(sets.offsets[owner], sizes[owner])]
    sketch = np.repeat(np.arange(len(owner)), sizes[owner])
    shift = (64 - np.maximum(band - 1, _MIN_BLOCK_BITS)).astype(np.uint64)
    firsts = find_run_starts(sketch, hashes >> shift[sketch])
    keys = mix64(
        np.bitwise_xor.reduceat(hashes, firsts) + band.astype(np.uint64)[sketch[firsts]]
    )
    return SketchBlocks(
        owner,
        band,
        tolerance,
        np.searchsorted(firsts, counts_to_offsets(sizes[owner])),
        keys,
    )


def build_folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set, wide enough that few of its bits cancel."""
    width = max(len(hashes) for hashes in sets) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros((len(sets), width), np.uint64)
    for sketch, hashes in zip(sketches, sets):
        np.bitwise_xor.at(sketch, (hashes >> 6) % width, np.uint64(1) << (hashes & 63))
    return sketches


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """The number of bits in which each of the folded sketches differs from the one given."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)

"""Exact substring deduplication using seed-and-extend matching.

1. **Seed.** Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each window
   as its *anchor*. Identical windows select the same anchor, so joining on anchors finds every duplicate.
2. **Extend.** Each occurrence of a shared anchor is aligned with a single *reference* occurrence, avoiding an
   all-pairs comparison, and the match is extended in both directions. Matches of at least one window are recorded
   for both occurrences; matches from neighbouring anchors overlap and merge into maximal repeats.
3. **Resolve.** Two occurrences may share a longer match with each other than with the reference. Windows around a
   shared anchor that the extension did not cover are therefore compared by hash, which makes the result exact.

Each word is identified by an *address* that packs its partition id (the ``parcel`` column) and its position within
that partition.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sequence,
    shiftright,
    struct,
    when,
)

from tillcast.llm.parcels import (
    TARGET_PARTITION_BYTES,
    hash_partition,
    estimate_row_bytes,
)
from tillcast.llm.words import (
    GOLDEN_RATIO_64,
    WordSpans,
    hash_ngrams,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
    texts_to_buffers,
    texts_from_buffers,
)

WINDOW_WORDS = 35
ANCHOR_WORDS = 12

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
# Partitions exchange word hashes in fixed-size pages.
_PAGE_BITS = 5
_PAGE_WORDS = 2**_PAGE_BITS


class _WindowSizes(NamedTuple):
    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond its anchor."""
        return self.window - self.anchor


class _PartitionLayout(NamedTuple):
    """A partition's documents, concatenated in a deterministic order with one window of padding around each."""

    docs: pa.Table
    words: WordSpans
    base: int
    doc_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return word hashes by position, padded to whole pages. Padding hashes are unique, so they never match."""
        hashes = mix64(
            self.base + np.arange(-(-self.doc_starts[-1] // _PAGE_WORDS) * _PAGE_WORDS)
        )
        hashes[concat_ranges(self.doc_starts[:-1], self.words.counts())] = (
            self.words.hashes()
        )
        return hashes


def _build_layout(partition: pa.Table, sizes: _WindowSizes) -> _PartitionLayout:
    docs = partition.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = split_words(docs["text"])
    base = docs["parcel"][0].as_py() << _POSITION_BITS
    return _PartitionLayout(
        docs,
        words,
        base,
        sizes.window + counts_to_offsets(words.counts() + sizes.window),
    )


class _Anchors(NamedTuple):
    """Anchors as parallel arrays. Anchor i is selected by ``n_windows[i]`` windows, starting at ``first_window[i]``."""

    hash: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray


def _winnow(
    layout: _PartitionLayout, hashes: np.ndarray, sizes: _WindowSizes
) -> _Anchors:
    ngrams = hash_ngrams(hashes, sizes.anchor).view(np.int64)
    # Pack the position into the low bits so the sliding minimum also gives the argmin, with ties going to the leftmost.
    minima = ngrams & ~_POSITION_MASK | np.arange(len(ngrams))
    width = 1
    while width <= sizes.reach:
        step = min(width, sizes.reach + 1 - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    windows = concat_ranges(
        layout.doc_starts[:-1], np.maximum(layout.words.counts() - sizes.window + 1, 0)
    )
    positions = minima[windows] & _POSITION_MASK
    starts = find_run_starts(positions)
    return _Anchors(
        ngrams[positions[starts]],
        positions[starts],
        windows[starts],
        np.diff(starts, append=len(windows)),
    )


def _distinct_anchors(layout: _PartitionLayout, sizes: _WindowSizes) -> pa.Table:
    anchors = _winnow(layout, layout.hashes(), sizes)
    distinct, first_idx, counts = np.unique(
        anchors.hash, return_index=True, return_counts=True
    )
    return pa.table(
        {
            "anchor": distinct,
            "address": layout.base + anchors.position[first_idx],
            "count": counts,
        }
    )


def _fetch_pages(layout: _PartitionLayout, requests: pa.Table) -> pa.Table:
    pages = layout.hashes().reshape(-1, _PAGE_WORDS)[
        requests["page"].to_numpy() - (layout.base >> _PAGE_BITS)
    ]
    return pa.table(
        {
            "page": requests["page"],
            "hashes": pa.array([page.tobytes() for page in pages], pa.binary()),
        }
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _match_lengths(
    hashes: np.ndarray,
    pos: np.ndarray,
    ref_hashes: np.ndarray,
    ref_pos: np.ndarray,
    steps: range,
) -> np.ndarray:
    """Count the matching words along ``steps`` from each pair of positions, up to the first mismatch."""
    is_matching = np.ones(len(pos), bool)
    lengths = np.zeros(len(pos), np.int64)
    for step in steps:
        is_matching &= hashes[pos + step] == ref_hashes[ref_pos + step]
        lengths += is_matching
    return lengths


def _extend_seeds(
    layout: _PartitionLayout, pages: pa.Table, sizes: _WindowSizes
) -> pa.Table:
    """Extend each seed in a partition against the fetched reference pages and return candidate address ranges.

    A candidate is a duplicate if the weights of all candidates with its ``(anchor, content)`` key sum to at least 2.
    """
    pages = pages.sort_by("page")
    ref_hashes = np.frombuffer(b"".join(pages["hashes"].to_pylist()), np.uint64)
    seeds = pages["seeds"].combine_chunks().flatten().sort(by="anchor")
    seed_hashes = seeds.field("anchor").to_numpy()
    references = seeds.field("reference").to_numpy()

    hashes = layout.hashes()
    anchors = _winnow(layout, hashes, sizes)
    seed_idx = np.flatnonzero(np.isin(anchors.hash, seed_hashes))
    reference = references[np.searchsorted(seed_hashes, anchors.hash[seed_idx])]
    not_reference = reference != layout.base + anchors.position[seed_idx]
    anchors, reference = (
        _Anchors(*(field[seed_idx[not_reference]] for field in anchors)),
        reference[not_reference],
    )

    pos = anchors.position
    ref_pos = (
        np.searchsorted(pages["page"].to_numpy(), reference >> _PAGE_BITS) * _PAGE_WORDS
        + reference % _PAGE_WORDS
    )
    left = _match_lengths(
        hashes, pos, ref_hashes, ref_pos, range(-1, -sizes.reach - 1, -1)
    )
    right = _match_lengths(hashes, pos, ref_hashes, ref_pos, range(sizes.window))
    is_match = left + right >= sizes.window
    pairs = np.stack([layout.base + pos, reference])[:, is_match]

    anchor_idx = np.repeat(np.arange(len(pos)), anchors.n_windows)
    windows = concat_ranges(anchors.first_window, anchors.n_windows)
    is_uncovered = (windows < (pos - left)[anchor_idx]) | (
        windows + sizes.window > (pos + right)[anchor_idx]
    )
    anchor_idx = anchor_idx[is_uncovered]
    windows = windows[is_uncovered]
    content_hashes = np.zeros(len(windows), np.uint64)
    for step in range(sizes.window):
        content_hashes = content_hashes * GOLDEN_RATIO_64 + hashes[windows + step]
    content_hashes, first_idx, inverse_idx, counts = np.unique_all(
        content_hashes.view(np.int64)
    )
    windows += layout.base
    duplicates = windows[counts[inverse_idx] > 1]

    starts, ends = _merge_ranges(
        np.append(pairs - left[is_match], duplicates),
        np.append(pairs + right[is_match], duplicates + sizes.window),
    )
    return pa.table(
        {
            "anchor": np.append(
                anchors.hash[anchor_idx[first_idx]], np.zeros_like(starts)
            ),
            "content": np.append(content_hashes, starts),
            "start": np.append(windows[first_idx], starts),
            "length": np.append(np.full(len(first_idx), sizes.window), ends - starts),
            "weight": np.append(counts, np.full(len(starts), 2)),
        }
    )


def _remove_ranges(layout: _PartitionLayout, duplicates: pa.Table) -> pa.Table:
    """Remove duplicate ranges from a partition's texts, along with their trailing whitespace in the same text."""
    words, n_docs = layout.words, layout.docs.num_rows
    starts = duplicates["start"].to_numpy() - layout.base
    starts, ends = _merge_ranges(starts, starts + duplicates["length"].to_numpy())
    doc_idx = np.searchsorted(layout.doc_starts, starts, "right") - 1
    starts = starts - layout.doc_starts[doc_idx]
    ends = ends - layout.doc_starts[doc_idx]
    span_offsets = np.searchsorted(doc_idx, np.arange(n_docs + 1))

    data, offsets = texts_to_buffers(layout.docs["text"])
    first_byte = words.starts[words.offsets[doc_idx] + starts]
    n_bytes = (
        np.minimum(
            np.append(words.starts, len(data))[words.offsets[doc_idx] + ends],
            offsets[doc_idx + 1],
        )
        - first_byte
    )
    deduped = texts_from_buffers(
        np.delete(data, concat_ranges(first_byte, n_bytes)),
        offsets - counts_to_offsets(n_bytes)[span_offsets],
    )
    is_null = layout.docs["text"].is_null().to_numpy()
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": layout.docs["doc_id"],
            "text": deduped.cast(pa.string()).take(
                pa.array(np.arange(n_docs), mask=is_null)
            ),
            "n_words": words.counts(),
            "n_removed": np.diff(counts_to_offsets(ends - starts)[span_offsets]),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )


def _page_id(address: Column) -> Column:
    return shiftright(address, _PAGE_BITS)


def _build_page_requests(anchors: DataFrame, sizes: _WindowSizes) -> DataFrame:
    """Return the pages each partition needs, with the seeds whose reference falls on each page.

    A partition of prose has about 20,000 anchors and emits each once. Even a passage that appears in every document
    therefore accounts for only a tiny fraction of the rows, so the window function has no hot keys.
    """
    anchor_window = Window.partitionBy("anchor")
    seeds = anchors.select(
        shiftright("address", _POSITION_BITS).alias("parcel"),
        "anchor",
        F.min("address").over(anchor_window).alias("reference"),
        F.sum("count").over(anchor_window).alias("total"),
    ).filter("total > 1")
    reference = col("reference")
    pages = sequence(
        _page_id(reference - sizes.reach), _page_id(reference + sizes.window - 1)
    )
    seed_on_page = when(
        _page_id(reference) == col("page"), struct("anchor", "reference")
    )
    requests = seeds.withColumn("page", explode(pages))
    return requests.groupBy("parcel", "page").agg(
        collect_list(seed_on_page).alias("seeds")
    )


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    anchor: int = ANCHOR_WORDS,
    parcel_bytes: int = TARGET_PARTITION_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` words that occurs more than once, within or across documents.

    Duplicates are detected on the original input and all occurrences are removed, so no tie-breaking is needed. Words
    are split on ASCII whitespace and compared by 64-bit hash, without normalization. Returns one row per input row:
    ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed``, the maximal duplicate ranges as
    word indices (zero-based, end exclusive).

    Null texts stay null and, like empty texts, have no words. Texts are never truncated. Each row is a separate
    document, even with a null or duplicate id, so duplicate rows match each other. Other columns are ignored, and
    empty input gives empty output. ``anchor`` and ``parcel_bytes`` affect performance only.
    """
    if window < 1 or anchor < 1:
        raise ValueError("Windows and anchors need at least one word.")
    sizes = _WindowSizes(window, min(anchor, window))
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    # Hash on both id and text to spread duplicates across partitions.
    partitions = hash_partition(
        texts,
        texts.columns,
        texts.agg(F.sum(estimate_row_bytes())).first()[0],
        parcel_bytes,
    )

    anchors = partitions.visit(
        lambda partition: _distinct_anchors(_build_layout(partition, sizes), sizes),
        "anchor long, address long, count long",
    )
    requests = _build_page_requests(anchors, sizes)
    pages = partitions.deliver(
        requests.select(
            shiftright("page", _POSITION_BITS - _PAGE_BITS).alias("parcel"), "page"
        ).distinct(),
        lambda partition, page_requests: _fetch_pages(
            _build_layout(partition, sizes), page_requests
        ),
        "page long, hashes binary",
    )
    candidates = partitions.deliver(
        requests.join(pages, "page"),
        lambda partition, ref_pages: _extend_seeds(
            _build_layout(partition, sizes), ref_pages, sizes
        ),
        "anchor long, content long, start long, length long, weight long",
    )
    duplicates = (
        candidates.withColumn(
            "total", F.sum("weight").over(Window.partitionBy("anchor", "content"))
        )
        .filter("total > 1")
        .groupBy(shiftright("start", _POSITION_BITS).alias("parcel"), "start")
        .agg(F.max("length").alias("length"))
    )
    return partitions.deliver(
        duplicates,
        lambda partition, ranges: _remove_ranges(
            _build_layout(partition, sizes), ranges
        ),
        "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
    )

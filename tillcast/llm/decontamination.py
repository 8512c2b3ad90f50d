"""Benchmark contamination detection in training documents, tolerant of word substitutions.

A *spaced seed* (Ma, Tromp and Li, 2002) hashes the words at the 1 positions of a fixed mask and ignores those at the
0 positions. Documents and benchmark items are joined on these hashes, and each candidate match is verified by
comparing the surrounding words. Everything runs as Spark SQL expressions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    bit_get,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.expressions import lowercase_words
from tillcast.llm.rows import ROW_KEY, AnnotatedDocuments, row_key
from tillcast.llm.sieve import join_with_bitmap_filter
from tillcast.operators.lookup import broadcast_if_small
from tillcast.workspace import materialize


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria for two texts: ``window`` aligned words with at most ``substitutions`` mismatches.

    The ``masks`` must be lossless: for any placement of substitutions, some mask must fit in the window without
    hashing a substituted word.
    """

    window: int = 14
    substitutions: int = 3
    masks: tuple[str, ...] = ("1110111", "1110001011", "10101100011", "11010010011")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "A window holds at most 32 words, and more words than substitutions."
            )
        if any(
            set(mask) - set("01") or not mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask is made of ones and zeros, and begins and ends with a one."
            )
        placements = [
            {i + offset for offset in offsets}
            for offsets in self.steps
            for i in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}."
                )

    @property
    def steps(self) -> list[list[int]]:
        """The word offsets that each mask hashes."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


DEFAULT_RULE = OverlapRule()


def _extract_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per word and mask, with ``position``, ``mask``, ``seed`` and the full text's hashed ``words``."""
    padding = array_repeat(lit(None).cast("long"), rule.reach)
    hashes = transform(lowercase_words("text"), lambda word: xxhash64(word))
    start = col("position") + rule.reach
    seeds = [
        xxhash64(lit(mask_id), *(get("words", start + offset) for offset in offsets))
        for mask_id, offsets in enumerate(rule.steps)
    ]
    positions = sequence(lit(0), greatest(size("words") - rule.window, lit(0)))
    return (
        texts.withColumn("words", concat(padding, hashes))
        .withColumn("position", explode(positions))
        .select("*", posexplode(array(*seeds)).alias("mask", "seed"))
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the words spanning all windows that can contain the seed, null-padded before the start of the text."""
    return F.slice("words", col("position") + 1, rule.reach + rule.window)


def _build_benchmark_index(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Index the benchmark by seed, deduplicating passages shared by multiple items to avoid join fan-out."""
    last_offset = lit([offsets[-1] for offsets in rule.steps])[col("mask")]
    return (
        _extract_seeds(benchmark.select("item_id", "text"), rule)
        .filter(col("position") + rule.reach + last_offset < size("words"))
        .groupBy("seed", _seed_context(rule).alias("expected"))
        .agg(F.min("item_id").alias("item_id"))
    )


def _find_matched_words(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``ROW_KEY``, ``item_id`` and the ``word`` index for each matching word in every verified window."""
    doc_seeds = _extract_seeds(docs.select(*row_key(), "text"), rule)
    payload_cols = [*ROW_KEY, "position", _seed_context(rule).alias("found")]
    candidates = join_with_bitmap_filter(
        doc_seeds, _build_benchmark_index(benchmark, rule), "seed", payload_cols
    )

    match_flags = zip_with(
        "found",
        "expected",
        lambda found, expected: when(found == expected, 1).otherwise(0),
    )
    match_bitmask = aggregate(
        reverse(match_flags), lit(0).cast("long"), lambda acc, bit: 2 * acc + bit
    )
    windows = [
        col("agreement").bitwiseAND((2**rule.window - 1) << start)
        for start in range(rule.reach + 1)
    ]
    verified = [
        when(bit_count(bits) >= rule.window - rule.substitutions, bits).otherwise(0)
        for bits in windows
    ]
    offsets = F.filter(
        lit(list(range(rule.reach + rule.window))),
        lambda offset: bit_get("verified", offset) == 1,
    )
    return (
        candidates.withColumn("agreement", match_bitmask)
        .withColumn("verified", reduce(lambda acc, bits: acc.bitwiseOR(bits), verified))
        .withColumn("step", explode(offsets))
        .select(
            *ROW_KEY,
            "item_id",
            (col("position") + col("step") - rule.reach).alias("word"),
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return an ``overlaps`` array per ``ROW_KEY``, with one entry per matched benchmark item."""
    overlap = struct(
        "item_id",
        F.min("word").alias("first_word"),
        (F.max("word") + 1).alias("end_word"),
        count("*").alias("n_matched"),
    )
    matched = _find_matched_words(docs, benchmark, rule).distinct()
    by_item = matched.groupBy(*ROW_KEY, "item_id").agg(overlap.alias("overlap"))
    return by_item.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("overlap")).alias("overlaps")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Check each document against a benchmark (``item_id``, ``text``), adding ``contaminated`` and ``overlaps``.

    ``overlaps`` has one entry per matched item: its ID, the word index range from ``first_word`` to ``end_word``
    (exclusive), and the number of matching words. Words are runs of letters and digits, lowercased and compared by
    64-bit hash. Positions outside either text count as substitutions, so by default 11 consecutive matching words
    also form an overlap, and shorter texts never match. There are no false negatives under the rule.

    Null and empty texts on either side never match. Long texts are not truncated. Passages shared by multiple items
    are attributed to the smallest ``item_id``. Null IDs are allowed, and duplicate rows get the same result. Other
    columns pass through unless an added column has the same name. An empty benchmark flags nothing, and empty input
    produces empty output.
    """
    annotated = AnnotatedDocuments(docs, _find_overlaps(docs, benchmark, rule))
    overlaps = annotated["overlaps"]
    return annotated.add(
        {"contaminated": overlaps.isNotNull(), "overlaps": coalesce(overlaps, array())}
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, leaving the rest unchanged.

    If few documents are flagged, their keys are broadcast to avoid shuffling the text.
    """
    match_counts = materialize(
        _find_matched_words(docs, benchmark, rule).groupBy(*ROW_KEY).count()
    )
    annotated = AnnotatedDocuments(docs, broadcast_if_small(match_counts))
    return annotated.keep(annotated["count"].isNull())

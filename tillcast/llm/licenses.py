"""Detect license notices anywhere in long documents using MinHash retrieval and an exact containment check.

Documents are split into overlapping windows of shingles. Templates are split into windows of the same length at every
offset, so each document window over a notice has an aligned template window. The two are joined on MinHash bands.
A collision gives the template's candidate start position, and its shingles are then counted in that document span.
Everything runs as Spark SQL expressions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillcast.llm.expressions import shingle_hashes
from tillcast.llm.license_notices import create_license_templates
from tillcast.llm.rows import ROW_KEY, AnnotatedDocuments, row_key
from tillcast.llm.sieve import join_with_bitmap_filter
from tillcast.operators.lookup import broadcast_if_small
from tillcast.workspace import materialize

_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class ScanSettings:
    """Matching and retrieval parameters for the license scan.

    A template matches when a span of about its length contains ``percent`` of its distinct shingles. If that many
    shingles are at their expected offsets, retrieval misses the match with probability at most ``miss_probability``.
    """

    percent: int = 80
    miss_probability: float = 0.001
    shingle_words: int = 3
    window: int = 8

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The containment must be 1 to 100 percent, and the miss probability between 0 and 1."
            )
        if self.shingle_words < 1 or self.window < 2 or self.window % 2:
            raise ValueError(
                "Shingles need a word, and windows an even number of shingles."
            )

    @property
    def stride(self) -> int:
        """The step between document windows, which overlap by half."""
        return self.window // 2

    @property
    def hash_pairs(self) -> int:
        """The number of MinHash row pairs needed in the worst case: one-row bands and one shared shingle per window."""
        return math.ceil(
            math.log(self.miss_probability) / math.log(1 - 1 / self.window) / 2
        )

    def least_similarity(self, length: Column) -> Column:
        """Return a lower bound on the best window pair's Jaccard similarity when a template of this length matches.

        Alternate windows cover the notice without overlap, so one has at least the average number of matching shingles.
        """
        n_matching = ceil(length * self.percent / 100)
        n_shared = ceil(n_matching / ceil((length + self.stride - 1) / self.window))
        return n_shared / (
            self.window + least(length - n_matching, self.window - n_shared)
        )

    def allows_two_rows(self, length: Column) -> Column:
        """Return whether two-row bands, which produce fewer false positives, still satisfy ``miss_probability``."""
        return (
            F.pow(1 - F.pow(self.least_similarity(length), 2), self.hash_pairs)
            <= self.miss_probability
        )


DEFAULT_SETTINGS = ScanSettings()


def _band_keys(windows: DataFrame, settings: ScanSettings) -> DataFrame:
    """Emit one ``key`` per band for the window of ``shingles`` at ``start``.

    ``layout`` 0 is a two-row band; layouts 1 and 2 are one-row bands.
    """
    hashes = [
        shiftrightunsigned(get("shingles", col("start") + offset), 33)
        for offset in range(settings.window)
    ]

    def min_hash(multiplier: str) -> Column:
        return least(
            *(
                (shingle_hash * col(multiplier)).bitwiseAND(_LOW_32_BITS_MASK)
                for shingle_hash in hashes
            )
        )

    def build_multipliers(pair_idx: int) -> Column:
        odd_values = [
            xxhash64(lit(2 * pair_idx + row)).bitwiseAND(_LOW_32_BITS_MASK).bitwiseOR(1)
            for row in range(2)
        ]
        return struct(
            odd_values[0].alias("first_multiplier"),
            odd_values[1].alias("second_multiplier"),
        )

    bands = [
        ("first", "second"),
        ("first", "first_multiplier"),
        ("second", "second_multiplier"),
    ]
    keys = array(*(xxhash64(*band) for band in bands))
    return (
        windows.select(
            "*", inline(array(*map(build_multipliers, range(settings.hash_pairs))))
        )
        .withColumns(
            {
                "first": min_hash("first_multiplier"),
                "second": min_hash("second_multiplier"),
            }
        )
        .select("*", posexplode(keys).alias("layout", "key"))
    )


def _build_template_index(templates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return the band keys of all template windows, including partial windows at either end of a template."""
    windows = templates.withColumn(
        "start", explode(sequence(lit(1 - settings.window), col("length") - 1))
    )
    return (
        _band_keys(windows, settings)
        .filter((col("layout") == 0) == settings.allows_two_rows(col("length")))
        .select("key", "template", "length", col("start").alias("offset"))
    )


def _find_candidates(
    texts: DataFrame, templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return ``candidates`` per ``ROW_KEY``, each with a ``template``, its ``length`` and its start (``anchor``)."""
    last_start = greatest(size("shingles") - 1, lit(0))
    windows = texts.withColumn(
        "shingles", shingle_hashes("text", settings.shingle_words)
    ).withColumn(
        "start",
        explode(sequence(lit(-settings.stride), last_start, lit(settings.stride))),
    )
    collisions = join_with_bitmap_filter(
        _band_keys(windows, settings),
        _build_template_index(templates, settings),
        "key",
        [*ROW_KEY, "start"],
    )
    return (
        collisions.select(
            *ROW_KEY,
            "template",
            "length",
            (col("start") - col("offset")).alias("anchor")
        )
        .distinct()
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct("template", "length", "anchor")).alias("candidates"))
    )


def _find_best_matches(
    texts: DataFrame, templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return each license's best verified match per ``ROW_KEY``, best first. Only texts with candidates are shuffled."""
    row_hash = xxhash64(*ROW_KEY).alias("row")
    candidates = _find_candidates(texts, templates, settings).select(
        row_hash, "candidates"
    )
    start = greatest(col("anchor") - settings.stride, lit(0))
    span_shingles = F.slice("shingles", start + 1, col("length") + settings.window)
    candidate_spans = (
        join_with_bitmap_filter(
            texts.select("*", row_hash), candidates, "row", texts.columns
        )
        .withColumn("shingles", shingle_hashes("text", settings.shingle_words))
        .select(*ROW_KEY, "shingles", inline("candidates"))
        .select(
            *ROW_KEY, "template", start.alias("start"), span_shingles.alias("stretch")
        )
    )
    template_shingles = broadcast_if_small(
        templates.select(
            "template", "license", array_distinct("shingles").alias("wanted")
        )
    )

    def get_word_index(shingle: Column) -> Column:
        return (col("start") + array_position("stretch", shingle) - 1).cast("int")

    match = struct(
        "license",
        (size("shared") / size("wanted")).alias("containment"),
        get_word_index(col("shared")[0]).alias("first_word"),
        (get_word_index(element_at("shared", -1)) + settings.shingle_words).alias(
            "end_word"
        ),
    )
    sort_key = struct(-match["containment"], -size("shared"), match.alias("match"))
    return (
        candidate_spans.join(template_shingles, "template")
        .withColumn("shared", array_intersect("stretch", "wanted"))
        .filter(100 * size("shared") >= settings.percent * size("wanted"))
        .groupBy(*ROW_KEY, "license")
        .agg(F.min(sort_key).alias("best"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list("best"))["match"].alias("matches"))
    )


def scan_licenses(
    docs: DataFrame,
    notices: DataFrame | None = None,
    settings: ScanSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``license`` and ``matches`` to every document. ``notices`` holds the templates, as ``license`` and ``text``.

    ``matches`` has one entry per license found: its name, the fraction of the template's shingles present, and the
    word range from ``first_word`` (inclusive) to ``end_word`` (exclusive). ``license`` is the best match, or null.
    Words are lowercased runs of letters and digits, so line breaks and comment markers are ignored.

    Ties are broken by longest template, then name, then earliest position. Documents and templates whose text is null
    or shorter than a shingle never match, nor do templates with a null license. Texts are never truncated. Null ids
    are allowed, and duplicate rows get the same result. Other columns pass through unless an added column overwrites
    them. Empty ``notices`` produce no matches, and empty ``docs`` produce an empty result.
    """
    notices = (
        create_license_templates(docs.sparkSession) if notices is None else notices
    )
    templates = materialize(
        notices.select(
            "license", shingle_hashes("text", settings.shingle_words).alias("shingles")
        )
        .distinct()
        .withColumns(
            {"template": xxhash64("license", "shingles"), "length": size("shingles")}
        )
        .filter("license IS NOT NULL AND length > 0")
    )
    annotated = AnnotatedDocuments(
        docs, _find_best_matches(docs.select(*row_key(), "text"), templates, settings)
    )
    return annotated.add(
        {
            "license": annotated["matches"][0]["license"],
            "matches": coalesce(annotated["matches"], array()),
        }
    )

"""Mask PII and the terms that could disclose it (based on Sánchez and Batet, 2016).

The protected *entities* are the identifiers found in the corpus. The information content of a document mentioning
entity e is IC(e) = -log p(e), and observing term t reveals PMI(e; t) = log(p(e | t) / p(e)) of it. PMI / IC is the
term's *disclosure* score: 0 if it is independent of the entity, and 1 if it only occurs with it. Probabilities are
fractions of all documents, and a term co-occurs with an entity in every document that contains both, at any distance.
A pair that co-occurs in only one distinct text is scored only if the term is near a mention; otherwise every rare word
in that text would appear to disclose the entity. Words inside identifiers are masked with the identifier and are not
counted as terms. Everything runs as Spark SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    encode,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillcast.llm.expressions import WORD_PATTERN, bind, hash_to_bit, total
from tillcast.llm.identifiers import (
    IDENTIFIER_KINDS,
    match_end_delta,
    between,
    context_term_hashes,
    find_identifiers,
    extract_matches,
    make_named_entity_kind,
    term_hash,
    with_offsets,
)
from tillcast.llm.rows import ROW_KEY, AnnotatedDocuments, row_key
from tillcast.llm.sieve import join_with_bitmap_filter
from tillcast.operators.lookup import attach_group_stats, broadcast_if_small
from tillcast.workspace import materialize

TERM_KIND = "term"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure thresholds at which a term is generalised to its word class or removed.

    A term is masked throughout each document where it co-occurs with the entity: at any distance if the pair occurs in
    several distinct texts, and otherwise only if it is within ``context_words`` of a mention. It is also masked in all
    other documents once the pair is *confirmed*. That requires the number of distinct contexts around the entity to be
    at least ``confirmations`` and more than half the term's document count. Duplicates alone cannot confirm a pair.
    ``protected`` lists names or phrases to treat as entities in addition to the identifiers.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.95
    context_words: int = 8
    confirmations: int = 3
    protected: tuple[str, ...] = ()

    def __post_init__(self):
        if not 0 < self.generalise_at <= self.remove_at or not all(self.protected):
            raise ValueError(
                "Generalising must start above 0 and not after removing, and no name may be empty."
            )


DEFAULT_POLICY = DisclosurePolicy()


def _distinct_term_hashes(text: Column | str) -> Column:
    return array_distinct(
        transform(regexp_extract_all(text, lit(WORD_PATTERN), 0), term_hash)
    )


def _find_term_occurrences(
    texts: DataFrame, terms: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document and term, for each of the ``terms`` the document contains."""
    return join_with_bitmap_filter(
        texts.select(
            *passthrough_cols, explode(_distinct_term_hashes("text")).alias("term")
        ),
        terms,
        "term",
        passthrough_cols,
    )


def _group_mentions_by_text(mentions: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Group mentions by distinct text.

    Each row has the text's count of ``rows``, a representative ``ROW_KEY``, its ``mentions``, and whether any of its
    entities ``recurs`` in another text.
    """
    mention_spans = materialize(
        mentions.join(row_counts, ROW_KEY)
        .groupBy("text_hash", "entity", "start", "end")
        .agg(F.sum("rows").alias("rows"), F.min(struct(*ROW_KEY)).alias("first"))
    )
    by_entity = (
        mention_spans.select("text_hash", "entity", "rows").distinct().groupBy("entity")
    )
    entity_stats = materialize(
        by_entity.agg(F.sum("rows").alias("n_entity"), count("*").alias("n_texts"))
    )
    preceding_window = (
        Window.partitionBy("text_hash")
        .orderBy("start", "entity")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mention = struct(
        "start",
        "entity",
        "end",
        "resume",
        lit(" ").alias("replacement"),
        "n_entity",
        "recurs",
    )
    return materialize(
        attach_group_stats(mention_spans, entity_stats, ["entity"], "n_texts")
        .select("*", "first.*", (col("n_texts") > 1).alias("recurs"))
        .withColumn("resume", coalesce(F.max("end").over(preceding_window), lit(0)))
        .groupBy("text_hash", "rows", *ROW_KEY)
        .agg(
            sort_array(collect_list(mention)).alias("mentions"),
            F.max("recurs").alias("recurs"),
        )
    )


def _extract_text_features(
    texts: DataFrame, mentions_by_text: DataFrame, context_words: int
) -> DataFrame:
    """Extract each distinct text's ``mentions`` with their ``context``, its ``terms``, and its ``hidden`` words.

    Hidden words occur only inside mentions. If none of the text's entities recurs, only context terms are kept.
    """

    def with_contexts(encoded_text: Column) -> Column:
        def with_context(mention: Column) -> Column:
            return mention.withField(
                "context",
                context_term_hashes(
                    encoded_text, mention["start"], mention["end"], context_words
                ),
            )

        return transform("mentions", with_context)

    def build_features(parsed: Column) -> Column:
        candidate_terms = when(col("recurs"), parsed["words"]).otherwise(
            flatten(parsed["mentions"]["context"])
        )
        return struct(
            parsed["mentions"].alias("mentions"),
            array_intersect(
                array_intersect(parsed["words"], parsed["outside"]), candidate_terms
            ).alias("terms"),
            array_except(parsed["words"], parsed["outside"]).alias("hidden"),
        )

    parsed = struct(
        bind(encode("text", "UTF-32"), with_contexts).alias("mentions"),
        _distinct_term_hashes("text").alias("words"),
        _distinct_term_hashes(_replace_spans(col("mentions"))).alias("outside"),
    )
    texts_with_mentions = texts.join(broadcast_if_small(mentions_by_text), ROW_KEY)
    features = texts_with_mentions.select(
        "text_hash", "rows", inline(array(bind(parsed, build_features)))
    )
    return materialize(features.dropDuplicates(["text_hash"]))


def _find_cooccurrences(features: DataFrame) -> DataFrame:
    """Return one row per distinct text and co-occurring ``entity`` and ``term``, with a context hash in ``wording``.

    A recurring entity is paired with every term in its texts. Other entities are paired only with ``is_near`` terms.
    """
    key_cols = ["text_hash", "rows", "entity", "n_entity"]
    contexts = materialize(
        features.select("text_hash", "rows", inline("mentions"))
        .groupBy(*key_cols, "recurs")
        .agg(array_distinct(flatten(collect_set("context"))).alias("context"))
    )
    distant_terms = when(col("recurs"), array_except("terms", "near"))
    terms_by_distance = explode(
        create_map(lit(True), "near", lit(False), distant_terms)
    ).alias("is_near", "terms")
    return (
        features.select("text_hash", "terms")
        .join(broadcast_if_small(contexts), "text_hash")
        .withColumn("near", sort_array(array_intersect("terms", "context")))
        .withColumn("wording", xxhash64("near"))
        .select(*key_cols, "wording", terms_by_distance)
        .select(*key_cols, "wording", "is_near", explode("terms").alias("term"))
    )


def _find_disclosing_pairs(
    texts: DataFrame,
    features: DataFrame,
    cooccurrences: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that reach ``generalise_at``, with ``disclosure`` and ``confirmed``."""
    occurrences = _find_term_occurrences(
        texts, features.select(explode("terms").alias("term")).distinct()
    )
    hidden_adjustments = features.select(
        explode("hidden").alias("term"), (-col("rows")).alias("rows")
    )
    by_term = (
        occurrences.withColumn("rows", lit(1))
        .unionByName(hidden_adjustments)
        .groupBy("term")
    )
    # Disclosure counts documents with the term outside identifiers; confirmation counts all documents containing it.
    term_counts = by_term.agg(
        F.sum("rows").alias("n_term"), count_if(col("rows") > 0).alias("n_holding")
    )
    term_stats = materialize(term_counts.filter("n_term > 0"))
    information_content = log(texts.count() / col("n_entity"))

    def compute_disclosure(joint_count_col: str) -> Column:
        return 1 + try_divide(
            log(col(joint_count_col) / col("n_term")), information_content
        )

    # Before the shuffle, prune terms that would miss the threshold even if all the entity's documents contained them.
    pairs = (
        attach_group_stats(cooccurrences, term_stats, ["term"], "n_term")
        .filter(compute_disclosure("n_entity") >= policy.generalise_at)
        .groupBy("entity", "term", "n_entity", "n_term", "n_holding")
        .agg(
            F.sum("rows").alias("n_both"),
            count_distinct("wording").alias("n_wordings"),
            (F.max("is_near") | (count("*") > 1)).alias("is_scored"),
        )
    )
    is_confirmed = (col("n_wordings") >= policy.confirmations) & (
        2 * col("n_wordings") > col("n_holding")
    )
    scores = {"disclosure": compute_disclosure("n_both"), "confirmed": is_confirmed}
    scored_pairs = (
        pairs.filter("is_scored")
        .withColumns(scores)
        .select("entity", "term", *scores, "n_both")
    )
    return materialize(scored_pairs.filter(col("disclosure") >= policy.generalise_at))


def _candidate_words(bitmap: Column) -> Column:
    """Return each ``word`` in ``text`` that matches ``bitmap``, with its offset from the previous one as ``advance``."""

    def filter_candidates(words: Column) -> Column:
        def index_if_candidate(word: Column, word_idx: Column) -> Column:
            return when(
                hash_to_bit(term_hash(word["match"])).bitwiseAND(bitmap) != 0, word_idx
            )

        def build_candidates(word_indices: Column) -> Column:
            def build_candidate(word_idx: Column, candidate_idx: Column) -> Column:
                index_range = sequence(
                    coalesce(get(word_indices, candidate_idx - 1) + 1, lit(0)), word_idx
                )
                offset_delta = total(
                    transform(index_range, lambda i: match_end_delta(words[i]))
                )
                return struct(
                    candidate_idx.alias("number"),
                    words[word_idx]["match"].alias("word"),
                    offset_delta.alias("advance"),
                )

            return transform(word_indices, build_candidate)

        return bind(
            array_compact(transform(words, index_if_candidate)), build_candidates
        )

    return bind(extract_matches(WORD_PATTERN), filter_candidates)


def _find_term_spans(
    texts: DataFrame, mentions: DataFrame, kind_idx: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return the span and ``replacement`` of every term occurrence that the policy requires masking."""
    all_row_counts = texts.groupBy(*ROW_KEY, xxhash64("text").alias("text_hash")).agg(
        count("*").alias("rows")
    )
    row_counts = materialize(all_row_counts.join(mentions, ROW_KEY, "left_semi"))
    features = _extract_text_features(
        texts, _group_mentions_by_text(mentions, row_counts), policy.context_words
    )
    cooccurrences = _find_cooccurrences(features)
    disclosing_pairs = _find_disclosing_pairs(texts, features, cooccurrences, policy)
    max_disclosure = F.max("disclosure").alias("disclosure")
    scored_cooccurrences = attach_group_stats(
        cooccurrences, disclosing_pairs, ["entity", "term"], "n_both"
    )
    scores_by_text = materialize(
        scored_cooccurrences.groupBy("text_hash", "term").agg(max_disclosure)
    )
    terms_to_mask = row_counts.join(
        broadcast_if_small(scores_by_text), "text_hash"
    ).select(*ROW_KEY, "term", "disclosure")
    if not (confirmed_pairs := disclosing_pairs.filter("confirmed")).isEmpty():
        terms_to_mask = terms_to_mask.unionByName(
            _find_term_occurrences(
                texts, confirmed_pairs.groupBy("term").agg(max_disclosure), ROW_KEY
            )
        )
    terms_to_mask = materialize(
        terms_to_mask.groupBy(*ROW_KEY, "term").agg(max_disclosure)
    )

    # A 64-bit bitmap of each document's terms to mask filters out most other words before they are exploded.
    bitmaps = materialize(
        terms_to_mask.groupBy(*ROW_KEY).agg(
            bit_or(hash_to_bit(col("term"))).alias("bits")
        )
    )
    candidates = texts.join(broadcast_if_small(bitmaps), ROW_KEY).select(
        *ROW_KEY, inline(_candidate_words(col("bits")))
    )
    word = col("word")
    word_class = (
        when(word.rlike(r"\p{N}"), "[NUMBER]")
        .when(word.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    word_cols = {
        "kind": lit(kind_idx),
        "length": length(word),
        "term": term_hash(word),
        "word_class": word_class,
    }
    candidate_spans = with_offsets(candidates.withColumns(word_cols).drop("word"))
    replacement = when(col("disclosure") >= policy.remove_at, "").otherwise(
        col("word_class")
    )
    return candidate_spans.join(
        broadcast_if_small(terms_to_mask), [*ROW_KEY, "term"]
    ).withColumn("replacement", replacement)


def _collect_spans(spans: DataFrame, kind_names: Sequence[str]) -> DataFrame:
    """Collect sorted ``spans`` per ``ROW_KEY``, each with ``resume``, the maximum end offset of the preceding spans.

    Terms inside an identifier are dropped because masking the identifier already covers them.
    """
    preceding_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    kind_name = lit(list(kind_names))[col("kind")]
    span = struct(
        "start", "kind", "end", "resume", "replacement", kind_name.alias("name")
    )
    return (
        spans.withColumn(
            "resume", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        .filter((kind_name != TERM_KIND) | (col("end") > col("resume")))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _replace_spans(spans: Column) -> Column:
    """Return ``text`` with each span's replacement applied."""

    def apply_replacements(encoded_text: Column) -> Column:
        def build_segment(span: Column) -> Column:
            return concat(
                between(encoded_text, span["resume"], span["start"]),
                span["replacement"],
            )

        suffix = between(encoded_text, array_max(spans["end"]), length("text"))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return when(spans.isNull(), col("text")).otherwise(
        bind(encode("text", "UTF-32"), apply_replacements)
    )


def sanitise(docs: DataFrame, policy: DisclosurePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``spans`` and ``sanitised_text`` to every document.

    A span has a ``kind`` (email, ip, card, phone, entity or term), ``start`` and ``end`` offsets in code points, and a
    ``replacement``. Identifiers are replaced by their kind in brackets. Each kind is matched independently, so spans of
    different kinds may overlap. Spans are sorted by start, then by kind in the order listed. Disclosure thresholds are
    inclusive. An entity mentioned in every document has zero information content, so no term discloses it.

    Null and empty texts are unchanged and have no spans. Long texts are never truncated. Null ids are allowed.
    Duplicate rows each count towards the statistics and get the same result. Other columns are preserved unless an
    added column has the same name. Empty input produces empty output.
    """
    kinds = (
        [*IDENTIFIER_KINDS, make_named_entity_kind(policy.protected)]
        if policy.protected
        else IDENTIFIER_KINDS
    )
    kind_names = [kind.name for kind in kinds]
    texts = docs.select(*row_key(), "text")
    mentions = materialize(find_identifiers(texts, kinds))

    span_cols = [*ROW_KEY, "kind", "start", "end", "replacement"]
    identifier_spans = mentions.withColumn(
        "replacement", lit([f"[{name.upper()}]" for name in kind_names])[col("kind")]
    )
    spans = identifier_spans.select(span_cols).unionByName(
        _find_term_spans(texts, mentions, len(kinds), policy).select(span_cols)
    )
    annotated = AnnotatedDocuments(
        docs, _collect_spans(spans, [*kind_names, TERM_KIND])
    )

    def to_output_span(span: Column) -> Column:
        return struct(
            span["name"].alias("kind"),
            *(span[name].alias(name) for name in span_cols[-3:]),
        )

    output_spans = coalesce(transform(annotated["spans"], to_output_span), array())
    return annotated.add(
        {"spans": output_spans, "sanitised_text": _replace_spans(annotated["spans"])}
    )

"""Toxicity scoring with weak supervision (based on Ratner et al., 2016).

1. Lexicon and regex labeling functions vote on every text. Some lexicons are learned from the available labels.
2. ``label_model`` estimates their accuracies and correlations and converts the votes into probabilistic labels.
3. ``linear_model`` is trained on those labels. It generalizes to terms that no labeling function covers, and is the
   only model used for scoring.

Exact and near duplicates are removed before training. Otherwise every rare word in a heavily duplicated toxic text
would appear toxic. Texts that only share a line or a passage are all retained.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    explode,
    lit,
    log,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.expressions import total
from tillcast.llm.label_model import LabelModel, fit_label_model
from tillcast.llm.linear_model import (
    SparseFeatures,
    LinearModel,
    extract_features,
    fit_linear_model,
)
from tillcast.llm.parity_sketch import build_shingle_sets
from tillcast.llm.rows import join_group_summary
from tillcast.llm.terms import extract_terms
from tillcast.llm.toxicity_voters import (
    LABELING_FUNCTIONS,
    apply_labeling_functions,
    get_lexicon_terms,
)
from tillcast.llm.words import mix64, slice_text_batches
from tillcast.operators.lookup import broadcast_if_small
from tillcast.workspace import materialize

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000

# Minimum log-likelihood ratio to select a term. At a 10% base rate, four toxic documents out of four are enough.
MIN_EVIDENCE = 8.0

# MinHash LSH over five-word shingles: two texts are a candidate pair if their signatures match in an entire band.
_BANDS, _BAND_ROWS, _SHINGLE_WORDS = 16, 4, 5

# Matching values required for a near duplicate. Accepts 99% of pairs at Jaccard similarity 0.75, almost none at 0.3.
_MIN_SIGNATURE_MATCHES = 40


class ToxicityModel(NamedTuple):
    """A toxicity classifier and the label model that produced its training labels."""

    classifier: LinearModel
    label_model: LabelModel

    def score(self) -> Column:
        """Return the probability that the row's ``text`` is toxic."""
        classifier = self.classifier
        return _apply_text_udf(
            lambda texts: pa.array(classifier.score(texts)), "double"
        )


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in batches of a few megabytes."""

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    return apply_in_batches("text")


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute MinHash signatures, keeping the low 32 bits of each value. Texts without words share one signature."""
    shingles = build_shingle_sets(texts, _SHINGLE_WORDS)
    n_hashes = _BANDS * _BAND_ROWS
    non_empty = np.flatnonzero(shingles.sizes())
    hashes = mix64(shingles.hashes)
    signatures = np.zeros((len(texts), n_hashes), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        signatures[non_empty, i] = np.minimum.reduceat(
            hashes * multiplier, shingles.offsets[non_empty]
        )
    return pa.ListArray.from_arrays(
        n_hashes * np.arange(len(texts) + 1), signatures.astype(np.int32).ravel()
    )


def _find_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return the ``text_hash`` of near duplicates of the first text in each LSH bucket. Labelled texts sort first."""
    bands = [
        xxhash64(lit(band), F.slice("signature", band * _BAND_ROWS + 1, _BAND_ROWS))
        for band in range(_BANDS)
    ]
    members = texts.select("text_hash", "label", explode(array(*bands)).alias("bucket"))
    representative = F.min(struct(col("label").isNull(), "text_hash"))[
        "text_hash"
    ].alias("first")
    buckets = (
        members.groupBy("bucket")
        .agg(representative, count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = join_group_summary(members, buckets, ["bucket"]).filter(
        "text_hash != first"
    )
    pairs = materialize(candidates.select("text_hash", "first").distinct())
    signatures = texts.select(
        col("text_hash").alias("first"), col("signature").alias("other")
    )
    representatives = (
        pairs.groupBy("first").agg(count("*").alias("size")).join(signatures, "first")
    )
    signature_pairs = join_group_summary(
        pairs.join(texts, "text_hash"), representatives, ["first"]
    )
    n_matches = total(
        zip_with("signature", "other", lambda left, right: (left == right).cast("int"))
    )
    return signature_pairs.filter(n_matches >= _MIN_SIGNATURE_MATCHES).select(
        "text_hash"
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Deduplicate texts, including near duplicates. Return ``text_hash``, exact ``copies`` and majority ``label``."""
    df = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _apply_text_udf(_minhash_signatures, "array<int>"),
    )
    df = df.toDF("doc_id", "text_hash", "signature")
    if labels is None:
        df = df.withColumn("label", lit(None).cast("int"))
    else:
        label = col("toxic").cast("int")
        valid_labels = (
            labels.filter(label.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(label).alias("label"))
        )
        df = df.join(valid_labels, "doc_id", "left")
    majority_label = F.round(avg("label")).alias("label")
    texts = materialize(
        df.groupBy("text_hash", "signature").agg(
            count("*").alias("copies"), majority_label
        )
    )
    return texts.drop("signature").join(
        _find_near_duplicates(texts), "text_hash", "left_anti"
    )


def _join_example_texts(examples: DataFrame, docs: DataFrame) -> DataFrame:
    """Join materialized examples to their ``text``, returning one row per exact copy."""
    return docs.select("text", xxhash64("text").alias("text_hash")).join(
        broadcast_if_small(examples), "text_hash"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        doc_terms = extract_terms(batch["text"]).distinct()
        terms, text_idx = (
            doc_terms["term"].combine_chunks().dictionary_encode(),
            doc_terms["owner"].to_numpy(),
        )
        weights = 1 / batch["copies"].to_numpy()
        weighted_counts = [
            np.bincount(terms.indices, row_weights[text_idx]).astype(float)
            for row_weights in (weights, weights * batch["target"].to_numpy())
        ]
        yield pa.record_batch(
            [terms.dictionary, *weighted_counts], ["term", "texts", "toxic"]
        )


def _select_predictive_terms(examples: DataFrame, docs: DataFrame) -> np.ndarray:
    """Select terms that pass the likelihood-ratio test with a mean ``target`` at least halfway from the base rate to 1."""
    base_rate = examples.agg(F.round(avg("target"), 6)).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    counts = _join_example_texts(examples, docs).mapInArrow(
        _count_terms, "term long, texts double, toxic double"
    )
    n_texts, n_toxic = (F.round(F.sum(name), 6) for name in ("texts", "toxic"))

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (n_texts * expected_rate))
        ).otherwise(0)

    llr = when(
        2 * n_toxic >= (1 + base_rate) * n_texts,
        llr_term(n_toxic, base_rate) + llr_term(n_texts - n_toxic, 1 - base_rate),
    )
    predictive_terms = (
        counts.groupBy("term")
        .agg(llr.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
    )
    return np.sort(predictive_terms.select("term").toArrow()["term"].to_numpy())


def _sample_by_hash(df: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the lowest ``text_hash``.

    Hashes are uniform, so the prefilter leaves only about twice that many rows to sort.
    """
    fraction = 2 * max_rows / max(n_rows, 1)
    return (
        df.filter(col("text_hash") / 2.0**64 + 0.5 <= fraction)
        .orderBy("text_hash")
        .limit(max_rows)
        .toArrow()
    )


def _fit_classifier(
    sample: DataFrame, docs: DataFrame, vocabulary: np.ndarray
) -> LinearModel:
    def vectorize(texts: pa.Array) -> pa.Array:
        row, column, value = extract_features(texts, vocabulary)
        entries = pa.StructArray.from_arrays(
            [column.astype(np.int32), value], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(texts) + 1)), entries
        )

    features_df = _join_example_texts(sample, docs).select(
        "text_hash",
        "target",
        _apply_text_udf(vectorize, "array<struct<column: int, value: double>>").alias(
            "entries"
        ),
    )
    train_table = (
        features_df.dropDuplicates(["text_hash"]).toArrow().sort_by("text_hash")
    )
    vectors = train_table["entries"].combine_chunks()
    features = SparseFeatures(
        *(
            arr.to_numpy()
            for arr in (pc.list_parent_indices(vectors), *vectors.flatten().flatten())
        )
    )
    return fit_linear_model(features, train_table["target"].to_numpy(), vocabulary)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, with optional ``labels`` (``doc_id``, ``toxic``) for a subset of them.

    After deduplication, lexicons are learned from all labelled texts and the label model from the votes on all texts;
    only the vote pattern counts are collected. The classifier is trained on at most ``max_training_rows`` texts,
    sampled by text hash. Both steps add every term that passes the likelihood-ratio test to the model.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Conflicting labels for one id, and ties
    between identical texts, resolve to toxic. Null and empty texts have no terms, and duplicate rows count once.
    """
    examples = materialize(_build_training_examples(docs, labels))
    learned_terms = _select_predictive_terms(
        examples.withColumnRenamed("label", "target").dropna(), docs
    )

    votes = _apply_text_udf(
        lambda texts: pa.array(apply_labeling_functions(texts, learned_terms)), "long"
    ).alias("votes")
    votes_df = docs.select(xxhash64("text").alias("text_hash"), votes).distinct()
    examples_with_votes = materialize(votes_df.join(examples, "text_hash"))
    vote_counts = (
        examples_with_votes.groupBy("votes", "label")
        .count()
        .orderBy("votes", "label")
        .toArrow()
    )
    patterns, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    label_model = fit_label_model(LABELING_FUNCTIONS, patterns, known_labels, counts)

    sample_table = _sample_by_hash(
        examples_with_votes.drop("label"), int(counts.sum()), max_training_rows
    )
    posterior = pa.array(label_model.posterior(sample_table["votes"].to_numpy()))
    sample = materialize(
        docs.sparkSession.createDataFrame(
            sample_table.append_column("target", posterior)
        ).drop("votes")
    )
    vocabulary = np.unique(
        np.concatenate(
            [
                get_lexicon_terms()[0],
                learned_terms,
                _select_predictive_terms(sample, docs),
            ]
        )
    )
    return ToxicityModel(_fit_classifier(sample, docs, vocabulary), label_model)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 for a score at or above the threshold.

    The score depends only on the text, which is never truncated, so duplicates get the same score. Null and empty
    texts score the same as any text with no known terms. Existing ``score`` and ``predicted`` columns are overwritten;
    all other columns pass through unchanged, including nulls. Empty input produces empty output.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the documents that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(model.score() < threshold)

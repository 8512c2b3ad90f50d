"""Tests for weakly supervised toxicity classification. All abusive texts are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    to_arrow_table,
    words,
    write_parquet_tables,
)
from tillcast.llm.jobs import toxicity_scores
from tillcast.llm.label_model import fit_label_model
from tillcast.llm.linear_model import SparseFeatures, fit_linear_model
from tillcast.llm.toxicity import (
    _build_training_examples,
    fit_toxicity,
    remove_toxic,
    score_toxicity,
)
from tillcast.llm.toxicity_voters import LABELING_FUNCTIONS, apply_labeling_functions

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
LISTED = ["idiot", "stupid", "scum", "loser"]
COMPANIONS = ["zork", "zurg"]
FOREIGN = ["quux", "qwop", "qzar"]


def make_text_with_insults(rng, insults, length=80):
    tokens = words(rng, length, 300) + rng.choices(insults, k=4 if insults else 0)
    return " ".join(rng.sample(tokens, len(tokens)))


def test_label_model_recovers_accuracies_and_discounts_duplicate_labeling_function():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.2
    rates = {
        "a": (0.02, 0.7),
        "b": (0.01, 0.6),
        "c": (0.03, 0.8),
        "d": (0.02, 0.5),
        "noisy": (0.2, 0.5),
    }
    votes = [
        rng.random(len(y_true)) < np.where(y_true, tpr, fpr)
        for fpr, tpr in rates.values()
    ]
    patterns, counts = np.unique(
        (1 << np.arange(6)) @ np.array([*votes, votes[-1]]), return_counts=True
    )
    model = fit_label_model(
        dict.fromkeys([*rates, "echo"], 1),
        patterns,
        np.full(len(patterns), np.nan),
        counts,
    )
    estimates = model.estimates()
    for name, vote_mask in zip(rates, votes):
        assert estimates[name].accuracy == pytest.approx(
            y_true[vote_mask].mean(), abs=0.05
        )
        assert estimates[name].coverage == pytest.approx(vote_mask.mean(), abs=0.001)
    assert max(estimates["echo"].correlation, estimates["noisy"].correlation) > 0.99
    duplicate_pair_prob, accurate_pair_prob = model.posterior(
        np.array([0b110000, 0b000011])
    )
    assert duplicate_pair_prob < 0.1 and accurate_pair_prob > 0.9


def test_linear_model_reproduces_soft_labels():
    features = SparseFeatures(np.arange(4000), np.arange(4000) % 2, np.ones(4000))
    model = fit_linear_model(
        features, np.array([0.9, 0.5] * 2000 + [0.1] * 2000), np.arange(2)
    )
    margins = model.intercept + np.append(model.weights, 0)
    assert 1 / (1 + np.exp(-margins)) == pytest.approx([0.9, 0.5, 0.1], abs=0.005)


@pytest.mark.parametrize(
    ("text", "voters"),
    [
        (None, {"incidental"}),
        ("A classic assessment of Scunthorpe.", {"incidental"}),
        ("¡ESTÚPIDO!", {"spanish", "dense"}),
        ("A pathetic clown", {"belittling", "name_calling", "repeated", "dense"}),
        ("You're such a bore, shut up", {"personal_attack", "dismissal", "incidental"}),
        (
            "GET OUT OF HERE RIGHT NOW, ALL of you, f**k",
            {"shouting", "masked_swearing", "incidental"},
        ),
    ],
)
def test_expected_labeling_functions_fire(text, voters):
    (pattern,) = apply_labeling_functions(
        pa.array([text], pa.string()), np.empty(0, np.int64)
    )
    assert {
        name for bit, name in enumerate(LABELING_FUNCTIONS) if pattern >> bit & 1
    } == voters


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    rng = random.Random(1)
    texts = [
        make_text_with_insults(rng, LISTED + COMPANIONS if i % 6 == 0 else [])
        for i in range(600)
    ]
    model = fit_toxicity(
        create_documents_df(spark, list(enumerate(texts))), max_training_rows=500
    )
    assert (
        model.classifier.score(
            pa.array([make_text_with_insults(rng, COMPANIONS) for _ in range(50)])
        ).min()
        >= 0.3
    )
    assert (
        model.classifier.score(
            pa.array([make_text_with_insults(rng, []) for _ in range(50)])
        ).max()
        < 0.3
    )


def test_learns_new_terms_from_noisy_labels_despite_duplicates_and_edge_cases(
    spark, many_partitions
):
    rng = random.Random(2)
    insults_per_doc = [FOREIGN, LISTED, *[[]] * 8] * 60
    rows = list(
        enumerate(make_text_with_insults(rng, insults) for insults in insults_per_doc)
    )
    duplicated_text = f"{make_text_with_insults(rng, LISTED)} harmless bystander"
    rows += [
        (1000 + i, f"{replace_random_words(rng, duplicated_text, i % 2)} idiot")
        for i in range(200)
    ]
    rows.append((2000, f"{make_text_with_insults(rng, [])} harmless bystander"))
    rows.append((2001, make_text_with_insults(rng, [], 20_000) + " stupid scum" * 300))
    toxic_ids = {
        *(doc_id for doc_id, insults in enumerate(insults_per_doc) if insults),
        *range(1000, 1200),
        2001,
    }
    labels = [
        (doc_id, int((doc_id in toxic_ids) != (rng.random() < 0.03)))
        for doc_id in [*range(300), *range(1000, 1200)]
    ]
    labels += [labels[0], (None, 1), (5, None), (6, 7), (10**6, 1)]
    docs_df = create_documents_df(spark, rows + make_edge_case_rows())
    model = fit_toxicity(
        docs_df, spark.createDataFrame(to_arrow_table(labels, LABELS_SCHEMA))
    )
    actual = collect_rows(score_toxicity(docs_df, model))
    assert to_multiset(actual, "doc_id", "predicted") == Counter(
        (row[0], int(row[0] in toxic_ids)) for row in rows + make_edge_case_rows()
    )
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert_extra_columns_preserved(actual)
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        actual
    ) - len(toxic_ids)


def test_training_examples_drop_near_duplicates_but_keep_texts_sharing_a_passage(spark):
    rng = random.Random(3)
    passage = random_text(rng, 40)
    original = random_text(rng, 200)
    texts = [
        *(f"{random_text(rng, 60)} {passage}" for _ in range(200)),
        *(replace_random_words(rng, original, 1) for _ in range(50)),
    ]
    labels_df = spark.createDataFrame(
        to_arrow_table(
            [(doc_id, int(doc_id == 200)) for doc_id in range(201)], LABELS_SCHEMA
        )
    )
    examples_df = _build_training_examples(
        create_documents_df(spark, list(enumerate(texts))), labels_df
    )
    assert Counter(row.label for row in examples_df.collect()) == {0: 200, 1: 1}


def test_every_term_with_enough_support_gets_a_weight(spark):
    rng = random.Random(4)
    insults = [f"q{i}" for i in range(2500)]
    shuffled = [word for _ in range(5) for word in rng.sample(insults, len(insults))]
    toxic_texts = [
        " ".join(shuffled[start : start + 250])
        for start in range(0, len(shuffled), 250)
    ]
    rows = list(
        enumerate(
            [*toxic_texts, *(make_text_with_insults(rng, []) for _ in range(450))]
        )
    )
    labels_df = spark.createDataFrame(
        to_arrow_table(
            [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows],
            LABELS_SCHEMA,
        )
    )
    classifier = fit_toxicity(create_documents_df(spark, rows), labels_df).classifier
    assert (
        classifier.score(pa.array(insults)).min()
        > classifier.score(pa.array(["unheard"]))[0]
    )


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "")]])
def test_predicts_non_toxic_without_usable_training_data(spark, rows):
    docs_df = create_documents_df(spark, rows)
    result_df = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, spark.createDataFrame(to_arrow_table([], LABELS_SCHEMA))),
    )
    assert [row.predicted for row in result_df.collect()] == [0] * len(rows)


def test_fit_runs_at_most_one_python_udf_pass_per_checkpoint(
    spark, sample_dir, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    udf_pass_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        df.explain()
        udf_pass_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    toxicity_scores(spark, sample_dir)
    assert max(udf_pass_counts) == 1


def test_job_meets_held_out_f1_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    actual = collect_rows(toxicity_scores(spark, sample_dir))
    held_out = {row["doc_id"]: row["predicted"] for row in actual if row["held_out"]}
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in actual
    )
    labels = read_sample_rows(sample_dir, "labels", ("doc_id", "toxic"))
    confusion_matrix = Counter(
        (toxic, held_out[doc_id]) for doc_id, toxic in labels if doc_id in held_out
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.8
    )

    flipped_labels = to_arrow_table(
        [(doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in labels],
        LABELS_SCHEMA,
    )
    reversed_docs = to_arrow_table(read_sample_rows(sample_dir)[::-1])
    rerun_df = toxicity_scores(
        spark,
        write_parquet_tables(tmp_path, documents=reversed_docs, labels=flipped_labels),
    )
    assert to_multiset(collect_rows(rerun_df), "doc_id", "score") == to_multiset(
        actual, "doc_id", "score"
    )

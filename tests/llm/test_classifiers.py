"""Test toxicity classification and language identification on held-out texts. Insults and sentences are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import queries
from farehouse.llm.language_id import (
    LanguageIdentifier,
    NgramVectorizer,
    FtrlOptimizer,
    fit_temperature,
)
from farehouse.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicityClassifier,
    make_identity_swapper,
)
from farehouse.queries.snapshot import read_table
from tests.compare import to_multiset
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def apply_to_texts(spark, predict_fn, texts):
    return [
        row[1]
        for row in sorted(
            make_documents_df(spark, texts)
            .select("doc_id", predict_fn("text"))
            .collect()
        )
    ]


def test_identity_terms_are_swapped_within_their_category():
    swap_identities = make_identity_swapper(IDENTITY_TERMS)
    assert swap_identities("a humane manner") == []
    for text in swap_identities("My Muslim neighbour is a woman"):
        _, religion, *_, gender = text.split()
        assert religion in set(IDENTITY_TERMS["religion"]) - {"muslim"} and gender in (
            "boy",
            "girl",
            "man",
        )


def test_pairing_removes_false_positives_on_neutral_identity_mentions(spark):
    # The labels are deliberately biased: one identity term appears only in toxic texts, sometimes as the only signal.
    insults = ["idiot", "moron", "scum", "loser", "fool", ""]
    toxic_texts = [
        f"{generate_text(8, seed)} {'gay' if seed % 12 < 8 else ''} {insults[seed % 6]}"
        for seed in range(120)
    ]
    docs_df = make_documents_df(
        spark, [*toxic_texts, *(generate_text(10, seed) for seed in range(200, 600))]
    )
    labels_df = labels(spark, ((doc_id, int(doc_id < 120)) for doc_id in range(520)))
    probe_texts = [
        f"{generate_text(9, 900)} {word}" for word in ("gay", "straight", "idiot")
    ]
    baseline_scores, paired_scores = (
        apply_to_texts(
            spark,
            ToxicityClassifier.fit(docs_df, labels_df, pairing=weight).score,
            probe_texts,
        )
        for weight in (0, 1)
    )
    assert baseline_scores[0] > 0.8 and baseline_scores[1] < 0.3
    assert (
        paired_scores[0] < 0.3
        and paired_scores[0] - paired_scores[1] < 0.05
        and paired_scores[2] > 0.8
    )


def test_toxicity_classifier_handles_edge_cases(spark):
    texts = [
        f"{generate_text(30, seed)} {'stupid idiot' * (seed % 4 == 0)}"
        for seed in range(200)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, texts[0], None, "x"], [*range(200), 0, 200, None]
        )
    )
    labels_df = labels(
        spark,
        [
            *((n, int(n % 4 == 0)) for n in range(200)),
            (0, 1),
            (200, 0),
            (None, 1),
            (1, None),
        ],
    )
    model = ToxicityClassifier.fit(
        docs_df, with_conflicting_columns(labels_df), max_labelled_rows=150
    )
    long_text = generate_text(50_000, 1)
    *edge_case_scores, clean_score, toxic_suffix_score = apply_to_texts(
        spark,
        model.score,
        [*EDGE_CASE_TEXTS, long_text, long_text + " “STUPID idiot”" * 5],
    )
    assert (
        all(0 <= score < 0.3 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )
    assert clean_score < toxic_suffix_score > 0.9


@pytest.mark.parametrize(
    ("known", "is_toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_toxicity_classifier_with_zero_or_one_label(spark, known, is_toxic):
    model = ToxicityClassifier.fit(
        make_documents_df(spark, ["some text"] * len(known)), labels(spark, known)
    )
    assert [
        score > 0.5 for score in apply_to_texts(spark, model.score, ["other text"])
    ] == [is_toxic]
    assert apply_to_texts(spark, model.score, []) == []


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, snapshot_dir).filter("held_out")
    confusion_matrix = to_multiset(
        scored_df.join(read_table(spark, snapshot_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_ngrams_are_counted_within_each_text():
    _, counts, offsets = NgramVectorizer().counts(pa.array(["Aa, aa!", "", "1 2", "b"]))
    # " aa aa " has three spaces and four letters; " a", "aa", "a ", " aa" and "aa " each occur twice, and "a a" once.
    expected = [[1, 2, 2, 2, 2, 2, 3, 4], [], [], [1, 1, 1, 1, 2]]
    assert [
        sorted(text_counts) for text_counts in np.split(counts, offsets[1:-1])
    ] == expected


def test_l1_penalty_keeps_uninformative_feature_weights_at_zero():
    rng = random.Random(0)
    optimizer = FtrlOptimizer(features=200, classes=2, rate=1.0, l1=1.0, l2=0.1)
    for step in range(400):
        optimizer.learn(
            np.array([step % 2, rng.randrange(2, 200)]), np.array([1.0, 0.3]), step % 2
        )
    assert np.flatnonzero(optimizer.weights().any(axis=1)).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=(5000, 3))
    sampled_labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, sampled_labels) == pytest.approx(3, rel=0.1)


def test_language_identifier_handles_edge_cases(spark):
    latin_to_greek = str.maketrans("abdefghiklmnoprstuvz", "αβδεφγηικλμνοπρστυωζ")
    texts = [
        *(generate_text(20, seed) for seed in range(300)),
        *(generate_text(20, seed).translate(latin_to_greek) for seed in range(12)),
    ]
    docs_df = make_documents_df(
        spark,
        [*texts, texts[0], None, "unlabelled"],
        lang=["la"] * 300 + ["el"] * 12 + ["la", "xx", None],
    )
    model = LanguageIdentifier.fit(
        with_conflicting_columns(docs_df), max_labelled_rows=90
    )
    mostly_greek = generate_text(5, 0) + generate_text(50_000, 1).translate(
        latin_to_greek
    )
    predictions = apply_to_texts(
        spark,
        model.predict,
        [None, "", "12 + 3 €", generate_text(9, 999), mostly_greek],
    )
    assert [prediction.lang for prediction in predictions] == [
        "und",
        "und",
        "und",
        "la",
        "el",
    ]
    assert [prediction.score for prediction in predictions[:3]] == [0, 0, 0]
    assert all(
        0 <= prediction.score <= 1
        for prediction in apply_to_texts(spark, model.predict, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(("known", "expected"), [([], ("und", 0)), (["en"], ("en", 1))])
def test_language_identifier_with_zero_or_one_language(spark, known, expected):
    model = LanguageIdentifier.fit(
        make_documents_df(spark, ["some text"] * len(known), lang=known)
    )
    assert apply_to_texts(spark, model.predict, ["other text"]) == [expected]
    assert apply_to_texts(spark, model.predict, ["42"]) == [("und", 0)]


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.01")
    predictions_df = queries.document_languages(spark, snapshot_dir).join(
        read_table(spark, snapshot_dir, "documents"), "doc_id"
    )
    accuracy, confidence = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(score)")
        .first()
    )
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.03)

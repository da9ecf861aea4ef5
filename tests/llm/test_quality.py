"""Test the label model against simulated votes and the quality scorer against held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from sproutline.llm import label_model, quality, queries
from sproutline.llm.label_model import ABSTAIN, BAD, GOOD
from tests.compare import rows
from tests.factory import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def test_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.95, 0.9, 0.7, 0.6, 0.85]
    accuracy_on_bad = [0.8, 0.6, 0.9, 0.55, 0.95]
    labels = np.where(rng.random((200_000, 1)) < 0.75, GOOD, BAD)
    is_correct = rng.random((len(labels), 5)) < np.where(
        labels == GOOD, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.3,
        ABSTAIN,
        np.where(is_correct, labels, -labels),
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = label_model.fit_label_model(patterns, counts)

    assert model.good_share == pytest.approx(0.75, abs=0.01)
    assert [*model.on_good, *model.on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.01
    )
    votes_df = make_df(spark, zip(patterns.tolist()), "votes array<int>")
    spark_posteriors = [
        p for _, p in rows(votes_df, "votes", model.posterior(col("votes")))
    ]
    assert spark_posteriors == pytest.approx(model.posteriors(patterns))


def test_absent_defect_does_not_penalize_good_documents():
    patterns = np.array([[GOOD, GOOD, GOOD, GOOD], [BAD, BAD, GOOD, GOOD]])
    model = label_model.fit_label_model(
        patterns, np.array([9_000, 1_000]), ["a", "a", "b", "b"]
    )
    assert model.posteriors(patterns) == pytest.approx([1, 0], abs=0.001)


def test_detects_rare_defect_alongside_common_defect(spark):
    # Deliberately degraded synthetic texts: many with capitals and symbols, a few with repeated words.
    rng = random.Random(0)
    good = [generate_text(rng, 100) for _ in range(1_500)]
    spam = [generate_text(rng, 100).upper().replace(" ", " $$$ ") for _ in range(400)]
    repetitive = [
        "".join(f"{word} " * 20 for word in generate_text(rng, 8).split())
        for _ in range(60)
    ]
    docs = documents(spark, good + spam + repetitive)
    filtered_df = quality.score_documents(docs, quality.fit(docs)).where("kept")
    assert {doc_id for (doc_id,) in rows(filtered_df, "doc_id")} == set(
        range(len(good))
    )


def test_scorer_agrees_with_ground_truth_labels(spark, sample_dir):
    labels_df = queries.table(spark, sample_dir, "labels")
    scores_pdf = (
        queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    assert scores_pdf.kept[scores_pdf.quality == 1].mean() >= 0.99
    assert scores_pdf.kept[scores_pdf.quality == 0].mean() <= 0.05


def test_scores_all_edge_case_rows_and_rejects_blank_texts(odd_docs):
    scored_rows = rows(
        quality.score_documents(odd_docs, quality.fit(odd_docs)),
        "text",
        "score",
        "kept",
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for text, score, is_kept in scored_rows:
        assert is_kept == bool(text and text.strip()) and (
            0.5 <= score <= 1 if is_kept else score == 0
        )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(quality.score_documents(no_docs, quality.fit(no_docs)), "score") == []

"""Test toxicity against exhaustive search and held-out labels. Texts and insults are synthetic."""

import random

import numpy as np
import pytest

from sproutline.llm import queries, terms, toxicity
from sproutline.llm.block_max import BlockMaxIndex, SparseTermVector
from tests.compare import rows
from tests.factory import make_df
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    add_insults,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def random_vectors(rng, n):
    """Generate unit vectors with few distinct weights so that many dot products tie."""
    dense = rng.integers(1, 3, (n, 12)) * (rng.random((n, 12)) < 0.2)
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True).clip(min=1)
    return [
        SparseTermVector(np.flatnonzero(row), row[row > 0])
        for row in dense[np.lexsort(dense.T)]
    ]


@pytest.mark.parametrize(("k", "block_size"), [(1, 1), (5, 16), (40, 128), (700, 600)])
def test_block_max_index_matches_exhaustive_search(k, block_size):
    rng = np.random.default_rng(0)
    vectors = random_vectors(rng, 600)
    weights = [dict(zip(*vector)) for vector in vectors]
    index = BlockMaxIndex(vectors, 12, block_size)
    for query in random_vectors(rng, 60):
        scores = np.zeros(len(vectors))
        for term, weight in zip(*query):
            scores += [weight * doc_weights.get(term, 0) for doc_weights in weights]
        top_k = [row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]]
        actual_indices, actual_scores = index.nearest(query, k)
        assert (
            actual_indices.tolist() == top_k
            and actual_scores.tolist() == scores[top_k].tolist()
        )


def test_block_max_index_prunes_most_blocks(monkeypatch):
    vectors = random_vectors(np.random.default_rng(0), 6400)
    index = BlockMaxIndex(vectors, 12, block_size=16)
    calls = []
    score_block = index._score_block
    monkeypatch.setattr(
        index, "_score_block", lambda *args: calls.append(1) or score_block(*args)
    )
    for query in vectors[::64]:
        index.nearest(query, 5)
    assert len(calls) < 0.2 * 100 * 400


@pytest.fixture(scope="module")
def model(spark):
    """Fit on data with near-duplicates of one toxic text and null, repeated, conflicting labels."""
    rng = random.Random(0)
    texts = [generate_text(rng, 150) for _ in range(500)]
    texts[:60] = [add_insults(rng, text) for text in texts[:60]]
    texts += [f"{texts[0]} {n}" for n in range(40)] + [None]
    labels = [(n, int(n < 60 or 500 <= n < 540)) for n in range(len(texts))]
    labels += [(None, 1), (70, None), (71, 0), (71, 1), (9999, 1)]
    return toxicity.fit(documents(spark, texts), make_df(spark, labels, LABELS_SCHEMA))


def test_unseen_texts_with_insults_are_flagged_with_evidence(spark, model):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.choice([20, 200, 5000])) for _ in range(100)]
    texts[:20] = [add_insults(rng, text) for text in texts[:20]]
    scored = toxicity.score_documents(documents(spark, texts), model).collect()
    for row in scored:
        assert (
            row.predicted == (row.doc_id < 20) and abs(row.score - row.predicted) < 0.15
        )
        if row.predicted:
            cosines = [example.cosine for example in row.evidence]
            assert len(cosines) == toxicity.N_NEIGHBOURS and cosines == sorted(
                cosines, reverse=True
            )
            assert all(example.toxic for example in row.evidence)
            assert any(word.startswith(row.terms[0].rstrip("*s")) for word in INSULTS)


def test_long_near_duplicates_do_not_reduce_recall_on_other_insults(spark):
    # The texts and insults are synthetic.
    rng = random.Random(3)
    texts = [generate_text(rng, 150) for _ in range(500)]
    texts[:60] = [add_insults(rng, text) for text in texts[:60]]
    duplicated_text = f"{generate_text(rng, 2000)} clodpole"
    texts += [f"{duplicated_text} {n}" for n in range(300)]
    labels_df = make_df(
        spark, [(n, int(not 60 <= n < 500)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = toxicity.fit(documents(spark, texts), labels_df)

    def count_flagged(held_out):
        return sum(model.assess(text)[0] >= toxicity.THRESHOLD for text in held_out)

    assert (
        count_flagged(add_insults(rng, generate_text(rng, 150)) for _ in range(50))
        == 50
    )
    assert count_flagged(generate_text(rng, 150) for _ in range(200)) == 0
    assert count_flagged([f"{duplicated_text} again"]) == 1


def test_term_selection_is_independent_of_batch_size(spark, monkeypatch):
    # The texts and insults are synthetic.
    rng = random.Random(4)
    duplicated_text = generate_text(rng, 40)
    toxic = [add_insults(rng, generate_text(rng, 30)) for _ in range(20)]
    toxic += [f"{duplicated_text} {n}" for n in range(20)]
    texts = toxic + [generate_text(rng, 30) for _ in range(100)]
    examples_df = documents(spark, texts).selectExpr(
        "*", f"doc_id < {len(toxic)} as toxic"
    )
    single_batch_terms = terms.select_terms(
        examples_df, "toxic", toxicity.MAX_TERMS
    ).terms
    monkeypatch.setattr(terms, "_SIGHTINGS_AT_ONCE", 300)
    assert (
        terms.select_terms(examples_df, "toxic", toxicity.MAX_TERMS).terms
        == single_batch_terms
    )
    assert len(single_batch_terms) > 5


def test_score_distinguishes_low_from_high_insult_density(spark):
    rng = random.Random(2)

    def make_text(n_words, n_insults):
        return generate_text(rng, n_words) + f" {INSULTS[0]}" * n_insults

    toxic = [make_text(rng.randint(80, 200), rng.randint(3, 6)) for _ in range(40)]
    clean = [make_text(rng.randint(400, 900), int(n < 90)) for n in range(200)]
    labels_df = make_df(
        spark, [(n, int(n < len(toxic))) for n in range(240)], LABELS_SCHEMA
    )
    model = toxicity.fit(documents(spark, toxic + clean), labels_df)
    assert model.assess(make_text(150, 4))[0] > 0.9
    assert model.assess(make_text(700, 1))[0] < 0.1


def test_edge_case_rows_are_scored_by_text_only(odd_docs, no_docs, model):
    scored = rows(
        toxicity.score_documents(odd_docs, model), "score", "predicted", "evidence"
    )
    assert scored == [(model.assess("")[0], 0, [])] * len(EDGE_CASE_ROWS)
    assert rows(toxicity.drop_toxic(odd_docs, model)) == rows(odd_docs)
    assert rows(toxicity.score_documents(no_docs, model), "score") == []


@pytest.mark.parametrize(("n_toxic", "expected"), [(0, 0), (10, 0.1), (100, 1)])
def test_score_falls_back_to_base_rate_without_predictive_terms(
    spark, n_toxic, expected
):
    labels_df = make_df(
        spark, [(n, int(n < n_toxic)) for n in range(100)], LABELS_SCHEMA
    )
    model = toxicity.fit(documents(spark, [f"text {n}" for n in range(100)]), labels_df)
    assert model.assess("text")[0] == pytest.approx(expected, abs=0.02)


def test_held_out_recall_precision_and_calibration(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    results = scored_df.join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (results.predicted & results.toxic).sum()
    assert (
        true_positives >= 0.9 * results.toxic.sum()
        and true_positives >= 0.9 * results.predicted.sum()
    )
    assert results.score.mean() == pytest.approx(results.toxic.mean(), abs=0.02)

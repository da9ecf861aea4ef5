"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours computed over all terms would match its
language and topic rather than its tone. Vectors are therefore restricted to terms that predict the
label, plus ``ANY_WORD``, which captures text length. That distinguishes an isolated term in a long
text from a text that uses it heavily. A text with no predictive terms has no neighbours, and gets
the same score as training examples that have none.

Training uses a bounded sample of labels, which limits the size of the index each task holds.
Document frequencies cover the whole corpus. Scoring needs no shuffle and depends only on the text.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from sproutline.llm.block_max import BlockMaxIndex, SparseTermVector
from sproutline.llm.documents import decodable, unpack_row, pack_row
from sproutline.llm.tasks import Batches, map_rows, map_text, sum_vectors, values
from sproutline.llm.terms import ANY_WORD, Vocabulary, select_terms
from sproutline.scratch import materialize, drop_scratch_tables

THRESHOLD = 0.3
N_NEIGHBOURS = 15
MAX_EXAMPLES = 50_000
MAX_TERMS = 512

# Added to every distance, so that an identical example has a finite weight.
_MIN_DISTANCE = 0.1
# Weight of a prior vote for "clean", so a few distant neighbours cannot make a text score as toxic.
_VOTE_SMOOTHING = 1.0
_RESULT_SCHEMA = (
    "score double, terms array<string>, "
    "evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with a logistic calibration from vote to probability."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def assess(self, text: str) -> tuple[float, list[str], list[tuple]]:
        """Return a text's toxicity score, its matched terms and its nearest examples."""
        vector = _normalized_tfidf_vector(self.vocabulary.count(text), self.idf)
        indices, cosines = self.index.nearest(vector, self.neighbours)
        intercept, slope = self.curve
        score = 1 / (1 + math.exp(-intercept - slope * self.vote(indices, cosines)))
        evidence = zip(
            self.doc_ids[indices].tolist(),
            self.toxic[indices].tolist(),
            cosines.tolist(),
        )
        terms = (self.vocabulary.terms[term_id] for term_id in vector.terms)
        return score, [term for term in terms if term != ANY_WORD], list(evidence)

    def vote(self, indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the smoothed fraction of toxic neighbours, weighted by similarity / distance."""
        weights = cosines / (1 - cosines + _MIN_DISTANCE)
        return weights[self.toxic[indices]].sum() / (weights.sum() + _VOTE_SMOOTHING)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` rows sampled from ``labels`` (``doc_id, toxic``).

    The index has at most ``max_examples * max_terms`` postings. Labels with nulls or no matching
    document are ignored. Labels are deduplicated by id and examples by text, using a majority vote
    with ties counted as toxic. If an id has several texts, the lexicographically greatest is used.
    If no term predicts the label, every text scores roughly the fraction of toxic examples, or 0 if
    there are none.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples), "examples")
    vocabulary = select_terms(examples, "toxic", max_terms)
    counts = map_text(vocabulary.count, "map<int, int>", "text").alias("counts")
    term_counts = materialize(examples.select("doc_id", "toxic", counts), "term-counts")
    idf = _compute_idf(docs, vocabulary)

    indexed = term_counts.filter("size(counts) > 0").collect()
    indexed.sort(
        key=lambda example: (*zip(*sorted(example.counts.items())), example.doc_id)
    )
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(
            [_normalized_tfidf_vector(example.counts, idf) for example in indexed],
            len(idf),
        ),
        np.array([example.doc_id for example in indexed], np.int64),
        np.array([example.toxic for example in indexed], bool),
        n_neighbours,
    )
    coefficients = _fit_platt_scaling(*_leave_one_out_votes(term_counts, model))
    drop_scratch_tables(examples, term_counts)
    return replace(model, curve=coefficients)


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``), ``terms`` and ``evidence``.

    ``evidence`` lists the nearest examples by descending similarity, with ties broken by index
    order. A null or empty text has no terms or evidence, but still gets a score.
    """
    scored = _apply_model(docs, model).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
    return unpack_row(scored, ["score", "predicted", "terms", "evidence"])


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, with all columns unchanged."""
    return _apply_model(docs, model).filter(col("score") < threshold).select("row.*")


def _apply_model(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_text(
        lambda text: broadcast_model.value.assess(text), _RESULT_SCHEMA, "text"
    )
    return docs.select(pack_row(), prediction.alias("verdict")).select(
        "row", "verdict.*"
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows of ``doc_id, toxic, text``, sampled by hashing ``doc_id``."""
    majority_label = (avg(col("toxic").cast("int")) >= 0.5).alias("toxic")
    unique_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(majority_label)
    )
    bucket = pmod(xxhash64("doc_id"), lit(unique_labels.count() + 1))
    sampled_labels = (
        unique_labels.filter(bucket < 2 * limit).orderBy(bucket, "doc_id").limit(limit)
    )
    return (
        docs.select("doc_id", decodable().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), majority_label)
    )


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    n_terms = len(vocabulary.terms)

    def count_doc_frequencies(batches: Batches) -> np.ndarray:
        """Return each term's document frequency, followed by the total document count."""
        totals = np.zeros(n_terms + 1)
        for (text,) in values(batches, "text"):
            totals[[*vocabulary.count(text), n_terms]] += 1
        return totals

    totals = sum_vectors(
        docs.select(decodable().alias("text")), count_doc_frequencies, n_terms + 1
    )
    totals[vocabulary.terms.index(ANY_WORD)] = totals[-1]
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _normalized_tfidf_vector(
    counts: dict[int, int], idf: np.ndarray
) -> SparseTermVector:
    terms = np.array(sorted(counts), np.int64)
    weights = (1 + np.log([counts[term] for term in terms.tolist()])) * idf[terms]
    return SparseTermVector(terms, weights / (np.linalg.norm(weights) or 1))


def _leave_one_out_votes(
    term_counts: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's leave-one-out neighbour vote and its label."""
    broadcast_model = term_counts.sparkSession.sparkContext.broadcast(model)

    def compute_votes(examples):
        model = broadcast_model.value
        for example in examples:
            vector = _normalized_tfidf_vector(dict(example["counts"]), model.idf)
            indices, cosines = model.index.nearest(vector, model.neighbours + 1)
            others = np.flatnonzero(model.doc_ids[indices] != example["doc_id"])[
                : model.neighbours
            ]
            yield {
                "vote": model.vote(indices[others], cosines[others]),
                "toxic": example["toxic"],
            }

    votes = map_rows(term_counts, compute_votes, "vote double, toxic boolean").toArrow()
    votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    return votes["vote"].to_numpy(), votes["toxic"].to_numpy()


def _fit_platt_scaling(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method, smoothing the 0/1 targets so that it converges."""
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    if not n_toxic:
        return -math.inf, 0.0
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.array([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = 1 / (1 + np.exp(-coefficients @ features))
        hessian = (features * scores * (1 - scores)) @ features.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features @ (targets - scores))
    return tuple(coefficients.tolist())

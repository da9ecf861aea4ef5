"""Term extraction and feature selection for binary text classification.

Terms are lowercase words and their prefixes. Prefixes approximate stemming in any language that
uses suffixes, and let word forms unseen in training match related forms.
"""

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, desc, flatten, sort_array

from sproutline.llm.tasks import Batches, split_batches_by_bytes, map_batches, values
from sproutline.scratch import materialize, drop_scratch_tables

# The empty prefix. It matches every word, so its count is the text's word count.
ANY_WORD = "*"

_WORD = re.compile(r"[^\W_]+")
_STEM_LENGTHS = range(4, 9)
_STEM_MARK = "*"
# Critical value of the likelihood-ratio (G) statistic at p = 0.001.
_SIGNIFICANT = 10.83
# Minimum ratio of a candidate's frequency in the positive class to that in the negative class.
_LEAST_LIFT = 3
# Per-text cap on term frequency. Up to this cap, repeated occurrences count as extra evidence.
_MAX_REPEATS = 3
# Factor applied to an example's weight each time one of its terms is selected.
_DISCOUNT = 0.5
_TEXTS_AT_ONCE = 4_096
_BYTES_AT_ONCE = 2 * 2**20
# Maximum term occurrences per collected batch of candidates. Does not affect the selection.
_SIGHTINGS_AT_ONCE = 2**22


class Vocabulary:
    """An ordered list of terms, where each term's id is its index."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}
        self._heads = {term[: min(_STEM_LENGTHS)] for term in terms}

    def count(self, text: str) -> dict[int, int]:
        """Return term counts by term id. ``ANY_WORD`` is included only if another term matches."""
        prefix_length = min(_STEM_LENGTHS)
        prefixes = self._heads
        all_words = tokenize_words(text)
        terms = extract_terms(
            [word for word in all_words if word[:prefix_length] in prefixes]
        )
        counts = dict(
            Counter(self._numbers[term] for term in terms if term in self._numbers)
        )
        if counts and ANY_WORD in self._numbers:
            counts[self._numbers[ANY_WORD]] = len(all_words)
        return counts


def tokenize_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def extract_terms(words: Sequence[str]) -> list[str]:
    stems = [
        word[:n] + _STEM_MARK for n in _STEM_LENGTHS for word in words if len(word) >= n
    ]
    return [*words, *stems]


def select_terms(examples: DataFrame, label_col: str, limit: int) -> Vocabulary:
    """Select at most ``limit`` terms that predict the positive class (``label_col`` is true).

    ``examples`` must be a materialized table of bounded size, with one row per ``doc_id``. Terms
    are counted per class in Spark, and all significant terms become candidates. Candidates are then
    selected greedily, each one down-weighting the examples that contain it. This excludes terms
    that merely co-occur with a predictive term, such as the words of a heavily duplicated text.
    ``ANY_WORD`` is always last.
    """
    n_positive, n_negative = examples.select(
        count_if(label_col), count_if(~col(label_col))
    ).first()
    if not n_positive or not n_negative:
        return Vocabulary([ANY_WORD])
    significant = materialize(
        _find_significant_terms(examples, label_col, n_positive, n_negative), "terms"
    )
    candidates = materialize(
        _with_postings(significant, examples.filter(label_col)), "candidates"
    )
    selected = list(
        itertools.islice(
            _select_terms_greedily(candidates, n_positive, n_negative),
            max(limit - 1, 0),
        )
    )
    drop_scratch_tables(significant, candidates)
    return Vocabulary([*selected, ANY_WORD])


def _select_terms_greedily(
    candidates: DataFrame, n_positive: int, n_negative: int
) -> Iterator[str]:
    """Repeatedly yield the top-scoring candidate and reweight, until none is significant.

    Down-weighting never increases a score, so a batch's best term is the global best as long as it
    beats the batch's original lowest score. After that, all remaining candidates are re-ranked.
    Ties are broken by highest initial score, then by term in ascending order.
    """
    batch_size = max(1, _SIGHTINGS_AT_ONCE // (_MAX_REPEATS * n_positive))
    weights, selected = np.ones(n_positive), []
    while True:
        remaining = candidates.filter(~col("term").isin(selected))
        batch = (
            _rank_candidates(remaining, weights, n_negative).limit(batch_size).toArrow()
        )
        if not len(batch):
            return
        cutoff = pc.min(batch["strength"]).as_py() if len(batch) == batch_size else 0
        batch = batch.sort_by([("first_strength", "descending"), ("term", "ascending")])
        scores = batch["strength"].to_numpy()
        selected_indices = []
        while not selected_indices or scores.max() > cutoff:
            best_index = int(scores.argmax())
            selected_indices.append(best_index)
            selected.append(batch["term"][best_index].as_py())
            yield selected[-1]
            weights[batch["holders"][best_index].values.to_numpy()] *= _DISCOUNT
            scores = _score_candidates(batch, weights, n_negative)
            scores[selected_indices] = 0
        if not cutoff:
            return


def _rank_candidates(
    candidates: DataFrame, weights: np.ndarray, n_negative: int
) -> DataFrame:
    """Return the candidates significant under ``weights``, sorted by descending ``strength``."""

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
            scores = _score_candidates(batch, weights, n_negative)
            yield batch.append_column("strength", pa.array(scores)).filter(scores > 0)

    schema = "term string, outside long, first_strength double, holders array<int>, strength double"
    scored = map_batches(candidates, score_batches, schema)
    return scored.orderBy(desc("strength"), desc("first_strength"), "term")


def _score_candidates(
    batch: pa.Table | pa.RecordBatch, weights: np.ndarray, n_negative: int
) -> np.ndarray:
    """Return each candidate's G statistic under the given example weights.

    The score is 0 unless the term is significant and more frequent in the positive class.
    """
    postings = pc.list_flatten(batch["holders"]).to_numpy()
    term_indices = np.arange(len(batch)).repeat(
        pc.list_value_length(batch["holders"]).to_numpy()
    )
    inside = np.bincount(term_indices, weights[postings], len(batch))
    outside = batch["outside"].to_numpy()
    scores = _g_statistic(inside, outside, len(weights), n_negative, np.log)
    is_overrepresented = inside * n_negative > outside * len(weights)
    return np.where(is_overrepresented & (scores >= _SIGNIFICANT), scores, 0)


def _term_occurrences[T](counts: Mapping[T, int]) -> list[T]:
    """List each term once per occurrence, up to ``_MAX_REPEATS`` times."""
    return [
        term
        for repeat in range(_MAX_REPEATS)
        for term, n in counts.items()
        if n > repeat
    ]


def _find_significant_terms(
    examples: DataFrame, label_col: str, n_positive: int, n_negative: int
) -> DataFrame:
    def count_terms_by_class(batches: Batches) -> Batches:
        rows = values(batches, label_col, "text")
        while True:
            counts = {False: Counter(), True: Counter()}
            for is_positive, text in itertools.islice(rows, _TEXTS_AT_ONCE):
                # Count an empty sentinel term per text, so empty counts always mean end of input.
                counts[is_positive].update(
                    [
                        "",
                        *_term_occurrences(
                            Counter(extract_terms(tokenize_words(text)))
                        ),
                    ]
                )
            if not any(counts.values()):
                return
            for is_positive, term_counts in counts.items():
                n = np.fromiter(term_counts.values(), np.int64)
                terms = pa.array(list(term_counts), pa.string())
                yield pa.record_batch(
                    {"term": terms, "n": n, "inside": n * is_positive}
                )

    inside = col("inside")
    outside = col("outside")
    return (
        map_batches(examples, count_terms_by_class, "term string, n long, inside long")
        .groupBy("term")
        .agg(F.sum("inside").alias("inside"), F.sum(col("n") - inside).alias("outside"))
        .withColumn(
            "strength", _g_statistic(inside, outside, n_positive, n_negative, F.log)
        )
        .filter((col("strength") >= _SIGNIFICANT) & (inside > _MAX_REPEATS))
        .filter(inside * n_negative >= _LEAST_LIFT * outside * n_positive)
        .select("term", "outside", col("strength").alias("first_strength"))
    )


def _with_postings(terms: DataFrame, positives: DataFrame) -> DataFrame:
    """Add ``holders``, a posting list with the example's ``doc_id`` rank for each occurrence."""
    doc_ids = np.sort(positives.select("doc_id").toArrow()["doc_id"].to_numpy())

    def build_postings(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, _BYTES_AT_ONCE):
            postings = defaultdict(list)
            for doc_id, text in values([batch], "doc_id", "text"):
                rank = int(doc_ids.searchsorted(doc_id))
                for term in _term_occurrences(
                    Counter(extract_terms(tokenize_words(text)))
                ):
                    postings[term].append(rank)
            posting_lists = pa.array(list(postings.values()), pa.list_(pa.int32()))
            yield pa.record_batch(
                {
                    "term": pa.array(list(postings), pa.string()),
                    "holders": posting_lists,
                }
            )

    return (
        map_batches(positives, build_postings, "term string, holders array<int>")
        .join(terms, "term")
        .groupBy(*terms.columns)
        .agg(sort_array(flatten(collect_list("holders"))).alias("holders"))
    )


def _g_statistic(inside, outside, n_positive: int, n_negative: int, log):
    """Compute the G statistic of term counts against class sizes, for arrays or columns.

    ``inside`` and ``outside`` are the occurrence counts in the positive and negative classes.
    """
    pooled_rate = (inside + outside + 1e-9) / (n_positive + n_negative)
    classes = ((inside, n_positive), (outside, n_negative))
    return 2 * sum(
        observed * log((observed + 1e-9) / (pooled_rate * n)) for observed, n in classes
    )

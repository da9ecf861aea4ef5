"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping labelling functions vote on every document, and a label model converts their votes into
soft labels. These train a logistic regression model on hashed words and word shapes, which can also
score texts where the labelling functions abstain or disagree.
"""

import functools
import itertools
import math
import operator
import re
import unicodedata
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    greatest,
    length,
    lit,
    log,
    octet_length,
    pmod,
    regexp_count,
    replace,
    size,
    split,
    xxhash64,
)

from sproutline.llm import label_model
from sproutline.llm.documents import decodable, unpack_row, pack_row
from sproutline.llm.expressions import let
from sproutline.llm.label_model import LabellingFunction, LabelModel
from sproutline.llm.tasks import Batches, map_text, sum_vectors, values

THRESHOLD = 0.5
MAX_EXAMPLES = 32_768
N_FEATURES = 2**16

# Minimum ratio denominators, so a single anomaly does not cause a short text to be rejected.
_LEAST_WORDS, _LEAST_CHARACTERS = 20, 120
_EXAMPLES_PER_TASK = 4_096
_EXAMPLES_PER_STEP = 128
_STEPS = 256
_LEARNING_RATE = 1.5
_MOMENTUM = 0.9
_PENALTY = 1e-5

# These patterns exclude common characters first, which is much cheaper than a Unicode lookup.
_UPPERCASE_PATTERN = r"[^\x20-@a-z](?<=\p{Lu})"
_ALL_CAPS_WORD_PATTERN = _UPPERCASE_PATTERN + r"\p{Lu}++(?![\p{L}\p{N}])"
_PUNCTUATION_PATTERN = r"[^ a-z.](?<![\p{L}\s\p{M}\p{N}])"
# Matches symbols other than ordinary sentence punctuation.
_SYMBOL_PATTERN = _PUNCTUATION_PATTERN + r"""(?<![,'"。、，\p{Pd}\p{Pi}\p{Pf}])"""


class _CharClassTable(dict):
    """A ``str.translate`` table mapping uppercase to ``A``, other letters to ``a``, digits to ``0``."""

    def __missing__(self, code_point: int) -> str:
        category = unicodedata.category(chr(code_point))
        char_class = {"L": "a", "M": "a", "N": "0"}.get(category[0], chr(code_point))
        return self.setdefault(code_point, "A" if category == "Lu" else char_class)


_CHAR_CLASS_TABLE = _CharClassTable()


def _word_ratio(pattern: str) -> Callable[[Column], Column]:
    def compute_ratio(text: Column) -> Column:
        n_words = octet_length(text) - octet_length(replace(text, lit(" "))) + 1
        return regexp_count(text, lit(pattern)) / greatest(n_words, lit(_LEAST_WORDS))

    return compute_ratio


def _character_ratio(pattern: str) -> Callable[[Column], Column]:
    def compute_ratio(text: Column) -> Column:
        n_characters = greatest(length(text), lit(_LEAST_CHARACTERS))
        return regexp_count(text, lit(pattern)) / n_characters

    return compute_ratio


def _repetition_score(text: Column) -> Column:
    """Return one minus the smoothed log type-token ratio, which adjusts for text length."""

    def compute_score(words: Column) -> Column:
        n_distinct = size(array_distinct(words))
        return 1 - log(n_distinct + _LEAST_WORDS) / log(size(words) + _LEAST_WORDS)

    return let(split(text, " "), compute_score)


# At least two functions cover each common flaw, so their agreement can be used to estimate accuracy.
LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", "clutter", _character_ratio(_SYMBOL_PATTERN), 0.02, 0.04
    ),
    LabellingFunction(
        "symbol runs",
        "clutter",
        _word_ratio(rf"({_PUNCTUATION_PATTERN})\1+"),
        0.05,
        0.15,
    ),
    LabellingFunction(
        "stray marks",
        "clutter",
        _word_ratio(rf" (?:{_PUNCTUATION_PATTERN})++(?!\S)"),
        0.08,
        0.15,
    ),
    LabellingFunction(
        "capitals", "upper case", _character_ratio(_UPPERCASE_PATTERN), 0.12, 0.25
    ),
    LabellingFunction(
        "shouting", "upper case", _word_ratio(_ALL_CAPS_WORD_PATTERN), 0.15, 0.3
    ),
    LabellingFunction(
        "stutter", "repetition", _word_ratio(r" (\S++)(?= \1(?!\S))"), 0.08, 0.15
    ),
    LabellingFunction(
        "word runs", "repetition", _word_ratio(r" (\S++)(?= \1 \1(?!\S))"), 0.05, 0.1
    ),
    LabellingFunction("monotony", "repetition", _repetition_score, 0.12, 0.16),
)


@dataclass(frozen=True)
class QualityModel:
    """The labelling functions, their fitted label model and the classifier weights."""

    labellers: Sequence[LabellingFunction]
    labels: LabelModel
    weights: np.ndarray

    def weak_label(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good, based only on the labellers' votes."""
        return self.labels.posterior(
            label_model.apply_labelling_functions(self.labellers, text)
        )


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values for hashed words and word shapes.

    Values are square roots of relative frequencies. Feature 0 is the bias term, and feature 1
    measures consecutive repeated words.
    """
    words = text.lower().encode().split()
    shapes = text.translate(_CHAR_CLASS_TABLE).encode().split()
    hashes = np.fromiter(
        itertools.chain(map(zlib.crc32, words), map(_hash_word_shape, shapes)),
        np.uint32,
    )
    indices, counts = np.unique(2 + hashes % (N_FEATURES - 2), return_counts=True)
    counts = np.append([len(words), sum(map(operator.eq, words, words[1:]))], counts)
    return np.append([0, 1], indices), np.sqrt(
        counts / max(len(words), 1), dtype=np.float32
    )


def fit(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on a sample.

    The sample is selected by text hash and deduplicated. Its expected size is at most
    ``max_examples``. Each partition trains its own model, and the weights are averaged.
    """
    patterns, counts = label_model.count_vote_patterns(docs, labellers)
    fitted_label_model = label_model.fit_label_model(
        patterns, counts, [labeller.flaw for labeller in labellers]
    )
    untrained_model = QualityModel(labellers, fitted_label_model, np.zeros(0))

    n_docs = max(int(counts.sum()), 1)
    train_df = (
        docs.select(decodable().alias("text"))
        .filter(pmod(xxhash64("text"), lit(n_docs)) < max_examples)
        .distinct()
        .repartition(math.ceil(min(n_docs, max_examples) / _EXAMPLES_PER_TASK), "text")
        .sortWithinPartitions(xxhash64("text"))
        .select("text", untrained_model.weak_label().alias("target"))
    )
    totals = sum_vectors(train_df, _train_partition, N_FEATURES + 1)
    return QualityModel(labellers, fitted_label_model, totals[:-1] / max(totals[-1], 1))


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``kept`` (``score >= threshold``).

    Null, empty or blank text scores 0. Identical texts get identical scores. No shuffle is required.
    """
    weights = model.weights

    def score(text: str) -> float:
        indices, feature_values = features(text)
        return (
            _sigmoid(weights[indices] @ feature_values) if feature_values.any() else 0.0
        )

    scored_df = docs.select(
        pack_row(), map_text(score, "double", "text").alias("score")
    )
    return unpack_row(
        scored_df.withColumn("kept", col("score") >= threshold), ["score", "kept"]
    )


@functools.lru_cache(maxsize=4_096)
def _hash_word_shape(outline: bytes) -> int:
    """Hash a word shape after collapsing runs: ``Aa,`` for "Hello,", ``AA!!`` for "STOP!!!"."""
    return zlib.crc32(b"shape " + re.sub(rb"(a)+|(.)\2+", rb"\1\2\2", outline))


def _train_partition(batches: Batches) -> np.ndarray:
    """Train logistic regression on one partition's soft labels.

    Returns the weights scaled by the example count, followed by that count, for weighted averaging.
    """
    examples = (
        (*features(text), target) for text, target in values(batches, "text", "target")
    )
    minibatches = [
        (
            np.concatenate(indices),
            np.concatenate(feature_values),
            np.array([*map(len, indices)]),
            targets,
        )
        for indices, feature_values, targets in (
            zip(*minibatch)
            for minibatch in itertools.batched(examples, _EXAMPLES_PER_STEP)
        )
    ]
    n_examples = sum(len(targets) for *_, targets in minibatches)
    step_size = _LEARNING_RATE / max(min(n_examples, _EXAMPLES_PER_STEP), 1)

    weights, velocity = np.zeros((2, N_FEATURES))
    for indices, feature_values, sizes, targets in itertools.islice(
        itertools.cycle(minibatches), _STEPS
    ):
        log_odds = np.add.reduceat(
            weights[indices] * feature_values, sizes.cumsum() - sizes
        )
        errors = (_sigmoid(log_odds) - targets).repeat(sizes)
        gradient = np.bincount(indices, errors * feature_values, N_FEATURES)
        velocity = _MOMENTUM * velocity - step_size * (
            gradient + _PENALTY * len(sizes) * weights
        )
        weights += velocity
    return n_examples * np.append(weights, 1)


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

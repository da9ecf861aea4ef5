"""Weak supervision: estimate the accuracy of labelling functions from their agreement.

A document is either good or has one of several flaws, and each labeller has a per-class accuracy.
A single class for all bad documents would be dominated by the most common flaw, and the labellers
for other flaws would be treated as noise.

Expectation-maximisation estimates the accuracies without ground-truth labels (Dawid and Skene,
1979). It needs only the document count for each vote pattern, so the whole corpus aggregates to a
table of bounded size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, struct, when, zip_with

from sproutline.llm.documents import null_to_empty
from sproutline.llm.expressions import let, total

GOOD, ABSTAIN, BAD = 1, 0, -1
# Bounds the vote patterns collected to the driver: at most 3**n for n labelling functions.
MAX_LABELLING_FUNCTIONS = 12

# Prior pseudo-counts: each labeller is assumed correct about its flaw in 4 of 5 cases.
_PRIOR_RIGHT, _PRIOR_CASES = 4, 5
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabellingFunction:
    """Votes by thresholding a flaw metric. Abstains between the thresholds or on a null metric."""

    name: str
    flaw: str
    measure: Callable[[Column], Column]
    good_below: float
    bad_above: float

    def vote(self, text: Column) -> Column:
        def apply_thresholds(metric: Column) -> Column:
            label = when(metric < self.good_below, GOOD).when(
                metric > self.bad_above, BAD
            )
            return label.otherwise(ABSTAIN)

        return let(self.measure(text), apply_thresholds)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and each labeller's per-class "bad" vote rate (``rejections``).

    Class 0 represents good documents. Each remaining class corresponds to one flaw.
    """

    shares: np.ndarray
    rejections: np.ndarray

    @property
    def good_share(self) -> float:
        return float(self.shares[0])

    @property
    def on_good(self) -> np.ndarray:
        """Each labeller's accuracy on good documents."""
        return 1 - self.rejections[0]

    @property
    def on_bad(self) -> np.ndarray:
        """Each labeller's accuracy on bad documents, weighted across all flaw classes."""
        return np.average(self.rejections[1:], axis=0, weights=self.shares[1:])

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        flaw_params = (
            struct(lit(prior).alias("prior"), array(*map(lit, weights)).alias("table"))
            for prior, weights in zip(*self._log_odds())
        )

        def compute_odds(flaw: Column, pattern: Column) -> Column:
            evidence = zip_with(
                flaw.table, pattern, lambda vote_weights, vote: vote_weights[vote - BAD]
            )
            return exp(flaw.prior + total(evidence, lambda weight: weight))

        return 1 / (
            1
            + let(
                votes,
                lambda pattern: total(
                    array(*flaw_params), lambda f: compute_odds(f, pattern)
                ),
            )
        )

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return self.memberships(patterns)[0]

    def memberships(self, patterns: np.ndarray) -> np.ndarray:
        """Return posterior class probabilities with shape ``(n_classes, n_patterns)``."""
        priors, weights = self._log_odds()
        evidence = weights[:, np.arange(patterns.shape[1]), patterns - BAD].sum(axis=2)
        odds = np.vstack([np.ones(len(patterns)), np.exp(priors[:, None] + evidence)])
        return odds / odds.sum(axis=0)

    def _log_odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each flaw's prior log odds against "good" and per-vote log-likelihood ratios."""
        good_rates = self.rejections[0]
        flaw_rates = self.rejections[1:]
        bad_weights = np.log(flaw_rates / good_rates)
        good_weights = np.log((1 - flaw_rates) / (1 - good_rates))
        weights = np.stack(
            [bad_weights, np.zeros_like(bad_weights), good_weights], axis=2
        )
        return np.log(self.shares[1:] / self.shares[0]), weights


def apply_labelling_functions(
    labellers: Sequence[LabellingFunction], text: Column | str = "text"
) -> Column:
    """Return an array column with each labeller's vote on the text."""
    return array(*(labeller.vote(null_to_empty(text)) for labeller in labellers))


def count_vote_patterns(
    docs: DataFrame, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and the document count for each."""
    if not 1 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"There must be between 1 and {MAX_LABELLING_FUNCTIONS} labellers"
        )
    rows = sorted(docs.groupBy(apply_labelling_functions(labellers)).count().collect())
    patterns = np.array([votes for votes, _ in rows], np.int64).reshape(
        -1, len(labellers)
    )
    return patterns, np.array([n for _, n in rows], float)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, flaws: Sequence[str] | None = None
) -> LabelModel:
    """Fit the model with EM, initially assuming that a single "bad" vote is probably correct.

    ``flaws`` names the flaw that each labeller targets. By default, all target the same flaw.
    """
    target_flaws = np.array(flaws or [""] * patterns.shape[1])
    flaw_mask = np.unique(target_flaws)[:, None] == target_flaws
    should_reject = np.vstack([np.zeros(len(target_flaws), bool), flaw_mask])
    prior_rejections = np.where(
        should_reject, _PRIOR_RIGHT, _PRIOR_CASES - _PRIOR_RIGHT
    )
    rejected = (patterns == BAD).astype(float)
    voted = (patterns != ABSTAIN).astype(float)

    odds = np.vstack([np.full(len(patterns), 0.1), flaw_mask @ rejected.T])
    class_probs = odds / odds.sum(axis=0)
    for _ in range(_MAX_ITERATIONS):
        soft_counts = class_probs * counts
        model = LabelModel(
            (soft_counts.sum(axis=1) + 1) / (counts.sum() + len(soft_counts)),
            (soft_counts @ rejected + prior_rejections)
            / (soft_counts @ voted + _PRIOR_CASES),
        )
        previous_probs = class_probs
        class_probs = model.memberships(patterns)
        if np.allclose(previous_probs, class_probs, rtol=0, atol=1e-9):
            break
    return model

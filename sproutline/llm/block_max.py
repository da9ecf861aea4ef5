"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index.

The indexed vectors are split into blocks, and the index stores each term's maximum weight per
block. These maxima give an upper bound on a query's dot product with any vector in a block. Blocks
are scored in descending order of bound, until no remaining block can improve the top k. (Based on
Ding and Suel, 2011, and Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with
block-max pruning", 2024.)
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 128


class SparseTermVector(NamedTuple):
    """A sparse vector of distinct term ids and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """A block-max inverted index. Bounds are tightest when similar input vectors are adjacent."""

    def __init__(
        self,
        vectors: Sequence[SparseTermVector],
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ):
        rows = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        n_blocks = len(vectors) // block_size + 1
        posting_list_ids = terms * n_blocks + rows // block_size
        order = np.argsort(posting_list_ids, kind="stable")

        self._block_size = block_size
        self._places = (rows % block_size)[order].astype(np.int32)
        self._weights = weights[order]
        self._borders = np.searchsorted(
            posting_list_ids[order], np.arange(n_terms * n_blocks + 1)
        )
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima.reshape(-1), posting_list_ids, weights)

    def nearest(self, query: SparseTermVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of up to ``k`` vectors with the highest positive dot products.

        Results are sorted by descending score, with ties broken by input order.
        """
        # Sum term by term, in the same order as the scores, so rounding cannot violate a bound.
        bounds = np.zeros(self._maxima.shape[1])
        for term, weight in zip(*query):
            bounds += weight * self._maxima[term]

        top_rows = np.empty(0, np.int64)
        top_scores = np.empty(0)
        for block in np.argsort(-bounds, kind="stable")[
            : np.count_nonzero(bounds)
        ].tolist():
            first_row = block * self._block_size
            if len(top_rows) == k and (bounds[block], -first_row) < (
                top_scores[-1],
                -top_rows[-1],
            ):
                break
            scores = self._score_block(query, block)
            candidates = np.flatnonzero(
                scores >= top_scores[-1] if len(top_rows) == k else scores
            )
            if len(candidates):
                top_rows = np.concatenate([top_rows, first_row + candidates])
                top_scores = np.concatenate([top_scores, scores[candidates]])
                top_k = np.lexsort((top_rows, -top_scores))[:k]
                top_rows = top_rows[top_k]
                top_scores = top_scores[top_k]
        return top_rows, top_scores

    def _score_block(self, query: SparseTermVector, block: int) -> np.ndarray:
        posting_list_ids = query.terms * self._maxima.shape[1] + block
        starts = self._borders[posting_list_ids]
        sizes = self._borders[posting_list_ids + 1] - starts
        postings = np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(
            sizes
        )
        products = query.weights.repeat(sizes) * self._weights[postings]
        return np.bincount(self._places[postings], products)

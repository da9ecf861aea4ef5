"""Exact Hamming-distance self-join of 64-bit fingerprints by the generalised pigeonhole principle.

Split the bits into ``m`` parts, each with a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, any two fingerprints within that distance are within the threshold on at least
one part. Each fingerprint can therefore skip parts with many candidates and use a larger search
radius in the others. Correlated bits are grouped together to amplify these selectivity differences.
See Qin et al., "GPH: similarity search in Hamming space" (2018).

A *cell* is a bucket of fingerprints that have, or probe for, the same value under a bitmask.
Oversized cells are split on their remaining varying bits using the same principle. This bounds the
number of fingerprints compared at once without missing any matches.
"""

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
)

from sproutline.llm.tasks import Batches, map_batches, sum_vectors
from sproutline.operators.joins import join_with_salting
from sproutline.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    drop_scratch_tables,
)

FINGERPRINT_BITS = 64
CELL_SIZE = 1_024

# Maximum slice width for the exact histograms used to estimate candidate counts.
_SLICE_BITS = 11
# Cost of one probe (a shuffled row) relative to one candidate comparison.
_PROBE_COST = 8
_BIT_MASKS = np.uint64(1) << np.arange(FINGERPRINT_BITS, dtype=np.uint64)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int,
    n_parts: int | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Tasks emit
    spanning trees instead of all pairs, so the edge count grows linearly with the input. ``n_parts``
    (by default the cheapest for the table's size) and ``cell_size`` affect only performance.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be between 0 and {FINGERPRINT_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    n_fingerprints = fingerprints.count()
    n_parts = n_parts or choose_part_count(n_fingerprints, distance)
    parts = group_correlated_bits(
        _compute_bit_correlations(fingerprints, n_fingerprints), n_parts
    )
    plan = _ProbePlan(
        parts, _compute_slice_histograms(fingerprints, parts), n_fingerprints, distance
    )
    schema = "mask long, value long, fingerprint long, probes boolean"
    entries = map_batches(fingerprints, plan.entries, schema)

    levels, n_oversized = [], None
    while n_oversized != 0:
        level, n_oversized = _materialize_cells(entries, distance, cell_size)
        levels.append(level)
        entries = level.filter("crowded").withColumn(
            "mask", explode(_extend_masks(distance))
        )
    cells = functools.reduce(DataFrame.unionByName, map(_group_by_cell, levels))
    verify = functools.partial(_verify_candidates, distance=distance)
    edges = materialize(map_batches(cells, verify, "a long, b long"), "links")
    drop_scratch_tables(*levels)
    return edges


def choose_part_count(n_fingerprints: int, distance: int) -> int:
    """Return the part count with the lowest estimated cost.

    Fewer parts require more probes, but their longer keys produce fewer random collisions.
    """

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        thresholds = [
            len(range(part, distance + 1, n_parts)) - 1 for part in range(n_parts)
        ]
        n_probes = sum(
            math.comb(width, r)
            for threshold in thresholds
            for r in range(threshold + 1)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(correlations: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Greedily group the most correlated unassigned bits into parts of near-equal size."""
    abs_corr = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for parts_left in range(n_parts, 0, -1):
        size = len(unassigned) // parts_left
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per part and fingerprint using dynamic programming.

    ``costs[part, t + 1, fingerprint]`` is the cost of threshold ``t``, from -1 to the distance.
    Each threshold uses ``t + 1`` units of a ``distance + 1`` budget that must be fully allocated.
    """
    n_parts, n_choices, n_fingerprints = costs.shape
    min_costs, choices = costs[0], {}
    for part in range(1, n_parts):
        totals = [
            costs[part, : units + 1] + min_costs[units::-1]
            for units in range(n_choices)
        ]
        choices[part] = np.array([total.argmin(axis=0) for total in totals])
        min_costs = np.array([total.min(axis=0) for total in totals])

    units = np.zeros((n_parts, n_fingerprints), np.int64)
    units[0] = n_choices - 1
    for part in range(n_parts - 1, 0, -1):
        units[part] = choices[part][units[0], np.arange(n_fingerprints)]
        units[0] -= units[part]
    return units - 1


@dataclass(frozen=True)
class _ProbePlan:
    """Statistics each task needs to choose thresholds; about 100 kB regardless of input size."""

    parts: list[np.ndarray]
    histograms: list[np.ndarray]
    n_fingerprints: int
    distance: int

    def entries(self, batches: Batches) -> Batches:
        """Yield each fingerprint's index entry and probe entries for every part."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            costs = np.array(
                [
                    self._costs(_unpack_bits(batch), part)
                    for part in range(len(self.parts))
                ]
            )
            for part, thresholds in zip(self.parts, allocate_thresholds(costs)):
                for radius in range(thresholds.max(initial=0) + 1):
                    is_probe = thresholds >= radius
                    should_emit = is_probe | (radius == 0)
                    for flipped_bits in itertools.combinations(part, radius):
                        yield pa.record_batch(
                            {
                                "mask": np.full(
                                    should_emit.sum(), _build_bitmask(part)
                                ),
                                "value": fingerprints[should_emit]
                                ^ _build_bitmask(flipped_bits),
                                "fingerprint": fingerprints[should_emit],
                                "probes": is_probe[should_emit],
                            }
                        )

    def _costs(self, bits: np.ndarray, part: int) -> np.ndarray:
        """Estimate candidate and probe cost per threshold, assuming independent slices."""
        radii = range(self.distance + 1)
        expected = np.zeros((len(radii), len(bits)))
        expected[0] = self.n_fingerprints
        for positions, histogram in zip(
            _split_into_slices(self.parts[part]), self.histograms[part]
        ):
            probs = (
                _counts_by_distance(histogram, len(positions), radii)
                / self.n_fingerprints
            )
            probs = probs[:, _slice_values(bits, positions)]
            expected = np.array(
                [(expected[: r + 1] * probs[r::-1]).sum(axis=0) for r in radii]
            )
        probe_counts = np.array([[math.comb(len(self.parts[part]), r)] for r in radii])
        return np.cumulative_sum(
            expected + _PROBE_COST * probe_counts, axis=0, include_initial=True
        )


def _counts_by_distance(histogram: np.ndarray, n_bits: int, radii: range) -> np.ndarray:
    """Count the fingerprints at each exact Hamming distance from each slice value."""
    counts = np.zeros((len(radii), 2**n_bits))
    counts[0] = histogram[: 2**n_bits]
    for bit in range(n_bits):
        counts[1:] += counts[:-1, np.arange(2**n_bits) ^ (1 << bit)]
    return counts


def _compute_bit_correlations(
    fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    def sum_bit_products(batches: Batches) -> np.ndarray:
        return sum(
            bits.T @ bits
            for bits in (_unpack_bits(batch).astype(float) for batch in batches)
        )

    joint_probs = sum_vectors(
        fingerprints, sum_bit_products, FINGERPRINT_BITS**2
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(n_fingerprints, 1)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(covariances.diagonal().clip(min=1e-12))
    return covariances / np.outer(std_devs, std_devs)


def _compute_slice_histograms(
    fingerprints: DataFrame, parts: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute a histogram of fingerprint values for every slice of every part."""
    slices = [positions for part in parts for positions in _split_into_slices(part)]

    def count_slice_values(batches: Batches) -> np.ndarray:
        histograms = np.zeros((len(slices), 2**_SLICE_BITS))
        for bits in map(_unpack_bits, batches):
            for histogram, positions in zip(histograms, slices):
                histogram += np.bincount(
                    _slice_values(bits, positions), minlength=len(histogram)
                )
        return histograms

    histograms = sum_vectors(
        fingerprints, count_slice_values, len(slices) * 2**_SLICE_BITS
    )
    boundaries = np.cumsum([len(_split_into_slices(part)) for part in parts])
    return np.split(histograms.reshape(len(slices), -1), boundaries[:-1])


def _materialize_cells(
    entries: DataFrame, distance: int, cell_size: int
) -> tuple[DataFrame, int]:
    """Materialize entries whose cells can produce an edge, and count those flagged ``crowded``.

    A cell with at most ``distance`` varying bits cannot be split, but its number of distinct
    entries is already bounded.
    """
    keyed_df = entries.selectExpr(
        "mask", "mask & value as key", "value", "fingerprint", "probes"
    )
    cells, metrics = materialize_with_metrics(
        keyed_df.groupBy("mask", "key")
        .agg(
            count("*").alias("n"),
            expr("bit_or(value) ^ bit_and(value)").alias("varying"),
            expr("any(probes) and any(value = fingerprint)").alias("meets"),
        )
        .filter("n > 1 and meets"),
        "cells",
        n=coalesce(F.sum("n"), lit(0)),
    )
    needs_split = (col("n") > cell_size) & (bit_count("varying") > distance)
    joined_df = join_with_salting(
        keyed_df, cells, ["mask", "key"], ["fingerprint"], "inner", metrics["n"]
    )
    result = materialize_with_count(
        joined_df.withColumn("crowded", needs_split), "entries", where="crowded"
    )
    drop_scratch_tables(cells)
    return result


def _extend_masks(distance: int) -> Column:
    """Build ``distance + 1`` extended masks by assigning a cell's varying bits round-robin.

    Any pair within ``distance`` matches on at least one of these groups of bits.
    """
    bit_masks = lit(_BIT_MASKS.view(np.int64))
    varying_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def extend_mask(group: Column) -> Column:
        group_bits = F.filter(
            varying_bits, lambda _, index: index % (distance + 1) == group
        )
        return aggregate(group_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(distance)), extend_mask)


def _group_by_cell(level: DataFrame) -> DataFrame:
    entries = collect_set(struct("fingerprint", "value", "probes")).alias("entries")
    cells = level.filter("not crowded").groupBy("mask", "key").agg(entries)
    return cells.select("entries.fingerprint", "entries.value", "entries.probes")


def _verify_candidates(batches: Batches, distance: int) -> Batches:
    """Compare each cell's probing and indexed fingerprints on all 64 bits and yield edges."""
    for cells in batches:
        forests = []
        for cell in zip(*cells.columns):
            fingerprints, values, is_probe = (
                items.values.to_numpy(zero_copy_only=False) for items in cell
            )
            probing = fingerprints[is_probe]
            indexed = fingerprints[values == fingerprints]
            hamming_distances = np.bitwise_count(
                (probing[:, None] ^ indexed).view(np.uint64)
            )
            i, j = np.nonzero((hamming_distances > 0) & (hamming_distances <= distance))
            if len(i):
                forests.append(_spanning_forest(np.array([probing[i], indexed[j]])))
        if forests:
            yield pa.record_batch(
                list(_spanning_forest(np.hstack(forests))), names=["a", "b"]
            )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge per non-root node, to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    raw_bytes = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def _build_bitmask(positions) -> np.int64:
    return np.bitwise_or.reduce(_BIT_MASKS[list(positions)]).view(np.int64)


def _split_into_slices(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / _SLICE_BITS))


def _slice_values(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))

"""Test SimHash and the pigeonhole search against brute force on synthetic data."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from sproutline.llm import pigeonhole, queries, simhash
from tests.compare import sort_rows, rows
from tests.factory import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = [(a, b) for a, b in edges if labels[a] != labels[b]]
        for a, b in changed:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(fingerprints, distance):
    pairs = itertools.combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= distance
    ]


def make_edge_case_fingerprints():
    """Generate random values, chains, a dense cluster, and many sharing a third of their bits."""
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(300)] + [
        rng.getrandbits(42) for _ in range(500)
    ]
    values += [flip_random_bits(values[0], rng.randint(2, 5)) for _ in range(400)]
    for _ in range(600):
        values.append(flip_random_bits(rng.choice(values), rng.randint(1, 4)))
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize(
    "text", [text or "" for _, text in EDGE_CASE_ROWS], ids=range(len(EDGE_CASE_ROWS))
)
def test_simhash_matches_reference_implementation(text):
    for variant in (text, f"A\x0bÉ\xa0b\x1c {text}"):
        assert simhash.simhash(variant) % 2**64 == reference_simhash(variant)


@pytest.mark.parametrize(
    ("distance", "n_parts", "cell_size"),
    [(2, 3, 100), (2, 2, 1024), (1, 1, 1024), (3, 5, 300)],
)
def test_pigeonhole_components_match_brute_force(spark, distance, n_parts, cell_size):
    values = make_edge_case_fingerprints()
    fingerprints_df = make_df(spark, zip(values), "fingerprint long")
    edges = rows(
        pigeonhole.find_near_duplicate_edges(
            fingerprints_df, distance, n_parts, cell_size
        )
    )
    expected = find_near_duplicate_pairs(dict(zip(values, values)), distance)
    assert reference_component_labels(values, edges) == reference_component_labels(
        values, expected
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    marginal_costs = np.random.default_rng(0).exponential(size=(3, 4, 200)) ** 4
    costs = np.cumulative_sum(marginal_costs, axis=1, include_initial=True)
    thresholds = pigeonhole.allocate_thresholds(costs)
    feasible = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for i, actual in enumerate(thresholds.T):
        optimal = min(feasible, key=lambda t: costs[range(3), np.add(t, 1), i].sum())
        assert tuple(actual) == optimal
    assert thresholds.min() == -1


def test_correlated_bits_are_grouped_together():
    group_ids = np.arange(64) % 4
    parts = pigeonhole.group_correlated_bits(
        -0.8 * (group_ids[:, None] == group_ids), 4
    )
    assert sorted(sorted(part) for part in parts) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


def test_part_count_decreases_with_corpus_size():
    assert [pigeonhole.choose_part_count(10**power, 2) for power in (6, 10, 14)] == [
        3,
        2,
        1,
    ]


def test_sample_components_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    labels = reference_component_labels(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", label, n == label) for n, label in labels.items()
    ]
    assert rows(queries.simhash_components(spark, sample_dir)) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component_for_edge_cases(spark, odd_docs):
    long_text = generate_text(random.Random(0), 20_000)
    near_duplicates_df = make_df(
        spark, [(8, long_text), (7, f"{long_text} more")], "doc_id long, text string"
    )
    groups_df = simhash.find_near_duplicate_groups(
        odd_docs.unionByName(near_duplicates_df, allowMissingColumns=True)
    )
    assert rows(groups_df, "doc_id", "component_id", "kept") == sort_rows(
        [
            *[(doc_id, 1, doc_id == 1) for doc_id in (None, 1, 2, 3)],
            *[
                (5, 5, True),
                (5, 5, False),
                (None, 5, False),
                (7, 7, True),
                (8, 7, False),
            ],
            *[(doc_id, doc_id, True) for doc_id in (4, 5, -(2**62), 2**62 + 1)],
        ]
    )

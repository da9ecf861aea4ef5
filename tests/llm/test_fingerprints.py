"""Test phrase fingerprints against exact Jaccard similarity. Texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import array, lit

from sproutline.llm.fingerprints import (
    add_fingerprints,
    compare_texts,
    likeness,
    fingerprint_similarity,
    extract_lz_phrases,
    signature,
)
from tests.compare import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def jaccard(left, right):
    return len(extract_lz_phrases(left) & extract_lz_phrases(right)) / len(
        extract_lz_phrases(left) | extract_lz_phrases(right)
    )


def test_extracts_shortest_unseen_phrases():
    assert extract_lz_phrases("aababcéabab") == {"a", "ab", "abc", "é", "aba", "b"}
    assert extract_lz_phrases("aaaa") == {"a", "aa"}


def test_similarity_is_exact_for_short_texts():
    left = "the quick brown fox"
    right = "the quick red fox"
    assert likeness(signature(left), signature(right)) == jaccard(left, right)


@pytest.mark.parametrize("shared", [0, 0.3, 0.7, 1])
def test_signatures_approximate_jaccard_for_long_texts(shared):
    left, right = (generate_text(random.Random(seed), 5000) for seed in (0, 1))
    prefix_length = int(shared * len(left))
    mixed = left[:prefix_length] + right[prefix_length : len(left)]
    estimate = likeness(signature(left), signature(mixed))
    assert estimate == pytest.approx(jaccard(left, mixed), abs=0.08)


def test_suffix_of_long_text_affects_signature():
    prefix = generate_text(random.Random(0), 20_000)
    assert signature(prefix) != signature(prefix + prefix.upper())


def test_fingerprints_edge_case_and_empty_input(odd_docs, no_docs):
    expected = sort_rows(
        (doc_id, signature(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows(add_fingerprints(odd_docs), "doc_id", "fingerprint") == expected
    assert rows(add_fingerprints(no_docs), "fingerprint") == []


def test_compares_precomputed_fingerprints(odd_docs):
    null_fingerprint = lit(None).cast("binary")
    similarities = [
        fingerprint_similarity("fingerprint", other)
        for other in ("fingerprint", null_fingerprint)
    ]
    actual = rows(add_fingerprints(odd_docs), array(*similarities))
    assert actual == sort_rows(
        ([1.0, 0.0 if text else 1.0],) for _, text in EDGE_CASE_ROWS
    )


def test_null_text_matches_only_null_or_empty_text(odd_docs):
    with_null_df = odd_docs.withColumn("other", lit(None).cast("string"))
    actual = rows(
        compare_texts(with_null_df, ["text", "other"]), "text", "compared.likeness"
    )
    assert actual == sort_rows(
        (text, [1.0, 0.0 if text else 1.0]) for _, text in EDGE_CASE_ROWS
    )

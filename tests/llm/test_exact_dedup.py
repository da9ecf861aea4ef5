"""Test radix-partitioned deduplication against grouping by full text. Texts are synthetic."""

import random
from collections import defaultdict

from sproutline.llm import exact_dedup
from tests.compare import sort_rows, rows
from tests.llm.corpus import documents

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    return sort_rows(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_distinguishes_texts_that_differ_at_any_radix_depth(spark):
    """Use lengths on both sides of the first three radix digit boundaries."""
    lengths = [
        length + delta for length in (1, 64, 2112, 67_648) for delta in (-1, 0, 1)
    ]
    texts = [
        "x" * length + suffix
        for length in lengths
        for suffix in ("", "", "é", "è", "\0")
    ]
    texts += [
        f"{text[:5]} \t\n\x0b\x0c\r{text[5:]}"
        for text in random.Random(0).sample(texts, 20)
    ]
    texts += ["x\xa0", "x\x1c"]
    assert rows(
        exact_dedup.mark_duplicates(documents(spark, texts)), *RESULT_COLUMNS
    ) == brute_force_dedup(texts)


def test_whitespace_is_significant_when_ignore_is_empty(spark):
    marked_df = exact_dedup.mark_duplicates(
        documents(spark, ["a b", "ab", "a b"]), ignore=""
    )
    assert rows(marked_df, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]


def test_keeps_one_row_per_group_for_edge_case_rows(odd_docs):
    assert rows(exact_dedup.mark_duplicates(odd_docs), *RESULT_COLUMNS) == sort_rows(
        [
            *[(doc_id, 3, 4, doc_id == 3) for doc_id in (None, 1, 2, 3)],
            *[(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False)],
            *[(doc_id, doc_id, 1, True) for doc_id in (4, 5, -(2**62), 2**62 + 1)],
        ]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(exact_dedup.mark_duplicates(no_docs), *RESULT_COLUMNS) == []

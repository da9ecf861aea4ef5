"""Test tree-reduction BPE against a sequential encoder. Edge-case texts are synthetic."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sproutline.llm import bpe, queries
from tests.compare import sort_rows, rows
from tests.factory import make_df
from tests.llm.corpus import EDGE_CASE_ROWS

FRAGMENTS = [
    *"ab e'st \n\t\r0189.=-é数😀\xa0\x1c\x85",
    "the",
    "tion",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


def make_reference_encoding(ranks):
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return make_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def ranks_path():
    return queries.resolve_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    path = queries.resolve_tokenizer_path(request.param)
    return bpe.load(path), load_reference_encoding(path)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, st.integers(1, 30))
def test_encoding_is_independent_of_leaf_size(encoders, text, leaf_size):
    encoder, reference = encoders
    ids = encoder.encode(text, leaf_size).tolist()
    assert ids == reference.encode_ordinary(text)
    assert encoder.decode(ids, leaf_size) == text.encode()


@pytest.mark.parametrize("unit", ["a", "ab", "-", " ", "\n", "0", "数"])
def test_handles_long_range_merges_across_chunk_boundaries(encoders, unit):
    encoder, reference = encoders
    text = f"x{unit * 3001}y"
    assert encoder.encode(text, leaf_size=7).tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_handles_vocabularies_with_unreachable_tokens_and_shuffled_ranks(seed):
    rng = random.Random(seed)
    merged = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)})
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged, len(merged))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = "".join(rng.choices("ab ", [10, 10, 1], k=2000))
    expected = make_reference_encoding(ranks).encode_ordinary(text)
    assert bpe.ByteBpe(ranks).encode(text, leaf_size=1 + seed).tolist() == expected


def test_sample_round_trip_matches_reference(
    spark, sample_dir, sample_texts, ranks_path
):
    reference = load_reference_encoding(ranks_path)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array(reference.encode_ordinary(text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == sort_rows(expected)


def test_round_trips_edge_case_and_empty_input(odd_docs, no_docs, ranks_path):
    expected = sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(odd_docs, ranks_path), ranks_path
    )
    assert rows(decoded_df, "doc_id", "decoded") == expected
    assert (
        rows(bpe.round_trip_documents(odd_docs, ranks_path), "doc_id", "decoded")
        == expected
    )
    assert rows(bpe.round_trip_documents(no_docs, ranks_path), "ids") == []


def test_invalid_token_ids_decode_to_null(spark, ranks_path):
    ids_df = make_df(spark, [(None,), (b"\x01",), (b"\xff" * 4,), (b"",)], "ids binary")
    assert rows(bpe.decode_documents(ids_df, ranks_path), "decoded") == [
        (None,)
    ] * 3 + [(b"",)]

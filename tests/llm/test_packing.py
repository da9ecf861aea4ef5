"""Test packing against the sum-of-squares rule and reference token IDs. Edge cases are synthetic."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sproutline.llm import packing, queries, token_ids
from tests.compare import sort_rows, rows
from tests.factory import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.llm.test_bpe import TEXTS


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path("byte_bpe_50k.json")


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = queries.resolve_tokenizer_path(request.param)
    return token_ids.load(path), load_reference_encoder(path)


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, reference_encode = encoders
    actual = word_encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids.tolist() for ids in actual] == list(map(reference_encode, texts))


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimizes_sum_of_squares(seed):
    def sum_of_squares(gaps):
        return sum(n * n for gap, n in Counter(gaps.values()).items() if gap)

    lengths = np.random.default_rng(seed).integers(1, 13, 300)
    assigned_bins, _ = packing.pack_sum_of_squares(lengths, 12, open_freely=True)
    gaps = {}
    for index, (length, assigned_bin) in enumerate(zip(lengths, assigned_bins)):
        candidates = {
            bin_id: gap for bin_id, gap in {**gaps, index: 12}.items() if gap >= length
        }
        costs = {
            bin_id: sum_of_squares({**gaps, bin_id: gap - length})
            for bin_id, gap in candidates.items()
        }
        assert costs[assigned_bin] == min(costs.values())
        gaps[assigned_bin] = candidates[assigned_bin] - length


def test_sample_is_split_correctly_and_packed_near_optimally(
    spark, sample_dir, sample_texts, tokenizer_path
):
    encode = load_reference_encoder(tokenizer_path)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array([*encode(text), 2], "<u4")
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )

    packed_df = queries.packed_sequences(spark, sample_dir)

    assert rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 1024 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 1024
    )


def test_packs_skewed_piece_lengths_across_many_pools(spark):
    pieces_df = spark.range(6000).selectExpr(
        "7 as doc_id", "if(id < 2000, 10, id % 64 + 1) as length"
    )
    lengths = sequence_lengths(packing.pack_pieces(pieces_df, 64, pool_pieces=500))
    assert [(sum(lengths),)] == rows(pieces_df.groupBy().sum("length"))
    assert max(lengths) == 64 and len(lengths) <= 1.03 * sum(lengths) / 64


def test_document_at_exact_capacity_is_not_split(spark, tokenizer_path):
    pieces_df = packing.tokenize_and_split(
        documents(spark, [" a" * 3, " a" * 4]), tokenizer_path, 4, 2
    )
    assert rows(pieces_df.drop("ids")) == [(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4)]


def test_assembled_sequences_preserve_edge_case_tokens(odd_docs, tokenizer_path):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(odd_docs, tokenizer_path, 512, 2), 512
    )
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    pieces = rows(
        packed_df, "doc_id", "piece", "ids", "sequence_id", "offset", "length"
    )
    for *_, ids, sequence_id, offset, length in pieces:
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids
    encode = load_reference_encoder(tokenizer_path)
    expected = itertools.chain.from_iterable(
        [*encode(text or ""), 2] for _, text in EDGE_CASE_ROWS
    )
    assert Counter(
        np.frombuffer(b"".join(sequences.values()), "<u4").tolist()
    ) == Counter(expected)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(make_df(spark, [(length,)], "length int"), 8)


def test_empty_input_returns_no_sequences(no_docs):
    assert sequence_lengths(queries.build_packing_plan(no_docs)) == []

"""Test the pipeline on a synthetic corpus with insults, exact and near duplicates, and a secret."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from sproutline.llm import packing, queries
from sproutline.scratch import materialize
from tests.compare import rows
from tests.factory import make_df
from tests.llm.corpus import documents, add_insults, generate_text
from tests.llm.test_packing import load_reference_encoder, sequence_lengths


def write_dataset(folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(docs.sparkSession, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = [generate_text(rng, 200) for _ in range(300)] + [generate_text(rng, 20_000)]
    texts[:50] = [add_insults(rng, text) for text in texts[:50]]
    texts += [
        f"{texts[300]} more",
        texts[60],
        f" {texts[61]}",
        "Use passwd=not-a-real-one here",
    ]
    labels = [(n, int(n < 50)) for n in range(10, 250)]

    packed_df = corpus_pipeline.run(
        spark, write_dataset(tmp_path, documents(spark, texts), labels)
    )

    assert {doc_id for (doc_id,) in rows(packed_df, "doc_id")} == set(
        range(50, 305)
    ) - {61, 301, 302}
    masked_ids = load_reference_encoder(
        queries.resolve_tokenizer_path("byte_bpe_50k.json")
    )("Use [SECRET] here")
    checksum = zlib.crc32(np.array([*masked_ids, 2], "<u4"))
    assert rows(packed_df.filter("doc_id = 304"), "ids_crc32") == [(checksum,)]
    assert max(sequence_lengths(packed_df)) == 1024


def test_sequences_can_be_assembled_from_pipeline_output_alone(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(rng, n_words) for n_words in (10, 40, 90, 1500)]
    # The credential is synthetic.
    docs = documents(
        spark, [f"Use passwd=not-a-real-one here. {text}" for text in texts]
    )

    packed_df = corpus_pipeline.run(spark, write_dataset(tmp_path, docs, []))

    assembled = packing.assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    rebuilt_ids = [[] for _ in texts]
    for row in packed_df.orderBy("start").collect():
        rebuilt_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    encode = load_reference_encoder(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    assert rebuilt_ids == [[*encode(f"Use [SECRET] here. {text}"), 2] for text in texts]
    assert sum(map(len, sequences.values())) == sum(map(len, rebuilt_ids))


@pytest.mark.parametrize(
    ("corpus", "sizes"), [("odd_docs", [11, 6, 6, 6]), ("no_docs", [0] * 4)]
)
def test_every_stage_handles_edge_case_and_empty_input(
    request, spark, tmp_path, corpus, sizes
):
    docs = request.getfixturevalue(corpus)
    data_dir = write_dataset(tmp_path, docs, [])
    input_rows = set(rows(docs))
    input_dtypes = docs.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), size in zip(filters, sizes, strict=True):
        docs = materialize(stage(spark, docs, data_dir), name)
        output_rows = rows(docs)
        assert (
            docs.dtypes == input_dtypes
            and len(output_rows) == size
            and set(output_rows) <= input_rows
        )
    assert rows(pack(spark, docs, data_dir).filter("piece = 0"), "doc_id") == rows(
        docs, "doc_id"
    )


def test_masking_updates_length_column(spark):
    texts = [f"{'f0' * 20} é", "plain", None]
    docs = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))
    masked_df = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked_df.dtypes == docs.dtypes
    assert rows(masked_df) == [(0, "[SECRET] é", 10), (1, "plain", 5), (2, None, None)]

"""Queries that run each operator on a full dataset table with production parameters.

A dataset is a directory containing the Parquet tables ``documents``, ``labels`` and ``pages``.
Large outputs are reported as digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    to_json,
    transform,
)

from sproutline.llm import (
    bpe,
    exact_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)
from sproutline.llm.documents import TOKEN_ID_DTYPE
from sproutline.scratch import new_scratch_path

MAX_SEQUENCE_LENGTH = 1_024
EOS_TOKEN_ID = 2
N_SHARDS = 64


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of document IDs whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~is_held_out())


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the :func:`build_packing_plan` rows plus the ``ids`` needed to assemble sequences."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, MAX_SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), MAX_SEQUENCE_LENGTH
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence, offset and token ID checksum for each document piece."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, MAX_SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df, MAX_SEQUENCE_LENGTH)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document piece to a sequence of at most 1,024 tokens."""
    return build_packing_plan(_load_texts(spark, data_dir), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score with supporting terms and labelled examples."""
    docs = _load_texts(spark, data_dir)
    scored_df = toxicity.score_documents(
        docs, toxicity.fit(docs, load_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        array_join("terms", " ").alias("terms"),
        to_json("evidence").alias("evidence"),
    )


def shard_placement(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document to a slot and shard by its ID."""
    return sharding.assign_shards(table(spark, data_dir, "documents"), range(n_shards))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back by URL and summarise each record."""
    pages = table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "web-archive")
    warc.write_archive(pages, archive_dir)
    return warc.read_captures(pages.select(warc.target_url()), archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    base_kinds = list(secret_scan.BASE_RULES)
    return secret_scan.find_secrets(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and ``kept`` flag."""
    docs = _load_texts(spark, data_dir)
    return quality.score_documents(docs, quality.fit(docs)).select(
        "doc_id", "score", "kept"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_load_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return bpe.round_trip_documents(_load_texts(spark, data_dir), ranks_path).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    marked_df = exact_dedup.mark_duplicates(_load_texts(spark, data_dir))
    digest = sha2(exact_dedup.normalize_text(), 256).alias("text_sha256")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")

"""Five-stage pipeline that turns raw documents into packed token sequences for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the dataset directory. All stages except the last preserve arbitrary input columns
and return no rows for empty input. Null text is treated as empty throughout.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from sproutline.llm import exact_dedup, queries, secret_scan, simhash, toxicity
from sproutline.scratch import materialize_and_cleanup, drop_scratch_tables
from sproutline.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours.

    Runs first so that all labelled documents are still available for training. Duplicate rows get
    the same prediction. If there are no toxic examples, all documents are kept.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, queries.load_training_labels(spark, sf_dir))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the lowest id."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for masked texts. No rows are dropped."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    new_length = when(col("text").contains(secret_scan.MASK), length("text"))
    return masked.withColumn("n_chars", coalesce(new_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences. Return one row per piece.

    Each piece includes its token ``ids`` because the masked source text is not retained. This lets
    ``packing.assemble_sequences`` build the training sequences from this output alone.
    """
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    scratch_tables = []
    for name, stage in STAGES:
        docs = materialize_and_cleanup(partial(stage, spark, docs, sf_dir), name)
        drop_scratch_tables(*scratch_tables)
        scratch_tables = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder to write the packed pieces to, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("sproutline corpus pipeline"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

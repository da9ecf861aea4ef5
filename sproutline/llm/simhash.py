"""SimHash near-duplicate detection: documents within a small Hamming distance are linked.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs one entry.
"""

import functools
import itertools
import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from sproutline.llm.documents import id_sort_key_nulls_last, pack_row
from sproutline.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_edges
from sproutline.llm.tasks import map_text
from sproutline.operators.graphs import connected_components
from sproutline.operators.joins import join_with_salting
from sproutline.scratch import materialize, materialize_with_count, drop_scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
# Matches about 1 MB of text, ending on a word boundary. Limits how many words are held in memory.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's fingerprint as a signed integer: bits set in over half its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. A text with too few words forms a single shingle, and one with no words has fingerprint 0.
    """
    bit_counts, n_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text.encode().lower()):
        words += chunk[0].split()
        bits = _hash_shingles_to_bits(
            zip(*(words[shift:] for shift in range(shingle_words)))
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
        words = words[len(bits) :]
    if words and not n_shingles:
        bit_counts = _hash_shingles_to_bits([words])[0]
        n_shingles = 1
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: ``doc_id, fingerprint, component_id, kept``.

    ``component_id`` is the smallest id reachable through edges with a Hamming distance of at most
    ``max_distance``; null ids sort last. Exactly one row per component is kept, even if that id is
    duplicated. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    """
    texts = docs.select(struct("doc_id").alias("row"), "text")
    marked = _mark_near_duplicates(texts, shingle_words, max_distance)
    return marked.select("row.doc_id", "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns unchanged."""
    marked = _mark_near_duplicates(
        docs.select(pack_row(), "text"), shingle_words, max_distance
    )
    return marked.filter("kept").select("row.*")


def _mark_near_duplicates(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = map_text(
        functools.partial(simhash, shingle_words=shingle_words), "long", "text"
    )
    row_id = monotonically_increasing_id()
    hashed_docs, n_rows = materialize_with_count(
        texts.select("row", fingerprint.alias("fingerprint"), row_id.alias("serial")),
        "simhashes",
    )
    sort_key = struct(*id_sort_key_nulls_last(col("row.doc_id")), "serial").alias(
        "keeper"
    )
    unique_hashes = _select_representatives(
        hashed_docs.select("fingerprint", lit(1).alias("n"), sort_key), "fingerprint"
    )
    edges = find_near_duplicate_edges(unique_hashes, max_distance)
    labels = connected_components(edges)
    labelled = (
        unique_hashes.join(
            labels.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("n > 1 or component is not null")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    components = _select_representatives(labelled, "component")
    members = labelled.selectExpr("fingerprint", "component", "n as copies")
    joined = join_with_salting(
        members, components, ["component"], ["fingerprint"], "inner", n_rows
    )
    representatives = materialize(
        joined.selectExpr("fingerprint", "copies as n", "keeper"), "keepers"
    )
    drop_scratch_tables(unique_hashes, edges, labels, components)

    return join_with_salting(
        hashed_docs, representatives, ["fingerprint"], ["serial"], "left", n_rows
    ).selectExpr(
        "row",
        "fingerprint",
        "if(keeper is null, row.doc_id, keeper.doc_id) as component_id",
        "keeper is null or keeper.serial = serial as kept",
    )


def _select_representatives(df: DataFrame, key: str) -> DataFrame:
    totals = df.groupBy(key).agg(F.sum("n").alias("n"), F.min("keeper").alias("keeper"))
    return materialize(totals, f"{key}s")


def _hash_shingles_to_bits(shingles) -> np.ndarray:
    """Hash the shingles into a bit matrix with one row per shingle."""
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8)
    return np.unpackbits(hash_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)

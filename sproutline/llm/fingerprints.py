"""Lempel-Ziv fingerprints for estimating compression-based text similarity.

Each text is parsed into LZ78 phrases, where a phrase is the shortest run of characters not yet in
the dictionary. The fingerprint is a bottom-k MinHash signature of the phrase set, so two
fingerprints estimate the Jaccard similarity of their sets. No shuffle is required. See Raff and
Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance" (2017).
"""

import functools
from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame

from sproutline.llm.documents import unpack_row, pack_row
from sproutline.llm.tasks import map_text, map_values

# Keeps the standard error of the similarity estimate at or below 0.032.
SIGNATURE_SIZE = 256

_HASH_DTYPE = np.dtype(">u4")
# Texts often recur in nearby rows, either as comparison targets or as duplicates.
_TEXT_CACHE_SIZE = 16


def extract_lz_phrases(text: str) -> set[str]:
    """Return the set of LZ78 phrases. An incomplete trailing phrase is already in the set."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def signature(text: str, size: int = SIGNATURE_SIZE) -> bytes:
    """Return the ``size`` smallest phrase hashes in ascending order, packed as four bytes each."""
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, extract_lz_phrases(text))),
        np.uint32,
    )
    return _bottom_k_hashes(hashes, size)[0].astype(_HASH_DTYPE).tobytes()


def likeness(left: bytes, right: bytes, size: int = SIGNATURE_SIZE) -> float:
    """Estimate Jaccard similarity as the fraction of the union's bottom-k hashes found in both."""
    _, counts = _bottom_k_hashes(
        np.frombuffer(left + right, _HASH_DTYPE).astype(np.uint32), size
    )
    return np.count_nonzero(counts == 2) / len(counts) if len(counts) else 1.0


def add_fingerprints(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a binary ``fingerprint`` column.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint.
    """
    fingerprint = map_text(functools.partial(signature, size=size), "binary", "text")
    return docs.withColumn("fingerprint", fingerprint)


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the similarity of two fingerprint columns, treating nulls as empty fingerprints."""
    return map_values(
        lambda a, b: likeness(a or b"", b or b"", size), "double", left, right
    )


def compare_texts(
    docs: DataFrame, other_cols: Sequence[str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Fingerprint each document's text and compare it with other text columns in the same row.

    Adds ``fingerprint`` and ``compared``, an array holding the ``fingerprint`` and similarity
    (``likeness``) of each of ``other_cols``, in order. Nulls are treated as empty. An empty text
    has similarity 1 to another empty text and 0 to any non-empty text.
    """
    cache: dict[str, bytes] = {}

    def get_cached_signature(text: str) -> bytes:
        if text not in cache:
            if len(cache) == _TEXT_CACHE_SIZE:
                del cache[next(iter(cache))]
            cache[text] = signature(text, size)
        return cache[text]

    def compare(*texts: str) -> tuple:
        doc_signature, *other_signatures = map(get_cached_signature, texts)
        return doc_signature, [
            (other, likeness(doc_signature, other, size)) for other in other_signatures
        ]

    result_schema = "fingerprint binary, compared array<struct<fingerprint: binary, likeness: double>>"
    compared_df = docs.select(
        pack_row(),
        map_text(compare, result_schema, "text", *other_cols).alias("result"),
    )
    return unpack_row(
        compared_df.select("row", "result.*"), ["fingerprint", "compared"]
    )


def _bottom_k_hashes(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``size`` smallest distinct hashes and their counts."""
    distinct, counts = np.unique(hashes, return_counts=True)
    return distinct[:size], counts[:size]

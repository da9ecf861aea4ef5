"""Pack documents into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with ``g`` tokens of remaining capacity. Each piece is
placed to minimise the sum of ``N(g)**2``. This keeps gaps of every size available, so later pieces
fit exactly. See Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006).

The algorithm is sequential, so pieces are hash-partitioned into pools of a fixed target size and
packed in parallel. Each pool follows the corpus's length distribution, regardless of sources or
duplicates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from sproutline.llm import token_ids
from sproutline.llm.documents import TOKEN_ID_DTYPE, decodable, unpack_row, pack_row
from sproutline.llm.tasks import Batches, split_batches_by_bytes, map_to_rows
from sproutline.scratch import materialize_with_metrics, distribute_package

PACKING_POOL_SIZE = 16_384

# Tokenization uses about ten times as much memory as the input text.
_MAX_BATCH_TEXT_BYTES = 12 * 2**20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id, piece, start, length, ids``.

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Only
    documents longer than ``capacity`` are split; the first piece may be short and the rest are full.
    ``ids`` holds little-endian unsigned 32-bit integers. Input rows are not deduplicated.
    The ``tokenizers`` file must be available at ``tokenizer_path`` on every executor.
    """

    def split_document(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(ids, eos_token_id).astype(TOKEN_ID_DTYPE)
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()

    def tokenize_partition(batches: Batches) -> Iterator[tuple]:
        encoder = token_ids.load(tokenizer_path)
        for batch in split_batches_by_bytes(batches, _MAX_BATCH_TEXT_BYTES):
            for document in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield from split_document(*document)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_to_rows(
        docs.select("doc_id", decodable().alias("text")), tokenize_partition, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = PACKING_POOL_SIZE
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Pieces are contiguous from offset 0, and no sequence exceeds ``capacity``. Every row is assigned
    once, including duplicates, and other columns pass through. Ties are broken by tightest fit.
    Full-length pieces form their own sequences and skip the shuffle.
    Raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    length = col("row.length")
    materialized_df, counts = materialize_with_metrics(
        pieces.select(pack_row(), monotonically_increasing_id().alias("serial")),
        "pieces",
        short=count_if(length < capacity),
        unfit=count("*") - count_if(length.between(1, capacity)),
    )
    if counts["unfit"]:
        raise ValueError(
            f"{counts['unfit']} pieces have no length between 1 and {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("size", "descending"), ("serial", "ascending")])
        bin_ids, offsets = pack_lengths(pool["size"].to_numpy(), capacity)
        sequence_ids = pool["serial"].take(bin_ids)
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    distribute_package(pieces.sparkSession)
    n_pools = max(1, math.ceil(counts["short"] / pool_pieces))
    full_df = materialized_df.filter(length == capacity).selectExpr(
        "row", "serial as sequence_id", "0L offset"
    )
    short_df = materialized_df.filter(length < capacity).withColumns(
        {"size": length, "pool": pmod(xxhash64("serial"), lit(n_pools))}
    )
    packed_df = short_df.groupBy("pool").applyInArrow(pack_pool, full_df.schema)
    return unpack_row(full_df.unionByName(packed_df), ["sequence_id", "offset"])


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return each piece's bin ID (the index of its bin's first piece) and offset.

    The algorithm opens bins early in anticipation of future pieces. Pools are finite, so underfilled
    bins are repacked, opening a bin only when none has room. That result is used if it saves bins.
    """
    bin_ids, offsets = pack_sum_of_squares(lengths, capacity, open_freely=True)
    underfilled = np.flatnonzero(np.bincount(bin_ids, lengths)[bin_ids] < capacity)
    new_bin_ids, new_offsets = pack_sum_of_squares(
        lengths[underfilled], capacity, open_freely=False
    )
    if np.count_nonzero(new_offsets == 0) < np.count_nonzero(offsets[underfilled] == 0):
        bin_ids[underfilled], offsets[underfilled] = (
            underfilled[new_bin_ids],
            new_offsets,
        )
    return bin_ids, offsets


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, open_freely: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-of-squares packing in input order. See :func:`pack_lengths` for the return values."""
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity)
    # Adding a bin with a given gap increases the sum by 2N + 1. A full bin must add zero.
    gap_counts[0] = -0.5
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths.tolist()):
        candidate_counts = gap_counts[length:]
        deltas = np.where(
            candidate_counts > 0,
            2 * (gap_counts[: len(candidate_counts)] - candidate_counts) + 2,
            np.inf,
        )
        min_delta = deltas.min(initial=np.inf)
        if min_delta == np.inf or (
            open_freely and 2 * gap_counts[capacity - length] + 1 < min_delta
        ):
            bin_id, gap = index, capacity
        else:
            gap = length + int(deltas.argmin())
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        bin_ids[index], offsets[index] = bin_id, capacity - gap
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
    return bin_ids, offsets

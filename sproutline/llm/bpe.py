"""Byte-level BPE implemented as a binary tree reduction.

Text is split recursively at its midpoint until the chunks are small. Each chunk is encoded
independently, and adjacent chunks are joined by re-encoding a token window around their boundary.

The join relies on this property: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes. If re-encoding leaves the window's first and last
tokens unchanged, every adjacent pair lies within the left chunk, the window or the right chunk, so
the result is correct. Otherwise the window is doubled. The join is therefore associative, with the
empty sequence as its identity, and the result does not depend on the shape of the tree. Decoding
uses the same reduction, with concatenation as the join.
"""

import base64
import bisect
import functools
import heapq
import itertools
import operator
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame

from sproutline.llm.documents import TOKEN_ID_DTYPE, unpack_row, pack_row
from sproutline.llm.tasks import map_text, map_values

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum leaf size, in characters when encoding and in tokens when decoding.
LEAF_SIZE = 2_048

# Separates a leaf's complete matches from the partial ones at its edges. Windows never cross it.
_BOUNDARY_SENTINEL = -1
_MATCH_CACHE_SIZE = 500_000


def tree_reduce[T](
    start: int,
    end: int,
    map_leaf: Callable[[int, int], T],
    combine: Callable[[T, T], T],
    leaf_size: int,
) -> T:
    """Recursively split a range into leaves, map each leaf and combine the results bottom-up."""
    if end - start <= leaf_size:
        return map_leaf(start, end)
    middle = (start + end) // 2
    left = tree_reduce(start, middle, map_leaf, combine, leaf_size)
    return combine(left, tree_reduce(middle, end, map_leaf, combine, leaf_size))


class ByteBpe:
    """A byte-level BPE tokenizer. A token's id is also its rank, and lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._longest = max(map(len, ranks))
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._encode_match = functools.lru_cache(_MATCH_CACHE_SIZE)(self._encode_whole)

    def encode(self, text: str, leaf_size: int = LEAF_SIZE) -> np.ndarray:
        """Encode text as token ids. Special token strings are treated as ordinary text."""
        matches = self._pattern.findall(text, concurrent=False)
        offsets = list(itertools.accumulate(map(len, matches), initial=0))
        if offsets[-1] != len(text):
            raise ValueError(
                "The matches of the split pattern must cover the whole text"
            )

        def align_split(position: int) -> int:
            """Avoid splitting a match that is itself a token, since merges may not rebuild it."""
            index = bisect.bisect_right(offsets, position) - 1
            inside_short_match = (
                offsets[index] < position and len(matches[index]) <= self._longest
            )
            inside_token = inside_short_match and matches[index].encode() in self._ranks
            return offsets[index] if inside_token else position

        def encode_leaf(start: int, end: int) -> list[int]:
            start, end = align_split(start), align_split(end)
            first = bisect.bisect_left(offsets, start)
            last = bisect.bisect_right(offsets, end) - 1
            if first > last:
                return self._merge(text[start:end].encode())
            head = self._merge(text[start : offsets[first]].encode())
            body = itertools.chain.from_iterable(
                map(self._encode_match, matches[first:last])
            )
            return [
                *head,
                _BOUNDARY_SENTINEL,
                *body,
                _BOUNDARY_SENTINEL,
                *self._merge(text[offsets[last] : end].encode()),
            ]

        ids = np.array(
            tree_reduce(0, len(text), encode_leaf, self._join, leaf_size), np.int32
        )
        return ids[ids != _BOUNDARY_SENTINEL].astype(TOKEN_ID_DTYPE)

    def decode(self, ids: Sequence[int], leaf_size: int = LEAF_SIZE) -> bytes:
        """Decode token ids to bytes. Raises ``KeyError`` for an unknown id."""

        def decode_leaf(start: int, end: int) -> bytes:
            return b"".join(map(self._bytes.__getitem__, ids[start:end]))

        return tree_reduce(0, len(ids), decode_leaf, operator.add, leaf_size)

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        radius = 4
        while True:
            left_tail = list(
                itertools.takewhile(_BOUNDARY_SENTINEL.__ne__, reversed(left[-radius:]))
            )[::-1]
            right_head = list(
                itertools.takewhile(_BOUNDARY_SENTINEL.__ne__, right[:radius])
            )
            if not left_tail or not right_head:
                return left + right
            window = self._merge(self.decode(left_tail + right_head))
            # A side shorter than the radius has no token outside the window that could be affected.
            left_is_stable = len(left_tail) < radius or window[0] == left_tail[0]
            right_is_stable = len(right_head) < radius or window[-1] == right_head[-1]
            if left_is_stable and right_is_stable:
                return left[: -len(left_tail)] + window + right[len(right_head) :]
            radius *= 2

    def _encode_whole(self, match: str) -> tuple[int, ...]:
        data = match.encode()
        return (self._ranks[data],) if data in self._ranks else tuple(self._merge(data))

    def _merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        get_rank, size = self._ranks.get, len(data)
        # Linked list indexed by token start offset: the token's end and the previous token's start.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(pairs, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(pairs, (rank, start, ends[end]))
        return [
            self._ranks[data[start:end]] for start, end in enumerate(ends[:size]) if end
        ]


@functools.lru_cache(maxsize=1)
def load(ranks_path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    return ByteBpe(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode_documents(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add each document's token ``ids``, as little-endian unsigned 32-bit integers.

    Null or empty text produces no tokens. No shuffle is needed. The ranks file must be available
    at ``ranks_path`` on every executor.
    """
    ids = map_text(
        lambda text: load(ranks_path, pattern).encode(text).tobytes(), "binary", "text"
    )
    return docs.withColumn("ids", ids)


def decode_documents(
    df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    The result is null if the ids are null, truncated or not all in the vocabulary.
    """

    def decode(ids: bytes | None) -> bytes | None:
        if ids is None or len(ids) % TOKEN_ID_DTYPE.itemsize:
            return None
        try:
            return load(ranks_path, pattern).decode(
                np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
            )
        except KeyError:
            return None

    return df.withColumn("decoded", map_values(decode, "binary", "ids"))


def round_trip_documents(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add both ``ids`` and ``decoded``, using one Python worker per task instead of two."""

    def encode_and_decode(text: str) -> tuple[bytes, bytes]:
        tokenizer = load(ranks_path, pattern)
        ids = tokenizer.encode(text)
        return ids.tobytes(), tokenizer.decode(ids.tolist())

    result_col = map_text(
        encode_and_decode, "ids binary, decoded binary", "text"
    ).alias("both")
    return unpack_row(
        docs.select(pack_row(), result_col).select("row", "both.*"), ["ids", "decoded"]
    )

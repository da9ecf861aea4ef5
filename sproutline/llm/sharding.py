"""Stable, balanced shard assignment using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking the next free slot in its permutation. Slot counts therefore
differ by at most one, and adding or removing a shard moves little more than that shard's own rows.
See Eisenbud et al., "Maglev: a fast and reliable software network load balancer", 2016.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from sproutline.llm.documents import unpack_row, pack_row

TABLE_SIZE = 65_537
# Caps the broadcast size: two integers per slot, 32 MiB in total.
MAX_TABLE_SIZE = 2**22


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> np.ndarray:
    """Build the slot-to-shard lookup table. The order of ``shards`` does not matter.

    To balance shards to within 1%, ``size`` should be at least 100 times the shard count. It
    must stay the same for assignments to be stable.
    """
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or not all(
        size % n for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table's size must be a prime of at most {MAX_TABLE_SIZE}"
        )
    if not 1 <= len(shards) <= size:
        raise ValueError(f"There must be between 1 and {size} shards")

    lookup: list[int | None] = [None] * size
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, size)) for shard in shards]
    )
    for shard, permutation in itertools.islice(round_robin, size):
        lookup[next(slot for slot in permutation if lookup[slot] is None)] = shard
    return np.array(lookup, np.int32)


def assign_shards(
    df: DataFrame, shards: Iterable[int], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, in constant time per row and without a shuffle.

    Keys are hashed as strings, so assignment depends on their string form, not their type. Rows
    with equal keys share a shard, as do all rows with a null key. Other columns, null or not, are
    passed through unchanged.
    """
    lookup = pa.table(
        {
            "shard": build_lookup_table(shards, size),
            "slot": np.arange(size, dtype="int32"),
        }
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(size)).cast("int")
    sharded_df = df.select(pack_row(), slot.alias("slot")).join(
        broadcast(df.sparkSession.createDataFrame(lookup)), "slot"
    )
    return unpack_row(sharded_df, ["slot", "shard"])


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write rows as Parquet to a new folder, partitioned by ``shard``.

    A shard that is skewed by a hot key is written by several tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Iterate over a shard's slot permutation. ``size`` is prime, so any step visits every slot."""
    start, step = (xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1))
    return (
        index % size for index in itertools.count(start % size, step % (size - 1) + 1)
    )

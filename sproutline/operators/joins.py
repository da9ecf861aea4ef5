"""Skew-aware joins for data dominated by a few hot keys.

Each function joins skewed ``rows`` to a ``lookup`` with one row per join key and returns the same
result as a regular join. ``how`` may be inner, left, left_semi or left_anti.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sproutline.session import get_shuffle_partitions

# Keys with more rows than this are worth salting across multiple tasks.
HOT_KEY_ROW_THRESHOLD = 50_000
# Maximum number of keys to salt. Any remaining key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# Broadcast row limit, enough for about 28 years of hourly file names.
MAX_BROADCAST_ROWS = 250_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    n_rows: int | None = None,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join to a lookup of any size, salting the hot keys.

    Hot keys are detected by counting rows per join key. This pass is skipped when the upper bound
    ``n_rows`` rules them out. Rows with hot keys are salted with a hash of ``spread_by``, and the
    matching lookup rows are replicated once per salt. If rows may be exact duplicates, include the
    partition id in ``spread_by``. Unlike a random salt, this is deterministic across task retries.
    """
    if n_rows is not None and n_rows <= hot_key_rows:
        return rows.join(lookup, list(keys), how)

    key_hash = xxhash64(*keys)
    hot_keys = (
        rows.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") > hot_key_rows)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_key_hashes = [row.key_hash for row in hot_keys.collect()]
    if not hot_key_hashes:
        return rows.join(lookup, list(keys), how)

    n_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    salts_per_key = when(key_hash.isin(hot_key_hashes), n_salts).otherwise(1)
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(*spread_by), salts_per_key).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_with_salting(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str,
    n_rows: int,
) -> DataFrame:
    """Join to a materialized lookup whose column ``n`` is each key's row count out of ``n_rows``.

    Each key gets enough salts to limit each salt to about half the average partition size. The
    number of salted keys is thus at most twice the partition count, and only their hashes are
    broadcast. The lookup is never broadcast, since its compressed size on disk does not bound its
    size in memory.
    """
    rows_per_salt = n_rows // (2 * get_shuffle_partitions(rows.sparkSession)) + 1
    key_hash = xxhash64(*keys).alias("_key_hash")
    hot_keys = (
        lookup.filter(col("n") > rows_per_salt)
        .groupBy(key_hash)
        .agg(ceil(F.max("n") / rows_per_salt).alias("_salts"))
    )
    salts_per_key = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salted_rows = with_salt(rows, pmod(xxhash64(*spread_by), salts_per_key))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), salts_per_key - 1)))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_small_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join to a narrow lookup that is usually small, such as one with a row per file.

    The lookup is counted first. If it has at most ``broadcast_rows`` rows, it is broadcast to avoid
    shuffling ``rows``. Otherwise this falls back to ``join_lookup``.
    """
    if lookup.count() <= broadcast_rows:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_lookup(rows, lookup, keys, spread_by, how)

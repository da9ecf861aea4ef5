"""Test that the lookup table is balanced and stable, and that shard assignment needs no shuffle."""

import numpy as np
import pytest
import xxhash

from sproutline.llm import queries, sharding
from tests.compare import rows
from tests.test_physical_plans import get_plan_operators


@pytest.mark.parametrize(
    ("n_shards", "size"), [(1, 2), (7, 7), (64, 65_537), (1000, 100_003)]
)
def test_shards_differ_by_at_most_one_slot(n_shards, size):
    counts = np.bincount(sharding.build_lookup_table(range(n_shards), size))
    assert len(counts) == n_shards and counts.max() - counts.min() <= 1


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = sharding.build_lookup_table(range(50))
    after = sharding.build_lookup_table(
        shard for shard in reversed(range(50)) if shard != 17
    )
    assert np.mean(before[before != 17] != after[before != 17]) < 0.01


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (range(8), 7), ([0], 49), ([0], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, size)


def test_shard_assignment_matches_lookup_table(spark, sample_dir, sample_texts):
    lookup_table = sharding.build_lookup_table(range(queries.N_SHARDS))
    expected = []
    for doc_id in sorted(sample_texts):
        slot = int.from_bytes(
            xxhash.xxh64_digest(b"%d" % doc_id, 42), signed=True
        ) % len(lookup_table)
        expected.append((doc_id, slot, lookup_table[slot]))
    sharded_df = queries.shard_placement(spark, sample_dir)
    assert "Exchange" not in get_plan_operators(sharded_df)
    assert rows(sharded_df, "doc_id", "slot", "shard") == expected


def test_edge_case_rows_are_sharded_by_key_and_written(
    spark, odd_docs, no_docs, tmp_path
):
    sharded_df = sharding.assign_shards(odd_docs, [3, 5, 8], size=101)
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert rows(written_df.drop("slot", "shard")) == rows(
        odd_docs.drop("slot", "shard")
    )
    assert len(set(rows(written_df, "doc_id", "shard"))) == len(
        set(rows(odd_docs, "doc_id"))
    )
    assert rows(sharding.assign_shards(no_docs, [0]), "shard") == []

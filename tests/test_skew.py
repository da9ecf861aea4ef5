"""Check that skew-aware operators return the same results as their standard equivalents."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from sproutline.operators.joins import join_with_salting, join_lookup, join_small_lookup
from sproutline.operators.ranking import lower_median
from sproutline.session import session_settings
from tests.compare import rows
from tests.factory import make_df

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    key_expr = "case when id < 1500 then 7 when id < 2000 then null else id end as key"
    return spark.range(0, 3000, numPartitions=60).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(2500).selectExpr("id as key", "-id as value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_match_standard_join(skewed, lookup, how):
    expected = rows(skewed.join(lookup, "key", how))
    assert (
        rows(join_lookup(skewed, lookup, ["key"], ["id"], how, hot_key_rows=100))
        == expected
    )
    for limit in (10, 10_000):
        assert (
            rows(join_small_lookup(skewed, lookup, ["key"], ["id"], how, limit))
            == expected
        )


@pytest.mark.parametrize("are_copies", [False, True])
def test_hot_key_is_distributed_across_partitions(spark, skewed, lookup, are_copies):
    salt_cols = [spark_partition_id() if are_copies else "id"]
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = join_lookup(
            skewed, lookup, ["key"], salt_cols, "left", hot_key_rows=100
        )
        joined_rows = rows(joined_df.select(spark_partition_id(), "value"))
    rows_per_partition = Counter(partition_id for partition_id, _ in joined_rows)
    assert max(rows_per_partition.values()) < 3000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_and_distributes_hot_key(spark, skewed, how):
    counts_df = skewed.filter("key < 2500").groupBy("key").agg(count("*").alias("n"))
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = join_with_salting(skewed, counts_df, ["key"], ["id"], how, 3000)
        assert rows(joined_df) == rows(skewed.join(counts_df, "key", how))
        rows_per_partition = Counter(
            rows(joined_df.filter("key = 7").select(spark_partition_id()))
        )
    assert max(rows_per_partition.values(), default=0) < 1500 / 2


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2500, True), (2499, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    skewed, lookup, capsys, limit, is_broadcast
):
    with session_settings(skewed.sparkSession, SHUFFLE_JOIN_SETTINGS):
        join_small_lookup(
            skewed, lookup, ["key"], ["id"], broadcast_rows=limit
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_lower_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: [
            rng.choice([0, 5, rng.randrange(-(10**9), 10**9), 16384])
            for _ in range(size)
        ]
        for size in [*range(1, 30), 2000]
    }
    histogram = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    medians_df = lower_median(
        make_df(spark, histogram, "key int, v bigint, n bigint"), ["key"], "v"
    )
    assert dict(rows(medians_df)) == {
        key: statistics.median_low(v) for key, v in groups.items()
    }

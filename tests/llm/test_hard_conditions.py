"""Test task retries, data skew from duplicates, and invalid UTF-8. All inputs are synthetic."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from sproutline.llm import exact_dedup, queries, simhash, warc
from sproutline.session import session_settings
from tests.compare import rows
from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="module")
def flooded(spark):
    """Return a skewed corpus in which a third of the rows are identical, including their ID."""
    rng = random.Random(0)
    records = [(n, generate_text(rng, 30)) for n in range(1, 2001)] + [
        (0, generate_text(rng, 30))
    ] * 1000
    return documents(spark, rng.sample(records, len(records)))


def inject_task_failures(docs):
    """Return the same rows, but make each task fail mid-batch on its first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch.slice(len(batch) // 2)

    return docs.mapInArrow(fail_first_attempt, docs.schema)


@pytest.mark.parametrize(
    "drop", [exact_dedup.drop_duplicates, simhash.drop_near_duplicates]
)
def test_retried_tasks_keep_one_row_per_group(flooded, drop):
    assert rows(drop(inject_task_failures(flooded))) == rows(flooded.distinct())


def test_retried_tasks_pack_each_piece_once(flooded):
    assert rows(
        queries.build_packing_plan(inject_task_failures(flooded)), "doc_id"
    ) == rows(flooded, "doc_id")


def test_retried_tasks_archive_each_page_once_and_hot_url_spans_partitions(
    flooded, tmp_path
):
    columns = [
        "doc_id as page_id",
        "'http://example.org/' || doc_id as url",
        "text as html",
    ]
    warc.write_archive(
        inject_task_failures(flooded).selectExpr(*columns), f"{tmp_path}/archive"
    )
    captures_df = warc.read_captures(
        flooded.selectExpr(*columns), f"{tmp_path}/archive"
    )
    actual = rows(
        captures_df, "page_id", col("payload").cast("string"), spark_partition_id()
    )
    assert [row[:2] for row in actual] == rows(flooded)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 4
    )


def test_large_duplicate_group_spans_partitions(spark, flooded):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        duplicates_df = simhash.find_near_duplicate_groups(flooded).filter(
            "component_id = 0"
        )
        partition_sizes = Counter(rows(duplicates_df, spark_partition_id()))
    assert (
        sum(partition_sizes.values()) == 1000 and max(partition_sizes.values()) <= 600
    )


def test_invalid_utf8_equals_replacement_character_except_in_exact_dedup(spark):
    text_expr = "string(if(id = 0, X'61FF', X'61EFBFBD')) as text"
    docs = spark.range(2).selectExpr("id as doc_id", text_expr)
    assert len(set(rows(queries.build_packing_plan(docs), "ids_crc32"))) == 1
    assert simhash.drop_near_duplicates(docs).count() == 1
    assert exact_dedup.drop_duplicates(docs).count() == 2

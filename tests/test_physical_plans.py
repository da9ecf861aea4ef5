"""Test the physical plan properties that determine whether a query scales."""

import contextlib
import io
import re

import pytest

from sproutline.operators.files import compact_into_daily_files
from sproutline.plans import creators, events, growth, repositories
from sproutline.plans.catalog import all_queries
from sproutline.sources.dataset import Dataset

REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in (growth.__name__, creators.__name__, events.__name__)
}


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_daily_series_uses_single_scan_with_column_pruning_and_pushdown(
    spark, datasets
):
    daily_df = growth.daily_wow_growth(spark, datasets["sample"])
    plan = get_query_plan(daily_df)
    operators = get_plan_operators(daily_df)
    expected_fields = (
        "type:string,created_at:string,payload:struct<object:string,ref_type:string>"
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [f"struct<{expected_fields}>"]
    assert re.search(
        r"PushedFilters: .*In\(type.*EqualTo\(payload.ref_type,repository\)", plan
    )
    assert operators.index("HashAggregate") < operators.index("Exchange")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_large_text_columns(
    spark, datasets, name
):
    plan = get_query_plan(REPORTS[name](spark, datasets["sample"]))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert not re.search(r"ReadSchema: .*(message|body):string", plan)


def test_timestamps_are_parsed_once_per_event(spark, datasets):
    assert (
        get_query_plan(growth.growth_by_event_type(spark, datasets["sample"])).count(
            "RLIKE"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        creators.top_creators_by_month,
        repositories.trending_repositories,
        growth.description_term_trends,
    ],
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, datasets, query):
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(query(spark, datasets["sample"]))
    )


@pytest.mark.parametrize("part_lines", [None, 100])
def test_daily_compaction_shuffles_and_sorts_once(spark, datasets, part_lines):
    operators = get_plan_operators(
        compact_into_daily_files(Dataset(spark, datasets["sample"]).lines(), part_lines)
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)

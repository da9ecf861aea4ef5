"""Check that every query runs on sample, edge-case and empty data and matches its SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from sproutline.plans import steps
from sproutline.plans.catalog import all_queries, equivalent_sql
from tests.compare import assert_rows_equal, rows, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name, dataset):
        result_df = QUERIES[name](spark.newSession(), datasets[dataset])
        return result_df.columns, rows(result_df)

    selected = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    cases = dict.fromkeys((params["name"], params["dataset"]) for params in selected)
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(results, datasets, name, dataset):
    columns, actual = results[name, dataset].result()
    sql = equivalent_sql(QUERIES[name])
    if sql:
        expected_columns, expected = run_sql(datasets[dataset], sql)
        assert columns == expected_columns
        assert_rows_equal(actual, expected)
    if dataset != "empty":
        assert actual


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize(
    "name", [n for n in QUERIES if QUERIES[n].__module__ != steps.__name__]
)
def test_docstring_lists_all_output_columns(results, name, dataset):
    columns, _ = results[name, dataset].result()
    static_cols = [
        column for column in columns if not re.fullmatch(r"n_[a-z]{3}_\d{4}", column)
    ]
    assert [
        column for column in static_cols if f"``{column}``" not in QUERIES[name].__doc__
    ] == []

"""Tests that every query with an exact result matches its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from skyledger.cli import get_query_registry
from skyledger.queries import documents_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_inputs
from tests.support import (
    assert_matches_sql,
    assert_scalable_plan,
    checking_stored_plans,
    force_skew_joins,
)

QUERIES = get_query_registry()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# These two statements each omit a column whose exact wording or formatting is unspecified.
STATEMENTS["quarantine_payloads"] = documents_sql.INVALID_PAYLOADS
STATEMENTS["stamp_provenance"] = documents_sql.PROVENANCE_STAMPS
EXCLUDED_COLUMNS = {"quarantine_payloads": ["reason"], "stamp_provenance": ["body"]}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Yield a future per selected comparison on one dataset. They run concurrently, as small jobs leave most cores idle.

    On the edge-case tables, joins are forced onto the skew-handling paths intended for large data.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def compare_with_sql(name):
        result_df = QUERIES[name](spark, data_dir).drop(*EXCLUDED_COLUMNS.get(name, []))
        row_count = assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        assert (
            row_count > 0 or request.param == "empty"
        ), "these tables give the query nothing to do"
        assert_scalable_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with checking_stored_plans(spark), (
        force_skew_joins() if request.param == "awkward" else nullcontext()
    ):
        pool = ThreadPoolExecutor(max_workers=4)
        yield {name: pool.submit(compare_with_sql, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_inexact_query_handles_edge_case_and_empty_tables(
    spark, name, awkward_dir, empty_dir
):
    with checking_stored_plans(spark):
        result_df = QUERIES[name](spark, awkward_dir)
    rows = result_df.collect()
    assert rows and all(
        value == value for row in rows for value in row
    ), "no rows, or a NaN"
    assert_scalable_plan(result_df)
    empty_result_df = QUERIES[name](spark, empty_dir)
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )

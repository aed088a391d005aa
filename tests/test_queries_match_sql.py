"""Tests that each query with reference SQL returns the same result and uses no physical operators that scale poorly."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from postwright.queries import get_all_queries, get_query_sql
from tests.building import get_physical_plan
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_query_sql(query)
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a comparison future for each selected test. They run concurrently, as small queries leave most cores idle."""

    @inheritable_thread_target(spark)
    def run_comparison(snapshot_dir: str, name: str) -> DataFrame:
        result_df = QUERIES_WITH_SQL[name](spark, snapshot_dir)
        assert_matches_sql(
            result_df, get_query_sql(QUERIES_WITH_SQL[name]), snapshot_dir
        )
        return result_df

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["snapshot"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (snapshot, name): pool.submit(
            run_comparison, request.getfixturevalue(snapshot), name
        )
        for snapshot, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    "snapshot", ["awkward_tables", "sample_tables", "empty_tables"]
)
def test_query_matches_reference_sql(comparisons, snapshot, name):
    # A result keeps its broadcast tables in memory, so drop the reference as soon as it is checked.
    plan = get_physical_plan(comparisons.pop((snapshot, name)).result())
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]

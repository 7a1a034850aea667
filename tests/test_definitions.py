"""Compare each query with its SQL definition on sample data and a handwritten edge-case dataset.

The edge-case ("odd") dataset runs with very small time slices and a session time zone that observes DST, which
also verifies that results are independent of both settings.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside import definitions
from kerbside.operators.slices import SLICE_ROWS_SETTING
from kerbside.registry import get_all_queries
from tests import odd_town
from tests.building import make_session, write_tables
from tests.comparing import assert_same_rows, run_sql_definition

QUERIES = get_all_queries()
QUERIES_WITH_SQL_DEFINITION = [name for name in QUERIES if name in definitions.names()]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def towns(spark, small_data, tmp_path_factory):
    edge_case_session = make_session(
        spark, {SLICE_ROWS_SETTING: 6, "spark.sql.session.timeZone": "America/St_Johns"}
    )
    return {
        "sample": (make_session(spark, {}), small_data),
        "odd": (
            edge_case_session,
            write_tables(tmp_path_factory.mktemp("odd"), **odd_town.tables()),
        ),
        "empty": (
            make_session(spark, {}),
            write_tables(tmp_path_factory.mktemp("empty")),
        ),
    }


@pytest.fixture(scope="module")
def results(request, towns):
    """Run the selected cases concurrently, since query planning dominates runtime on small inputs."""

    def run_query(town, name):
        result = QUERIES[name](*towns[town])
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["town"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("town", ["sample", "odd"])
def test_query_matches_sql_definition(results, towns, town, name):
    actual, plan = results[town, name].result()
    assert_same_rows(actual, run_sql_definition(name, towns[town][1]))
    assert actual.num_rows > 0
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL_DEFINITION]
)
@pytest.mark.parametrize("town", ["odd", "empty"])
def test_query_without_sql_handles_edge_cases_and_empty_tables(results, town, name):
    actual, plan = results[town, name].result()
    assert town != "empty" or actual.num_rows == 0
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

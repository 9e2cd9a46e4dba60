"""Check that each query with a reference SQL statement matches that SQL's result in DuckDB."""

import inspect
import re

import pytest

from fleetledger.queries.catalog import discover_queries
from tests.support import assert_matches_sql

SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in discover_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, folder, query, sql):
    result = query(spark, folder)
    assert_matches_sql(result, folder, sql)
    assert not SLOW_OPERATORS.search(
        result._jdf.queryExecution().executedPlan().toString()
    )

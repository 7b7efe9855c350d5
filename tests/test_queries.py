"""Tests of each catalog query against its reference SQL on sample, edge-case and empty tables."""

import pytest

from roomtone.plans.catalog import all_queries, get_query_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    query = QUERIES[name]
    result = query(spark, tables_dir)

    plan = get_physical_plan(result)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert_matches_sql(result, tables_dir, get_query_sql(query))


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []

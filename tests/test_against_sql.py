"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql
from tests.samples import get_physical_plan
from weirhouse.commands import discover_reports


def queries_with_reference_sql():
    for query in discover_reports().values():
        sql_module = import_module(query.__module__.replace(".queries", ".sql"))
        if sql := getattr(sql_module, query.__name__.upper(), None):
            yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_reference_sql()))
def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, data_dir, query, sql
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, sql, data_dir)
    plan = get_physical_plan(result_df)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoopJoin", "EvalPython")
    )

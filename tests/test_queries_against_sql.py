"""Queries with a reference SQL statement must return the same rows as it on the sample tables."""

import pyarrow as pa
import pytest

from quotemill.queries.catalog import available_queries
from quotemill.queries.statements import SQL_FOLDER
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_duckdb_sql,
    sample_folder,
)

QUERIES = available_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df):
    """Assert that the DataFrame's physical plan has no unscalable operators and return the plan."""
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return plan


@pytest.mark.parametrize(
    "other",
    [
        {"name": ["a", "b"], "value": [1.0, 2.00001]},
        {"name": ["a", "b"], "value": [1.0, None]},
        {"name": ["a", "b"], "value": [2.0, 1.0]},
        {"name": ["a", "c"], "value": [1.0, 2.0]},
        {"name": ["a", "b"], "value": [1, 2]},
        {"name": ["a"], "value": [1.0]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"name": ["a", "b"], "value": [1.0, 2.0]}), pa.table(other)
        )

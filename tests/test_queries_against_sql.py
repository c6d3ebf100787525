"""Compare every query expressible in SQL against its reference SQL run in DuckDB."""

from importlib import import_module

import pytest

from gaugeworks.cli import discover_queries
from tests.compare import assert_matches_sql, run_sql


def get_queries_with_sql(*module_names: str) -> list:
    """Return pytest parameters pairing the given modules' queries with the SQL constants of the same name."""
    sql_modules = {
        f"gaugeworks.plans.{module_name}": import_module(
            f"gaugeworks.plans.{module_name}_sql"
        )
        for module_name in module_names
    }
    return [
        pytest.param(query, sql, id=name)
        for name, query in discover_queries().items()
        if (sql := getattr(sql_modules.get(query.__module__), name.upper(), None))
    ]


BATCH_QUERIES = get_queries_with_sql(
    "messages", "configuration", "readings", "features", "scoring", "monitoring"
)


@pytest.mark.parametrize(("query", "sql"), BATCH_QUERIES)
def test_batch_query_matches_sql_on_edge_cases(spark, awkward_dir, query, sql):
    assert (
        run_sql(sql, awkward_dir).limit(1).fetchall()
    ), "the made-up fleet should give every query something to find"
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)

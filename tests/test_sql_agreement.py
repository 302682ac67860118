"""Every query with a DuckDB reference statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql

MODULES = ("product", "facts", "publishing", "telemetry", "alerting", "streams")
JSON_COLUMNS = {
    "metrics_long": ["metric_value"],
    "upsert_metric_mart": ["metric_value"],
    "export_daily_archive": ["value"],
}


def discover_sql_queries():
    for module_name in MODULES:
        query_module = import_module(f"viewtide.queries.{module_name}")
        for name, sql in vars(
            import_module(f"viewtide.queries.{module_name}_sql")
        ).items():
            query = getattr(query_module, name.lower(), None)
            if name.isupper() and callable(query):
                yield pytest.param(query, sql, id=name.lower())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield a future per selected test, run concurrently because Spark is mostly idle on small data."""

    def compare(tables, query, sql):
        input_dir = {"sample": sample_dir, "awkward": awkward_dir}[tables]
        assert_matches_sql(
            query(spark, input_dir),
            sql,
            input_dir,
            JSON_COLUMNS.get(query.__name__, ()),
        )

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(request, comparisons, tables, query, sql):
    comparisons[request.node.nodeid].result()

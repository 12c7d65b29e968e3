"""Compare each query against its reference SQL, where defined, on both sample and edge-case tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall import queries
from tests.comparing import assert_matches_sql


def discover_queries_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module = importlib.import_module(f"{queries.__name__}.{name}")
        for constant, sql in vars(
            importlib.import_module(f"{queries.__name__}.{name}_sql")
        ).items():
            if constant.isupper() and hasattr(query_module, constant.lower()):
                yield pytest.param(
                    getattr(query_module, constant.lower()), sql, id=constant.lower()
                )


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [(case["query"], request.getfixturevalue(case["tables"])) for case in cases]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {job: pool.submit(run_query, *job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(results, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(results[query, data_dir].result(), sql, data_dir)

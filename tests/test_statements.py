"""Check that every query with a reference SQL statement matches its output on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

import basketlake
from basketlake.statements import names, load_statement
from tests.helpers import assert_same_rows, records, select

MODULES = [
    f"basketlake.{path.parent.name}.queries"
    for path in Path(basketlake.__file__).parent.glob("*/sql")
]
STATEMENT_BY_QUERY = {name: name for name in names()} | {
    "silver_clickstream_stream": "silver_clickstream"
}
QUERIES = {
    name: query
    for module in sorted(MODULES)
    for name, query in vars(import_module(module)).items()
    if name in STATEMENT_BY_QUERY and query.__module__ == module
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected cases to a thread pool up front, since queries on such small tables are mostly idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, data_dir: str) -> list[dict]:
        return records(QUERIES[name](spark, data_dir))

    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = select(
        request.getfixturevalue(tables), load_statement(STATEMENT_BY_QUERY[name])
    )
    assert_same_rows(results[name, tables].result(), expected)
    assert expected or tables == "empty"

"""Compare catalog queries with their reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from airtally.queries.catalog import all_queries
from tests.support import assert_same_rows, run_sql, write_landed

QUERIES = all_queries()
REFERENCE_SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
EXACT_QUERY_NAMES = [name for name in QUERIES if REFERENCE_SQL[name]]


@pytest.fixture(scope="module")
def folders(samples, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_landed(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(samples / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since each mostly waits on small Spark jobs."""

    def run_query(query_name: str, dataset: str):
        return QUERIES[query_name](spark, folders[dataset]).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(folders[tables], REFERENCE_SQL[name])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_QUERY_NAMES]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0


def test_edge_case_tables_produce_rows_for_every_reference_query(awkward_dir):
    assert [
        name
        for name in EXACT_QUERY_NAMES
        if run_sql(awkward_dir, REFERENCE_SQL[name]).num_rows == 0
    ] == []

"""Tests that each query exactly matches its DuckDB reference SQL, where one exists.

Each query runs on the sample tables, on synthetic edge-case rows split into small blocks, and on empty
tables. Queries spend most of their time waiting on inputs this small, so several run concurrently.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import make_edge_case_tables, patch_small_block_sizes, write_tables
from tests.compare import assert_same_rows, run_sql
from wardpulse.cli import get_named_queries

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module", params=["sample", "borderline", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(tables, data_root, tmp_path_factory):
    if tables == "sample":
        return str(data_root / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp(tables),
        **(make_edge_case_tables(seed=1) if tables == "borderline" else {}),
    )


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir):
    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if tables == "borderline":
            patch_small_block_sizes(patch)
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_STATEMENTS[name]])
def test_query_matches_reference_sql(tables, data_dir, results, name):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_STATEMENTS[name]])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, tmp_path, name
):
    assert QUERIES[name](spark, write_tables(tmp_path)).isEmpty()

"""Validate each exact-result query against its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.comparison import EXACT_QUERIES, assert_query_matches_reference
from tests.conftest import LARGE_DATA_SETTINGS
from tests.roughening import write_empty_copy, write_fuzzed_copy

MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="module")
def settings(spark, data_root, tmp_path_factory):
    """Return the Spark session and data directory for each dataset variant."""
    fuzzed_dir = tmp_path_factory.mktemp("rough")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_fuzzed_copy(data_root / "sf0.01", fuzzed_dir, seed=1)
    write_empty_copy(data_root / "sf0.001", empty_dir)
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    return {
        "sample": (spark, data_root / "sf0.001"),
        "rough": (large_data_session, fuzzed_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def comparisons(request, settings):
    """Yield futures for the selected comparisons, run concurrently since each query uses only one core on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]

    def run_comparison(tables: str, name: str) -> None:
        session, data_dir = settings[tables]
        assert_query_matches_reference(session, name, data_dir)

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["tables"], case["name"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "rough", "empty"])
def test_query(comparisons, tables, name):
    comparisons[tables, name].result()

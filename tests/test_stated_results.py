"""Compare every query that has an exact result with its independent SQL reference.

On tables this small, runtime is dominated by single-threaded query planning. The comparisons
for each dataset therefore run concurrently, and each test waits on its own future.
"""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from footfall.plans import named_queries
from footfall.plans.sql import list_sql_queries, render_sql
from tests.helpers import NO_BROADCAST_CONF, assert_same_rows, run_sql, settings

MAX_CONCURRENCY = min(os.cpu_count() or 1, 8)


def submit_comparisons(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Submit a comparison for each selected test in the class and yield futures by query name.

    All comparisons are completed or cancelled by the time the generator is exhausted.
    """

    def compare(name: str) -> None:
        assert_same_rows(
            named_queries()[name](spark, data_dir), run_sql(data_dir, render_sql(name))
        )

    selected_tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENCY)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_site_traffic(request, spark, data_root):
    yield from submit_comparisons(request, spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="class")
def on_edge_cases(request, spark, odd_dir):
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.session.timeZone": "America/New_York"}
    ):
        yield from submit_comparisons(request, spark, odd_dir)


@pytest.mark.parametrize("name", list_sql_queries())
class TestOnEdgeCases:
    def test_matches_sql_without_broadcast_in_non_default_timezone(
        self, on_edge_cases, name
    ):
        on_edge_cases[name].result()


@pytest.mark.parametrize("name", list_sql_queries())
class TestOnSiteTraffic:
    def test_matches_sql_with_default_config(self, on_site_traffic, name):
        on_site_traffic[name].result()

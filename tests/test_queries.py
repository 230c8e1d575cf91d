"""Check that each query with a matching `*_SQL` constant returns the same result as that SQL in DuckDB."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

import staylake.queries
from tests.helpers import assert_matches_sql


def discover_queries_with_sql() -> Iterator[tuple[Callable, str]]:
    for module_info in pkgutil.iter_modules(
        staylake.queries.__path__, "staylake.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, member in members.items():
            if (
                getattr(member, "__module__", None) == module_info.name
                and f"{name.upper()}_SQL" in members
            ):
                yield member, members[f"{name.upper()}_SQL"]


SQL_BY_QUERY = dict(discover_queries_with_sql())


@pytest.fixture(scope="module")
def comparisons(
    request, spark, spark_at_scale, dirty_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since jobs this small leave most cores idle."""
    setups = {
        "dirty_at_scale": (spark_at_scale, dirty_dir),
        "empty": (spark, empty_dir),
    }
    with suppress(pytest.fail.Exception):
        setups["exported"] = (
            spark,
            str(request.getfixturevalue("data_root") / "sf0.001"),
        )

    def compare(query: Callable, tables: str) -> None:
        session, data_dir = setups[tables]
        assert_matches_sql(query(session, data_dir), data_dir, SQL_BY_QUERY[query])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["exported", "dirty_at_scale", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    if tables == "exported":
        request.getfixturevalue("data_root")
    comparisons[query, tables].result()

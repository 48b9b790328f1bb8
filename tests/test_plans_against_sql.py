"""Tests that every query with a SQL reference matches it on regular, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, treated_as_large

MODULES = (
    "warehouse",
    "preparation",
    "lists",
    "serving",
    "scoring",
    "evaluation",
    "history",
    "streams",
)


def discover_sql_cases() -> Iterator[tuple[str, tuple[Callable, str]]]:
    for module in MODULES:
        statements = vars(import_module(f"yescast.plans.{module}_sql"))
        for name, plan in vars(import_module(f"yescast.plans.{module}")).items():
            if sql := statements.get(f"{name.upper()}_SQL"):
                yield name, (plan, sql)


SQL_CASES = dict(discover_sql_cases())


@pytest.fixture(scope="module", params=["small_dir", "rough_dir", "empty_dir"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a future per selected comparison on one dataset. They run concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(plan: Callable, sql: str) -> None:
        assert_matches_sql(plan(spark, data_dir), data_dir, sql)

    with (
        treated_as_large(spark) if request.param == "rough_dir" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, *SQL_CASES[name])
            for name in dict.fromkeys(selected)
        }


@pytest.mark.parametrize("name", SQL_CASES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

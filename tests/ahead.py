"""Run the slow part of parametrized tests concurrently, since one query on small tables leaves most cores idle."""

from collections.abc import Callable, Hashable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 5


def prefetch_results(
    request: pytest.FixtureRequest, param_name: str, func: Callable
) -> dict[Hashable, Future]:
    """Submit ``func`` for each distinct value of ``param_name`` in the selected tests that use the calling fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    param_values = dict.fromkeys(
        item.callspec.params[param_name] for item in dependent_tests
    )
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {value: pool.submit(func, value) for value in param_values}

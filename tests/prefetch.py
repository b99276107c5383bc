"""Run slow, independent test cases concurrently. On small tables a single Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

WORKERS = 4


@contextmanager
def prefetched(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `compute(**params)` for each selected test in the requesting module and yield futures keyed by test name."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(WORKERS) as pool:
        yield {
            item.name: pool.submit(compute, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)

"""Run small queries concurrently, since running them serially would leave most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

MAX_CONCURRENT_QUERIES = 4


@contextmanager
def started_for(
    test: Callable, request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `work` with each selected test case's parameters and yield futures by case name."""
    cases = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    try:
        yield {case.name: pool.submit(work, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)

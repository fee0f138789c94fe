"""Run parametrized test cases concurrently, since each is mostly single-threaded query planning."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, make_check: Callable[..., Callable[[], None]]
) -> Iterator[dict[tuple, Future]]:
    """Yield futures for the selected tests that use the calling fixture, keyed by test parameters.

    ``make_check`` takes a test's parameters and returns the check to run in a worker thread.
    """
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {tuple(case.values()): pool.submit(make_check(**case)) for case in cases}

"""Run the Spark jobs of parametrised test cases concurrently.

On small inputs, planning and scheduling dominate job time, so this speeds up the suite considerably.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from worktally.scratch import staging_scope


def prefetch_results(
    request: pytest.FixtureRequest, run_case: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Submit ``run_case(**params)`` to a thread pool for each selected test that uses the calling fixture.

    Use with ``yield from`` in a fixture. The yielded function takes the same parameters, blocks until that case
    completes, and returns its result or raises its exception.
    """

    def run_in_staging_scope(params: dict) -> object:
        with staging_scope():
            return run_case(**params)

    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        item.callspec.params
        for item in dependent_tests
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    futures: dict[frozenset, Future] = {
        frozenset(case.items()): pool.submit(run_in_staging_scope, case)
        for case in cases
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)

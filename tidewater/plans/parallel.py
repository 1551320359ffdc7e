"""Submitting independent Spark actions (one per table) from a small thread pool.

Spark schedules jobs from several driver threads at once, so small per-table jobs keep the
cluster busy instead of running one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from threading import Event


def run_concurrently(tasks: dict[str, Callable[[], object]], parallelism: int) -> dict[str, object]:
    """Run independent Spark actions from a small thread pool; on the first failure cancel what
    has not started, wait for what has, and raise that failure."""
    stopped = Event()

    def run(task: Callable[[], object]) -> object:
        if stopped.is_set():  # a free thread may be faster than the cancelling
            return None
        try:
            return task()
        except BaseException:
            stopped.set()
            raise

    pool = ThreadPoolExecutor(max_workers=max(1, parallelism))
    try:
        futures = {name: pool.submit(run, task) for name, task in tasks.items()}
        finished, pending = wait(futures.values(), return_when=FIRST_EXCEPTION)
        failed = [f for f in finished if f.exception() is not None]
        if failed:
            for f in pending:
                f.cancel()
            wait(pending)
            raise failed[0].exception()
        return {name: f.result() for name, f in futures.items()}
    finally:
        pool.shutdown(wait=True, cancel_futures=True)

"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
_CANCEL_INTERVAL_SECONDS = 0.1


@contextmanager
def started(
    spark: SparkSession,
    actions: Sequence[Callable[[], object]],
    seconds: float | None = None,
) -> Iterator[list[Callable[[], object]]]:
    """Submit the actions to a thread pool and yield a list of blocking result getters.

    Each getter returns its action's result or re-raises its exception. It raises ``TimeoutError``
    if it would have to wait beyond ``seconds`` after submission. Exiting the context cancels the
    Spark jobs of any actions still running.
    """
    sc = spark.sparkContext
    job_tag = f"billgauge-{uuid.uuid4().hex}"
    start_time = time.monotonic()

    @inheritable_thread_target(spark)
    def run_with_tag(action: Callable[[], object]) -> object:
        sc.addJobTag(job_tag)
        return action()

    def make_result_getter(future) -> Callable[[], object]:
        if seconds is None:
            return future.result
        return lambda: future.result(max(0.0, start_time + seconds - time.monotonic()))

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, run_with_tag, action) for action in actions
        ]
        try:
            yield [make_result_getter(future) for future in futures]
        finally:
            running = [future for future in futures if not future.cancel()]
            while wait(running, _CANCEL_INTERVAL_SECONDS).not_done:
                sc.cancelJobsWithTag(job_tag)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results. The first error cancels the rest."""
    with started(spark, actions) as result_getters:
        return [get_result() for get_result in result_getters]

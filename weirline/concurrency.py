"""Concurrent execution of Spark jobs that are individually too small to saturate the cluster."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    width: int,
    prefetch: int = 0,
) -> Generator[Result, None, None]:
    """Yield ``func(item)`` for each item in order, running up to ``width`` calls concurrently.

    An item's exception is raised after all earlier results have been yielded. With a width of 1
    and no prefetch, each call starts only after the previous result is consumed. Closing the
    generator waits for running calls. ``prefetch`` extra items are queued to keep the threads busy
    while the caller processes a result.
    """
    pool = ThreadPoolExecutor(width, "weirline")
    futures = deque()
    try:
        for item in items:
            # Each call gets its own copy of the caller's job group and scheduler pool.
            futures.append(pool.submit(inheritable_thread_target(spark)(func), item))
            if len(futures) == width + prefetch:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()
    finally:
        pool.shutdown(cancel_futures=True)

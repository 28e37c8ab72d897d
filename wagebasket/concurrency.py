"""Submitting independent Spark actions side by side, so that small ones share the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently, in the caller's job group, and return their results in order.

    All of them have ended by the time the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [action.result() for action in running]


def shared_property(compute: Callable[[Any], T]) -> property:
    """A cached property that only the first of several threads computes. The others wait for it."""
    name = compute.__name__

    @wraps(compute)
    def get(owner: Any) -> T:
        state = vars(owner)
        with state.setdefault(f"_{name}_lock", Lock()):
            if name not in state:
                state[name] = compute(owner)
            return state[name]

    return property(get)

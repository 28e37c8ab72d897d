"""Tests for cached properties shared by concurrent actions."""

import time

import pytest

from wagebasket.concurrency import shared_property, run_concurrently


class _Panels:
    def __init__(self, failures: int = 0):
        self.runs, self.failures = 0, failures

    @shared_property
    def base(self) -> int:
        self.runs += 1
        time.sleep(0.1)
        if self.runs <= self.failures:
            raise FileNotFoundError("not stored yet")
        return 21

    @shared_property
    def derived(self) -> int:
        return 2 * self.base


def test_shared_property_is_computed_once_across_threads(spark):
    panels = _Panels()
    values = run_concurrently(spark, *[lambda: panels.base, lambda: panels.derived] * 4)
    assert values == [21, 42] * 4 and panels.runs == 1


def test_exception_is_propagated_and_not_cached():
    panels = _Panels(failures=1)
    with pytest.raises(FileNotFoundError):
        assert panels.derived
    assert panels.derived == 42

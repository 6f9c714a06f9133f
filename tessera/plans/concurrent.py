"""Run independent Spark jobs of one plan side by side.

Writing many modest tables one after another leaves most cores idle while
each job starts and commits. Jobs submitted from several driver threads
share the cluster under Spark's scheduler; results come back in input order
and the first failure is raised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

MAX_PARALLEL_JOBS = 4


def run_each(fn: Callable[[T], R], items: Iterable[T], max_workers: int = MAX_PARALLEL_JOBS) -> list[R]:
    """``[fn(x) for x in items]``, with up to ``max_workers`` running at once."""
    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))

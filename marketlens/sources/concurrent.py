"""Run independent per-table Spark jobs side by side.

Spark accepts jobs from several driver threads at once and schedules their
tasks together, so nine small table writes overlap instead of queuing; on a
large table each job still spreads over the whole cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_each(fn, items, max_workers: int = 4) -> list:
    """``[fn(item) for item in items]``, computed by a small thread pool."""
    items = list(items)
    if len(items) <= 1:
        return [fn(item) for item in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))

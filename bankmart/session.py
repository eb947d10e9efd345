"""SparkSession setup and helpers for running concurrent jobs on one session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, Spark otherwise averages shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting the transactions when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loop iterations and streaming micro-batches repeat the same plans, so they can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("bankmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_thread_context(
    spark: SparkSession, action: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap an action so another thread can run it with this thread's job properties and scratch scope."""
    return partial(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones do not wait for large ones.

    Results are returned in the order of `actions`. If one fails, the others finish before the error is raised.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(with_thread_context(spark, action)) for action in actions
        ]
    return [future.result() for future in futures]

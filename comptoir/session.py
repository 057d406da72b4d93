"""Spark session configuration and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed partitions is worthwhile even if it adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "comptoir", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently[T](
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark jobs concurrently and return their results by name.

    All tasks finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}

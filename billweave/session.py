"""Helpers for creating a SparkSession and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance. Results do not depend on them, ANSI mode or the time zone.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide hot keys from AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("billweave").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession,
    action: Callable[[str, Item], Result],
    items: Mapping[str, Item],
) -> dict[str, Result]:
    """Call ``action(name, item)`` for all items concurrently, so that their Spark jobs share the cluster.

    Waits for all calls to finish before returning or raising.
    """
    if len(items) < 2:
        return {name: action(name, item) for name, item in items.items()}
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name, item)
            for name, item in items.items()
        }
    return {name: future.result() for name, future in futures.items()}

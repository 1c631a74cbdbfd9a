"""Spark session setup tuned for these jobs. The jobs also run with any other session."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins on airport or route rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let iterative jobs reuse generated code across iterations instead of recompiling it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds session-scoped classes, and looking them up slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down wide aggregations.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("offblock").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Run a Spark action on a few items concurrently, so stragglers do not leave cores idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

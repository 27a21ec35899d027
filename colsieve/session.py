"""Helpers for starting a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Wide tables can produce generated methods too large to JIT-compile; Spark then runs
    # faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every expression slows plan construction for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `conf` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return builder.getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps the cluster busy when an action's final stage has few tasks. The jobs inherit the
    caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

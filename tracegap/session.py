"""Spark session configuration and helpers for running the jobs."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

SETTINGS = {
    # Let AQE split skewed partitions (hot sessions, teams and circuits) in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Each shuffled lap expands into hundreds of grid points, so even small partitions are costly.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Exceptions raised by a failed Spark action, e.g. when an input file no longer exists.
SPARK_ERRORS = (Py4JJavaError, PySparkException)

# Maps (Spark session, config key) to (original value, active override values).
_overrides: dict[tuple[SparkSession, str], tuple[str, list[str]]] = {}
_overrides_lock = Lock()


def session_builder(app_name: str = "tracegap") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS`` applied. Callers set master, memory and parallelism."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark config value for the duration of the context.

    Contexts may overlap, including across threads. The most recent active override takes
    precedence, and the original value is restored once all contexts have exited.
    """
    with _overrides_lock:
        original_value, active_values = _overrides.setdefault(
            (spark, key), (spark.conf.get(key), [])
        )
        spark.conf.set(key, value)
        active_values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            active_values.remove(value)
            spark.conf.set(key, active_values[-1] if active_values else original_value)
            if not active_values:
                del _overrides[spark, key]


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    for future in futures:
        future.result()

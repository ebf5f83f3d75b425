"""Spark session setup and utilities for running work in a session."""

import contextvars
import pickle
import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One integration run compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended config. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("staffweave").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Set the session's Arrow batch size limit to `max_bytes`, unless it is already lower.

    This is a soft limit: a batch includes the row that reaches it.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(ARROW_BATCH_LIMIT)) > max_bytes:
        spark.conf.set(ARROW_BATCH_LIMIT, max_bytes)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before returning or raising, so a failure never leaves a write running in the background.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(contextvars.copy_context().run, with_session(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value using cloudpickle, so that `register_pickle_by_value` applies to its classes.

    A regular broadcast would pickle those classes by reference.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())

"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings the jobs require. Applied to any session that opens an export.
REQUIRED_CONF = {
    # Use UTC for day, week and month boundaries, and for timestamps without an offset.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join keys across tasks, even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON with duplicate keys is still well-formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuned replacements for Spark's defaults. Values already set on the session take precedence.
PREFERRED_CONF = {
    # Split a join partition once it exceeds twice the median size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Unlike the default type, this one has statistics that enable data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Static settings, which can only be applied when this package creates the session.
STANDALONE_SESSION_CONF = {
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Graph iterations and micro-batches reuse the same plans, which together exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs run unattended, so the Spark UI is disabled unless the caller enables it.
    "spark.ui.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a Spark session for the jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("worktally").config(
        map=STANDALONE_SESSION_CONF | (conf or {})
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to a session, which may have been created externally."""
    defaults = {
        name: value
        for name, value in PREFERRED_CONF.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (defaults | REQUIRED_CONF).items():
        spark.conf.set(name, value)
    return spark


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If any action fails, the first failure is raised after all have finished.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]

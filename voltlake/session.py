"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Performance tuning only. Results do not depend on the session configuration.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Uploads are many small files: pack more into each partition and avoid one listing task per file.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A run generates several hundred classes, and every micro-batch of a stream reuses the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default configuration and any ``overrides``.

    The master URL and resource sizing come from ``spark-submit`` or the caller.
    """
    return (
        SparkSession.builder.appName("voltlake")
        .config(map=DEFAULT_SPARK_CONF | (overrides or {}))
        .getOrCreate()
    )


def read_with_defaults(
    spark: SparkSession,
    defaults: dict[str, str],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read a batch or streaming file source, applying ``defaults`` for config keys not set on ``spark``.

    A file source keeps reading its configuration from the session that created it, and a stream does so on every
    micro-batch. The source is therefore created in an isolated session and shared through a global temp view,
    leaving other jobs' configuration unchanged.
    """
    reader_session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - reader_session.conf.getAll.items():
        if reader_session.conf.isModifiable(key) or not key.startswith("spark."):
            reader_session.conf.set(key, value)
    view_name = f"files_{uuid4().hex}"
    read(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        reader_session.catalog.dropGlobalTempView(view_name)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, so a job only needs disk space for one step at a time."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle.

    All tasks run to completion before the first exception, in submission order, is raised.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]

"""Scratch folders and intermediate tables in the cluster's shared checkpoint folder."""

import functools
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from voltlake.sources.location import Location
from voltlake.sources.tables import write_table

P = ParamSpec("P")

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Locations of the intermediate tables written in the innermost active scope.
_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is created on first use and deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="voltlake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    return f"file://{_get_local_temp_folder().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/voltlake/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate tables on exit. All actions that read them must finish before then."""
    scratch_folders: list[Location] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def _write_scratch_table(
    rows: DataFrame, scope: list[Location] | None
) -> tuple[DataFrame, int]:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    if scope is not None:
        scope.append(Location(spark, folder))
    row_count = write_table(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder), row_count


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write the rows to a scratch table and return a DataFrame that reads it, along with the row count.

    The table survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _write_scratch_table(rows, _scope.get())


def materialize(rows: DataFrame) -> DataFrame:
    return materialize_with_count(rows)[0]


def materialized(operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step operator to materialize its result and clean up its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            return _write_scratch_table(operator(*args, **kwargs), outer_scope)[0]

    return wrapper


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield the result of :func:`materialize_with_count` in a new scratch scope, deleting the table on exit."""
    with scratch_scope():
        yield materialize_with_count(rows)

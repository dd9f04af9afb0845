"""Helpers for running this package's batch functions on executors using Arrow."""

import ctypes
import functools
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltlake.llm.arrays import bounded_slices, to_contiguous_array
from voltlake.sources.location import Location
from voltlake.sources.scratch import new_scratch_path

# Batch function output: column names mapped to equal-length lists, NumPy arrays or Arrow arrays.
Columns = dict[str, Any]

# A task processes roughly this much text at a time, or a single larger text. Its arrays use up to 40x as much memory.
CHUNK_BYTES = 4 << 20
ROW_BYTES = 64

# Spark's default allows batches of up to 64 MB, and each task holds several off-heap copies of a batch.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors, once per application, so they can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_module_sources(files("voltlake"), "voltlake"):
            archive.writestr(path, source)
    target = Location(spark, f"{new_scratch_path(spark, 'code')}.zip")
    target.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _contexts_with_package.add(spark.sparkContext)


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors, and cap the Arrow batch size unless it is already configured."""
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@functools.cache
def _load_malloc_trim() -> Callable[[int], int] | None:
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := _load_malloc_trim():
        malloc_trim(0)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> list[slice]:
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES,
        chunk_bytes,
    )


def table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that converts a task's output columns to an Arrow table with the given schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        is_arrow = isinstance(values, pa.Array | pa.ChunkedArray)
        return (
            to_contiguous_array(values).cast(data_type)
            if is_arrow
            else pa.array(values, data_type)
        )

    def build_table(columns: Columns) -> pa.Table:
        _release_memory()
        return pa.table(
            [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
            schema=arrow_schema,
        )

    return build_table


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(
    df: DataFrame,
    batch_fn: Callable[..., pa.Table],
    schema: str,
    *input_columns: Column,
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from batches of ``input_columns``. No other column leaves the JVM."""
    prepare_session(df.sparkSession)

    def compute(*batches: pa.Array) -> pa.Array:
        return to_contiguous_array(batch_fn(*batches).to_struct_array())

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return_type = StructType.fromDDL(schema)
    result_column = unused_column_name(df, "result")
    result_df = df.withColumn(
        result_column,
        F.arrow_udf(compute, return_type).asNondeterministic()(*input_columns),
    )
    return result_df.withColumns(
        {name: F.col(result_column)[name] for name in return_type.names}
    ).drop(result_column)


def with_text_fields(
    df: DataFrame,
    text_column: str,
    batch_fn: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from a text column, processing it in size-bounded chunks."""
    build_table = table_builder(schema)

    def process_in_chunks(texts: pa.Array) -> pa.Table:
        return pa.concat_tables(
            build_table(batch_fn(texts[chunk])) for chunk in text_chunks(texts)
        )

    return with_fields(df, process_in_chunks, schema, sanitize_text(text_column))

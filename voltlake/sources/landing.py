"""The landing zone: uncompressed and gzip files laid out as ``source/YYYY/MM/name``.

Spark has no built-in way to write a file under a given name, list empty files or handle a corrupt gzip
stream, so small Arrow functions cover these cases. They are nested so that Spark serializes them by value
when sending them to the executors.
"""

import gzip
import os
import posixpath
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import islice
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.session import read_with_defaults
from voltlake.sources.location import Location
from voltlake.sources.tables import build_file_stream_reader, create_literal_table

Batches = Iterator[pa.RecordBatch]

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
DATED_PATH_PATTERN = r"\A[^/]+/([0-9]{4})/([0-9]{2})/[^/]+\z"
MAX_FOLDER_DEPTH = 3
GZIP_MAGIC = b"\x1f\x8b"
MOUNTED_URI_PREFIX = "file:"
PATHS_AT_ONCE = 100_000
BYTES_AT_ONCE = 2**20
LISTING_ENTRY_SCHEMA = "path string, is_file boolean, size_bytes bigint"


def encode_upload_path(file_name: Column | str) -> Column:
    """Encode an upload's name as a path relative to the root. Names like ``a/2026/05/b.json`` are unchanged.

    Special characters are percent-encoded. ``%~`` pads segments that would be empty, hidden or escape the
    root, ``%~`` and ``%$`` prevent name collisions between folders and files, and ``%+/%+`` splits long names.
    """
    path = F.url_encode(file_name)
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        ("%2F", "/"),
        (r"(?<![^/])(?=[._/]|\z)|(?<=\.json|\.gz)(?=/)", "%~"),
        (r"(?<!\.json|\.gz)\z", r"%\$"),
        (r"[^/]{200}(?=[^/])", "$0%+/%+"),
    ):
        path = F.regexp_replace(path, pattern, replacement)
    return path


def decode_upload_path(path: Column | str) -> Column:
    """Invert :func:`encode_upload_path`. Externally written paths with invalid percent-encoding are returned as is."""
    unpadded = F.regexp_replace(F.replace(path, F.lit("%+/%+")), "%[~$]", "")
    return F.coalesce(
        F.try_url_decode(F.replace(unpadded, F.lit("+"), F.lit("%2B"))), path
    )


def _arrow_uri(location: Location) -> str:
    return re.sub(r"\As3[an]:", "s3:", location.uri)


def _deduplicate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Keep the earliest upload for each file name, since uploads never overwrite."""
    earliest_df = uploads_df.groupBy("file_name").agg(
        F.min(F.struct("uploaded_at", "content")).alias("upload")
    )
    return earliest_df.select("file_name", "upload.content")


def read_uploads(uploads_df: DataFrame, folder: str) -> DataFrame:
    """Return the uploads as :func:`read_landing_files` would, without writing them to the landing zone."""
    files_df = _deduplicate_uploads(
        uploads_df.where(F.col("file_name").startswith(f"{folder}/"))
    )
    return files_df.selectExpr(
        "file_name AS source_file_name", "make_valid_utf8(content) AS text"
    )


def land_uploads(uploads_df: DataFrame, root: str) -> int:
    """Write ``(file_name, uploaded_at, content)`` rows as files and return the number of new files.

    Files ending in ``.gz`` are compressed, and existing files are skipped. Each file is written to a hidden
    temporary path and then renamed, which makes task retries idempotent.
    """
    spark = uploads_df.sparkSession
    uri = _arrow_uri(Location(spark, root))

    def write_files(batches: Batches) -> Batches:
        filesystem, base = fs.FileSystem.from_uri(uri)
        landed_count = 0
        make_folder = lru_cache(lambda folder: filesystem.create_dir(folder))
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target = posixpath.join(base, path)
                if filesystem.get_file_info(target).type != fs.FileType.NotFound:
                    continue
                folder = posixpath.dirname(target)
                temp_path = f"{folder}/.{uuid4().hex}"
                make_folder(folder)
                compression = (
                    "gzip" if path.replace("%+/%+", "").endswith(".gz") else None
                )
                with filesystem.open_output_stream(temp_path, compression) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, target)
                landed_count += 1
        yield pa.record_batch({"landed": [landed_count]})

    files_df = _deduplicate_uploads(uploads_df).select(
        encode_upload_path("file_name").alias("path"), "content"
    )
    return (
        files_df.mapInArrow(write_files, "landed bigint")
        .agg(F.sum("landed"))
        .first()[0]
        or 0
    )


def _expand_folders(
    entries_df: DataFrame, uri: str, max_depth: int | None
) -> DataFrame:
    """Replace each folder entry with its contents, recursing up to ``max_depth`` levels.

    Listings of mounted folders are streamed without file sizes. Object store listings include them.
    """

    def list_children(
        filesystem: fs.FileSystem, folder: str
    ) -> Iterator[tuple[str, bool, int | None]]:
        if not isinstance(filesystem, fs.LocalFileSystem):
            file_infos = filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            yield from (
                (info.base_name, info.is_file, info.size) for info in file_infos
            )
        elif os.path.isdir(folder):
            with os.scandir(folder) as entries:
                yield from ((entry.name, entry.is_file(), None) for entry in entries)

    def walk(
        filesystem: fs.FileSystem, base: str, folder: str, depth: int
    ) -> Iterator[dict]:
        for name, is_file, size in list_children(
            filesystem, posixpath.join(base, folder)
        ):
            if name.startswith((".", "_")):
                continue
            if is_file or depth == max_depth:
                yield {
                    "path": posixpath.join(folder, name),
                    "is_file": is_file,
                    "size_bytes": size,
                }
            else:
                yield from walk(
                    filesystem, base, posixpath.join(folder, name), depth + 1
                )

    def list_folders(batches: Batches) -> Batches:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            folders = batch["path"].filter(pc.invert(batch["is_file"])).to_pylist()
            entries = (
                entry
                for folder in folders
                for entry in walk(filesystem, base, folder, 1)
            )
            while chunk := list(islice(entries, PATHS_AT_ONCE)):
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    return entries_df.mapInArrow(list_folders, LISTING_ENTRY_SCHEMA)


def _with_file_sizes(files_df: DataFrame, uri: str) -> DataFrame:
    """Fill in missing file sizes, dropping any file that no longer exists when its size is looked up."""

    def fill_missing_sizes(batches: Batches) -> Batches:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            sizes, null_mask = batch["size_bytes"], batch["size_bytes"].is_null()
            paths = [
                posixpath.join(base, path)
                for path in batch["path"].filter(null_mask).to_pylist()
            ]
            fetched_sizes = pa.array(
                [info.size for info in filesystem.get_file_info(paths)], sizes.type
            )
            yield pa.record_batch(
                [
                    *batch.columns[:-1],
                    pc.replace_with_mask(sizes, null_mask, fetched_sizes),
                ],
                batch.schema,
            )

    return files_df.mapInArrow(fill_missing_sizes, LISTING_ENTRY_SCHEMA).where(
        "size_bytes IS NOT NULL"
    )


def list_landing_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Return one row per landed file with its source, month and stored size, without opening any files.

    ``folder`` limits the listing to a source, year or month. One task finds the month folders, which are
    then listed in parallel. Paths are repartitioned before any per-file work to avoid skew when a single
    month contains most of the files.
    """
    uri = _arrow_uri(Location(spark, root))
    folder = folder.strip("/")
    num_partitions = spark.sparkContext.defaultParallelism
    start_df = create_literal_table(
        spark, [{"path": folder, "is_file": False}], LISTING_ENTRY_SCHEMA
    )
    remaining_depth = max(
        MAX_FOLDER_DEPTH - len(folder.split("/") if folder else []), 1
    )
    months_df = _expand_folders(start_df, uri, remaining_depth).repartition(
        num_partitions, "path"
    )
    paths_df = _expand_folders(months_df, uri, None).repartition(num_partitions, "path")
    files_df = _with_file_sizes(paths_df, uri).withColumn(
        "file_name", decode_upload_path("path")
    )
    file_name = F.col("file_name")
    return files_df.select(
        file_name,
        F.when(file_name.contains("/"), F.substring_index(file_name, "/", 1)).alias(
            "source"
        ),
        F.regexp_extract(file_name, DATED_PATH_PATTERN, 1)
        .try_cast("int")
        .alias("folder_year"),
        F.regexp_extract(file_name, DATED_PATH_PATTERN, 2)
        .try_cast("int")
        .alias("folder_month"),
        file_name.endswith(".gz").alias("is_gzip"),
        "size_bytes",
    )


def _source_file_name(root: Location) -> Column:
    return decode_upload_path(
        F.substr("path", F.lit(len(str(root).rstrip("/")) + 2))
    ).alias("source_file_name")


def _texts(files_df: DataFrame, root: Location) -> DataFrame:
    """Decode file contents as text, decompressing gzip and replacing invalid UTF-8 with U+FFFD.

    A corrupt gzip file yields null text, whereas Spark's codec would fail the job or silently drop the file.
    Only compressed content is sent from the JVM to Python, and results are returned one file at a time.
    """

    def decompress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for compressed in batch:
                try:
                    content = (
                        gzip.decompress(compressed.as_py())
                        if compressed.is_valid
                        else None
                    )
                except (OSError, EOFError, zlib.error):
                    content = None
                yield pa.array([content], compressed.type)

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on the text.
    gunzip_udf = F.arrow_udf(decompress, "binary").asNondeterministic()
    content = F.col("content")
    is_gzip = F.substring(content, 1, len(GZIP_MAGIC)) == F.lit(GZIP_MAGIC)
    decompressed = F.when(is_gzip, gunzip_udf(F.when(is_gzip, content))).otherwise(
        content
    )
    return files_df.select(
        _source_file_name(root),
        F.make_valid_utf8(decompressed.cast("string")).alias("text"),
    )


def _read_small_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read many files per task. By default, Spark runs a listing task per file and assumes a 4 MB open cost."""
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    return read_with_defaults(spark, defaults, read_fn)


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return create_literal_table(spark, [], BINARY_FILE_SCHEMA)
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    return _read_small_files(
        spark,
        lambda session: session.read.load(
            escaped_paths, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        ),
    )


def _scan_folder(spark: SparkSession, folder: Location) -> DataFrame:
    return _scan(spark, [str(folder)] if folder.exists() else [])


def read_landing_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Return ``(source_file_name, text)`` for every non-empty file in a source, year or month folder."""
    base = Location(spark, root)
    return _texts(_scan_folder(spark, base / folder), base)


def list_landed_paths(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Return ``(source_file_name, path)`` for every non-empty file in a folder, without opening any files."""
    base = Location(spark, root)
    return _scan_folder(spark, base / folder).select(_source_file_name(base), "path")


def stream_landed_paths(
    spark: SparkSession, root: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`list_landed_paths` that emits each file once, on arrival."""
    base = Location(spark, root)
    (base / folder).make_folder()

    def read_stream(session: SparkSession) -> DataFrame:
        reader = (
            build_file_stream_reader(session, files_per_batch)
            .format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
        )
        return reader.load(str(base / folder), recursiveFileLookup=True)

    return _read_small_files(spark, read_stream).select(_source_file_name(base), "path")


def _read_mounted_files(chosen: DataFrame) -> DataFrame:
    """Read ``(path, content)`` for files on a file system mounted on every executor."""

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            paths = batch["path"].to_pylist()
            contents = []
            buffered_bytes = 0
            for files_read, path in enumerate(paths, 1):
                with open(path.removeprefix(MOUNTED_URI_PREFIX), "rb") as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_AT_ONCE or files_read == len(paths):
                    yield pa.record_batch(
                        {
                            "path": paths[files_read - len(contents) : files_read],
                            "content": contents,
                        }
                    )
                    contents, buffered_bytes = [], 0

    paths_df = chosen.select("path").repartition(
        chosen.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return paths_df.mapInArrow(read_files, "path string, content binary")


def open_files(chosen: DataFrame, root: str) -> DataFrame:
    """Return ``(source_file_name, text)`` for the files listed in the ``path`` column of ``chosen``.

    Executors read mounted files directly, so their paths are never collected to the driver. Other storage may
    need Spark's own connector, which plans scans from path lists. These lists are collected in bounded chunks.
    """
    spark = chosen.sparkSession
    base = Location(spark, root)
    if str(base).startswith(MOUNTED_URI_PREFIX):
        return _texts(_read_mounted_files(chosen), base)
    paths = (
        row.path for row in chosen.select("path").hint("rebalance").toLocalIterator()
    )
    scans = [
        _scan(spark, chunk)
        for chunk in iter(lambda: list(islice(paths, PATHS_AT_ONCE)), [])
    ]
    return _texts(reduce(DataFrame.union, scans or [_scan(spark, [])]), base)

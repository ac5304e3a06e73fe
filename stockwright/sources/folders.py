"""Distributed listing and reading of directories of arbitrary files.

Spark's file sources hold the listing on the driver, skip empty files and names that start with a
dot or an underscore, and fail on unreadable files. This module stores the listing in a DataFrame,
keeps paths as bytes, and isolates errors to the affected file or subdirectory. Executors access
the directory through PyArrow filesystems.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.session import (
    register_pickle_by_value,
    get_shuffle_partitions,
    create_small_dataframe,
)
from stockwright.sources.storage import (
    mark_materialized,
    exists,
    materialize,
    qualify_path,
)

register_pickle_by_value(__name__)

# Each file is loaded as a single column value, so several copies must fit in task memory.
MAX_FILE_BYTES = 256 * 1024 * 1024

_ENTRY_SCHEMA = "path binary, name string, is_folder boolean, size bigint, modified_at timestamp_ntz"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 64 * 1024 * 1024
# Opening a file on an object store takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 * 1024


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a directory path to a URI that PyArrow filesystems accept."""
    return quote(qualify_path(spark, folder), safe=":/@").replace("s3a://", "s3://", 1)


def _base_name(file_info: FileInfo) -> bytes:
    """Return the base name as bytes, recovered from the error if Arrow's strict decoding fails."""
    try:
        return file_info.base_name.encode()
    except UnicodeDecodeError as error:
        return error.object


def _is_symlink_cycle(root: bytes, folder: bytes) -> bool:
    """Return whether a local directory resolves to one of its ancestors through symlinks."""
    path_prefixes = accumulate(folder.split(b"/"), posixpath.join, initial=root)
    *ancestors, resolved_path = map(os.path.realpath, path_prefixes)
    return resolved_path in ancestors


def _entries(filesystem: FileSystem, root: bytes, folder: bytes) -> Iterator[tuple]:
    """Yield a directory's direct children, or one placeholder for an unlistable subdirectory."""

    def make_entry(
        path: bytes, is_folder: bool, size: int | None, mtime_ns: int | None
    ) -> tuple:
        name = path.decode(errors="backslashreplace")
        return path, name, is_folder, size, (mtime_ns or 0) // 1000

    if (
        folder
        and isinstance(filesystem, LocalFileSystem)
        and _is_symlink_cycle(root, folder)
    ):
        return
    try:
        children = filesystem.get_file_info(FileSelector(posixpath.join(root, folder)))
    except (OSError, pa.ArrowException):
        if not folder:
            raise
        yield make_entry(folder, False, None, None)
        return
    for child in children:
        path, size = posixpath.join(folder, _base_name(child)), child.size
        is_folder = child.type == FileType.Directory
        yield make_entry(
            path, is_folder, size if child.is_file else None, child.mtime_ns
        )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning ``path``, ``name``, ``size`` and ``modified_at``.

    ``path`` is the relative path as bytes; ``name`` is the decoded path, with invalid UTF-8 bytes
    escaped (e.g. ``\\xe9``). Timestamps are UTC. Size is null for subdirectories that cannot be
    listed and for non-regular files such as pipes. Symlink cycles are traversed only once.

    The traversal is breadth-first, with each level listed in parallel and materialized. Only the
    directory count for each level is collected to the driver.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    uri = to_arrow_uri(spark, folder)
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    record_type = pa.struct(to_arrow_schema(schema))

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry
            for path in paths
            for entry in _entries(filesystem, root.encode(), path)
        )
        for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(entry_batch, record_type))

    levels = []
    pending_dirs = create_small_dataframe(spark, [[b""]], "path binary")
    pending_count = 1
    while pending_count:
        repartitioned_df = pending_dirs.repartition(
            min(pending_count, get_shuffle_partitions(spark)), "path"
        )
        levels.append(
            materialize(repartitioned_df.mapInArrow(list_directories, schema))
        )
        pending_dirs = levels[-1].filter("is_folder").select("path")
        pending_count = pending_dirs.count()
    return mark_materialized(
        reduce(DataFrame.union, levels).filter("NOT is_folder").drop("is_folder")
    )


def read_file_contents(
    files: DataFrame, folder: str, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read the listed files into a ``content`` column, dropping ``path`` and ``size``.

    ``content`` is null if a file is missing, unreadable, has a null size or exceeds ``max_bytes``.
    The partition count scales with the total file size. The result is not materialized, so the
    files are read again each time it is computed.
    """
    uri = to_arrow_uri(files.sparkSession, folder)

    def read_files(paths: pa.Array) -> pa.Array:
        filesystem, root = FileSystem.from_uri(uri)

        def read_file(path: bytes) -> bytes | None:
            try:
                with filesystem.open_input_file(
                    posixpath.join(root.encode(), path)
                ) as file:
                    return file.read() if file.size() <= max_bytes else None
            except (OSError, pa.ArrowException):
                return None

        return pa.array(
            [path and read_file(path) for path in paths.to_pylist()], pa.binary()
        )

    within_size_limit = col("size") <= max_bytes
    total_cost_bytes = (
        files.filter(within_size_limit)
        .agg(F.sum(col("size") + _OPEN_COST_BYTES))
        .first()[0]
        or 0
    )
    content = arrow_udf(read_files, "binary")(
        when(within_size_limit, col("path").cast("binary"))
    )
    repartitioned_df = files.repartition(
        total_cost_bytes // _BYTES_PER_TASK + 1, "path"
    )
    return repartitioned_df.withColumn("content", content).drop("path", "size")

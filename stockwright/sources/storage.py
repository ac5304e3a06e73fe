"""Shared storage: checkpoints, work folders and small control files on any Hadoop file system."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import threading
import uuid
import weakref
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_materialized_dfs: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder, which
    is removed when the process ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="stockwright-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            folder = Path(temp_dir).as_uri()
        if checkpoint_dir is None or not checkpoint_dir.startswith(
            qualify_path(spark, folder)
        ):
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs without an output folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def mark_materialized(df: DataFrame) -> DataFrame:
    """Mark ``df`` as reading only immutable files, so that ``materialize`` skips it."""
    _materialized_dfs.add(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` once to the shared folder, so that it survives executor loss."""
    if df in _materialized_dfs:
        return df
    shared_folder(df.sparkSession)
    return mark_materialized(df.select("*").checkpoint())


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so that the result holds no reference to the original plan."""
    folder = new_work_folder_path(df.sparkSession, "table")
    df.write.parquet(folder)
    return mark_materialized(df.sparkSession.read.schema(df.schema).parquet(folder))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Only use this on folders the caller created in this run."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modificationTime`` without opening it."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON control file, or return None if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON control file atomically, so that readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    filesystem, temp_path = _get_filesystem_and_path(
        spark, f"{path}.{uuid.uuid4().hex}.draft"
    )
    stream = filesystem.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(temp_path, hadoop.Path(path), rename_options)

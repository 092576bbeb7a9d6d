"""Helpers for the cluster's shared file system.

Nothing is overwritten. Only ``ScratchSpace`` deletes files, and only those that it created.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swipeguard.session import is_local, settings

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_modification_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Return each data file's modification time in epoch milliseconds, keyed and sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    data_files = [
        status
        for status in fs.listStatus(hadoop_path)
        if status.getPath().getName()[0] not in "._"
    ]
    return dict(
        sorted(
            (status.getPath().toString(), status.getModificationTime())
            for status in data_files
        )
    )


def set_sequential_modification_times(
    spark: SparkSession, path: str, first: int
) -> None:
    """Set consecutive modification times from ``first``, so a file stream reads a new folder's files in order."""
    for mtime, file_path in enumerate(get_modification_times(spark, path), first):
        fs, hadoop_path = _resolve_hadoop_path(spark, file_path)
        fs.setTimes(hadoop_path, mtime, -1)


def commit_folder(spark: SparkSession, finished: str, path: str) -> None:
    """Rename a fully written folder to its final path, so it becomes visible to readers atomically."""
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _resolve_hadoop_path(spark, finished)[1], target
    ):
        raise OSError(f"cannot publish {finished} as {path}")


def write_once(spark: SparkSession, save: Callable[[str], object], path: str) -> None:
    """Write ``path`` atomically using the ``save`` callback, unless it already exists.

    Output is staged in a hidden sibling path and renamed on completion, so an interrupted run
    never exposes partial results to readers or retries.
    """
    if exists(spark, path):
        return
    staging_path = f"{_resolve_hadoop_path(spark, path)[1].getParent().toString() or '.'}/_pending-{uuid.uuid4().hex}"
    save(staging_path)
    commit_folder(spark, staging_path, path)


def write_metadata(spark: SparkSession, path: str, value: object) -> None:
    """Write a small JSON metadata file unless it already exists. Does not trigger a Spark job."""

    def write_json(staging_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as file:
            file.write(bytearray(json.dumps(value).encode()))

    write_once(spark, write_json, path)


def read_metadata(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return json.loads(bytes(file.readAllBytes()))


def get_or_create_metadata(
    spark: SparkSession, path: str, make: Callable[[], object]
) -> Any:
    """Return the metadata at ``path``, initializing it from ``make()`` if it does not exist."""
    if not exists(spark, path):
        write_metadata(spark, path, make())
    return read_metadata(spark, path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of the given files or folders."""
    file_stats = []
    for fs, hadoop_path in (_resolve_hadoop_path(spark, path) for path in paths):
        status = fs.getFileStatus(hadoop_path)
        summary = fs.getContentSummary(hadoop_path)
        file_stats.append(
            (
                status.getPath().toString(),
                status.getModificationTime(),
                summary.getLength(),
            )
        )
    return hashlib.sha256(repr(file_stats).encode()).hexdigest()[:32]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="swipeguard-"))
    return sc.getCheckpointDir()


def new_work_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/swipeguard/{purpose}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _written(rows, new_work_folder_path(rows.sparkSession, purpose))


class ScratchSpace:
    """Context manager that materializes intermediate results and deletes them on exit.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak shuffle disk usage
    is that of the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._purpose = purpose
        self._own_folder = new_work_folder_path(spark, purpose)

    def __enter__(self) -> ScratchSpace:
        make_folder(self._spark, self._own_folder)
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._own_folder)
        fs.delete(hadoop_path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame that is readable until the context exits."""
        with settings(self._spark, _FREE_SHUFFLE_FILES):
            return _written(rows, f"{self._own_folder}/{uuid.uuid4().hex}")

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame that remains readable after the context exits."""
        with settings(self._spark, _FREE_SHUFFLE_FILES):
            return materialize(rows, self._purpose)

"""Folders that the driver and all executors see, and files in them."""

from __future__ import annotations

import ctypes
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    Where a session on one machine names none, a new temporary folder serves; on a
    cluster the setting is required, as executors don't share such a folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="rillet-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet in use, for the files of one run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Setting that has Spark drop an execution's shuffle files at its end.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """A block whose executions drop their shuffle files at their end.

    For results that are kept or small: nothing reads those files again, and they would
    otherwise fill the disks during jobs of many rounds.
    """
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.checkpoint()


def give_back() -> None:
    """Return freed memory to the system at the end of a task.

    Spark keeps its Python workers for later stages; what one stage has freed would otherwise
    stay with them while the next stage needs it elsewhere.
    """
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL("libc.so.6").malloc_trim(0)
    except (OSError, AttributeError):
        pass  # another C library, which has no such call


def _system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@contextmanager
def written(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A new file that appears under its name only when complete.

    A repeated or speculative attempt of a task writes the same bytes to a file of
    its own and then takes the name, so readers never see a part of a file.
    """
    system, root = _system(folder)
    system.create_dir(root, recursive=True)
    attempt = f"{root}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt, compression=None) as out:
        yield out
    system.move(attempt, f"{root}/{name}")


def opened(folder: str, name: str) -> pa.NativeFile:
    """A file of :func:`written` for reading at any position."""
    system, root = _system(folder)
    return system.open_input_file(f"{root}/{name}")

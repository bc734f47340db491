"""Utilities for the directory shared by all executors, scratch tables and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Marker file that Spark creates in a table's directory after a successful write.
SUCCESS_MARKER = "_SUCCESS"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only local mode may leave that unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the context's checkpoint directory if unset. MLlib needs it to truncate lineage in iterative algorithms."""
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/txnrisk/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory and return its path. It is deleted on application exit."""
    path = new_scratch_path(spark, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared directory and read it back.

    This truncates lineage, survives executor loss, enables column pruning in later passes and gives the optimizer
    accurate size statistics. The table is deleted when the enclosing ``scratch_scope`` or the application exits.
    """
    return _write_scratch(rows, _scratch_scope.get())


@contextmanager
def scratch(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits. Use for large intermediate results."""
    with ExitStack() as cleanup_stack:
        yield _write_scratch(rows, cleanup_stack)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block, so long-running streams do not leak storage."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield


def _write_scratch(rows: DataFrame, cleanup_stack: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if cleanup_stack is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".partial")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that task code resolves it to the same location as Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_completed_dirs(spark: SparkSession, parent_dir: str, marker: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain the ``marker`` file, which writers create last."""
    fs, hadoop_path = _get_filesystem_and_path(spark, parent_dir)
    if not fs.exists(hadoop_path):
        return []
    subdirs = (status.getPath() for status in fs.listStatus(hadoop_path))
    return sorted(
        subdir.getName() for subdir in subdirs if fs.exists(subdir.suffix(f"/{marker}"))
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

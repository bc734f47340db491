"""Session settings, size estimates, caching and concurrent job submission."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from statistics import median_low
from threading import Condition
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 10
# A stored table below this size per core may have fewer input partitions than there are cores.
_SMALL_INPUT_BYTES_PER_CORE = 16 << 20
# Minimum compressed input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 192 << 10
# At or above this input size per core, a single model fit saturates the cores.
_BUSY_FIT_BYTES_PER_CORE = 4 << 20
# The JVM never JIT-compiles a method larger than this, however often it runs.
_MAX_COMPILED_METHOD_BYTES = 8000
# Fraction of executor storage memory that can be reserved. The rest is left for shuffles and small caches.
_RESERVABLE_FRACTION = 0.7

_reservations: list[int] = []
_reservation_released = Condition()


def session_builder(app_name: str = "txnrisk") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Recording the call site of every column operation makes plans several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Generated code for wide rows is slow to compile, so enlarge the codegen cache and the JVM code cache.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=768m")
    )


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the ``with`` block, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the ``with`` block, skip whole-stage codegen when wide rows make a method too large to JIT-compile."""
    return default_settings(
        spark, {"spark.sql.codegen.hugeMethodLimit": str(_MAX_COMPILED_METHOD_BYTES)}
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, or a very large value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(
    rows: DataFrame, source_df: DataFrame, *unique_key: str
) -> DataFrame:
    """Repartition ``rows`` across the cores before expensive per-row work if its source table ``source_df`` is small.

    A large table already has enough input partitions, so it is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(source_df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions, *unique_key)
        if num_partitions > 1 and size_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    # Identical plans share one cache entry. A unique always-true filter stops other callers from unpersisting this one.
    isolated_df = rows.where(f"'{uuid.uuid4()}' IS NOT NULL")
    try:
        yield isolated_df.persist(level)
    finally:
        isolated_df.unpersist()


def total_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across all executors."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    memory_sizes = [info.totalOnHeapStorageMemory() for info in executor_infos] or [0]
    # Executors are identically sized. The one extra entry is the driver, which caches data only in local mode.
    return median_low(memory_sizes) * max(len(memory_sizes) - 1, 1)


@contextmanager
def reserved_memory(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of storage memory, blocking until they fit alongside other threads' reservations.

    A request that exceeds the reservable capacity runs exclusively.
    """
    headroom_bytes = _RESERVABLE_FRACTION * total_storage_memory_bytes(spark) - size
    with _reservation_released:
        _reservation_released.wait_for(
            lambda: not _reservations or sum(_reservations) <= headroom_bytes
        )
        _reservations.append(size)
    try:
        yield
    finally:
        with _reservation_released:
            _reservations.remove(size)
            _reservation_released.notify_all()


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent steps in a thread pool so their Spark jobs overlap, and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def fit_ensemble_members(
    source_df: DataFrame, fit_fns: Iterable[Callable[[], T]]
) -> list[T]:
    """Fit several independent models that all train on the stored table ``source_df``.

    On a small table, the fits run concurrently to use all cores. On a large one, each fit saturates the cores and
    caches its own copy of the data, so only two run at a time, each using the other's idle periods.
    """
    spark = source_df.sparkSession
    is_small = (
        estimate_size_bytes(source_df)
        < spark.sparkContext.defaultParallelism * _BUSY_FIT_BYTES_PER_CORE
    )
    return run_concurrently(spark, fit_fns, _MAX_CONCURRENT_JOBS if is_small else 2)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a driver-local DataFrame that needs no tasks, for bounded reports such as one row per column or epoch."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Fixed-size summaries computed per partition with NumPy and merged on the executors by tree aggregation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

S = TypeVar("S")

# Approximate upper bound on the number of summaries merged by one task.
_MERGE_FAN_IN = 32


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix, with nulls as NaN."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // len(list_array))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def aggregate_partitions(
    df: DataFrame,
    summarize_partition: Callable[[Iterator[pa.RecordBatch]], S],
    merge: Callable[[S, S], S],
) -> S | None:
    """Summarize each non-empty partition and merge the results. Return None if there are no rows."""

    def summarize_and_pickle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            summary = summarize_partition(chain([first_batch], batches))
            yield pa.record_batch({"summary": [cloudpickle.dumps(summary)]})

    def merge_optional(left: S | None, right: S | None) -> S | None:
        return right if left is None else left if right is None else merge(left, right)

    summaries_rdd = df.mapInArrow(summarize_and_pickle, "summary binary").rdd.map(
        lambda row: cloudpickle.loads(row.summary)
    )
    depth = math.ceil(math.log(max(summaries_rdd.getNumPartitions(), 2), _MERGE_FAN_IN))
    return summaries_rdd.treeAggregate(None, merge_optional, merge_optional, depth)


def first_occurrence_indices(keys: list) -> np.ndarray:
    """For each key, return the index of its first occurrence."""
    first_index_by_key: dict = {}
    return np.array(
        [first_index_by_key.setdefault(key, index) for index, key in enumerate(keys)],
        dtype=np.intp,
    )


def first_equal_column_indices(mask: np.ndarray) -> np.ndarray:
    """For each column of a boolean matrix, return the index of the first identical column."""
    return first_occurrence_indices(
        [column.tobytes() for column in np.ascontiguousarray(mask.T)]
    )

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.llm.arrays import SLICE_BYTES, slice_batch
from txnrisk.operators.lookup import FIELD_BYTES, Lookup, join_lookups
from txnrisk.storage import materialize

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to use as a surrogate key across trillions of rows."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes unless it is already configured, and return ``df``.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch. The setting is read at
    execution time, so it is not restored afterwards.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)
    return df


def map_arrow_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices of bounded text size. It must return the columns declared in ``ddl``."""
    schema = ddl_to_arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, slice_bytes):
                yield pa.record_batch(list(func(batch_slice)), schema=schema)

    return limit_arrow_batch_size(df).mapInArrow(map_batches, ddl)


@dataclass(frozen=True)
class MaterializedTable:
    """A table in shared storage, keyed by its first column, with size statistics collected on write.

    Joins broadcast the table if it is small enough. Otherwise they shuffle, with hot keys split across tasks.
    """

    rows: DataFrame
    count: int
    size_bytes: int
    totals: dict[str, float]

    @classmethod
    def store(cls, df: DataFrame, **totals: Column) -> MaterializedTable:
        """Materialize ``df`` and sum each expression in ``totals`` in the same pass."""
        sum_exprs = {
            "count": lit(1),
            "size_bytes": _estimate_row_bytes(df.schema),
            **totals,
        }
        observation = Observation()
        metrics = (
            zeroifnull(F.sum(expr)).alias(name) for name, expr in sum_exprs.items()
        )
        materialized = materialize(df.observe(observation, *metrics))
        stats = dict(observation.get)
        return cls(materialized, stats.pop("count"), stats.pop("size_bytes"), stats)

    def add_to(
        self, df: DataFrame, join_key: Column | str, suffix: str = ""
    ) -> DataFrame:
        """Left-join this table's non-key columns onto ``df``. They are null where ``join_key`` has no match.

        The first column of ``df`` is used to salt hot keys, so it should distinguish rows that share a key.
        """
        lookup_df = self.rows.toDF(*(name + suffix for name in self.rows.columns))
        lookup = Lookup(
            col(join_key) if isinstance(join_key, str) else join_key,
            lookup_df,
            self.size_bytes,
        )
        return join_lookups(df, lookup, row_key=df.columns[0])

    def matches(self, df: DataFrame, join_key: Column | str) -> DataFrame:
        """Like ``add_to``, but as an inner join. This table's second column must not contain nulls."""
        return self.add_to(df, join_key).where(col(self.rows.columns[1]).isNotNull())

    def beside(self, docs: DataFrame, join_key: Column) -> DataFrame:
        """Like ``add_to``, but nest the columns of ``docs`` in a ``row`` struct to avoid name collisions."""
        return self.add_to(
            docs.select("doc_id", join_key.alias("probe"), struct("*").alias("row")),
            "probe",
        )


def _estimate_row_bytes(schema: StructType, prefix: str = "") -> Column:
    """Estimate a row's in-memory size. Supports numbers, text, structs, and arrays of numbers or numeric structs."""
    size = lit(FIELD_BYTES * (len(schema) + 1)).cast("long")
    for field in schema:
        name = prefix + field.name
        type_name = field.dataType.typeName()
        if type_name == "struct":
            size += _estimate_row_bytes(field.dataType, f"{name}.")
        elif type_name == "array":
            element_type = field.dataType.elementType
            fields_per_element = (
                len(element_type) + 2 if isinstance(element_type, StructType) else 1
            )
            size += FIELD_BYTES * (
                2 + fields_per_element * zeroifnull(array_size(name)).cast("long")
            )
        elif type_name in ("string", "binary"):
            size += zeroifnull(octet_length(name))
    return size

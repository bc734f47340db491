"""Lookup joins that handle any lookup table size and any key skew.

A lookup table whose measured size is within ``spark.txnrisk.broadcastBytes`` is broadcast to avoid a shuffle.
Larger tables use a salted shuffle join, which spreads each hot key across tasks in proportion to its row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from txnrisk.functions.wide import null_safe_join_key, is_one_of, quoted
from txnrisk.operators.stage import Stored
from txnrisk.runtime import estimate_size_bytes
from txnrisk.schema import KEY
from txnrisk.storage import materialize

BROADCAST_BYTES = "spark.txnrisk.broadcastBytes"
FIELD_BYTES = 8

_DEFAULT_BROADCAST_BYTES = 64 << 20
# Assumed ratio of in-memory size to compressed file size, for tables whose size was not measured.
_COMPRESSION_RATIO = 16


@dataclass(frozen=True)
class Lookup:
    """A join of ``probe``, an expression over the input rows, to the unique key in the first column of ``entries``.

    ``size_bytes`` is the measured size of ``entries``. If it is None, the optimizer's estimate is used instead.
    """

    probe: Column
    entries: DataFrame
    size_bytes: int | None = None

    def fits_broadcast(self) -> bool:
        size = (
            _COMPRESSION_RATIO * estimate_size_bytes(self.entries)
            if self.size_bytes is None
            else self.size_bytes
        )
        return size <= int(
            self.entries.sparkSession.conf.get(
                BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)
            )
        )


def join_lookups(df: DataFrame, *lookups: Lookup, row_key: str = KEY) -> DataFrame:
    """Left join each lookup's value columns onto ``df``. Values are null where the probe is null or unmatched.

    Hot keys are salted with a hash of ``row_key``, or of the whole row if that column is absent.
    """
    row_hash = xxhash64(row_key if row_key in df.columns else "*")
    joined_df = df
    for lookup in lookups:
        lookup_df = lookup.entries.withColumnRenamed(
            lookup.entries.columns[0], "_entry"
        )
        if lookup.fits_broadcast():
            joined_df = joined_df.join(
                broadcast(lookup_df), lookup.probe == col("_entry"), "left"
            ).drop("_entry")
        else:
            joined_df = _salted_join(
                joined_df,
                lookup.probe,
                lookup_df,
                _compute_salt_counts(df, lookup.probe),
                row_hash,
            )
    return joined_df


def join_group_values(
    df: DataFrame, per_group_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join ``per_group_df``, which has one row per group, onto every row of the matching group in ``df``."""
    lookup_df = (
        materialize(per_group_df)
        .select(null_safe_join_key(group_cols).alias("_group"), "*")
        .drop(*group_cols)
    )
    return join_lookups(df, Lookup(null_safe_join_key(group_cols), lookup_df))


def _compute_salt_counts(df: DataFrame, probe: Column) -> DataFrame:
    """Return each join key in ``df`` with its salt count: the number of shuffle partitions its rows would fill."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = materialize(df.groupBy(probe.alias("_key")).count())
    rows_per_partition = max(
        (counts_df.agg(F.sum("count")).first()[0] or 0) / n_partitions, 1
    )
    return counts_df.select(
        "_key", ceil(col("count") / rows_per_partition).alias("_salts")
    )


def _salted_join(
    df: DataFrame,
    probe: Column,
    lookup_df: DataFrame,
    salts_df: DataFrame,
    row_hash: Column,
) -> DataFrame:
    # There are fewer hot keys than shuffle partitions, so they are always safe to broadcast.
    salted_df = (
        df.join(
            broadcast(salts_df.filter("_salts > 1")),
            probe.eqNullSafe(col("_key")),
            "left",
        )
        .withColumn("_row_salt", pmod(row_hash, coalesce("_salts", lit(1))))
        .drop("_key", "_salts")
    )
    # Keep only the keys present in the input, so a small batch never shuffles a large lookup table.
    salted_lookup_df = (
        lookup_df.join(salts_df, col("_entry") == col("_key"))
        .withColumn("_entry_salt", explode(sequence(lit(0), col("_salts") - 1)))
        .drop("_key", "_salts")
    )
    join_condition = (probe == col("_entry")) & (col("_row_salt") == col("_entry_salt"))
    return salted_df.join(salted_lookup_df.hint("merge"), join_condition, "left").drop(
        "_entry", "_row_salt", "_entry_salt"
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row, assuming only fixed-width and string columns."""
    size = lit(FIELD_BYTES * (len(df.columns) + 1))
    for name, sql_type in df.dtypes:
        if sql_type == "string":
            size += zeroifnull(octet_length(name))
    return size


@dataclass
class Dictionaries(Stored):
    """Fitted dictionaries for several columns, stored in one table and identified by ``column_name``.

    ``entries`` and ``sizes`` hold each dictionary's row count and size in bytes.
    """

    table: DataFrame
    entries: dict[str, int]
    sizes: dict[str, int]

    @classmethod
    def store(cls, df: DataFrame) -> Dictionaries:
        """Materialize ``df`` to shared storage and record each dictionary's row count and size."""
        materialized_df = materialize(df)
        stats = (
            materialized_df.groupBy("column_name")
            .agg(F.count("*"), F.sum(estimate_row_bytes(materialized_df)))
            .collect()
        )
        return cls(
            materialized_df,
            {name: count for name, count, _ in stats},
            {name: size for name, _, size in stats},
        )

    def of(self, column_names: Iterable[str]) -> DataFrame:
        """Return the dictionary rows for the given columns."""
        return self.table.filter(is_one_of("column_name", column_names))

    def lookup(
        self, column_name: str, probe: Column, key: str, /, **values: str
    ) -> Lookup:
        """Build a lookup that joins ``probe`` to ``key`` in one column's dictionary.

        ``values`` maps each output column name to the dictionary column to select.
        """
        value_exprs = (
            f"{quoted(column)} AS {quoted(alias)}" for alias, column in values.items()
        )
        lookup_df = self.table.filter(col("column_name") == column_name).selectExpr(
            quoted(key), *value_exprs
        )
        return Lookup(probe, lookup_df, self.sizes.get(column_name, 0))

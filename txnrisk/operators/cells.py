"""Per-column statistics for wide tables, computed as one small aggregation over unpivoted (column, value) pairs.

Using a separate aggregate expression for each of hundreds of columns generates more code than the JVM can compile
efficiently, and takes about ten times as long.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, expr, lit, posexplode_outer

from txnrisk.functions.wide import array_of, name_at

# Well below Spark's limit of 100 fields for vectorized scans and whole-stage code generation.
_COLUMNS_PER_SCAN = 56


def cells(
    df: DataFrame,
    columns: Sequence[str],
    sql_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, the ``position`` in ``columns`` and the ``value``.

    Wide inputs are read in several scans over disjoint column subsets. For a stored table this reads each byte only
    once; materialize a wide computed DataFrame first to avoid recomputing it for each scan.
    """
    return _explode_cells(
        _scan_column_chunks(df, columns, partial(array_of, element_type=sql_type), keep)
    )


def _scan_column_chunks(
    df: DataFrame,
    columns: Sequence[str],
    to_array: Callable[[Sequence[str]], Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    offsets = range(0, max(len(columns), 1), _COLUMNS_PER_SCAN)
    scans = (
        df.select(
            *keep, lit(offset), to_array(columns[offset : offset + _COLUMNS_PER_SCAN])
        )
        for offset in offsets
    )
    return reduce(DataFrame.union, scans).toDF(*keep, "_first", "_values")


def _explode_cells(chunks_df: DataFrame) -> DataFrame:
    return (
        entries(chunks_df, "_values")
        .withColumn("position", expr("_first + position"))
        .drop("_first")
    )


def entries(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into one row per element, replacing it with ``position`` and ``value``."""
    # With a non-outer explode, the optimizer adds a filter for empty arrays that evaluates every array twice.
    exploded_df = df.select("*", posexplode_outer(array_col).alias("position", "value"))
    return exploded_df.filter("position IS NOT NULL").drop(array_col)


def named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with the corresponding ``column_name``."""
    return df.withColumn("position", name_at(columns)).withColumnRenamed(
        "position", "column_name"
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    sql_type: str = "double",
    /,
    **aggregations: Column,
) -> DataFrame:
    """Compute ``value_count`` and the given aggregations of non-null ``value`` per ``column_name``.

    All-null columns are omitted.
    """
    agg_exprs = (agg_expr.alias(name) for name, agg_expr in aggregations.items())
    non_null_df = cells(df, columns, sql_type).filter("value IS NOT NULL")
    return named(
        non_null_df.groupBy("position").agg(
            count("*").alias("value_count"), *agg_exprs
        ),
        columns,
    )


def column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    sql_type: str = "double",
    /,
    **aggregations: Column,
) -> dict[str, Row]:
    """Collect ``aggregate_per_column`` into a dict keyed by column name, in the order of ``columns``."""
    stats = {
        row.column_name: row
        for row in aggregate_per_column(df, columns, sql_type, **aggregations).collect()
    }
    return {name: stats[name] for name in columns if name in stats}


def null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and each column's null count. Rows are pre-aggregated by null pattern."""
    is_null = partial(array_of, element_type="boolean", each="{0} IS NULL")
    null_patterns_df = (
        _scan_column_chunks(df, df.columns, is_null)
        .groupBy("_first", "_values")
        .count()
    )
    counts = dict(
        _explode_cells(null_patterns_df)
        .filter("value")
        .groupBy("position")
        .sum("count")
        .collect()
    )
    return df.count(), {
        name: counts.get(position, 0) for position, name in enumerate(df.columns)
    }

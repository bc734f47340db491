"""Running totals and row numbers for groups of any size.

A window partitioned by group sorts each group in a single task. Instead, these functions range-partition the rows,
sum each partition independently, and compute the cumulative offsets from just one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from txnrisk.functions.wide import null_safe_join_key
from txnrisk.storage import materialize


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """For each column C in ``count_cols``, add ``C_before`` (exclusive running sum per group) and ``C_total``.

    ``order_cols`` must be unique within each group, as is the case after grouping by those columns.
    """
    # Range boundaries are sampled, so materialize to give both passes, and any retry, the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_group", null_safe_join_key(group_cols))

    group_window = Window.partitionBy("_group")
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "_group",
            "_range",
            *(
                zeroifnull(F.sum(name).over(preceding_ranges)).alias(f"{name}_before")
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )

    preceding_rows = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        f"{name}_before": col(f"{name}_before")
        + zeroifnull(F.sum(name).over(preceding_rows))
        for name in count_cols
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumns(running_sums)
        .drop("_group", "_range")
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, in ascending order of ``order_cols``."""
    totals_df = add_running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_cols, ["_row"]
    )
    return totals_df.withColumnRenamed("_row_before", output_col).drop(
        "_row", "_row_total"
    )

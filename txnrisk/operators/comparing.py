"""Exact distribution comparisons: drift for numeric columns and association for categorical columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from txnrisk.functions.wide import name_at, quoted
from txnrisk.operators.cells import cells, named
from txnrisk.operators.lookup import join_group_values
from txnrisk.operators.ordering import add_running_totals
from txnrisk.runtime import create_local_dataframe
from txnrisk.storage import materialize, scratch

_DATASETS = ("train", "test")


def numeric_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute per-column non-null counts, null fractions and drift ``distance`` for two materialized tables.

    The distance is the Kolmogorov-Smirnov statistic, the maximum difference between the two empirical CDFs. It is
    null if either dataset has no non-null values. Only distinct values are sorted, using range partitioning, so no
    column has to fit in a single task.
    """
    long_dfs = (
        cells(df, columns).withColumn("side", lit(side))
        for side, df in zip(_DATASETS, (train_df, test_df))
    )
    count_exprs = (count_if(col("side") == side).alias(side) for side in _DATASETS)
    with scratch(
        DataFrame.union(*long_dfs)
        .dropna()
        .groupBy("position", "value")
        .agg(*count_exprs)
    ) as counts_df:
        totals_df = add_running_totals(counts_df, ["position"], ["value"], _DATASETS)
    train_cdf, test_cdf = (
        expr(f"try_divide({side}_before + {side}, {side}_total)") for side in _DATASETS
    )
    stats_df = totals_df.groupBy("position").agg(
        *(F.sum(side).alias(side) for side in _DATASETS),
        F.max(F.abs(train_cdf - test_cdf)).alias("distance"),
    )
    positions_df = train_df.sparkSession.range(len(columns)).selectExpr(
        "int(id) AS position"
    )
    n_rows = dict(zip(_DATASETS, (lit(train_df.count()), lit(test_df.count()))))
    return named(positions_df.join(stats_df, "position", "left"), columns).select(
        "column_name",
        *(zeroifnull(side).alias(f"{side}_count") for side in _DATASETS),
        *(
            try_divide(n_rows[side] - zeroifnull(side), n_rows[side]).alias(
                f"{side}_null_share"
            )
            for side in _DATASETS
        ),
        "distance",
    )


def categorical_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``chi_square`` and Cramer's V (``association``) for each pair of categorical columns.

    Each pair uses only the rows where both columns are non-null, counted in ``pair_rows``. Both statistics are null
    unless each column has at least two distinct values in those rows. Tasks emit contingency counts rather than
    rows, and rare categories are not dropped.
    """
    names = sorted(columns)
    strings_df = df.selectExpr(*(f"string({quoted(name)})" for name in names))
    counts_df = strings_df.mapInArrow(
        _contingency_counts, "a int, b int, value_a string, value_b string, count long"
    )
    contingency_df = materialize(
        counts_df.groupBy("a", "b", "value_a", "value_b").agg(
            F.sum("count").alias("count")
        )
    )

    joined_df = contingency_df
    pairs_df = create_local_dataframe(
        df.sparkSession, combinations(range(len(names)), 2), "a int, b int"
    )
    for side in "ab":
        group_cols = ["a", "b", f"value_{side}"]
        marginals_df = contingency_df.groupBy(*group_cols).agg(
            F.sum("count").alias(f"margin_{side}")
        )
        joined_df = join_group_values(joined_df, marginals_df, group_cols)
        pairs_df = pairs_df.join(
            marginals_df.groupBy("a", "b").agg(count("*").alias(f"values_{side}")),
            ["a", "b"],
            "left",
        )
    # This form needs only the observed combinations, yet equals chi-square over the full table divided by the row count.
    phi_squared = expr(
        "greatest(sum(count / margin_a * count / margin_b) - 1, 0)"
    ).alias("excess")
    stats_df = joined_df.groupBy("a", "b").agg(
        F.sum("count").alias("pair_rows"), phi_squared
    )
    min_dof = least("values_a", "values_b") - 1
    return pairs_df.join(stats_df, ["a", "b"], "left").select(
        *(name_at(names, side).alias(f"column_{side}") for side in "ab"),
        *(
            zeroifnull(name).alias(name)
            for name in ("pair_rows", "values_a", "values_b")
        ),
        when(min_dof > 0, col("pair_rows") * col("excess")).alias("chi_square"),
        when(min_dof > 0, least(sqrt(col("excess") / min_dof), lit(1.0))).alias(
            "association"
        ),
    )


def _contingency_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = [column.dictionary_encode() for column in batch.columns]
        values = pa.concat_arrays([column.dictionary for column in encoded])
        cardinalities = [len(column.dictionary) for column in encoded]
        code_to_column = np.repeat(
            np.arange(len(cardinalities), dtype=np.int32), cardinalities
        )
        codes = np.stack(
            [column.indices.fill_null(-1).to_numpy() for column in encoded]
        ).astype(np.int64)
        not_null = codes >= 0
        codes = codes + (np.cumsum(cardinalities) - cardinalities)[:, None]
        for col_idx in range(len(cardinalities) - 1):
            pair_codes = (codes[col_idx] * len(values) + codes[col_idx + 1 :])[
                not_null[col_idx] & not_null[col_idx + 1 :]
            ]
            unique_pairs, counts = np.unique(pair_codes, return_counts=True)
            a, b = np.divmod(unique_pairs, max(len(values), 1))
            key_arrays = {
                "a": code_to_column[a],
                "b": code_to_column[b],
                "value_a": values.take(a),
                "value_b": values.take(b),
            }
            yield pa.record_batch(key_arrays | {"count": counts})

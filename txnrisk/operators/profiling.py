"""Data profiling: column statistics, top values, histograms, quantiles, correlations, null patterns and duplicates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    sha2,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from txnrisk.functions.wide import array_of, constant, is_one_of, quoted
from txnrisk.operators.categories import unpivot_categories, get_categorical_columns
from txnrisk.operators.cells import (
    cells,
    column_statistics,
    named,
    aggregate_per_column,
)
from txnrisk.operators.lookup import Dictionaries, join_lookups
from txnrisk.operators.moments import PairwiseMoments, compute_block_moments
from txnrisk.operators.ordering import add_running_totals
from txnrisk.operators.selection import (
    FLOATING_TYPES,
    INTEGER_TYPES,
    NUMERIC_TYPES,
    columns_of_type,
)
from txnrisk.operators.summaries import (
    to_matrix,
    first_occurrence_indices,
    first_equal_column_indices,
    aggregate_partitions,
)
from txnrisk.runtime import run_concurrently, create_local_dataframe
from txnrisk.schema import KEY, LABEL
from txnrisk.storage import materialize, scratch

PERCENTILES = (5, 25, 50, 75, 95)

# Alert name -> (SQL metric over the column summary, condition on that metric that triggers the alert).
ALERT_RULES = {
    "constant": ("distinct_count", "= 1"),
    "empty": ("null_count / row_count", "= 1"),
    "mostly_missing": ("nullif(null_count / row_count, 1)", "> 0.5"),
    "mostly_zero": ("try_divide(zero_count, row_count - null_count)", "> 0.9"),
    "high_cardinality": ("IF(kind = 'categorical', distinct_count, NULL)", "> 50"),
    "unique": ("distinct_count / row_count", "= 1"),
}


def _group_columns_by_common_type(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group columns by the common type they can be cast to without loss."""
    dtypes = dict(rows.dtypes)
    common_types = dict.fromkeys(INTEGER_TYPES, "bigint") | dict.fromkeys(
        FLOATING_TYPES, "double"
    )
    groups: dict[str, list[str]] = {}
    for name in columns:
        groups.setdefault(common_types.get(dtypes[name], "string"), []).append(name)
    return groups


def _value_counts(
    rows: DataFrame, columns: Sequence[str], value_type: str, group_by_value: bool
) -> DataFrame:
    """Unpivot the columns into values with a ``count``: their frequency if ``group_by_value``, otherwise 1."""
    long_df = cells(rows, columns, value_type)
    counts_df = (
        long_df.groupBy("position", "value").count()
        if group_by_value
        else long_df.withColumn("count", lit(1))
    )
    return named(counts_df, columns).selectExpr(
        "column_name",
        f"{value_type in NUMERIC_TYPES} AS is_numeric",
        "value IS NULL AS is_null",
        f"double({'value' if value_type in NUMERIC_TYPES else 'NULL'}) AS number",
        "count",
    )


def summarize_columns(rows: DataFrame, continuous: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with exact counts and, for numeric columns, min, max, mean and sample stddev.

    All statistics are derived from value counts. Values are centered on an initial estimate of the mean to avoid
    precision loss for large values such as ids and timestamps. Distinct counts are skipped for the ``continuous``
    columns, where nearly every value is unique; those columns are aggregated directly from the input rows.
    """
    discrete_columns = [name for name in rows.columns if name not in continuous]

    def count_values(columns: Sequence[str], group_by_value: bool) -> list[DataFrame]:
        return [
            _value_counts(rows, names, value_type, group_by_value)
            for value_type, names in _group_columns_by_common_type(
                rows, columns
            ).items()
        ]

    with scratch(
        reduce(DataFrame.union, count_values(discrete_columns, group_by_value=True))
    ) as discrete_counts_df:
        counts_df = reduce(
            DataFrame.union,
            count_values(continuous, group_by_value=False),
            discrete_counts_df,
        )
        initial_mean = F.expr(
            "least(max(number), greatest(min(number), sum(number * count) / sum(count)))"
        )
        means = dict(
            counts_df.where("number IS NOT NULL")
            .groupBy("column_name")
            .agg(initial_mean)
            .collect()
        )
        origin = try_element_at(
            constant(means, "map<string,double>"), "column_name"
        ).alias("origin")
        agg_exprs = {
            "row_count": "sum(count)",
            "filled": "sum(IF(is_null, 0, count))",
            "different": "count_if(NOT is_null)",
            "zeros": "sum(IF(number = 0, count, 0))",
            "min_value": "min(number)",
            "max_value": "max(number)",
            "drift": "sum((number - origin) * count)",
            "squares": "sum((number - origin) * (number - origin) * count)",
        }
        grouped = counts_df.select("*", origin).groupBy(
            "column_name", "is_numeric", "origin"
        )
        stats_df = materialize(
            grouped.agg(
                *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
            )
        )
    return stats_df.withColumn(
        "is_continuous", is_one_of("column_name", continuous)
    ).selectExpr(
        "column_name",
        "IF(is_numeric, 'numeric', 'categorical') AS kind",
        "row_count",
        "row_count - filled AS null_count",
        "IF(is_continuous, NULL, different) AS distinct_count",
        "IF(is_numeric, zeros, NULL) AS zero_count",
        "min_value",
        "max_value",
        "origin + try_divide(drift, filled) AS mean_value",
        "sqrt(abs(try_divide(squares - try_divide(drift * drift, filled), filled - 1))) AS std_value",
    )


def estimate_distinct(rows: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return each column's exact ``value_count`` and a ``distinct_estimate`` from a theta sketch.

    The estimate is exact up to 2**sketch_bits distinct values and has a standard error of 0.8% beyond that at the
    default size. It is not affected by row order or duplicate rows.
    """
    estimate = theta_sketch_estimate(theta_sketch_agg(xxhash64("value"), sketch_bits))
    groups = _group_columns_by_common_type(rows, rows.columns).items()
    estimate_dfs = (
        aggregate_per_column(rows, columns, value_type, distinct_estimate=estimate)
        for value_type, columns in groups
    )
    names_df = create_local_dataframe(
        rows.sparkSession, zip(rows.columns), "column_name string"
    )
    return names_df.join(
        reduce(DataFrame.union, estimate_dfs), "column_name", "left"
    ).fillna(0)


def estimate_quantiles(
    rows: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of each non-empty floating-point column, with a relative rank error of at most 1/accuracy."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    quantiles_df = aggregate_per_column(
        rows, columns_of_type(rows, *FLOATING_TYPES), estimates=estimates
    )
    percent = get(constant(list(percentiles), "array<int>"), "place").alias("percent")
    exploded_df = quantiles_df.select(
        "*", posexplode("estimates").alias("place", "estimate")
    )
    return exploded_df.select("column_name", percent, "value_count", "estimate")


def top_values(rows: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent values of each string column. Each task emits only its local top ``limit`` per column."""
    columns = columns_of_type(rows, "string")
    counts_df = (
        cells(rows, columns, "string")
        .where("value IS NOT NULL")
        .groupBy("position", "value")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("position").orderBy(desc("count"), "value")
    )
    return named(
        counts_df.withColumn("value_rank", rank).where(col("value_rank") <= limit),
        columns,
    ).select(
        "column_name",
        "value_rank",
        col("value").alias("value_text"),
        col("count").alias("row_count"),
        (col("count") / rows.agg(F.count("*")).scalar()).alias("row_share"),
    )


def compute_histograms(rows: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute equal-width histograms between each floating-point column's min and max, omitting empty bins."""
    bounds = column_statistics(
        rows,
        columns_of_type(rows, *FLOATING_TYPES),
        low=F.min("value"),
        high=F.max("value"),
    )
    columns = list(bounds)
    low, high = (
        get(
            constant([stats[bound] for stats in bounds.values()], "array<double>"),
            "position",
        )
        for bound in ("low", "high")
    )
    bin_index = zeroifnull(
        floor(try_divide(num_bins * (col("value") - low), high - low))
    )
    binned_df = (
        cells(rows, columns)
        .where("value IS NOT NULL")
        .groupBy(
            "position", least(bin_index, lit(num_bins - 1)).cast("int").alias("bin")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("value").alias("bin_min"),
            F.max("value").alias("bin_max"),
        )
    )
    return named(binned_df, columns)


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``pair_rows`` rows where both are non-null."""
    names = sorted(columns)
    moments = compute_block_moments(rows, array_of(names)) or PairwiseMoments(
        0, *np.zeros((4, len(names), len(names)))
    )
    indices_a, indices_b = np.triu_indices(len(names), 1)
    pairs = {
        "column_a": pa.array(names, pa.string()).take(indices_a),
        "column_b": pa.array(names, pa.string()).take(indices_b),
        "pair_rows": moments.pairs[indices_a, indices_b].astype(np.int64),
        "correlation": pa.array(
            moments.correlations()[indices_a, indices_b], from_pandas=True
        ),
    }
    return rows.sparkSession.createDataFrame(pa.table(pairs))


def compute_alerts(rows: DataFrame, max_correlation: float = 0.9) -> DataFrame:
    """Return one row per ``column_name`` and triggered ``alert``, with the ``measure`` that triggered it.

    In addition to the ``ALERT_RULES``, a numeric column is flagged 'redundant' if its absolute correlation with a
    column whose name sorts earlier exceeds ``max_correlation``; ``related_column`` is the first such column.
    """
    jobs = (
        partial(summarize_columns, rows),
        partial(correlations, rows, columns_of_type(rows, *NUMERIC_TYPES)),
    )
    summary_df, correlations_df = run_concurrently(rows.sparkSession, jobs)
    checks = ", ".join(
        f"'{name}', double({metric}), {metric} {condition}"
        for name, (metric, condition) in ALERT_RULES.items()
    )
    checks_df = summary_df.selectExpr(
        "column_name",
        f"stack({len(ALERT_RULES)}, {checks}) AS (alert, measure, raised)",
    )
    redundant_df = (
        correlations_df.where(F.abs("correlation") > max_correlation)
        .groupBy(col("column_b").alias("column_name"), lit("redundant").alias("alert"))
        .agg(
            min_by("correlation", "column_a").alias("measure"),
            F.min("column_a").alias("related_column"),
        )
    )
    return (
        checks_df.where("raised")
        .drop("raised")
        .unionByName(redundant_df, allowMissingColumns=True)
    )


def rank_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Spearman ``correlation`` of each column pair over the ``complete_rows`` with no null in ``columns``.

    Only distinct values are ranked, and the ranks are then joined back to the rows. Ties get their average rank.
    """
    complete_df = rows.dropna(subset=list(columns))
    counts_df = cells(complete_df, columns).groupBy("position", "value").count()
    cumulative_df = add_running_totals(counts_df, ["position"], ["value"], ["count"])
    mean_rank = col("count_before") + (col("count") + 1) / 2
    ranks = Dictionaries.store(
        named(cumulative_df, columns).select(
            "column_name", "value", mean_rank.alias("rank")
        )
    )

    lookups = (
        ranks.lookup(name, col(name), "value", **{f"{name}_rank": "rank"})
        for name in columns
    )
    pruned_df = complete_df.select(
        *(name for name in rows.columns if name == KEY or name in columns)
    )
    ranked_df = join_lookups(pruned_df, *lookups).selectExpr(
        *(f"{quoted(f'{name}_rank')} AS {quoted(name)}" for name in columns)
    )
    return correlations(ranked_df, columns).withColumnRenamed(
        "pair_rows", "complete_rows"
    )


def missing_patterns(rows: DataFrame) -> DataFrame:
    """Group the columns that are null on exactly the same rows.

    Each batch groups the columns by null mask. Columns share a final group only if they share one in every batch,
    so the result is exact and each task emits only a null count and a group id per column.
    """
    names = sorted(rows.columns)

    def merge(left, right):
        return left[0] + right[0], first_occurrence_indices(
            list(zip(left[1], right[1]))
        )

    def summarize_partition(batches):
        masks = (to_matrix(batch.column(0)) for batch in batches)
        return reduce(
            merge,
            ((mask.sum(axis=0), first_equal_column_indices(mask)) for mask in masks),
        )

    null_mask_df = rows.select(
        array_of(names, "boolean", each="{0} IS NULL").alias("is_null")
    )
    null_counts, group_ids = aggregate_partitions(
        null_mask_df, summarize_partition, merge
    ) or np.zeros((2, len(names)), dtype=int)
    group_sizes = Counter(group_ids)
    records = [
        (name, int(count), names[group_id], group_sizes[group_id])
        for name, count, group_id in zip(names, null_counts, group_ids)
    ]
    schema = (
        "column_name string, null_count bigint, group_leader string, group_size int"
    )
    return create_local_dataframe(rows.sparkSession, records, schema)


def _hash_rows(rows: DataFrame) -> DataFrame:
    """Return the payment id and a 128-bit fingerprint of the other columns, as two hashes with different seeds."""
    float_columns = columns_of_type(rows, *FLOATING_TYPES)
    other_columns = [
        quoted(name)
        for name, sql_type in rows.dtypes
        if sql_type not in FLOATING_TYPES and name != KEY
    ]
    # Hashing skips nulls, so (1, null) and (null, 1) would collide; replace nulls with NaN to preserve positions.
    float_values = array_of(float_columns, each="coalesce({0}, double('NaN'))")
    hash_input_df = rows.select(
        KEY,
        sha2(to_json(struct(*other_columns)), 256).alias("others"),
        float_values.alias("numbers"),
    )
    hashes = (
        xxhash64(lit(seed), "others", "numbers").alias(f"hash_{seed}")
        for seed in (1, 2)
    )
    return hash_input_df.select(KEY, *hashes)


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Find groups of duplicate rows, ignoring the payment id.

    Rows are grouped by fingerprint, so only 24 bytes per row are shuffled regardless of table width. The probability
    of any hash collision among a trillion rows is about 1e-15.
    """
    return (
        _hash_rows(rows)
        .groupBy("hash_1", "hash_2")
        .agg(
            F.min(KEY).alias("first_id"),
            F.max(KEY).alias("last_id"),
            F.count("*").alias("row_count"),
            count_distinct(KEY).alias("id_count"),
        )
        .where("row_count > 1")
        .drop("hash_1", "hash_2")
    )


def fraud_rates(labelled_df: DataFrame) -> DataFrame:
    """Compute payment and fraud counts, fraud rate and ``lift`` over the overall rate, per column and category."""
    columns = get_categorical_columns(labelled_df)
    counts_df = materialize(
        unpivot_categories(labelled_df, columns, [LABEL])
        .groupBy("position", col("value").alias("category"))
        .agg(F.count("*").alias("payments"), count_if(col(LABEL) == 1).alias("frauds"))
    )
    overall_rate = (
        counts_df.where("position = 0")
        .agg(F.sum("frauds") / F.sum("payments"))
        .scalar()
    )
    fraud_rate = col("frauds") / col("payments")
    return named(counts_df, columns).withColumns(
        {"fraud_rate": fraud_rate, "lift": try_divide(fraud_rate, overall_rate)}
    )


def unseen_values(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each column, count the distinct values in train, test and both, and the test rows with an unseen value."""
    combined_df = (
        unpivot_categories(train_df, columns)
        .withColumn("is_test", lit(False))
        .union(unpivot_categories(test_df, columns).withColumn("is_test", lit(True)))
    )
    values_df = combined_df.groupBy("position", "value").agg(
        bool_or(~col("is_test")).alias("trained"),
        count_if("is_test").alias("test_rows"),
    )
    in_train = col("trained")
    in_test = col("test_rows") > 0
    unseen_rows = F.sum(when(in_train, 0).otherwise(col("test_rows")))
    report_df = values_df.groupBy("position").agg(
        count_if(in_train).alias("train_values"),
        count_if(in_test).alias("test_values"),
        count_if(in_train & in_test).alias("shared_values"),
        unseen_rows.alias("unseen_rows"),
        try_divide(unseen_rows, F.sum("test_rows")).alias("unseen_share"),
    )
    return named(report_df, columns)

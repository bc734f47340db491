"""Jobs that profile the raw tables and the fact table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.functions.wide import is_one_of
from txnrisk.operators import comparing, profiling
from txnrisk.operators.categories import get_categorical_columns
from txnrisk.operators.cleaning import PaymentCleanerModel, build_fact_table
from txnrisk.operators.copies import deduplicate_payments
from txnrisk.operators.selection import columns_of_type
from txnrisk.plans.preparation import RATIO_COLUMNS, labelled_facts
from txnrisk.runtime import run_concurrently, repartition_if_small
from txnrisk.schema import (
    AMOUNT,
    BLOCKS,
    C_COLUMNS,
    CARD_CODES,
    D_COLUMNS,
    KEY,
    LABEL,
    V_COLUMNS,
)
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables
from txnrisk.storage import scratch

# Map each dataset name to its source table.
RAW_DATASETS = {"transaction": "train_transaction", "identity": "train_identity"}
PAYMENT_DATASETS = {"train": "train_transaction", "test": "test_transaction"}

LONG_TAILED_COLUMNS = (LABEL, AMOUNT, "d1", *C_COLUMNS)


def _with_dataset(report_df: DataFrame, dataset: str) -> DataFrame:
    return report_df.select(lit(dataset).alias("dataset"), "*")


def _profile_datasets(
    tables: SourceTables,
    datasets: dict[str, str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = (
        _with_dataset(profile_fn(tables.read(table)), dataset)
        for dataset, table in datasets.items()
    )
    return reduce(DataFrame.union, reports)


def profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise every column of the payments, device records and fact table, writing one report for each."""
    tables = SourceTables(spark, data_dir)
    outputs = Outputs(spark, output)

    def write_raw_profile(dataset: str) -> DataFrame:
        summary_df = profiling.summarize_columns(tables.read(RAW_DATASETS[dataset]))
        return outputs.table(f"{dataset}_profile", _with_dataset(summary_df, dataset))

    def profile_cleaned_columns() -> DataFrame:
        with scratch(labelled_facts(tables).drop(*BLOCKS)) as facts_df:
            return profiling.summarize_columns(facts_df, continuous=RATIO_COLUMNS)

    steps = (
        partial(write_raw_profile, "transaction"),
        partial(write_raw_profile, "identity"),
        profile_cleaned_columns,
    )
    payment_profile, device_profile, cleaned_profile = run_concurrently(spark, steps)
    # Cleaning and joining preserve the rows and the V and D blocks, so reuse the blocks' raw profile.
    block_profile = payment_profile.filter(
        is_one_of("column_name", V_COLUMNS + D_COLUMNS)
    ).drop("dataset")
    joined_profile = outputs.table(
        "joined_profile", _with_dataset(cleaned_profile.union(block_profile), "joined")
    )
    return payment_profile.union(device_profile).union(joined_profile)


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payment columns that are constant, empty, mostly null or zero, key-like or redundant."""
    return profiling.compute_alerts(SourceTables(spark, data_dir).labelled_payments())


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of every raw string column."""
    return _profile_datasets(
        SourceTables(spark, data_dir), RAW_DATASETS, profiling.top_values
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column in bounded memory, to identify constants, flags and keys."""
    return _profile_datasets(
        SourceTables(spark, data_dir), RAW_DATASETS, profiling.estimate_distinct
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments. A group with one ID is a redelivered row; one with several is a resubmitted payment."""
    return _profile_datasets(
        SourceTables(spark, data_dir), PAYMENT_DATASETS, profiling.repeated_rows
    )


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of every numeric payment column."""
    return profiling.compute_histograms(
        SourceTables(spark, data_dir).labelled_payments()
    )


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 25th, 50th, 75th and 95th percentile of every numeric payment column."""
    return profiling.estimate_quantiles(
        SourceTables(spark, data_dir).labelled_payments()
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all pairs of numeric payment columns, including the label, to find redundant and predictive ones."""
    payments_df = SourceTables(spark, data_dir).labelled_payments()
    return profiling.correlations(
        payments_df, [LABEL, *columns_of_type(payments_df, "double")]
    )


def profile_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations among the label and the long-tailed amount and count columns."""
    return profiling.rank_correlations(
        SourceTables(spark, data_dir).labelled_payments(), LONG_TAILED_COLUMNS
    )


def profile_category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association (Cramér's V) between each pair of cleaned categorical columns, including the label."""
    tables = SourceTables(spark, data_dir)
    payments_df = tables.labelled_payments()
    cleaner = PaymentCleanerModel(tables.watch_lists())
    facts_df = build_fact_table(payments_df, tables.labelled_devices(), cleaner)
    columns = [LABEL, *get_categorical_columns(facts_df)]
    return comparing.categorical_associations(
        repartition_if_small(facts_df.select(KEY, *columns), payments_df, KEY), columns
    )


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the payment columns that are null in exactly the same rows."""
    return profiling.missing_patterns(SourceTables(spark, data_dir).labelled_payments())


def category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per cleaned category, such as hour or provider, to evaluate features and watch lists."""
    tables = SourceTables(spark, data_dir)
    cleaner = PaymentCleanerModel(tables.watch_lists())
    return profiling.fraud_rates(
        build_fact_table(tables.labelled_payments(), tables.labelled_devices(), cleaner)
    )


def numeric_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each raw numeric column between the training and test data, as a pre-scoring check."""
    tables = SourceTables(spark, data_dir)

    def compute_drift(dataset: str, train_df: DataFrame) -> DataFrame:
        columns = columns_of_type(train_df, "double")
        with scratch(
            deduplicate_payments(
                tables.read(f"test_{dataset}").selectExpr(KEY, *columns)
            )
        ) as test_df:
            return _with_dataset(
                comparing.numeric_drift(train_df, test_df, columns), dataset
            )

    train_dfs = {
        "transaction": tables.labelled_payments(),
        "identity": tables.labelled_devices(),
    }
    return DataFrame.union(
        *run_concurrently(
            spark, (partial(compute_drift, *item) for item in train_dfs.items())
        )
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test values unseen in training for each categorical and card column, as a pre-scoring check."""
    tables = SourceTables(spark, data_dir)
    cleaner = PaymentCleanerModel(tables.watch_lists())
    train_df = build_fact_table(
        tables.labelled_payments(), tables.labelled_devices(), cleaner
    )
    test_df = build_fact_table(
        tables.unlabelled_payments(), tables.unlabelled_devices(), cleaner
    )
    return profiling.unseen_values(
        train_df, test_df, [*get_categorical_columns(train_df), *CARD_CODES]
    )

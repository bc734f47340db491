"""Jobs that split the labelled payments into training and holdout sets, folds and bootstrap samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.functions.wide import unpack_columns
from txnrisk.operators import sampling
from txnrisk.operators.cleaning import (
    PaymentCleaner,
    PaymentCleanerModel,
    build_fact_table,
)
from txnrisk.operators.features import FeatureExtractor
from txnrisk.operators.pca import BlockPCAModel
from txnrisk.operators.sampling import FOLD_COL, SPLIT_COL, TRAIN
from txnrisk.plans.preparation import labelled_cleaning
from txnrisk.runtime import run_concurrently, repartition_if_small
from txnrisk.schema import BLOCKS, KEY, LABEL, PAYMENT_SCHEMA, V_VALUES
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables


def build_labelled_split(tables: SourceTables) -> tuple[DataFrame, PaymentCleanerModel]:
    """Return the labelled fact table with each row's split in the ``side`` column, and the fitted cleaner."""
    steps = (
        partial(labelled_cleaning, tables),
        lambda: sampling.assign_split(tables.labelled_payments()),
    )
    (payments_df, cleaner), split_expr = run_concurrently(tables.spark, steps)
    return (
        build_fact_table(payments_df, tables.labelled_devices(), cleaner).withColumn(
            SPLIT_COL, split_expr
        ),
        cleaner,
    )


def build_pca_split(
    tables: SourceTables,
) -> tuple[DataFrame, PaymentCleanerModel, BlockPCAModel]:
    """Like ``build_labelled_split``, but reduce the V block with PCA fitted on the training set and return that model too.

    The V block makes up most of a row's size. It is projected on read, so it is never shuffled, sorted or stored.
    """
    raw_df = tables.labelled_payments()
    payments_df = PAYMENT_SCHEMA.conform(raw_df)

    def split_and_fit_pca() -> tuple[Column, BlockPCAModel]:
        split_expr = sampling.assign_split(raw_df)
        return split_expr, FeatureExtractor().fit_v_block(
            payments_df.filter(split_expr == TRAIN)
        )

    steps = (
        partial(PaymentCleaner(tables.watch_lists()).fit, payments_df),
        split_and_fit_pca,
    )
    cleaner, (split_expr, pca_model) = run_concurrently(tables.spark, steps)
    return (
        _build_facts_with_components(tables, cleaner, pca_model).withColumn(
            SPLIT_COL, split_expr
        ),
        cleaner,
        pca_model,
    )


def build_pca_facts(
    tables: SourceTables,
) -> tuple[DataFrame, PaymentCleanerModel, BlockPCAModel]:
    """Like ``build_pca_split``, but fit PCA on all labelled payments, with no holdout set."""
    payments_df = PAYMENT_SCHEMA.conform(tables.labelled_payments())
    fit_fns = (PaymentCleaner(tables.watch_lists()).fit, FeatureExtractor().fit_v_block)
    cleaner, pca_model = run_concurrently(
        tables.spark, (partial(fit_fn, payments_df) for fit_fn in fit_fns)
    )
    return _build_facts_with_components(tables, cleaner, pca_model), cleaner, pca_model


def _build_facts_with_components(
    tables: SourceTables, cleaner: PaymentCleanerModel, pca_model: BlockPCAModel
) -> DataFrame:
    raw_df = tables.labelled_payments()
    projected_df = repartition_if_small(
        PAYMENT_SCHEMA.conform(raw_df).withColumn(V_VALUES, pca_model.scores()),
        raw_df,
        KEY,
    )
    return build_fact_table(projected_df, tables.labelled_devices(), cleaner)


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table as a 75/25 train/holdout split, stratified by the fraud label.

    The partitions are split/side=train and split/side=holdout, each with all 430 columns unpacked.
    """
    facts_df, _ = build_labelled_split(SourceTables(spark, data_dir))
    split_df = Outputs(spark, output).table(
        "split", unpack_columns(facts_df, BLOCKS), partition_by=SPLIT_COL
    )
    # Cleaning assigns every device record a platform code, so id_30 is null only for payments without a record.
    return split_df.select(
        KEY, LABEL, col("id_30").isNotNull().alias("has_identity"), SPLIT_COL
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 1
) -> DataFrame:
    """Randomly assign the labelled payments to equal-sized folds for cross-validation."""
    labels_df = SourceTables(spark, data_dir).labelled_payments().select(KEY, LABEL)
    return labels_df.withColumn(FOLD_COL, sampling.assign_fold(labels_df, folds, seed))


def bootstrap_bags(
    spark: SparkSession, data_dir: str, bags: int = 10, seed: int = 1
) -> DataFrame:
    """Draw bootstrap samples of the labelled payments, as training sets for bagging."""
    samples_df = sampling.bootstrap_samples(
        SourceTables(spark, data_dir).labelled_payments().select(KEY), bags, seed
    )
    return samples_df.select("bag", KEY, "times_drawn")

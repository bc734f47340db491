"""Jobs that train models on the labelled payments, report their AUC and write their score files.

A submission job returns each payment's label, split and score, along with the AUC of that split. Models are trained
at full size unless ``sizes`` is overridden.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.models.catalog import FULL, Sizes, families, fold_booster
from txnrisk.models.classifiers import (
    SEGMENT_COLUMN,
    Classifier,
    PaymentScorer,
    cross_validate,
)
from txnrisk.models.ensembles import MEMBER_SCORES
from txnrisk.models.experiment import Experiment, Trained
from txnrisk.models.importance import permutation_importance
from txnrisk.operators.evaluation import loss_report, roc_auc
from txnrisk.operators.lookup import join_group_values
from txnrisk.operators.sampling import FOLD_COL, HOLDOUT, SPLIT_COL, TRAIN
from txnrisk.plans.preparation import labelled_facts, unlabelled_facts
from txnrisk.plans.splitting import (
    build_labelled_split,
    build_pca_facts,
    build_pca_split,
)
from txnrisk.runtime import (
    limit_codegen_method_size,
    run_concurrently,
    create_local_dataframe,
)
from txnrisk.schema import D_VALUES, KEY, LABEL, SCORE, V_VALUES
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables
from txnrisk.storage import scratch


def _create_experiment(
    spark: SparkSession, data_dir: str, output: str | None
) -> Experiment:
    split_df, cleaner, pca_model = build_pca_split(SourceTables(spark, data_dir))
    return Experiment(split_df, cleaner, Outputs(spark, output), pca_model)


def _create_wide_experiment(
    spark: SparkSession, data_dir: str, output: str | None
) -> Experiment:
    """Create an experiment that keeps the full V block, for jobs that fit additional features or permute columns."""
    return Experiment(
        *build_labelled_split(SourceTables(spark, data_dir)), Outputs(spark, output)
    )


def _train_and_publish(
    experiment: Experiment,
    family: str,
    sizes: Sizes = FULL,
    validation: DataFrame | None = None,
) -> Trained:
    with experiment:
        trained = experiment.train(family, families(sizes)[family], validation)
        experiment.publish(trained)
        return trained


def _build_score_report(trained: Trained, **extra_columns: Column) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return trained.scores.select(
        KEY,
        LABEL,
        SPLIT_COL,
        SCORE,
        trained.side_auc().alias("side_auc"),
        *aliased_columns,
    )


def bagged_forest_submission(
    spark: SparkSession, data_dir: str, output: str | None = None, sizes: Sizes = FULL
) -> DataFrame:
    """Train ten random forests on bootstrap samples and average their scores."""
    trained = _train_and_publish(
        _create_experiment(spark, data_dir, output), "bagged_forest", sizes
    )
    return _build_score_report(trained, trees=lit(sizes.trees))


def categorical_boost_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sizes = FULL,
    validation: DataFrame | None = None,
) -> DataFrame:
    """Train the default model: boosted trees with native categorical splits.

    If ``validation`` (labelled fact table rows) is given, its AUC is used for early stopping.
    """
    trained = _train_and_publish(
        _create_experiment(spark, data_dir, output),
        "categorical_boost",
        sizes,
        validation,
    )
    return _build_score_report(trained, max_rounds=lit(sizes.max_rounds))


def boosted_trees_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sizes = FULL,
    validation: DataFrame | None = None,
) -> DataFrame:
    """Train deep boosted trees on one-hot encoded and numeric features.

    If ``validation`` (labelled fact table rows) is given, its log loss is used for early stopping.
    """
    trained = _train_and_publish(
        _create_experiment(spark, data_dir, output), "boosted_trees", sizes, validation
    )
    return _build_score_report(trained, max_rounds=lit(sizes.max_rounds))


def kfold_boost_submission(
    spark: SparkSession, data_dir: str, output: str | None = None, sizes: Sizes = FULL
) -> DataFrame:
    """Train five boosted models on five folds and average their scores. Per-fold metrics go to kfold_boost/folds."""
    experiment = _create_experiment(spark, data_dir, output)
    trained = _train_and_publish(experiment, "kfold_boost", sizes)
    fold_metrics = [
        (fold, member.best_round, member.best.valid_log_loss, member.best.valid_error)
        for fold, member in enumerate(trained.classifier.model.members)
    ]
    schema = "fold int, best_round int, log_loss double, error_rate double"
    experiment.outputs.table(
        "kfold_boost/folds", create_local_dataframe(spark, fold_metrics, schema)
    )
    return _build_score_report(trained, member_scores=col(MEMBER_SCORES))


def segmented_boost_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sizes = FULL,
    segment_column: str = SEGMENT_COLUMN,
) -> DataFrame:
    """Fit separate features and five-fold boosted models for each segment, by default credit and debit cards.

    Payments outside the trained segments score 0. The trained segments are listed in segmented_boost/segments.
    """
    with _create_wide_experiment(spark, data_dir, output) as experiment:
        trained = experiment.train(
            "segmented_boost", families(sizes, segment_column)["segmented_boost"]
        )
        experiment.publish(trained)
    return _build_score_report(
        trained, segment=col("segment"), max_rounds=lit(sizes.segment_rounds)
    )


def segment_column_choice(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sizes = FULL,
    candidates: Sequence[str] = (SEGMENT_COLUMN, "productcd"),
) -> DataFrame:
    """Train a segmented model per candidate column on the same split, and select the one with the best holdout AUC.

    The best model is published under best/, with ties broken alphabetically. Each candidate's segment report is
    written to by_COLUMN/segments.
    """
    estimators = {
        f"by_{column}": families(sizes, column)["segmented_boost"]
        for column in sorted(candidates)
    }
    with _create_wide_experiment(spark, data_dir, output) as experiment:
        results = experiment.train_all(estimators)
        best_result = max(results, key=lambda result: result.sides[HOLDOUT].auc or 0)
        experiment.publish(replace(best_result, name="best"))
    reports = (
        result.scores.select(
            lit(result.classifier.column).alias("segment_column"),
            *(KEY, LABEL, SPLIT_COL, "segment", SCORE),
            lit(sizes.segment_rounds).alias("max_rounds"),
            lit(result.sides[HOLDOUT].auc).cast("double").alias("holdout_auc"),
            lit(result is best_result).alias("is_best"),
        )
        for result in results
    )
    return reduce(DataFrame.union, reports)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sizes = FULL,
    model: str = "kfold_boost",
) -> DataFrame:
    """Compute permutation importance as the drop in holdout AUC when each column is permuted.

    ``model`` names one of the six model families. The V and D columns are each permuted as a single block.
    """
    with _create_wide_experiment(spark, data_dir, output) as experiment:
        classifier = experiment.train(model, families(sizes)[model]).classifier
        holdout_df = experiment.holdout()
        importance_df = permutation_importance(
            classifier, holdout_df, holdout_df.drop(KEY, LABEL).columns
        )
    return importance_df.replace(
        {V_VALUES: "v_block", D_VALUES: "d_block"}, subset="feature"
    ).select(
        "feature",
        lit(model).alias("model"),
        col("auc").alias("holdout_auc"),
        "shuffled_auc",
        (col("auc") - col("shuffled_auc")).alias("auc_drop"),
    )


def embedding_network_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the neural network and score with the checkpoint of its best epoch."""
    trained = _train_and_publish(
        _create_experiment(spark, data_dir, output), "embedding_network"
    )
    return _build_score_report(trained, best_epoch=lit(trained.classifier.model.epoch))


def model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None, sizes: Sizes = FULL
) -> DataFrame:
    """Train all six model families on the same split and rank them by holdout AUC."""
    with _create_wide_experiment(spark, data_dir, output) as experiment:
        results = experiment.train_all(families(sizes))
    report_rows = []
    for result in results:
        train, holdout = result.sides[TRAIN], result.sides[HOLDOUT]
        counts = (
            train.frauds + train.non_frauds,
            holdout.frauds + holdout.non_frauds,
            holdout.frauds,
        )
        rank = (
            None
            if holdout.auc is None
            else 1 + sum(other.sides[HOLDOUT].auc > holdout.auc for other in results)
        )
        report_rows.append((result.name, *counts, train.auc, holdout.auc, rank))
    count_fields = "train_rows bigint, holdout_rows bigint, holdout_frauds bigint"
    return create_local_dataframe(
        spark,
        report_rows,
        f"model string, {count_fields}, train_auc double, holdout_auc double, auc_rank int",
    )


def boosting_early_stop(
    spark: SparkSession, data_dir: str, output: str | None = None, sizes: Sizes = FULL
) -> DataFrame:
    """Train boosted trees with early stopping on the holdout set, save the best model and return the learning curve."""
    with _create_experiment(spark, data_dir, output) as experiment:
        booster = replace(families(sizes)["boosted_trees"], learning_curve=True)
        classifier = experiment.fit("boosted_trees", booster, watch_holdout=True)
    experiment.outputs.save(
        "boosted_trees/scorer", PaymentScorer(experiment.cleaner, classifier)
    )
    model = classifier.model
    round_metrics = [
        (
            round_no,
            metrics.train_log_loss,
            metrics.valid_log_loss,
            metrics.valid_error,
            round_no == model.best_round,
        )
        for round_no, metrics in enumerate(model.history, start=1)
    ]
    schema = "round_no int, train_log_loss double, valid_log_loss double, valid_error double, is_best boolean"
    stopping_params = {
        "max_rounds": lit(sizes.max_rounds),
        "patience": lit(sizes.patience),
    }
    return create_local_dataframe(spark, round_metrics, schema).withColumns(
        stopping_params
    )


def network_best_checkpoint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the neural network's learning curve and the holdout loss recomputed from its reloaded best checkpoint."""
    with _create_experiment(spark, data_dir, output) as experiment:
        reloaded_model = experiment.fit(
            "embedding_network", families()["embedding_network"], watch_holdout=True
        ).model
        _, encoded_df = experiment.encoding()
        holdout_loss = (
            loss_report(
                reloaded_model.transform(encoded_df.filter(col(SPLIT_COL) == HOLDOUT))
            )
            .first()
            .log_loss
        )
    epoch_metrics = [
        (
            epoch,
            metrics.valid_log_loss,
            metrics.valid_accuracy,
            metrics.saved,
            holdout_loss,
        )
        for epoch, metrics in enumerate(reloaded_model.history, start=1)
    ]
    schema = "epoch int, valid_log_loss double, valid_accuracy double, saved boolean, reloaded_log_loss double"
    return create_local_dataframe(spark, epoch_metrics, schema)


def category_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the neural network and write the learned embedding for each value of each embedded categorical column."""
    with _create_experiment(spark, data_dir, output) as experiment:
        classifier = experiment.fit(
            "embedding_network", families()["embedding_network"], watch_holdout=True
        )
    return experiment.outputs.table(
        "category_embeddings",
        classifier.model.embeddings(spark, classifier.features.categories),
    )


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, sizes: Sizes = FULL
) -> DataFrame:
    """Cross-validate boosted trees, scoring each payment with features and a model fitted without its label."""
    with limit_codegen_method_size(spark), scratch(
        labelled_facts(SourceTables(spark, data_dir))
    ) as facts_df:
        oof_df = cross_validate(
            Classifier(fold_booster(sizes.fold_rounds)), facts_df
        ).select(KEY, LABEL, FOLD_COL, SCORE)
        scores_df = Outputs(spark, output).table("out_of_fold_scores", oof_df)
    return join_group_values(
        scores_df,
        roc_auc(scores_df, [FOLD_COL]).selectExpr(FOLD_COL, "auc AS fold_auc"),
        [FOLD_COL],
    )


def train_final_scorer(
    tables: SourceTables, outputs: Outputs, sizes: Sizes
) -> tuple[PaymentScorer, PaymentScorer]:
    """Fit boosted trees on all labelled payments and save them as ``scorer``; return the scorer and its reloaded copy.

    The table ``train_auc`` is written last, with the AUC of the reloaded copy on the labelled payments.
    """
    pca_facts_df, cleaner, pca_model = build_pca_facts(tables)
    with limit_codegen_method_size(tables.spark), scratch(pca_facts_df) as facts_df:
        scorer = PaymentScorer(
            cleaner,
            Classifier(families(sizes)["boosted_trees"]).fit_reduced(
                facts_df, pca_model
            ),
        )
        reloaded_scorer = outputs.stage("scorer", scorer)
        outputs.table(
            "train_auc",
            roc_auc(
                outputs.table(
                    "train_scores", reloaded_scorer.classifier.score_reduced(facts_df)
                )
            ),
        )
    return scorer, reloaded_scorer


def read_final_train_auc(outputs: Outputs) -> Column:
    """Return the AUC written by ``train_final_scorer`` as a literal column named ``train_auc``."""
    return (
        lit(outputs.spark.read.parquet(outputs.path("train_auc")).first().auc)
        .cast("double")
        .alias("train_auc")
    )


def saved_model_submission(
    spark: SparkSession, data_dir: str, output: str | None = None, sizes: Sizes = FULL
) -> DataFrame:
    """Train on all labelled payments, save and reload the model, and write the unlabelled payments' score file.

    Return the written scores joined with the scores from the model before it was saved.
    """
    tables = SourceTables(spark, data_dir)
    outputs = Outputs(spark, output)
    steps = (
        partial(train_final_scorer, tables, outputs, sizes),
        lambda: outputs.table("unlabelled_facts", unlabelled_facts(tables)),
    )
    (scorer, reloaded_scorer), unlabelled_df = run_concurrently(spark, steps)
    submission_df = outputs.scores(
        "submission", reloaded_scorer.classifier.transform(unlabelled_df)
    )
    pre_save_scores_df = scorer.classifier.transform(unlabelled_df).selectExpr(
        KEY, f"{SCORE} AS score_before_save"
    )
    return submission_df.join(pre_save_scores_df, KEY, "left").select(
        "*", read_final_train_auc(outputs)
    )

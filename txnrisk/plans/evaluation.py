"""Jobs that evaluate and ensemble the predictions of several scoring systems, stored in the ``legacy_scores`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, coalesce, col, lit

from txnrisk.functions.payments import funding_type
from txnrisk.operators import evaluation
from txnrisk.schema import KEY, LABEL, SCORE
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables

SCORER = "scorer"


def _read_legacy_scores(tables: SourceTables) -> DataFrame:
    return (
        tables.read("legacy_scores")
        .filter(col(SCORE).isNotNull())
        .select(KEY, SCORER, SCORE)
        .distinct()
    )


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *payment_columns: str
) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    return _read_legacy_scores(tables).join(
        tables.labelled_payments().select(KEY, LABEL, *payment_columns), KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorer."""
    return evaluation.roc_auc(_read_labelled_scores(spark, data_dir), [SCORER])


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's AUC on credit, debit and other cards, to assess whether per-segment models are worthwhile."""
    segment = coalesce(funding_type(col("card6")), lit("none"))
    scores_df = _read_labelled_scores(spark, data_dir, "card6").withColumn(
        "segment", segment
    )
    return evaluation.roc_auc(scores_df, [SCORER, "segment"])


def model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's full ROC curve, with its AUC rounded to three decimal places."""
    return evaluation.roc_curve(
        _read_labelled_scores(spark, data_dir), [SCORER]
    ).withColumn("auc", bround("auc", 3))


def roc_curve_approx(
    spark: SparkSession, data_dir: str, max_points: int = 1000
) -> DataFrame:
    """Compute each scorer's AUC and a downsampled ROC curve that is small enough to plot regardless of input size."""
    return evaluation.downsampled_roc_curve(
        _read_labelled_scores(spark, data_dir), [SCORER], max_points
    )


def validation_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scorers by log loss and error rate on the payments that all of them scored, and flag the best."""
    return evaluation.rank_by_loss(_read_labelled_scores(spark, data_dir), SCORER)


def ensemble_mean_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average the scorers' probabilities for each payment and write the submission file."""
    outputs = Outputs(spark, output)
    ensemble_df = outputs.table(
        "blend", evaluation.blend(_read_legacy_scores(SourceTables(spark, data_dir)))
    )
    outputs.scores("submission", ensemble_df)
    return ensemble_df.withColumnRenamed(SCORE, LABEL)

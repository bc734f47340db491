"""Evaluate and blend fraud scores. Inputs have ``score`` and ``isfraud`` columns; ``by`` lists the grouping columns.

Rows are first aggregated by distinct score, then accumulated over range partitions, so ROC metrics are exact and
no group has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    lag,
    least,
    struct,
    try_divide,
)

from txnrisk.functions.losses import log_loss, is_misclassified
from txnrisk.functions.wide import null_safe_join_key
from txnrisk.operators.lookup import join_group_values
from txnrisk.operators.ordering import add_running_totals
from txnrisk.schema import KEY, LABEL, SCORE
from txnrisk.storage import materialize


def _cumulative_counts_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count frauds and non-frauds at each distinct score, below it (``_before``) and per group (``_total``)."""
    counts_df = (
        scored_df.filter(col(SCORE).isNotNull())
        .groupBy(*by, SCORE)
        .agg(
            count_if(col(LABEL) == 1).alias("frauds"),
            count_if(col(LABEL) == 0).alias("non_frauds"),
        )
    )
    return add_running_totals(counts_df, by, [SCORE], ["frauds", "non_frauds"])


def _compute_auc(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    # Double the Mann-Whitney U statistic so ties stay integral, and use decimals because pair counts can overflow 64 bits.
    twice_u = F.sum(
        col("frauds").cast("decimal(18)")
        * (2 * col("non_frauds_before") + col("non_frauds"))
    )
    frauds = F.sum("frauds")
    non_frauds = F.sum("non_frauds")
    auc = try_divide(twice_u.cast("double"), 2.0 * frauds * non_frauds)
    return counts_df.groupBy(*by).agg(
        frauds.alias("frauds"), non_frauds.alias("non_frauds"), auc.alias("auc")
    )


def _count_at_or_above(count_col: str) -> Column:
    return col(f"{count_col}_total") - col(f"{count_col}_before")


def _class_rate(numerator: Column, count_col: str) -> Column:
    return try_divide(numerator, f"{count_col}_total")


def _roc_points(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts_df.select(
        *by,
        col(SCORE).alias("threshold"),
        _count_at_or_above("frauds").alias("true_positives"),
        _count_at_or_above("non_frauds").alias("false_positives"),
        _class_rate(_count_at_or_above("frauds"), "frauds").alias("tpr"),
        _class_rate(_count_at_or_above("non_frauds"), "non_frauds").alias("fpr"),
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``frauds`` and ``non_frauds`` counts and the ROC ``auc`` per group. Tied pairs count as half."""
    return _compute_auc(_cumulative_counts_by_score(scored_df, by), by)


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score threshold, along with the group's ``auc``."""
    counts_df = _cumulative_counts_by_score(scored_df, by)
    return join_group_values(
        _roc_points(counts_df, by), _compute_auc(counts_df, by).select(*by, "auc"), by
    )


def downsampled_roc_curve(
    scored_df: DataFrame, by: Sequence[str] = (), max_points: int = 1000
) -> DataFrame:
    """Return at most ``max_points`` exact points of each ROC curve, along with their trapezoidal AUC.

    The curve is split into equal-length segments and both endpoints of each are kept, so jumps caused by tied scores
    are preserved and the AUC error is at most 1 / (``max_points`` - 2). Groups missing either class are omitted.
    """
    points_df = _roc_points(
        _cumulative_counts_by_score(scored_df, by).filter(
            "frauds_total > 0 AND non_frauds_total > 0"
        ),
        by,
    )
    segment_id = floor((col("tpr") + col("fpr")) / 2 * (max_points // 2 - 1))
    point = struct("threshold", "tpr", "fpr")
    endpoints_df = (
        points_df.groupBy(*by, segment_id.alias("stretch"))
        .agg(array_distinct(array(F.min(point), F.max(point))).alias("ends"))
        .select(*by, inline("ends"))
    )
    group_window = Window.partitionBy(null_safe_join_key(by))
    prev_tpr, prev_fpr = (
        lag(rate, 1, 0.0).over(group_window.orderBy(desc("threshold")))
        for rate in ("tpr", "fpr")
    )
    trapezoids_df = endpoints_df.withColumn(
        "auc", (col("fpr") - prev_fpr) * (col("tpr") + prev_tpr) / 2
    )
    return trapezoids_df.withColumn("auc", F.sum("auc").over(group_window))


def loss_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``payments`` count, mean ``log_loss`` and ``error_rate`` per group.

    Losses are summed as decimals, so models with identical scores tie exactly.
    """
    score, label = col(SCORE), col(LABEL)
    total_loss = F.sum(log_loss(score, label).cast("decimal(28,20)")).cast("double")
    return scored_df.groupBy(*by).agg(
        count("*").alias("payments"),
        try_divide(total_loss, count("*")).alias("log_loss"),
        avg(is_misclassified(score, label)).alias("error_rate"),
    )


def rank_by_loss(scored_df: DataFrame, candidate_col: str) -> DataFrame:
    """Compute each candidate's loss report on the payments scored by all candidates, and flag the best one.

    Assumes each candidate scores a payment at most once, so a payment never has more rows than there are candidates.
    """
    n_candidates = scored_df.agg(count_distinct(candidate_col)).scalar()
    counted_df = scored_df.withColumn(
        "opinions", count("*").over(Window.partitionBy(KEY))
    )
    report_df = materialize(
        loss_report(counted_df.filter(col("opinions") == n_candidates), [candidate_col])
    )
    best_candidate = report_df.agg(
        F.min(struct("log_loss", candidate_col))[candidate_col]
    ).scalar()
    return report_df.withColumn("is_best", col(candidate_col) == best_candidate)


def blend(scored_df: DataFrame) -> DataFrame:
    """Return each payment's unweighted mean score and the number of ensemble ``members`` that scored it."""
    non_null_df = scored_df.filter(col(SCORE).isNotNull())
    clamped_mean = greatest(F.min(SCORE), least(F.max(SCORE), avg(SCORE)))
    return non_null_df.groupBy(KEY).agg(
        clamped_mean.alias(SCORE), count("*").cast("int").alias("members")
    )

"""DuckDB reference queries for the evaluation jobs, run against views of the input tables."""

from __future__ import annotations

from txnrisk.plans.preparation_sql import FUNDING_TYPE_EXPR

_LEGACY_SCORES = "(SELECT DISTINCT * FROM legacy_scores WHERE score IS NOT NULL)"
_LABELLED_SCORES = f"""(
SELECT transactionid, scorer, score, isfraud, coalesce({FUNDING_TYPE_EXPR}, 'none') AS segment
FROM {_LEGACY_SCORES} JOIN train_transaction USING (transactionid))"""


def _auc_query(group_by: str) -> str:
    """Return a query that computes AUC per group from the Mann-Whitney U statistic, using average ranks for ties."""
    return f"""
SELECT {group_by}, sum(isfraud)::BIGINT AS frauds, sum(1 - isfraud)::BIGINT AS non_frauds,
    (sum(isfraud * mean_rank) - frauds * (frauds + 1) / 2) / nullif(frauds * non_frauds, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
    FROM {_LABELLED_SCORES})
GROUP BY {group_by}"""


ROC_AUC = _auc_query("scorer")

SEGMENT_AUC = _auc_query("scorer, segment")

MODEL_CHECK = f"""
SELECT DISTINCT scorer, score AS threshold,
    (sum(isfraud) OVER falling)::BIGINT AS true_positives, (sum(1 - isfraud) OVER falling)::BIGINT AS false_positives,
    true_positives / nullif(frauds, 0) AS tpr, false_positives / nullif(non_frauds, 0) AS fpr,
    round_even(auc, 3) AS auc
FROM {_LABELLED_SCORES} JOIN ({ROC_AUC}) USING (scorer)
WINDOW falling AS (PARTITION BY scorer ORDER BY score DESC)"""

VALIDATION_LOSS_RANKING = f"""
SELECT scorer, count(*) AS payments, avg(-ln(IF(isfraud = 1, clipped, 1 - clipped))) AS log_loss,
    avg(((score > 0.5)::INT <> isfraud)::INT) AS error_rate,
    row_number() OVER (ORDER BY log_loss, scorer) = 1 AS is_best
FROM (
    SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS clipped FROM {_LABELLED_SCORES}
    QUALIFY count(*) OVER (PARTITION BY transactionid) = count(DISTINCT scorer) OVER ())
GROUP BY scorer"""

ENSEMBLE_MEAN = f"""
SELECT transactionid, avg(score) AS isfraud, count(*)::INT AS members FROM {_LEGACY_SCORES} GROUP BY transactionid"""

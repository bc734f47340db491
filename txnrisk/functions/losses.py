"""Per-row loss functions for predicted fraud probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, least, lit, log, when

# Scores are clipped to [SCORE_CLIP, 1 - SCORE_CLIP] to keep the log loss finite.
SCORE_CLIP = 1e-7


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def log_loss(score: Column, label: Column) -> Column:
    """Return the negative natural log of the probability predicted for the true label."""
    clipped = greatest(lit(SCORE_CLIP), least(lit(1 - SCORE_CLIP), score))
    return -log(when(label == 1, clipped).otherwise(1.0 - clipped))


def is_misclassified(score: Column, label: Column) -> Column:
    """Return 1 if the prediction is wrong, otherwise 0. Only scores strictly above 0.5 predict fraud."""
    return ((score > 0.5) != (label == 1)).cast("int")

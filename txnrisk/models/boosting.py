"""Gradient boosting on log loss, using MLlib to fit each tree.

Long fits without a validation set run entirely in MLlib's ``GBTClassifier``, which bins the data once and updates
its predictions incrementally. That class supports neither early-stopping patience nor AUC as a stopping metric, so
fits with early stopping use a custom loop. Its rounds are more expensive, but fewer are needed: each fits a tree to
the Newton step, weighted by the Hessian of the loss, as in LogitBoost (Friedman, Hastie and Tibshirani, 2000).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from itertools import repeat

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, expr, lit, when

from txnrisk.functions.draws import uniform
from txnrisk.functions.losses import log_loss, is_misclassified, sigmoid
from txnrisk.models.inputs import (
    FEATURES,
    VALIDATION,
    fit_trees,
    for_classifier,
    is_large_fit,
    packing_for,
    row_storage,
    starting_log_odds,
    tree_rows,
    with_features,
    with_validation_flag,
)
from txnrisk.models.packing import NUMBER_BINS, Packing
from txnrisk.operators.evaluation import roc_auc
from txnrisk.operators.stage import Stored
from txnrisk.runtime import cached
from txnrisk.schema import KEY, LABEL, SCORE
from txnrisk.storage import ensure_checkpoint_dir, scratch, scratch_scope

log = logging.getLogger(__name__)

METRICS = ("log_loss", "auc")

_LOG_ODDS_COL = "log_odds"
# Lower bound on each row's Hessian, which limits the Newton step for high-confidence predictions.
_MIN_HESSIAN = 0.01
# Checkpoint the log-odds at this interval so that the cost of a round does not grow with the number of prior rounds.
_ROUNDS_PER_STORE = 20


@dataclass
class Round(Stored):
    """Evaluation metrics after one boosting round. Training loss and AUC are computed only when requested."""

    train_log_loss: float | None
    valid_log_loss: float
    valid_error: float
    valid_auc: float | None


@dataclass
class BoostedTrees(Stored, Estimator):
    """Trains for up to ``max_rounds``, stopping early if ``metric`` does not improve for ``patience`` rounds.

    The metric is computed exactly on the rows flagged ``validation``, and the model is truncated to its best round.
    Without validation rows, all rounds are run and kept. ``learning_curve`` also records each round's training loss.
    """

    max_rounds: int = 2000
    patience: int = 100
    metric: str = "log_loss"
    max_depth: int = 9
    learning_rate: float = 0.048
    row_share: float = 0.9
    feature_share: float = 0.9
    min_leaf_rows: int = 30
    native_categories: bool = False
    learning_curve: bool = False
    seed: int = 1

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.metric not in METRICS or min(self.max_rounds, self.patience) < 1:
            raise ValueError(
                f"Boosting needs a metric out of {METRICS}, and max_rounds and patience of at least 1"
            )

    def _fit(self, encoded_df: DataFrame) -> BoostedTreesModel:
        packing = (
            None
            if self.native_categories
            else packing_for(encoded_df, self._trees_per_fit(encoded_df))
        )
        with tree_rows(encoded_df, self.native_categories, packing=packing) as df:
            return self.boost(df, packing=packing)

    def _trees_per_fit(self, encoded_df: DataFrame) -> int:
        is_long_fit = self.max_rounds * self.learning_rate >= 1
        return (
            self.max_rounds
            if is_long_fit
            and with_validation_flag(encoded_df).filter(VALIDATION).isEmpty()
            else 1
        )

    def boost(
        self, df: DataFrame, in_ensemble: bool = False, packing: Packing | None = None
    ) -> BoostedTreesModel:
        """Fit on ``tree_rows`` output built with ``packing``. Set ``in_ensemble`` if ensemble members share ``df``."""
        is_train = ~col(VALIDATION)
        is_fraud = col(LABEL) == 1
        payments, num_frauds, num_valid = df.agg(
            *map(count_if, (is_train, is_train & is_fraud, ~is_train))
        ).first()
        if not payments:
            raise ValueError("There are no training rows to boost on")
        base_log_odds = starting_log_odds(df, payments, num_frauds)
        if not num_valid:
            return self._boost_unwatched(df, payments, base_log_odds, packing)

        trees, history, best_idx = [], [], 0
        with closing(
            self._rounds(
                df.withColumn(_LOG_ODDS_COL, lit(base_log_odds)), payments, in_ensemble
            )
        ) as rounds:
            for round_idx, (tree, updated_df) in enumerate(rounds):
                metrics = self._measure(updated_df)
                log.info("Round %d: %s", round_idx + 1, metrics)
                trees.append(tree)
                history.append(metrics)
                if self._badness(metrics) < self._badness(history[best_idx]):
                    best_idx = round_idx
                if round_idx - best_idx == self.patience:
                    break
        best_model = _build_ensemble_model(
            df.sparkSession, trees[: best_idx + 1], repeat(self.learning_rate)
        )
        return BoostedTreesModel(
            best_model,
            base_log_odds,
            self.native_categories,
            best_idx + 1,
            history,
            packing,
        )

    def _boost_unwatched(
        self,
        df: DataFrame,
        payments: int,
        base_log_odds: float,
        packing: Packing | None,
    ) -> BoostedTreesModel:
        spark = df.sparkSession
        if self.max_rounds * self.learning_rate < 1:
            # GBTClassifier gives its first tree full weight, which would dominate the other trees in a fit this short.
            fitted_trees = [
                tree
                for tree, _ in self._rounds(
                    df.withColumn(_LOG_ODDS_COL, lit(base_log_odds)), payments
                )
            ]
            trees = _build_ensemble_model(
                spark, fitted_trees, repeat(self.learning_rate)
            )
            return BoostedTreesModel(
                trees,
                base_log_odds,
                self.native_categories,
                self.max_rounds,
                [],
                packing,
            )
        ensure_checkpoint_dir(spark)
        params = {
            "labelCol": LABEL,
            "maxIter": self.max_rounds,
            "stepSize": self.learning_rate,
            "seed": self.seed,
        }
        gbt_model = fit_trees(
            GBTClassifier(**params, **self._tree_settings(df)),
            for_classifier(df),
            payments,
        )
        # MLlib's margin is half the log-odds.
        trees = _build_ensemble_model(
            spark, gbt_model.trees, [2 * weight for weight in gbt_model.treeWeights]
        )
        return BoostedTreesModel(
            trees, 0.0, self.native_categories, self.max_rounds, [], packing
        )

    def _tree_settings(self, df: DataFrame) -> dict:
        metadata = df.schema[FEATURES].metadata
        nominal_attrs = metadata["ml_attr"]["attrs"].get("nominal", [])
        return {
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "maxDepth": self.max_depth,
            "maxBins": max(
                [
                    metadata.get("max_bins", NUMBER_BINS),
                    *(attr["num_vals"] for attr in nominal_attrs),
                ]
            ),
            "minInstancesPerNode": self.min_leaf_rows,
        }

    def _badness(self, metrics: Round) -> float:
        return (
            -metrics.valid_auc
            if self.metric == "auc" and metrics.valid_auc is not None
            else metrics.valid_log_loss
        )

    def _rounds(
        self, df: DataFrame, payments: int, in_ensemble: bool = False
    ) -> Iterator[tuple[DecisionTreeRegressionModel, DataFrame]]:
        checkpoint_df, new_trees = df, []
        with ExitStack() as stack:
            for round_idx in range(self.max_rounds):
                if len(new_trees) == _ROUNDS_PER_STORE:
                    with stack.pop_all():
                        scratch_df = stack.enter_context(scratch(df))
                        checkpoint_df, new_trees = (
                            stack.enter_context(
                                cached(scratch_df, row_storage(in_ensemble))
                            ),
                            [],
                        )
                    df = checkpoint_df
                new_trees.append(self._grow(df, payments, round_idx))
                df = _update_log_odds(
                    checkpoint_df,
                    _build_ensemble_model(
                        df.sparkSession, new_trees, repeat(self.learning_rate)
                    ),
                )
                yield new_trees[-1], df

    def _grow(
        self, df: DataFrame, payments: int, round_idx: int
    ) -> DecisionTreeRegressionModel:
        params = self._tree_settings(df)
        if is_large_fit(payments):
            # Subsample up front, because MLlib would still convert, bin and scan the rows it excludes.
            df = df.filter(uniform(KEY, self.seed, round_idx) < self.row_share)
            payments = payments * self.row_share
            params["subsamplingRate"] = 1.0
        hessian_expr = f"greatest(p * (1 - p), {_MIN_HESSIAN}D)"
        newton_steps_df = (
            df.filter(f"NOT {VALIDATION}")
            .withColumn("p", sigmoid(col(_LOG_ODDS_COL)))
            .selectExpr(
                FEATURES,
                f"({LABEL} - p) / {hessian_expr} AS step",
                f"{hessian_expr} AS curvature",
            )
        )
        # Use a single-tree forest, because MLlib's decision tree does not support row or feature subsampling.
        regressor = RandomForestRegressor(
            labelCol="step",
            weightCol="curvature",
            numTrees=1,
            bootstrap=False,
            seed=hash((self.seed, round_idx)) % 2**31,
            **params,
        )
        return fit_trees(regressor, newton_steps_df, round(payments)).trees[0]

    def _measure(self, df: DataFrame) -> Round:
        score = sigmoid(col(_LOG_ODDS_COL))
        label = col(LABEL)
        is_validation = col(VALIDATION)
        eval_df = df if self.learning_curve else df.filter(is_validation)
        losses = (
            avg(when(in_split, log_loss(score, label)))
            for in_split in (~is_validation, is_validation)
        )
        metrics = Round(
            *eval_df.agg(
                *losses, avg(when(is_validation, is_misclassified(score, label)))
            ).first(),
            None,
        )
        if self.metric == "auc":
            with scratch_scope():
                metrics.valid_auc = (
                    roc_auc(df.filter(is_validation).select(LABEL, score.alias(SCORE)))
                    .first()
                    .auc
                )
        return metrics


@dataclass
class BoostedTreesModel(Stored, Model):
    """Adds ``score`` using the trees up to ``best_round``. ``history`` holds the metrics of every evaluated round."""

    trees: GBTRegressionModel
    base_log_odds: float
    native_categories: bool
    best_round: int
    history: list[Round]
    packing: Packing | None = None

    @property
    def best(self) -> Round:
        return self.history[self.best_round - 1]

    def _transform(self, encoded_df: DataFrame) -> DataFrame:
        df = with_features(encoded_df, self.native_categories, self.packing)
        df = df.withColumn(_LOG_ODDS_COL, lit(self.base_log_odds))
        return (
            _update_log_odds(df, self.trees)
            .withColumn(SCORE, sigmoid(col(_LOG_ODDS_COL)))
            .drop(_LOG_ODDS_COL)
        )


def _build_ensemble_model(
    spark: SparkSession,
    trees: Sequence[DecisionTreeRegressionModel],
    tree_weights: Iterable[float],
) -> GBTRegressionModel:
    """Combine weighted trees into one MLlib model. Its constructor is public in Scala but has no Python wrapper."""
    regression = spark._jvm.org.apache.spark.ml.regression
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    java_weights = gateway.new_array(spark._jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, tree_weights)):
        java_trees[i], java_weights[i] = tree._java_obj, float(weight)
    return GBTRegressionModel(
        regression.GBTRegressionModel("boosted_trees", java_trees, java_weights)
    )


def _update_log_odds(df: DataFrame, trees: GBTRegressionModel) -> DataFrame:
    return (
        trees.transform(df)
        .withColumn(_LOG_ODDS_COL, expr(f"{_LOG_ODDS_COL} + prediction"))
        .drop("prediction")
    )

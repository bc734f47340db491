"""Tests for the learners on small, synthetic encoded datasets with a known signal."""

import threading

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.helpers import to_pandas_by_id, pairwise_auc
from txnrisk import runtime
from txnrisk.models import boosting
from txnrisk.models.boosting import BoostedTrees, BoostedTreesModel
from txnrisk.runtime import create_local_dataframe
from txnrisk.storage import materialize

CATEGORY_SIZES = [6, 2]


@pytest.fixture(scope="module")
def encoded(spark):
    """Build a dataset where categories 1 and 4 and the first numeric feature predict fraud. Some validation rows have unseen codes."""
    rng, rows = np.random.default_rng(0), []
    for transaction_id in range(2000):
        codes = rng.integers(0, CATEGORY_SIZES).tolist()
        numeric_features = rng.normal(size=2).tolist()
        is_fraud = (
            rng.logistic() < 3 * (codes[0] in (1, 4)) + 1.5 * numeric_features[0] - 3
        )
        rows.append(
            (
                transaction_id,
                int(is_fraud),
                [-1, -1] if transaction_id % 100 == 0 else codes,
                numeric_features,
                transaction_id % 4 == 0,
            )
        )
    schema = "transactionid bigint, isfraud int, codes array<int>, numbers array<double>, validation boolean"
    df = create_local_dataframe(spark, rows, schema)
    return materialize(
        df.withMetadata("codes", {"sizes": CATEGORY_SIZES}).withMetadata(
            "numbers", {"width": 2}
        )
    )


def flip_validation_labels(df):
    """Invert the validation labels so that training increases the validation loss."""
    return df.withColumn("isfraud", expr("IF(validation, 1 - isfraud, isfraud)"))


def scores(model, df):
    return to_pandas_by_id(
        model.transform(df).select("transactionid", "isfraud", "validation", "score")
    )


def log_loss(scored_pdf):
    return -np.log(
        np.where(scored_pdf.isfraud == 1, scored_pdf.score, 1 - scored_pdf.score)
    ).mean()


def encode_label_in_category(df, non_fraud_code, fraud_code, values):
    """Encode the label as two codes of a categorical column with cardinality ``values``, leaving no other signal."""
    codes = expr(f"array(IF(isfraud = 1, {fraud_code}, {non_fraud_code}))")
    return df.select(
        *("transactionid", "isfraud", "validation"),
        codes.alias("codes", metadata={"columns": ["id_31"], "sizes": [values]}),
        expr("array(0D)").alias("numbers", metadata={"width": 1}),
    )


@pytest.mark.parametrize("native_categories", [False, True])
def test_trees_distinguish_high_cardinality_categories(encoded, native_categories):
    df = encode_label_in_category(encoded, 5, 1029, values=1100)
    model = BoostedTrees(
        1, max_depth=1, feature_share=1, native_categories=native_categories
    ).fit(df)
    assert pairwise_auc(scores(model, df)) == 1


def test_fit_without_validation_rows_keeps_all_rounds_and_is_independent_of_partitioning(
    encoded,
):
    booster = BoostedTrees(12, patience=1, max_depth=3, learning_rate=0.3)
    train_df = encoded.where("NOT validation")
    few_partitions_model, many_partitions_model = (
        booster.fit(train_df.repartition(num_partitions)) for num_partitions in (2, 32)
    )
    validation_pdf = scores(few_partitions_model, encoded).query("validation")
    assert (few_partitions_model.trees.getNumTrees, few_partitions_model.history) == (
        12,
        [],
    )
    assert pairwise_auc(validation_pdf) > 0.85
    assert validation_pdf.score.mean() == pytest.approx(
        validation_pdf.isfraud.mean(), abs=0.05
    )
    np.testing.assert_allclose(
        scores(few_partitions_model, encoded).score,
        scores(many_partitions_model, encoded).score,
    )


def test_boosting_round_applies_newton_step_per_leaf(encoded):
    model = BoostedTrees(
        1, max_depth=2, row_share=1, feature_share=1, learning_rate=0.5
    ).fit(encoded)
    base_rate = 1 / (1 + np.exp(-model.base_log_odds))
    leaf_fraud_rates = (
        scores(model, encoded).query("~validation").groupby("score").isfraud.mean()
    )
    steps = (
        np.log(leaf_fraud_rates.index / (1 - leaf_fraud_rates.index))
        - model.base_log_odds
    )
    assert len(leaf_fraud_rates) == 4
    np.testing.assert_allclose(
        steps, 0.5 * (leaf_fraud_rates - base_rate) / (base_rate * (1 - base_rate))
    )


def test_history_matches_saved_model_and_materializing_log_odds_preserves_scores(
    encoded, monkeypatch, tmp_path
):
    booster = BoostedTrees(
        5,
        metric="auc",
        max_depth=2,
        row_share=1,
        learning_rate=0.3,
        native_categories=True,
        learning_curve=True,
    )
    baseline_model = booster.fit(encoded)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_STORE", 2)
    booster.fit(encoded).save(str(tmp_path / "model"))
    model = BoostedTreesModel.load(str(tmp_path / "model"))

    scored_pdf = scores(model, encoded)
    validation_pdf = scored_pdf.query("validation")
    np.testing.assert_allclose(scored_pdf.score, scores(baseline_model, encoded).score)
    assert model.best_round == 5
    assert model.best.train_log_loss == pytest.approx(
        log_loss(scored_pdf.query("~validation"))
    )
    assert model.best.valid_log_loss == pytest.approx(log_loss(validation_pdf))
    assert model.best.valid_error == pytest.approx(
        ((validation_pdf.score > 0.5) != validation_pdf.isfraud).mean()
    )
    assert model.best.valid_auc == pytest.approx(
        pairwise_auc(validation_pdf), abs=1e-12
    )
    assert model.best.valid_auc > 0.85


def test_early_stopping_keeps_best_round(encoded):
    model = BoostedTrees(
        max_rounds=50, patience=2, max_depth=2, learning_curve=True
    ).fit(flip_validation_labels(encoded))
    assert (len(model.history), model.best_round, model.trees.getNumTrees) == (3, 1, 1)
    assert model.history[-1].train_log_loss < model.history[0].train_log_loss


def test_reserved_memory_is_released_on_failure(spark):
    with pytest.raises(ZeroDivisionError), runtime.reserved_memory(
        spark, runtime.total_storage_memory_bytes(spark)
    ):
        raise ZeroDivisionError
    assert runtime._reservations == []

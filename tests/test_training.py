"""End-to-end tests for the training jobs: holdout performance, reports and output files."""

import inspect

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import size

from tests.helpers import to_pandas_by_id, pairwise_auc, read_score_file, table
from txnrisk.operators.sampling import assign_fold
from txnrisk.plans import training
from txnrisk.plans.preparation import labelled_facts
from txnrisk.sources.tables import SourceTables
from txnrisk.storage import materialize

SUBMISSION_SCHEMA = [
    ("transactionid", "bigint"),
    ("isfraud", "int"),
    ("side", "string"),
    ("score", "double"),
]


@pytest.fixture(scope="module")
def odd_facts(spark, odd_dir):
    return materialize(labelled_facts(SourceTables(spark, odd_dir)))


def validate_submission(result, data_dir, output_dir):
    """Check a submission's schema, labels, scores, AUC and output files, and return it as a pandas DataFrame."""
    assert result.dtypes[:5] == [*SUBMISSION_SCHEMA, ("side_auc", "double")]
    rows = to_pandas_by_id(result)
    assert rows.isfraud.equals(
        to_pandas_by_id(table(data_dir, "train_transaction")).isfraud
    )
    assert rows.score.between(0, 1).all()
    reported_auc = pd.read_parquet(output_dir / "auc").set_index("side").auc
    for split, split_rows in rows.groupby("side"):
        np.testing.assert_allclose(
            [*split_rows.side_auc, reported_auc[split]], pairwise_auc(split_rows)
        )
    assert (
        read_score_file(output_dir / "submission").to_dict()
        == rows.query("side == 'holdout'").score.to_dict()
    )
    return rows


def test_embedding_network_submission(spark, odd_dir, tmp_path):
    result = training.embedding_network_submission(spark, odd_dir, str(tmp_path))
    assert (
        validate_submission(result, odd_dir, tmp_path / "embedding_network")
        .best_epoch.between(1, 10)
        .all()
    )


def test_reloaded_checkpoint_has_lowest_loss_and_beats_base_rate(spark, small_dir):
    epochs = training.network_best_checkpoint(spark, small_dir).toPandas()
    losses = epochs.valid_log_loss
    fraud_rate = table(small_dir, "train_transaction").isfraud.mean()
    assert list(epochs.epoch) == list(range(1, 11))
    assert list(epochs.saved) == list(losses < losses.cummin().shift(fill_value=np.inf))
    assert set(epochs.reloaded_log_loss) == {losses.min()}
    assert losses.min() < -fraud_rate * np.log(fraud_rate) - (1 - fraud_rate) * np.log(
        1 - fraud_rate
    )


def test_experiment_sets_and_restores_codegen_huge_method_limit(spark, odd_dir):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    with training._create_experiment(spark, odd_dir, None):
        assert spark.conf.get(config_key) == "8000"
    assert spark.conf.get(config_key, None) is None


def test_storing_only_v_components_gives_same_encoded_rows(spark, odd_dir):
    with training._create_experiment(spark, odd_dir, None) as experiment:
        assert experiment._split.select(size("v_values")).distinct().collect() == [
            (10,)
        ]
        reduced = to_pandas_by_id(experiment.encoding()[1])
        with pytest.raises(ValueError, match="needs the whole V block"):
            experiment.holdout()
    with training._create_wide_experiment(spark, odd_dir, None) as experiment:
        full = to_pandas_by_id(experiment.encoding()[1])
    pd.testing.assert_frame_equal(
        reduced.drop(columns="numbers"), full.drop(columns="numbers")
    )
    np.testing.assert_allclose(
        np.stack(reduced.numbers), np.stack(full.numbers), rtol=0, atol=1e-9
    )

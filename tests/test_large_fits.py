"""Tests for boosting's large-table code paths, using a small table that is treated as large."""

import numpy as np
import pytest

from tests.helpers import to_pandas_by_id, pairwise_auc
from txnrisk.models import boosting
from txnrisk.models.boosting import BoostedTrees
from txnrisk.runtime import create_local_dataframe
from txnrisk.storage import materialize

CATEGORY_PROBABILITIES = [[0.05, 0.6, 0.1, 0.1, 0.149, 0.001], [0.25] * 4, [0.7, 0.3]]


def with_feature_metadata(df, category_sizes, numeric_width):
    return df.withMetadata("codes", {"sizes": category_sizes}).withMetadata(
        "numbers", {"width": numeric_width}
    )


@pytest.fixture(scope="module")
def encoded(spark):
    """Build a dataset with a separate effect per category code, some unseen codes and low-cardinality numeric features."""
    rng, rows = np.random.default_rng(0), []
    effects = [rng.normal(0, 2, len(probs)) for probs in CATEGORY_PROBABILITIES]
    for transaction_id in range(3000):
        codes = [
            -1 if rng.random() < 0.1 else int(rng.choice(len(probs), p=probs))
            for probs in CATEGORY_PROBABILITIES
        ]
        numeric_features = [float(rng.integers(-3, 4)), 5.0 + (rng.random() < 0.2)]
        is_fraud = (
            rng.logistic()
            < sum(
                column_effects[code]
                for column_effects, code in zip(effects, codes)
                if code >= 0
            )
            + numeric_features[0]
        )
        rows.append((transaction_id, int(is_fraud), codes, numeric_features))
    df = create_local_dataframe(
        spark,
        rows,
        "transactionid bigint, isfraud int, codes array<int>, numbers array<double>",
    )
    return materialize(
        with_feature_metadata(df, [len(probs) for probs in CATEGORY_PROBABILITIES], 2)
    )


def scores(model, df):
    return to_pandas_by_id(
        model.transform(df).select("transactionid", "isfraud", "score")
    )


def collect_feature_matrix(df):
    return np.array(
        [row.features.toArray() for row in df.orderBy("transactionid").collect()]
    )


def enumerate_threshold_splits(feature_matrix):
    """Return every distinct row split produced by thresholding a single feature."""
    split_masks = (
        feature <= threshold
        for feature in feature_matrix.T
        for threshold in np.unique(feature)[:-1]
    )
    return {(mask ^ mask[0]).tobytes() for mask in split_masks}


def test_large_fit_splits_on_category_too_rare_for_threshold_sample(spark):
    code_expr = "CASE WHEN id < 30 THEN 0 WHEN id < 530 THEN 1 ELSE 2 + id % 3 END"
    select_exprs = (
        "id AS transactionid",
        "int(id < 530) AS isfraud",
        f"array(int({code_expr})) AS codes",
        "array(0D) AS numbers",
    )
    df = with_feature_metadata(spark.range(200_000).selectExpr(*select_exprs), [5], 1)
    model = BoostedTrees(1, max_depth=2, row_share=1, feature_share=1).fit(df)
    assert model.packing.groups == [[[2, 1], [3, 4], [0]]]
    assert pairwise_auc(scores(model, df.where("transactionid < 1000"))) == 1

"""Tests for moments and PCA against NumPy and pandas reference implementations."""

from functools import reduce

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.helpers import to_pandas_by_id, reference_pca_scores, table
from txnrisk.operators.moments import PairwiseMoments, compute_block_moments
from txnrisk.operators.pca import BlockPCA
from txnrisk.plans import components
from txnrisk.runtime import create_local_dataframe
from txnrisk.schema import D_COLUMNS, V_COLUMNS

CELL_VALUES = st.sampled_from([np.nan, 0.0, 0.1, 1.0, -3.0, 1e6, 1e6 + 0.5])


def blocks(data_dir, columns):
    return (
        to_pandas_by_id(table(data_dir, name))[list(columns)]
        for name in ("train_transaction", "test_transaction")
    )


@settings(deadline=None, database=None, derandomize=True)
@given(arrays(float, (12, 4), elements=CELL_VALUES), st.integers(1, 5))
def test_merged_batch_moments_match_pairwise_correlations(values, num_batches):
    actual = reduce(
        PairwiseMoments.merge,
        map(PairwiseMoments.of, np.array_split(values, num_batches)),
    ).correlations()
    for i, j in np.ndindex(4, 4):
        complete_rows = pd.DataFrame(values[:, [i, j]]).dropna()
        expected = (
            np.corrcoef(complete_rows.T)[0, 1]
            if complete_rows.nunique().min() > 1
            else np.nan
        )
        assert actual[i, j] == pytest.approx(expected, abs=1e-8, nan_ok=True)


def test_moments_are_correct_when_partition_count_exceeds_merge_fan_in(spark):
    df = (
        spark.range(0, 500, 1, 40)
        .where("id > 30")
        .selectExpr("array(sin(id), id / 7, nullif(id % 3, 0)) AS block")
    )
    values = pd.DataFrame([row.block for row in df.collect()])
    np.testing.assert_allclose(
        compute_block_moments(df, "block").filled_covariance(),
        values.fillna(values.mean()).cov(),
    )


@pytest.mark.parametrize(
    ("job", "columns", "count"),
    [(components.v_block_pca, V_COLUMNS, 10), (components.d_block_pca, D_COLUMNS, 3)],
)
def test_whitened_scores(spark, small_dir, job, columns, count):
    train_pdf, test_pdf = blocks(small_dir, columns)
    result = to_pandas_by_id(job(spark, small_dir))
    assert result.index.equals(test_pdf.index)
    np.testing.assert_allclose(
        result,
        reference_pca_scores(train_pdf, test_pdf, count, whiten=True)[0],
        atol=1e-7,
    )


def test_auto_pca_keeps_component_that_crosses_variance_threshold(spark, odd_dir):
    scores, variances = reference_pca_scores(
        *blocks(odd_dir, V_COLUMNS), None, whiten=False
    )
    num_components = np.argmax(variances.cumsum() / variances.sum() > 0.98) + 1
    result = to_pandas_by_id(components.auto_pca(spark, odd_dir))
    assert set(result.n_components) == {num_components}
    np.testing.assert_allclose(
        np.stack(result.scores), scores[:, :num_components], atol=1e-7
    )


def test_explained_variance(spark, odd_dir):
    report = (
        components.pca_explained_variance(spark, odd_dir)
        .toPandas()
        .set_index(["block", "component"])
        .sort_index()
    )
    for block, columns in {"v": V_COLUMNS, "d": D_COLUMNS}.items():
        _, variances = reference_pca_scores(
            *blocks(odd_dir, columns), None, whiten=False
        )
        variance_ratios = variances / variances.sum()
        expected = np.column_stack(
            [variances, variance_ratios, variance_ratios.cumsum()]
        )[: np.argmax(variance_ratios.cumsum() > 0.98) + 1]
        np.testing.assert_allclose(report.loc[block], expected)


def test_zero_variance_components_score_zero(spark):
    collinear_df = create_local_dataframe(
        spark,
        [([x, 2 * x, 0.1, None],) for x in (1.0, 2.0, 3.0)],
        "block array<double>",
    )
    scores = (
        BlockPCA("block", 3, whiten=True)
        .fit(collinear_df)
        .transform(collinear_df)
        .orderBy("block")
        .toPandas()
        .scores
    )
    np.testing.assert_allclose(
        np.stack(scores), [[-1, 0, 0], [0, 0, 0], [1, 0, 0]], atol=1e-12
    )
    assert BlockPCA("block", keep_crossing=False).fit(collinear_df).components == 0

    constant_df = create_local_dataframe(
        spark, [([0.1, None],)] * 3, "block array<double>"
    )
    assert [
        row.scores
        for row in BlockPCA("block").fit(constant_df).transform(constant_df).collect()
    ] == [[]] * 3

"""Tests for correlations against pandas and for the error bounds of the approximate reports."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import pairwise_auc, table
from txnrisk.operators.evaluation import downsampled_roc_curve, roc_auc
from txnrisk.operators.profiling import estimate_distinct, rank_correlations
from txnrisk.plans import evaluation, profiling
from txnrisk.runtime import create_local_dataframe


def test_correlations_use_pairwise_complete_rows(spark, odd_dir):
    numeric_pdf = (
        table(odd_dir, "train_transaction")
        .select_dtypes(["float64", "int32"])
        .sort_index(axis=1)
    )
    result = (
        profiling.profile_correlations(spark, odd_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["column_a", "column_b"])
    )
    pair_indices = np.triu_indices(numeric_pdf.shape[1], 1)
    non_null_mask = numeric_pdf.notna().to_numpy(int)
    assert list(result.column_b) == list(numeric_pdf.columns[pair_indices[1]])
    np.testing.assert_array_equal(
        result.pair_rows, (non_null_mask.T @ non_null_mask)[pair_indices]
    )
    np.testing.assert_allclose(
        result.correlation, numeric_pdf.corr().to_numpy()[pair_indices], atol=1e-9
    )


def test_alerts(spark, odd_dir):
    pdf = table(odd_dir, "train_transaction")
    numeric_pdf = pdf.select_dtypes("number").sort_index(axis=1)
    distinct_counts = pdf.nunique()
    null_rates = pdf.isna().mean()
    flags_by_alert = {
        "constant": distinct_counts == 1,
        "empty": null_rates == 1,
        "mostly_missing": null_rates.between(0.5, 1, inclusive="neither"),
        "mostly_zero": (numeric_pdf == 0).sum() / numeric_pdf.count() > 0.9,
        "high_cardinality": pdf.select_dtypes("object").nunique() > 50,
        "unique": distinct_counts == len(pdf),
        "redundant": pd.Series(
            np.triu(numeric_pdf.corr().abs() > 0.9, 1).any(axis=0), numeric_pdf.columns
        ),
    }
    expected = [
        (name, alert)
        for alert, flags in flags_by_alert.items()
        for name in flags.index[flags]
    ]
    assert sorted(
        profiling.profile_alerts(spark, odd_dir)
        .select("column_name", "alert")
        .collect()
    ) == sorted(expected)


def test_rank_correlations_are_null_without_complete_rows(spark):
    df = create_local_dataframe(spark, [(1.0, None), (None, 2.0)], "a double, b double")
    assert rank_correlations(df, ["b", "a"]).collect() == [("a", "b", 0, None)]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, small_dir):
    numeric_pdf = (
        table(small_dir, "train_transaction")
        .select_dtypes("float64")
        .dropna(axis=1, how="all")
    )
    result = profiling.profile_quantiles_approx(spark, small_dir).collect()
    assert sorted(row[:2] for row in result) == [
        (name, p) for name in sorted(numeric_pdf) for p in (5, 25, 50, 75, 95)
    ]
    for name, percentile, count, estimate in result:
        values = numeric_pdf[name].dropna().to_numpy()
        assert count == len(values)
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_distinct_estimates_are_exact_at_low_cardinality(spark, odd_dir):
    expected = {
        (dataset, name, values.count(), values.nunique())
        for dataset, table_name in profiling.RAW_DATASETS.items()
        for name, values in table(odd_dir, table_name).items()
    }
    assert set(profiling.profile_distinct_approx(spark, odd_dir).collect()) == expected


def test_distinct_estimates_are_close_at_high_cardinality_and_ignore_duplicates(spark):
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id", "string(id % 20000) AS text", "IF(id = 0, -0D, 0D) AS zero"
    )
    estimates, estimates_with_duplicates = (
        {
            row.column_name: row.distinct_estimate
            for row in estimate_distinct(input_df).collect()
        }
        for input_df in (df, df.union(df).repartition(5))
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx({"id": 200_000, "text": 20_000, "zero": 1}, rel=0.03)
    )


def assert_close_to_exact_curve(curve, scored_pdf):
    curve = curve.sort_values("threshold", ascending=False)
    assert curve.threshold.is_unique
    assert len(curve) <= 1000
    for rate_column, label in (("tpr", 1), ("fpr", 0)):
        scores = scored_pdf.score[scored_pdf.isfraud == label].to_numpy()
        np.testing.assert_allclose(
            curve[rate_column],
            [(scores >= threshold).mean() for threshold in curve.threshold],
        )
        assert curve[rate_column].iloc[-1] == 1
    np.testing.assert_allclose(
        curve.auc, np.trapezoid([0, *curve.tpr], [0, *curve.fpr])
    )
    np.testing.assert_allclose(curve.auc, pairwise_auc(scored_pdf), atol=0.002)


def test_downsampled_roc_curve_per_scorer(spark, odd_dir):
    labels = table(odd_dir, "train_transaction")[["transactionid", "isfraud"]]
    scored_pdf = (
        table(odd_dir, "legacy_scores").dropna().drop_duplicates().merge(labels)
    )
    curves = evaluation.roc_curve_approx(spark, odd_dir).toPandas()
    assert set(curves.scorer) == {
        scorer
        for scorer, group in scored_pdf.groupby("scorer")
        if group.isfraud.nunique() == 2
    }
    for scorer, curve in curves.groupby("scorer"):
        assert_close_to_exact_curve(curve, scored_pdf[scored_pdf.scorer == scorer])


def test_downsampled_roc_curve_with_many_scores_and_one_large_tie(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.03).astype(int)
    scores = np.where(rng.random(20_000) < 1 / 3, 0.5, rng.beta(1 + labels, 3))
    scored_pdf = pd.DataFrame({"score": scores, "isfraud": labels})
    assert_close_to_exact_curve(
        downsampled_roc_curve(spark.createDataFrame(scored_pdf)).toPandas(), scored_pdf
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    two_class_rows = [
        (None, 0.1, 0),
        (None, 0.4, 0),
        (None, 0.4, 1),
        (None, 0.8, 1),
        (None, 0.8, 0),
        (None, None, 1),
    ]
    scored_df = create_local_dataframe(
        spark,
        [*two_class_rows, ("clean", 0.3, 0)],
        "part string, score double, isfraud int",
    )
    assert set(roc_auc(scored_df, ["part"]).collect()) == {
        (None, 2, 3, 2 / 3),
        ("clean", 0, 1, None),
    }

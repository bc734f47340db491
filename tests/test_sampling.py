"""Splits, folds and bootstrap samples have the expected sizes and do not depend on partitioning or row order."""

import math

import pandas as pd
import pytest

from tests.helpers import to_pandas_by_id, table
from txnrisk.operators.sampling import assign_fold, assign_split
from txnrisk.plans import splitting


def payments(spark, count):
    return spark.range(count).selectExpr(
        "id * 3 + 4000000000 AS transactionid", "int(id % 29 = 0) AS isfraud"
    )


@pytest.mark.parametrize("count", [0, 1, 7, 60_001])
def test_splits_and_folds_have_exact_sizes(spark, count):
    df = payments(spark, count)
    result = df.withColumns(
        {"side": assign_split(df), "fold": assign_fold(df)}
    ).toPandas()
    for _, stratum in result.groupby("isfraud"):
        assert abs((stratum.side == "holdout").sum() - len(stratum) / 4) <= 0.5
    fold_sizes = [(result.fold == fold).sum() for fold in range(5)]
    assert sum(fold_sizes) == count
    assert max(fold_sizes) - min(fold_sizes) <= 1


def test_assignments_depend_on_seed_but_not_on_partitioning_or_id_order(spark):
    df = payments(spark, 20_000)
    shuffled_df = df.repartition(5).sortWithinPartitions("isfraud")
    baseline = to_pandas_by_id(
        df.withColumns({"side": assign_split(df), "fold": assign_fold(df)})
    )
    assert baseline.equals(
        to_pandas_by_id(
            shuffled_df.withColumns(
                {"side": assign_split(shuffled_df), "fold": assign_fold(shuffled_df)}
            )
        )
    )

    is_holdout = (baseline.side == "holdout").reset_index(drop=True)
    is_reseeded_holdout = (
        to_pandas_by_id(df.withColumn("side", assign_split(df, seed=7))).side
        == "holdout"
    )
    for uncorrelated in (
        baseline.index,
        baseline.fold,
        is_holdout.shift(1, fill_value=False),
        is_reseeded_holdout,
    ):
        assert abs(is_holdout.corr(pd.Series(list(uncorrelated)))) < 0.03


def test_stratified_split_writes_both_splits_with_all_columns(spark, odd_dir, tmp_path):
    result = to_pandas_by_id(splitting.stratified_split(spark, odd_dir, str(tmp_path)))
    assert result.isfraud.equals(
        to_pandas_by_id(table(odd_dir, "train_transaction")).isfraud
    )
    assert list(result.has_identity) == list(
        result.index.isin(table(odd_dir, "train_identity").transactionid)
    )
    for split, rows in result.groupby("side"):
        written = pd.read_parquet(tmp_path / "split" / f"side={split}")
        assert written.shape == (len(rows), 430)
        assert set(written.transactionid) == set(rows.index)


def test_kfold_assign_covers_every_payment(spark, odd_dir):
    result = to_pandas_by_id(splitting.kfold_assign(spark, odd_dir))
    assert result.isfraud.equals(
        to_pandas_by_id(table(odd_dir, "train_transaction")).isfraud
    )
    assert result.fold.value_counts().to_dict() == dict.fromkeys(
        range(5), len(result) // 5
    )


def test_bags_are_independent_bootstrap_samples(spark, small_dir):
    row_count = len(table(small_dir, "train_transaction"))
    inclusion_prob = 1 - 1 / math.e
    samples = splitting.bootstrap_bags(spark, small_dir).toPandas()
    draw_counts = samples.pivot(
        index="transactionid", columns="bag", values="times_drawn"
    )
    assert list(draw_counts.columns) == list(range(10))
    assert draw_counts.min().min() == 1
    assert (draw_counts.sum() - row_count).abs().max() < 5 * math.sqrt(row_count)
    in_bag = draw_counts.notna().astype(int)
    for (bag_a, bag_b), overlap in (in_bag.T @ in_bag).stack().items():
        assert abs(
            overlap
            - row_count * (inclusion_prob if bag_a == bag_b else inclusion_prob**2)
        ) < 3 * math.sqrt(row_count)

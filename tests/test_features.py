"""Tests for end-to-end feature extraction against a pandas reference, plus unit tests for individual stages."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.helpers import to_pandas_by_id, reference_pca_scores, query
from txnrisk.operators.categories import CategoryIndexer
from txnrisk.operators.cleaning import CountCapper
from txnrisk.operators.features import FeatureExtractor, FeatureExtractorModel
from txnrisk.operators.scaling import Standardizer, StandardizerModel
from txnrisk.operators.selection import ColumnSelector, NullColumnFilter, TypeDowncaster
from txnrisk.plans import encoding, preparation_sql
from txnrisk.runtime import create_local_dataframe
from txnrisk.schema import CARD_CODES, D_COLUMNS, V_COLUMNS


@pytest.fixture(scope="module")
def facts(small_dir):
    fact_queries = (preparation_sql.LABELLED_FACTS, preparation_sql.UNLABELLED_FACTS)
    return [
        to_pandas_by_id(query(small_dir, f"FROM {sql}").df()) for sql in fact_queries
    ]


def categories(rows):
    categorical_pdf = rows.select_dtypes(["object", "bool"]).sort_index(axis=1)
    return categorical_pdf.map(
        lambda value: str(value).lower() if isinstance(value, bool) else value
    ).fillna("Unknown")


def one_hot(train_pdf, test_pdf):
    train_categories = categories(train_pdf)
    test_categories = categories(test_pdf)
    return np.column_stack(
        [
            test_categories[name] == value
            for name in train_categories
            for value in sorted(set(train_categories[name]))
        ]
    )


def reference_numeric_features(train_pdf, rows):
    count_features = {}
    for name in CARD_CODES:
        counts = rows[name].map(train_pdf[name].value_counts()).fillna(1)
        fraud_counts = (
            rows[name]
            .map(train_pdf[name][train_pdf.isfraud == 1].value_counts())
            .fillna(1)
        )
        count_features |= {
            f"{name}_count": counts,
            f"{name}_fraudcases": fraud_counts,
            f"{name}_proportion": fraud_counts / counts,
        }
    passthrough_features = rows.select_dtypes("float64").drop(
        columns=[*CARD_CODES, *V_COLUMNS, *D_COLUMNS]
    )
    return passthrough_features.join(pd.DataFrame(count_features)).sort_index(axis=1)


def numbers(train_pdf, test_pdf):
    train_features = reference_numeric_features(train_pdf, train_pdf).dropna(
        axis=1, how="all"
    )
    means = train_features.mean()
    stddevs = (
        train_features.fillna(means).std(ddof=0).where(train_features.nunique() > 1, 1)
    )
    scaled = (
        reference_numeric_features(train_pdf, test_pdf)[means.index].fillna(means)
        - means
    ) / stddevs
    pca_blocks = [(list(V_COLUMNS), 10), (list(D_COLUMNS), 3)]
    pca_scores = (
        reference_pca_scores(train_pdf[columns], test_pdf[columns], k, whiten=True)[0]
        for columns, k in pca_blocks
    )
    return np.hstack([scaled, *pca_scores])


def test_feature_matrix(spark, small_dir, facts, tmp_path):
    result = to_pandas_by_id(encoding.feature_matrix(spark, small_dir, str(tmp_path)))
    expected = np.hstack([one_hot(*facts), numbers(*facts)])
    assert result.index.equals(facts[1].index)
    assert set(result.width) == {expected.shape[1]}
    np.testing.assert_allclose(np.stack(result.features), expected, atol=1e-7)
    assert (
        FeatureExtractorModel.load(str(tmp_path / "features")).layout(spark).count()
        == expected.shape[1]
    )


def test_embedding_feature_matrix(spark, small_dir, facts):
    result = to_pandas_by_id(encoding.embedding_feature_matrix(spark, small_dir))
    train_categories, test_categories = map(categories, facts)
    vocabularies = {
        name: {
            value: code
            for code, value in enumerate(sorted(set(train_categories[name])))
        }
        for name in train_categories
    }
    embedding_columns = [name for name in vocabularies if len(vocabularies[name]) > 4]
    assert {tuple(columns) for columns in result.coded_columns} == {
        tuple(embedding_columns)
    }
    expected_codes = [
        test_categories[name].map(vocabularies[name]).fillna(999)
        for name in embedding_columns
    ]
    np.testing.assert_array_equal(np.stack(result.codes).T, expected_codes)
    np.testing.assert_array_equal(np.stack(result.one_hot), one_hot(*facts))
    np.testing.assert_allclose(
        np.stack(result.numeric_features), numbers(*facts), atol=1e-7
    )


def test_named_feature_table(spark, small_dir, facts):
    train_pdf = facts[0]
    expected = pd.concat(
        [
            train_pdf.isfraud,
            categories(train_pdf),
            reference_numeric_features(train_pdf, train_pdf).astype(float),
        ],
        axis=1,
    )
    pd.testing.assert_frame_equal(
        to_pandas_by_id(encoding.named_feature_table(spark, small_dir)),
        expected,
        rtol=1e-9,
    )


def test_columns_above_null_threshold_are_excluded_from_all_feature_groups(
    spark, facts, tmp_path
):
    train_pdf = facts[0].head(300)
    train_pdf.to_parquet(tmp_path / "named.parquet")
    model = FeatureExtractor(max_null_share=0.4).fit(
        spark.read.parquet(str(tmp_path / "named.parquet"))
    )
    exceeds_null_threshold = train_pdf.isna().mean() > 0.4
    assert not exceeds_null_threshold.reindex(
        [*model.categories.columns, *model.scaler.means], fill_value=False
    ).any()
    assert list(~model.d_block.projection.any(axis=1)) == list(
        exceeds_null_threshold[list(D_COLUMNS)]
    )


def test_large_and_small_vocabularies_are_indexed_consistently(spark):
    df = spark.range(3000).selectExpr(
        "id AS transactionid", "string(id) AS long", "id % 2 = 0 AS short"
    )
    model = CategoryIndexer().fit(df.where("transactionid > 0"))
    assert list(model.short_vocabularies) == ["short"]
    code_by_value = {
        value: code for code, value in enumerate(sorted(map(str, range(1, 3000))))
    }
    assert all(
        row.codes == [code_by_value.get(row.long, -1), row.short]
        for row in model.transform(df).collect()
    )


def test_stages_save_and_load_in_spark_pipeline(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [(0.0, "b", None), (9.0, None, None)],
        "c3 double, kind string, empty double",
    )
    stages = [
        NullColumnFilter(0.5),
        CountCapper(["c3"]),
        Standardizer(["c3"]),
        CategoryIndexer(),
    ]
    Pipeline(stages=[*stages, ColumnSelector(["codes"], ["double"])]).fit(df).save(
        str(tmp_path / "pipeline")
    )
    loaded_model = PipelineModel.load(str(tmp_path / "pipeline"))
    assert sorted(loaded_model.transform(df).collect()) == [([0], 1.0), ([1], -1.0)]


def test_save_rejects_existing_path_and_load_rejects_wrong_stage_type(spark, tmp_path):
    CountCapper().save(str(tmp_path / "stage"))
    with pytest.raises(FileExistsError):
        CountCapper().save(str(tmp_path / "stage"))
    with pytest.raises(TypeError, match="CountCapper"):
        StandardizerModel.load(str(tmp_path / "stage"))


def test_strict_null_filter_drops_columns_at_threshold(spark):
    df = create_local_dataframe(spark, [(1, 1), (2, None)], "full int, half int")
    assert NullColumnFilter(0.5).fit(df).transform(df).columns == ["full", "half"]
    assert NullColumnFilter(0.5, strict=True).fit(df).transform(df).columns == ["full"]


def test_downcasting_treats_type_bounds_as_exclusive(spark):
    expected = {
        126: "tinyint",
        127: "smallint",
        -127: "tinyint",
        -128: "smallint",
        2**31 - 1: "bigint",
    }
    expected |= {"3e38": "float", "-4e38": "double"}
    df = spark.range(1).selectExpr(
        *(f"{value} AS c{i}" for i, value in enumerate(expected))
    )
    assert [
        sql_type for _, sql_type in TypeDowncaster().fit(df).transform(df).dtypes
    ] == list(expected.values())

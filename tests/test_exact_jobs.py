"""Tests comparing every SQL-expressible batch job with its DuckDB reference query on edge-case data."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, table
from txnrisk.operators.lookup import BROADCAST_BYTES
from txnrisk.plans import (
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
)
from txnrisk.runtime import default_settings

REFERENCE_SQL_BY_JOB = {
    loading.csv_file_validation: loading_sql.CSV_FILE_VALIDATION,
    loading.transaction_csv_ingest: loading_sql.TRANSACTION_CSV_INGEST,
    loading.identity_csv_ingest: loading_sql.IDENTITY_CSV_INGEST,
    loading.fact_table_from_files: loading_sql.FACT_TABLE_FROM_FILES,
    preparation.clean_transactions: preparation_sql.CLEAN_TRANSACTIONS,
    preparation.clean_identity: preparation_sql.CLEAN_IDENTITY,
    preparation.fact_table: preparation_sql.FACT_TABLE,
    preparation.unlabelled_fact_table: preparation_sql.UNLABELLED_FACT_TABLE,
    preparation.amount_ratios: preparation_sql.AMOUNT_RATIOS,
    preparation.d15_ratios: preparation_sql.D15_RATIOS,
    preparation.ratios_from_training: preparation_sql.RATIOS_FROM_TRAINING,
    preparation.weekday_hour: preparation_sql.WEEKDAY_HOUR,
    preparation.email_features: preparation_sql.EMAIL_FEATURES,
    preparation.address_risk_index: preparation_sql.ADDRESS_RISK_INDEX,
    preparation.card_address_flags: preparation_sql.CARD_ADDRESS_FLAGS,
    preparation.cap_counts: preparation_sql.CAP_COUNTS,
    encoding.card_count_maps: encoding_sql.CARD_COUNT_MAPS,
    encoding.card_count_features: encoding_sql.CARD_COUNT_FEATURES,
    encoding.card_features_by_count: encoding_sql.CARD_FEATURES_BY_COUNT,
    encoding.common_values: encoding_sql.COMMON_VALUES,
    encoding.binary_columns: encoding_sql.BINARY_COLUMNS,
    encoding.one_hot_encode: encoding_sql.ONE_HOT_ENCODE,
    encoding.label_encode: encoding_sql.LABEL_ENCODE,
    encoding.ordinal_encode: encoding_sql.ORDINAL_ENCODE,
    encoding.embedding_plan: encoding_sql.EMBEDDING_PLAN,
    encoding.mean_impute: encoding_sql.MEAN_IMPUTE,
    encoding.standard_scale: encoding_sql.STANDARD_SCALE,
    encoding.feature_layout: encoding_sql.FEATURE_LAYOUT,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.segment_auc: evaluation_sql.SEGMENT_AUC,
    evaluation.model_check: evaluation_sql.MODEL_CHECK,
    evaluation.validation_loss_ranking: evaluation_sql.VALIDATION_LOSS_RANKING,
    evaluation.ensemble_mean_submission: evaluation_sql.ENSEMBLE_MEAN,
    profiling.profile_report: profiling_sql.PROFILE_REPORT,
    profiling.profile_top_values: profiling_sql.PROFILE_TOP_VALUES,
    profiling.profile_histograms: profiling_sql.PROFILE_HISTOGRAMS,
    profiling.profile_rank_correlations: profiling_sql.PROFILE_RANK_CORRELATIONS,
    profiling.profile_missing_patterns: profiling_sql.PROFILE_MISSING_PATTERNS,
    profiling.profile_duplicates: profiling_sql.PROFILE_DUPLICATES,
    profiling.category_fraud_rates: profiling_sql.CATEGORY_FRAUD_RATES,
    profiling.profile_category_associations: profiling_sql.CATEGORY_ASSOCIATIONS,
    profiling.numeric_drift_report: profiling_sql.NUMERIC_DRIFT_REPORT,
    profiling.unseen_category_report: profiling_sql.UNSEEN_CATEGORY_REPORT,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [preparation.fact_table, encoding.card_count_features, evaluation.model_check],
)
def test_job_matches_sql_with_broadcast_disabled(spark, odd_dir, job):
    with default_settings(
        spark, {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_matches_sql(job(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_JOB[job])


def test_missing_value_selection_writes_columns_within_null_threshold(
    spark, odd_dir, tmp_path
):
    report = encoding.missing_value_selection(spark, odd_dir, str(tmp_path))
    assert_matches_sql(report, odd_dir, encoding_sql.MISSING_VALUE_SELECTION)
    assert [
        row.column_name for row in report.where("keep_at_most <> keep_below").collect()
    ] == ["v1"]

    lenient_report = encoding.missing_value_selection(
        spark, odd_dir, str(tmp_path), threshold=0.8
    )
    output_table = pq.read_table(tmp_path / "filled_columns")
    assert output_table.num_rows == len(table(odd_dir, "train_transaction"))
    assert set(output_table.column_names) == {
        row.column_name for row in lenient_report.where("keep_at_most").collect()
    }
    assert "devicetype" in output_table.column_names


def test_narrow_types_preserves_rows_and_nulls(spark, odd_dir, tmp_path):
    report = encoding.narrow_types(spark, odd_dir, str(tmp_path))
    assert_matches_sql(report, odd_dir, encoding_sql.NARROW_TYPES)
    output_dir = tmp_path / "narrow_transactions"
    assert dict(spark.read.parquet(str(output_dir)).dtypes) == dict(
        report["column_name", "narrow_type"].collect()
    )
    assert (
        pq.read_table(output_dir)
        .to_pandas()
        .count()
        .equals(table(odd_dir, "train_transaction").count())
    )

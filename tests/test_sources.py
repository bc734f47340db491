"""Tests for CSV ingestion, schema validation, score files and scratch storage. Malformed lines are synthetic."""

import csv
import gzip
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.helpers import read_score_file
from tests.odd_data import make_csv_line
from txnrisk.operators.cleaning import DeviceCleaner, PaymentCleaner
from txnrisk.runtime import create_local_dataframe
from txnrisk.schema import DEVICE_SCHEMA, MissingColumnsError
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables
from txnrisk.storage import scratch, get_shared_dir

DEVICE_COLUMNS = list(DEVICE_SCHEMA.types)


def make_device_csv(columns, *ids, **values):
    return "\r\n".join(
        [
            ",".join(columns),
            *(make_csv_line(columns, transactionid=str(key), **values) for key in ids),
        ]
    ).encode()


def test_cleaning_allows_missing_label_but_reports_missing_required_columns(
    spark, odd_dir
):
    tables = SourceTables(spark, odd_dir)
    watch_lists = tables.watch_lists()
    with pytest.raises(MissingColumnsError, match="columns: card4, v100$"):
        PaymentCleaner(watch_lists).fit(
            tables.labelled_payments().drop("isfraud", "v100", "card4")
        )
    with pytest.raises(MissingColumnsError, match="columns: id_05$"):
        DeviceCleaner(watch_lists.flagged_browsers).transform(
            tables.read("train_identity").drop("id_05", "id_22")
        )


def test_rejects_watch_list_with_misnamed_column(spark, tmp_path):
    spark.range(1).selectExpr("id AS addr_code", "0 AS risk").write.parquet(
        str(tmp_path / "risky_addr1.parquet")
    )
    with pytest.raises(
        MissingColumnsError, match="risky_addr1 input lacks needed columns: risk_index"
    ):
        SourceTables(spark, str(tmp_path)).read("risky_addr1")


def test_schema_normalizes_column_case_and_types(spark, odd_dir):
    source_df = SourceTables(spark, odd_dir).read("train_identity")
    mismatched_df = source_df.withColumn(
        "id_01", source_df.id_01.cast("int")
    ).withColumnRenamed("transactionid", "TransactionID")
    assert dict(DEVICE_SCHEMA.conform(mismatched_df).dtypes) == DEVICE_SCHEMA.types


def test_score_file_round_trips_and_rerun_overwrites_only_that_file(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    outputs = Outputs(spark, str(tmp_path))
    schema = "transactionid bigint, score double"
    outputs.scores("submission", create_local_dataframe(spark, [(1, 0.5)], schema))
    scores = {2: 1 / 3, 2**62: 1e-300}
    assert (
        dict(
            outputs.scores(
                "submission", create_local_dataframe(spark, scores.items(), schema)
            ).collect()
        )
        == scores
    )
    assert read_score_file(tmp_path / "submission").to_dict() == scores
    assert (tmp_path / "notes.txt").exists()


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_table_is_written_to_shared_dir_and_deleted_on_exit(spark):
    with scratch(spark.range(5)) as scratch_df:
        file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert scratch_df.count() == 5
        assert file.is_relative_to(urlparse(get_shared_dir(spark)).path)
    assert not file.parent.exists()

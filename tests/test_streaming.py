"""Streaming jobs produce the same final table regardless of batching, input order, restarts and replays."""

import os
import shutil
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_matches_sql, table
from txnrisk.sources.outputs import Outputs
from txnrisk.storage import is_file, materialize
from txnrisk.streaming import matching, results_sql, statistics
from txnrisk.streaming.runner import TriggerConfig, run_stream

TRAIN_TABLES = ["train_transaction"]
TEST_TABLES = ["test_transaction"]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def backdate(path):
    """Set a file's timestamps to 30 days ago to simulate a backfill or a timestamp-preserving copy."""
    os.utime(path, (time.time() - 30 * 86400,) * 2)


def test_streams_single_file_table_and_preserves_session_config(spark, odd_dir):
    assert_matches_sql(
        matching.stream_identity_join(spark, odd_dir),
        odd_dir,
        results_sql.MATCHED_PAYMENTS,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_stream_picks_up_new_files_and_deletes_scratch_tables_after_each_batch(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.txt").write_text("first")
    scratch_files = []

    def write_batch(batch_df, batch_id):
        if batch_id:
            raise OSError(f"made-up failure at the {batch_df.first().value} file")
        scratch_files.extend(materialize(batch_df).inputFiles())
        (tmp_path / "in" / "second.txt").write_text("second")

    stream_df = spark.readStream.text(str(tmp_path / "in"))
    outputs = Outputs(spark, str(tmp_path / "out"))
    with pytest.raises(StreamingQueryException, match="at the second file"):
        run_stream(
            stream_df, write_batch, outputs, TriggerConfig(every="100 milliseconds")
        )
    assert [is_file(spark, file) for file in scratch_files] == [False]

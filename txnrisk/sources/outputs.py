"""Writers for a job's output tables, fitted stages and score files."""

from __future__ import annotations

import logging
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.operators.stage import Stored
from txnrisk.schema import KEY, SCORE
from txnrisk.storage import new_scratch_path

log = logging.getLogger(__name__)

S = TypeVar("S", bound=Stored)

# CSV header of a score file.
SCORE_FILE_COLUMNS = ("TransactionID", "isFraud")


class Outputs:
    """A job's output directory, by default a new one under the shared scratch directory.

    Each output is written to its own named subdirectory. A rerun overwrites outputs with the same name and leaves
    everything else untouched. ``table``, ``stage`` and ``scores`` return their output read back from storage.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (output_dir or new_scratch_path(spark, "run")).rstrip("/")
        log.info("Outputs go to %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save(self, name: str, stage: Stored) -> None:
        """Save a fitted stage so that the same transformation can be applied to later batches."""
        stage.write().overwrite().save(self.path(name))

    def stage(self, name: str, stage: S) -> S:
        """Save a fitted stage and return the reloaded copy."""
        self.save(name, stage)
        return type(stage).load(self.path(name))

    def scores(self, name: str, df: DataFrame, score_col: str = SCORE) -> DataFrame:
        """Write a score file: a directory of CSV part files, each with the header ``TransactionID,isFraud``."""
        scores_df = df.select(col(KEY).cast("bigint"), col(score_col).cast("double"))
        renamed_df = scores_df.toDF(*SCORE_FILE_COLUMNS)
        renamed_df.write.csv(self.path(name), mode="overwrite", header=True)
        reloaded_df = self.spark.read.csv(
            self.path(name), renamed_df.schema, header=True, enforceSchema=False
        )
        return reloaded_df.toDF(KEY, score_col)

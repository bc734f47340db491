"""Readers for the source tables in a data directory, each stored as NAME.parquet (a single file or a directory)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from txnrisk.operators.cleaning import WatchLists
from txnrisk.operators.copies import deduplicate_payments
from txnrisk.runtime import run_concurrently
from txnrisk.schema import (
    KEY,
    LABEL,
    PAYMENT_SCHEMA,
    WATCH_LIST_SCHEMAS,
    MissingColumnsError,
)
from txnrisk.storage import is_file

_WATCH_LIST_SCHEMAS_BY_KIND = {schema.kind: schema for schema in WATCH_LIST_SCHEMAS}


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for new files of any age. By default, Spark skips backfills a week older than the newest file."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class SourceTables:
    """Reads the labelled (train) and unlabelled (test) payments, their device records and the watch lists."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table without deduplicating it. Watch lists are validated against their schemas."""
        df = self.spark.read.parquet(self.path(name))
        return (
            _WATCH_LIST_SCHEMAS_BY_KIND[name].conform(df)
            if name in _WATCH_LIST_SCHEMAS_BY_KIND
            else df
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream, processing existing and newly added files in micro-batches."""
        path = self.path(name)
        if is_file(self.spark, path):
            # The file source requires a directory or a glob, so use a glob that matches only this file.
            path = f"{self.folder.rstrip('/')}/{{{name}.parquet}}"
        return (
            file_stream_reader(self.spark, files_per_batch)
            .schema(self.read(name).schema)
            .parquet(path)
        )

    def labelled_payments(self) -> DataFrame:
        df = self.read("train_transaction")
        if LABEL not in map(str.lower, df.columns):
            raise MissingColumnsError(self.path("train_transaction"), [LABEL])
        return df

    def labelled_devices(self) -> DataFrame:
        return deduplicate_payments(self.read("train_identity"))

    def unlabelled_payments(self, *columns: str) -> DataFrame:
        """Return the deduplicated payments to score, with the key and ``columns`` (default: all model input columns)."""
        df = self.read("test_transaction")
        return deduplicate_payments(
            df.selectExpr(KEY, *columns)
            if columns
            else PAYMENT_SCHEMA.conform(df).drop(LABEL)
        )

    def unlabelled_devices(self) -> DataFrame:
        return deduplicate_payments(self.read("test_identity"))

    def watch_lists(self) -> WatchLists:
        watch_list_dfs = run_concurrently(
            self.spark,
            (partial(self.read, name) for name in _WATCH_LIST_SCHEMAS_BY_KIND),
        )
        return WatchLists(**dict(zip(_WATCH_LIST_SCHEMAS_BY_KIND, watch_list_dfs)))

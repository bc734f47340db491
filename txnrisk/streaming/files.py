"""Incrementally ingest payment CSV files and upsert the latest version of each payment into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from txnrisk.functions.wide import pack_columns, unpack_columns
from txnrisk.runtime import create_local_dataframe
from txnrisk.schema import KEY, PAYMENT_SCHEMA
from txnrisk.sources.deliveries import DELIVERY_ORDER, Delivery, load
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.records import LINE_END, with_origin
from txnrisk.sources.tables import file_stream_reader
from txnrisk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from txnrisk.streaming.sinks import BATCH_ID, UpsertTable

DELIVERIES = "deliveries"


def _keep_latest_delivery(rows: DataFrame) -> DataFrame:
    """Return the latest record for each payment, preserving its nulls, with ``deliveries`` summed per payment."""
    record = struct(*(name for name in rows.columns if name not in (KEY, DELIVERIES)))
    latest_record = max_by(record, struct(*DELIVERY_ORDER)).alias("line")
    return (
        rows.groupBy(KEY)
        .agg(F.sum(DELIVERIES).alias(DELIVERIES), latest_record)
        .select(KEY, DELIVERIES, "line.*")
    )


def _table_schema(spark: SparkSession) -> StructType:
    metadata_types = {
        KEY: "bigint",
        DELIVERIES: "bigint",
        "file_name": "string",
        "part": "string",
        "line_no": "bigint",
    }
    schema_ddl = ", ".join(
        f"{name} {sql_type}"
        for name, sql_type in (metadata_types | PAYMENT_SCHEMA.types).items()
    )
    return pack_columns(
        create_local_dataframe(spark, [], schema_ddl), PAYMENT_SCHEMA.arrays
    ).schema


def upsert_payment_files(
    spark: SparkSession,
    landing_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    multiline: bool = False,
) -> DataFrame:
    """Upsert new transaction_* files from ``landing_dir`` and return the full table.

    The record whose file name sorts last takes precedence, regardless of arrival order. Each row has the 382 payment
    columns, its source file and line number, and the payment's ``deliveries`` count. Each batch's rejected files and
    quarantined lines are reported under loads/batch_id=N. With ``multiline``, quoted fields may contain line breaks.
    The table is empty until the first file arrives.
    """
    outputs = Outputs(spark, output)
    table = UpsertTable(outputs, "payments", _keep_latest_delivery)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_outputs = Outputs(spark, outputs.path(f"loads/{BATCH_ID}={batch_id}"))
        load_result = load(
            Delivery.from_text(batch_df, multiline), PAYMENT_SCHEMA, report_outputs
        )
        table.write(
            _keep_latest_delivery(load_result.rows.withColumn(DELIVERIES, lit(1))),
            batch_id,
        )

    lines_df = with_origin(
        file_stream_reader(spark, pace.files_per_batch).text(
            landing_dir, lineSep=LINE_END
        )
    )
    run_stream(
        lines_df.filter(col("file_name").startswith(f"{PAYMENT_SCHEMA.kind}_")),
        upsert_batch,
        outputs,
        pace,
    )
    return unpack_columns(table.read(_table_schema(spark)), PAYMENT_SCHEMA.arrays)

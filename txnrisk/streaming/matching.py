"""Join a payment stream with a stream of device records that may be early, late or missing.

Spark's stream-stream outer join requires a watermark, buffers unmatched rows until it passes and drops late data.
Instead, the streams are unioned and aggregated by payment id: each payment is emitted immediately, and its row is
updated if a device record arrives later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txnrisk.functions.devices import platform_code
from txnrisk.schema import AMOUNT, KEY, TIME_SECONDS
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables
from txnrisk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from txnrisk.streaming.sinks import UpsertTable, last_batch_wins


def join_device_stream(payments: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join the streams on payment id and add ``has_identity``. Within a stream, rows sharing an id must be identical."""
    unioned_df = payments.withColumn("_paid", lit(True)).unionByName(
        devices.select(lit(True).alias("has_identity"), "*"), allowMissingColumns=True
    )
    joined_df = unioned_df.groupBy(KEY).agg(
        *(F.max(name).alias(name) for name in unioned_df.columns if name != KEY)
    )
    return joined_df.filter("_paid").drop("_paid").fillna({"has_identity": False})


def stream_identity_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of incoming payments enriched with device type, browser and platform."""
    tables = SourceTables(spark, data_dir)
    outputs = Outputs(spark, output)
    payments = tables.stream("test_transaction", pace.files_per_batch).select(
        KEY, TIME_SECONDS, AMOUNT
    )
    platform = platform_code(col("id_30")).alias("platform")
    devices = tables.stream("test_identity", pace.files_per_batch).select(
        KEY, "devicetype", "id_31", platform
    )
    table = UpsertTable(outputs, "matched_payments", last_batch_wins(KEY))
    joined_df = join_device_stream(payments, devices)
    run_stream(joined_df, table.write, outputs, pace)
    return table.read(joined_df.schema)

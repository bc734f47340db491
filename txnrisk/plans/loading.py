"""Jobs that validate and ingest CSV files, stored one row per line in the ``csv_lines`` table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.wide import pack_columns
from txnrisk.plans.preparation import build_facts_from_raw, pack_fact_table
from txnrisk.runtime import run_concurrently
from txnrisk.schema import (
    BLOCKS,
    C_COLUMNS,
    DEVICE_SCHEMA,
    DIST_COLUMNS,
    M_COLUMNS,
    PAYMENT_SCHEMA,
    TableSchema,
)
from txnrisk.sources.deliveries import Delivery, Loaded, load, validate
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables

_RAW_ARRAYS = {
    "dist_values": DIST_COLUMNS,
    "c_values": C_COLUMNS,
    "m_values": M_COLUMNS,
    **BLOCKS,
}


def _load_csv_lines(
    tables: SourceTables, layout: TableSchema, outputs: Outputs
) -> Loaded:
    return load(
        Delivery.from_lines(tables.read("csv_lines")).of_kind(layout), layout, outputs
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header and field counts before loading, and report which files are accepted."""
    return validate(
        Delivery.from_lines(SourceTables(spark, data_dir).read("csv_lines")),
        PAYMENT_SCHEMA,
        DEVICE_SCHEMA,
    ).drop("part")


def transaction_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load labelled and unlabelled payment files into one typed table; report rejected files and quarantine invalid lines."""
    load_result = _load_csv_lines(
        SourceTables(spark, data_dir), PAYMENT_SCHEMA, Outputs(spark, output)
    )
    return pack_columns(load_result.rows.drop("part", "line_no"), _RAW_ARRAYS)


def identity_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the device record files into one typed table; report rejected files and quarantine invalid lines."""
    return _load_csv_lines(
        SourceTables(spark, data_dir), DEVICE_SCHEMA, Outputs(spark, output)
    ).rows.drop("part", "line_no")


def fact_table_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV files and write the cleaned, joined fact table, keeping the latest version of each payment."""
    tables = SourceTables(spark, data_dir)
    outputs = Outputs(spark, output)
    loaded_payments, loaded_devices = run_concurrently(
        spark,
        (
            partial(_load_csv_lines, tables, layout, outputs)
            for layout in (PAYMENT_SCHEMA, DEVICE_SCHEMA)
        ),
    )
    facts_df = build_facts_from_raw(
        loaded_payments.latest(), loaded_devices.latest(), tables.watch_lists()
    )
    return pack_fact_table(outputs.table("facts", facts_df))

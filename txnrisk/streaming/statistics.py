"""Incrementally update the card dictionaries and group statistics without rescanning historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from txnrisk.operators.cards import count_cards
from txnrisk.operators.ratios import sample_stddev
from txnrisk.schema import AMOUNT, KEY, TIME_SECONDS
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables
from txnrisk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    run_stream,
)
from txnrisk.streaming.sinks import UpsertTable, last_batch_wins

_GROUP_KEY_COLUMNS = ("group_column", "group_number", "group_text")
_STACK_GROUP_KEYS_EXPR = f"stack(3, 'card1', card1, '', 'card4', 0D, card4, 'addr1', addr1, '') AS ({', '.join(_GROUP_KEY_COLUMNS)})"


def stream_card_count_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the payment count, fraud count and latest payment time per card code as labelled payments arrive."""
    outputs = Outputs(spark, output)
    source_df = SourceTables(spark, data_dir).stream(
        "train_transaction", pace.files_per_batch
    )
    counts = count_cards(source_df, keep=[TIME_SECONDS], last_seen=F.max(TIME_SECONDS))
    counts = counts.withColumnRenamed("column_name", "card_column")
    table = UpsertTable(
        outputs, "card_counts", last_batch_wins("card_column", "card_value")
    )
    run_stream(counts, table.write, outputs, pace)
    return table.read(counts.schema)


def stream_group_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the mean and standard deviation of amount and d15 per card, card network and billing region.

    Each group is keyed by ``group_column`` and, depending on that column's type, ``group_number`` or ``group_text``.
    """
    outputs = Outputs(spark, output)
    source_df = SourceTables(spark, data_dir).stream(
        "test_transaction", pace.files_per_batch
    )
    payments = deduplicate_stream(
        source_df.select(KEY, AMOUNT, "d15", "card1", "card4", "addr1")
    )
    statistics = (
        payments.selectExpr(AMOUNT, "d15", _STACK_GROUP_KEYS_EXPR)
        .dropna(subset=list(_GROUP_KEY_COLUMNS))
        .groupBy(*_GROUP_KEY_COLUMNS)
        .agg(
            count("*").alias("payments"),
            avg(AMOUNT).alias("amount_mean"),
            sample_stddev(AMOUNT).alias("amount_std"),
            count("d15").alias("d15_count"),
            avg("d15").alias("d15_mean"),
            sample_stddev("d15").alias("d15_std"),
        )
    )
    table = UpsertTable(
        outputs, "group_statistics", last_batch_wins(*_GROUP_KEY_COLUMNS)
    )
    run_stream(statistics, table.write, outputs, pace)
    return table.read(statistics.schema)

"""Helpers for running streaming queries in micro-batches and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.runtime import default_settings
from txnrisk.schema import KEY
from txnrisk.sources.outputs import Outputs
from txnrisk.storage import scratch_scope

# Per-payment and per-card state outgrows the heap, so store it in RocksDB and checkpoint only the changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    ``files_per_batch`` limits the micro-batch size, so that a query with a large backlog commits progress as it goes.
    If ``every`` is set to an interval such as '1 minute', the query polls for new files until stopped. Otherwise, it
    stops after processing all available input.
    """

    files_per_batch: int = 10_000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    trigger: TriggerConfig,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``, blocking until the query terminates.

    After a failure the last batch is replayed with the same id, so ``write_batch`` must overwrite rather than append.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        write_batch_with_cleanup
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    with default_settings(outputs.spark, _STATE_STORE_CONFIG):
        query = writer.option("checkpointLocation", outputs.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by payment id, however late the duplicates arrive. Only the ids are kept in state.

    Spark's streaming ``dropDuplicates`` shuffles every row, so each task deduplicates locally first. A heavily
    duplicated payment then contributes at most one row per Arrow batch to the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[KEY].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [KEY]
    )

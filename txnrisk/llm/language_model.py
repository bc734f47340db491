"""Scores documents with a byte-level PPM model and a word unigram baseline, both trained on corpus-wide counts.

Given the counts, each score is a sum of per-event weights, where an event is a byte n-gram or a word. Events are
counted in one pass and their weights are kept in a distributed table. A bounded number of the most frequent events
are broadcast and summed map-side. The rest use a shuffle join, which therefore has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
)

from txnrisk.llm import ppm
from txnrisk.llm.arrays import (
    hash_words,
    lengths_to_offsets,
    slice_batch,
    split_words,
    sum_by_key,
    to_list_array,
)
from txnrisk.llm.frames import (
    MaterializedTable,
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
)
from txnrisk.storage import materialize

# N-gram keys are never negative, so word hashes set the sign bit to distinguish them.
_WORD_FLAG_BIT = np.uint64(1 << 63)
_END_WORD = -1
_MAX_BUFFERED_COUNTS = 1_500_000
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, rare_words array<long>,"
    " n_symbols long, score double, rare_grams array<long>"
)


@dataclass(frozen=True)
class LanguageModelScorer:
    """Trains PPM and unigram language models on a corpus and scores its documents.

    ``order`` is the maximum context length in bytes. ``broadcast_events`` caps the rows in the broadcast table.

    The trie is partitioned by the last two bytes of the context, so each subtree is bounded by the alphabet size
    to the power of ``order`` - 1, regardless of corpus size.
    """

    order: int = 4
    broadcast_events: int = 1_000_000

    def __post_init__(self) -> None:
        if not 2 <= self.order <= 4:
            raise ValueError("order must be 2, 3 or 4.")

    def score(self, docs: DataFrame, held_out: Column) -> DataFrame:
        """Train on the rows where ``held_out`` is false or null, and score all rows.

        Each text is split into words, with A-Z lowercased, followed by an end token. Null or blank text yields only
        the end token. Duplicate rows are counted and scored separately. Each output row has:

        - ``doc_id`` and ``held_out``;
        - ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in training) and ``train_tokens``;
        - ``base_score``, the log10 probability under the unigram model with add-one smoothing;
        - ``score``, the log10 probability under PPM of the words joined by single spaces, plus the end token;
        - ``bits_per_byte``, the PPM code length per symbol, which is comparable across texts of different lengths.
        """
        held_out = coalesce(held_out, lit(False)).alias("held_out")
        docs = limit_arrow_batch_size(
            docs.select(col("doc_id").cast("long"), held_out, "text")
        )
        partial_counts = docs.mapInArrow(
            partial(_count, self.order), "event long, seen long, learned long"
        )
        train_word_count = when(col("event") < 0, col("learned"))
        counts = MaterializedTable.store(
            partial_counts.groupBy("event").agg(
                F.sum("seen").alias("seen"), F.sum("learned").alias("learned")
            ),
            tokens=train_word_count,
            vocabulary=(train_word_count > 0).cast("long"),
        )
        train_tokens = counts.totals["tokens"]
        word_weight = log10(
            (col("learned") + 1) / (train_tokens + counts.totals["vocabulary"] + 1)
        )
        words = counts.rows.where("event < 0").withColumn("weight", word_weight)
        weights = words.unionByName(
            materialize(self._gram_weights(counts.rows.where("event >= 0")))
        )
        return self._sum_weights(docs, weights).select(
            *("doc_id", "held_out", "n_tokens", "n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            *("base_score", "score"),
            (-col("score") / log10(lit(2.0)) / col("n_symbols")).alias("bits_per_byte"),
        )

    def _gram_weights(self, ngrams: DataFrame) -> DataFrame:
        # Safe to collect: the top of the trie has at most one entry per pair of symbols.
        bigram_counts = (
            ngrams.groupBy(col("event").bitwiseAND(ppm.ngram_mask(1)))
            .agg(F.sum("learned"))
            .toArrow()
        )
        first_order = ppm.CountTable.summed(
            *(column.to_numpy() for column in bigram_counts.columns)
        )
        root = first_order.shortened(0)
        orders = range(2, self.order + 1)

        def compute_weights(subtree: pa.Table) -> pa.Table:
            events = subtree["event"].to_numpy()
            highest_order = ppm.CountTable.summed(events, subtree["learned"].to_numpy())
            last_byte = (events[0] >> ppm.SYMBOL_BITS) & ppm.ngram_mask(0)
            levels = [
                root,
                first_order.below(last_byte),
                *map(highest_order.shortened, orders),
            ]
            return subtree.drop_columns("subtree").append_column(
                "weight", [ppm.log_probabilities(events, levels)]
            )

        keyed = ngrams.withColumn(
            "subtree",
            shiftright("event", ppm.SYMBOL_BITS).bitwiseAND(ppm.ngram_mask(1)),
        )
        return keyed.groupBy("subtree").applyInArrow(
            compute_weights, "event long, seen long, learned long, weight double"
        )

    def _frequent(self, weights: DataFrame) -> Column:
        """Return a predicate that selects the most frequent events, at most ``broadcast_events`` of them."""
        bit_length = length(F.bin("seen"))
        remaining_capacity = self.broadcast_events
        for num_bits, num_events in sorted(
            weights.groupBy(bit_length).count().collect(), reverse=True
        ):
            remaining_capacity -= num_events
            if remaining_capacity < 0:
                return col("seen") >= 2**num_bits
        return lit(True)

    def _sum_weights(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        is_frequent = self._frequent(weights)
        schema = ddl_to_arrow_schema(_PARTIAL_SCORES_SCHEMA)
        order = self.order
        table = (
            weights.where(is_frequent)
            .select("event", "weight", col("learned") > 0)
            .toArrow()
        )
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in table.columns]
        )

        def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookup = _FrequentEventLookup(*broadcast_weights.value)
            for batch in batches:
                for batch_slice in slice_batch(batch):
                    words, ngrams = _extract_events(batch_slice["text"], order)
                    n_symbols, _, score, rare_ngrams = lookup.sums(*ngrams)
                    columns = [
                        batch_slice["doc_id"],
                        batch_slice["held_out"],
                        *lookup.sums(*words),
                        n_symbols,
                        score,
                        rare_ngrams,
                    ]
                    yield pa.record_batch(columns, schema=schema)

        partial_scores = materialize(
            docs.mapInArrow(sum_frequent, _PARTIAL_SCORES_SCHEMA).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_events = partial_scores.select(
            "row", explode(concat("rare_words", "rare_grams")).alias("event")
        )
        is_word = col("event") < 0
        rare_aggs = {
            "n_known": count_if(is_word & (col("learned") > 0)),
            "base_score": F.sum(when(is_word, col("weight"))),
            "score": F.sum(when(~is_word, col("weight"))),
        }
        weighted = rare_events.join(weights.where(~is_frequent), "event")
        rare_scores = weighted.groupBy("row").agg(
            *(expr.alias(f"{name}_rest") for name, expr in rare_aggs.items())
        )
        totals = {name: col(name) + zeroifnull(f"{name}_rest") for name in rare_aggs}
        return partial_scores.join(rare_scores, "row", "left").withColumns(totals)


class _FrequentEventLookup:
    """A hash index over the broadcast weights. Missing events map to a zero-weight sentinel at index -1."""

    def __init__(
        self, events: np.ndarray, weights: np.ndarray, known: np.ndarray
    ) -> None:
        self.index = pd.Index(events)
        self.weights = np.append(weights, 0)
        self.known = np.append(known, False)

    def sums(self, events: np.ndarray, offsets: np.ndarray) -> tuple:
        """Return each text's event count, known frequent event count, frequent event weight sum and rare events."""
        indices = self.index.get_indexer(events)
        rare_positions = np.flatnonzero(indices < 0)
        known_counts = np.add.reduceat(
            self.known[indices], offsets[:-1], dtype=np.int64
        )
        weight_sums = np.add.reduceat(self.weights[indices], offsets[:-1])
        return (
            np.diff(offsets),
            known_counts,
            weight_sums,
            to_list_array(
                events[rare_positions], np.searchsorted(rare_positions, offsets)
            ),
        )


def _extract_events(
    texts: pa.Array, order: int
) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Return word hashes and byte n-grams, each as a flat array with offsets. Every text has at least an end token."""
    words, offsets = split_words(texts)
    hashes = np.insert(
        (hash_words(words) | _WORD_FLAG_BIT).view(np.int64), offsets[1:], _END_WORD
    )
    normalized = pc.binary_join(to_list_array(words, offsets), " ").cast(pa.binary())
    data = np.frombuffer(b"".join(normalized.to_pylist()), np.uint8)
    ngrams = ppm.extract_ngrams(
        data, lengths_to_offsets(pc.binary_length(normalized).to_numpy()), order
    )
    return (hashes, offsets + np.arange(len(offsets))), ngrams


def _count(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial event counts over all rows (``seen``) and training rows (``learned``).

    Buffered counts are flushed as they grow to bound memory use.
    """
    buffer = []

    def merge_counts() -> tuple[np.ndarray, np.ndarray]:
        return sum_by_key(*map(np.concatenate, zip(*buffer)))

    def to_record_batch(events: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"event": events, "seen": counts[:, 0], "learned": counts[:, 1]}
        )

    for batch in batches:
        for is_train in (True, False):
            for batch_slice in slice_batch(
                batch.filter(pc.not_equal(batch["held_out"], is_train))
            ):
                for events, _ in _extract_events(batch_slice["text"], order):
                    unique_events, counts = np.unique(events, return_counts=True)
                    buffer.append((unique_events, np.outer(counts, [1, is_train])))
                if sum(len(events) for events, _ in buffer) > _MAX_BUFFERED_COUNTS:
                    buffer = [merge_counts()]
                    if 2 * len(buffer[0][0]) > _MAX_BUFFERED_COUNTS:
                        yield to_record_batch(*buffer.pop())
    if buffer:
        yield to_record_batch(*merge_counts())

"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word embedding is the sum of its character n-gram embeddings, so an unseen misspelling still shares most of its
n-grams with the intended word. A text embedding is the mean of its word embeddings, which a linear softmax layer
maps to a probability. The embeddings and the softmax layer are trained jointly.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, log, when, xxhash64

from txnrisk.llm.arrays import (
    SLICE_BYTES,
    flatten_list_array,
    gather_sequences,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batch,
    sorted_unique,
    split_words,
    to_list_array,
)
from txnrisk.llm.frames import (
    MaterializedTable,
    limit_arrow_batch_size,
    map_arrow_slices,
)

_SHORTEST, _LONGEST = 3, 6
_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STRIP_CHARS = string.punctuation + "¡«»¿‘’“”„…"
# Critical value at p = 0.01 for the G-test (likelihood-ratio test) of independence between a subword and the label.
_MIN_G_STATISTIC = 6.63


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings (``vectors``) for the selected hash ``buckets``, and a softmax over (non-toxic, toxic)."""

    buckets: np.ndarray
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or blank text scores as having no known subwords."""

        def toxicity(texts: pa.Array) -> pa.Array:
            slot_lookup = _build_slot_lookup(self.buckets)
            logits = self.vectors @ self.softmax
            bags = (
                _build_subword_bags(chunk["text"], slot_lookup)
                for chunk in slice_batch(pa.record_batch({"text": texts}))
            )
            return pa.array(
                np.concatenate(
                    [
                        _predict_probabilities(*bag, logits, self.bias)[:, 1]
                        for bag in bags
                    ]
                )
            )

        return arrow_udf(toxicity, "double")(text)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a model on the full text of at most ``max_rows`` labeled documents, sampled by a hash of the id.

    Executors count subwords by label, and only the ``max_subwords`` most informative ones get an embedding, since
    the rest would only cause overfitting. Only the counts of the selected subwords, at most ``max_rows`` times
    ``max_subwords`` values, are collected to the driver for ``steps`` iterations of Adam. ``shrinkage`` is the
    regularization strength, which decays unused embeddings toward zero.
    """

    max_rows: int = 20_000
    max_subwords: int = 5_000
    dimensions: int = 16
    steps: int = 400
    batch_rows: int = 1_024
    learning_rate: float = 0.2
    shrinkage: float = 5e-6
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train a model on ``docs``, using ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

        Other label values, null ids and labels with no matching document are ignored. Identical texts are
        deduplicated and their labels averaged. Unless both classes are present, every text scores the smoothed
        fraction of toxic examples.
        """
        examples = self._examples(docs, labels)
        buckets = self._telling_buckets(examples)
        encoded_df = map_arrow_slices(
            examples.rows,
            partial(_encode, buckets),
            "draw long, toxic double, slots array<int>, shares array<float>",
        )
        return self._train(buckets, encoded_df.toArrow())

    def _examples(self, docs: DataFrame, labels: DataFrame) -> MaterializedTable:
        valid_labels = labels.selectExpr("doc_id", "double(toxic) AS toxic").filter(
            "toxic IN (0, 1)"
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
        matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sample = MaterializedTable.store(
            matched_labels.orderBy(xxhash64("doc_id", lit(self.seed))).limit(
                self.max_rows
            )
        )
        labeled_docs = sample.matches(
            docs.selectExpr("doc_id", "coalesce(text, '') AS text"), "doc_id"
        )
        deduped_by_id = labeled_docs.groupBy("doc_id", "toxic").agg(
            F.max("text").alias("text")
        )
        deduped_by_text = deduped_by_id.groupBy("text").agg(avg("toxic").alias("toxic"))
        return MaterializedTable.store(
            deduped_by_text.withColumn("draw", xxhash64("text")), toxic=col("toxic")
        )

    def _telling_buckets(self, examples: MaterializedTable) -> np.ndarray:
        partial_counts = limit_arrow_batch_size(examples.rows).mapInArrow(
            _count_buckets, "bucket long, docs float, toxic float"
        )
        bucket_counts = partial_counts.groupBy("bucket").agg(
            F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
        )
        doc_count = col("docs")
        toxic_count = col("toxic")
        total_docs = lit(float(examples.count))
        total_toxic = lit(float(examples.totals["toxic"]))
        split_log_likelihood = _log_likelihood(
            toxic_count, doc_count
        ) + _log_likelihood(total_toxic - toxic_count, total_docs - doc_count)
        g_statistic = F.round(
            2 * (split_log_likelihood - _log_likelihood(total_toxic, total_docs)), 6
        )
        top_buckets = (
            bucket_counts.filter(g_statistic > _MIN_G_STATISTIC)
            .orderBy(g_statistic.desc(), "bucket")
            .limit(self.max_subwords)
        )
        return np.sort(
            np.array([row.bucket for row in top_buckets.collect()], np.int64)
        )

    def _train(self, buckets: np.ndarray, examples: pa.Table) -> ToxicityModel:
        (slots, offsets), (frequencies, _) = flatten_list_array(
            examples["slots"]
        ), flatten_list_array(examples["shares"])
        labels = examples["toxic"].to_numpy()
        order = np.argsort(examples["draw"].to_numpy())
        targets = np.stack([1 - labels, labels], axis=1)
        rng = np.random.default_rng(self.seed)
        vectors = rng.normal(0, 0.01, (len(buckets), self.dimensions))
        softmax = rng.normal(0, 0.5, (self.dimensions, 2))
        bias = np.log(targets.sum(axis=0) + 1)
        optimizer = _AdamOptimizer([vectors, softmax, bias])
        for step in range(self.steps if len(buckets) else 0):
            rows = rng.permutation(order)[: self.batch_rows]
            (batch_slots, batch_offsets), (batch_frequencies, _) = gather_sequences(
                slots, offsets, rows
            ), gather_sequences(frequencies, offsets, rows)
            errors = (
                _predict_probabilities(
                    batch_slots,
                    batch_frequencies,
                    batch_offsets,
                    vectors @ softmax,
                    bias,
                )
                - targets[rows]
            )
            # The two classes' errors differ only in sign, so one pass over the subwords gives both gradients.
            toxic_grad = np.bincount(
                batch_slots,
                batch_frequencies * np.repeat(errors[:, 1], np.diff(batch_offsets)),
                len(buckets),
            )
            logit_grad = np.outer(toxic_grad / len(rows), [-1, 1])
            penalty_grad = (
                self.shrinkage
                * vectors
                / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-3)
            )
            gradients = [
                logit_grad @ softmax.T + penalty_grad,
                vectors.T @ logit_grad + self.shrinkage * softmax,
            ]
            optimizer.step(
                [*gradients, errors.mean(axis=0)],
                self.learning_rate * (1 - step / self.steps),
            )
        return ToxicityModel(buckets, vectors, softmax, bias)


class _AdamOptimizer:
    """Adam optimizer that updates parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self.state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self.steps)
                / (np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-8)
            )


def _log_likelihood(toxic_count: Column, doc_count: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``toxic_count`` positives out of ``doc_count``, at the observed rate."""
    return sum(
        when(count > 0, count * log(count / doc_count)).otherwise(0)
        for count in (toxic_count, doc_count - toxic_count)
    )


def _subword_slots(
    words: pa.Array, slot_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots of each word's character n-grams as flat values and offsets, skipping negative slots."""
    delimited_words = pc.binary_join_element_wise(
        "<", pc.utf8_trim(pc.utf8_lower(words), _STRIP_CHARS), ">", ""
    )
    joined = pc.binary_join(
        to_list_array(delimited_words, np.array([0, len(delimited_words)])), ""
    )[0].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_to_word = offsets_to_parent_indices(
        lengths_to_offsets(pc.utf8_length(delimited_words).to_numpy())
    )
    hashes = np.zeros(len(code_points), np.uint64)
    word_id_chunks = []
    slot_chunks = []
    for length in range(1, _LONGEST + 1):
        last_chars = code_points[length - 1 :]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
        if length >= _SHORTEST:
            slots = slot_lookup[(hashes >> (64 - _BUCKET_BITS)).view(np.int64)]
            valid_starts = np.flatnonzero(
                (slots >= 0)
                & (char_to_word[: len(last_chars)] == char_to_word[length - 1 :])
            )
            word_id_chunks.append(char_to_word[valid_starts])
            slot_chunks.append(slots[valid_starts])
    word_ids = np.concatenate(word_id_chunks)
    return np.concatenate(slot_chunks)[
        np.argsort(word_ids, kind="stable")
    ], lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))


def _subword_occurrences(
    texts: pa.Array, slot_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key ``text index * _NUM_BUCKETS + slot`` for each subword occurrence, and each text's word count."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    slots, slot_offsets = gather_sequences(
        *_subword_slots(encoded.dictionary, slot_lookup), encoded.indices.to_numpy()
    )
    return offsets_to_parent_indices(
        slot_offsets[offsets]
    ) * _NUM_BUCKETS + slots, np.diff(offsets)


def _build_subword_bags(
    texts: pa.Array, slot_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct slots and their counts divided by its word count, as flat values and offsets."""
    keys, word_counts = _subword_occurrences(texts, slot_lookup)
    keys, counts = np.unique(keys, return_counts=True)
    text_ids, slots = np.divmod(keys, _NUM_BUCKETS)
    return (
        slots,
        counts / word_counts[text_ids],
        lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))),
    )


def _build_slot_lookup(buckets: np.ndarray) -> np.ndarray:
    slot_lookup = np.full(_NUM_BUCKETS, -1, np.int32)
    slot_lookup[buckets] = np.arange(len(buckets))
    return slot_lookup


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    identity_lookup, (doc_counts, toxic_counts) = np.arange(
        _NUM_BUCKETS, dtype=np.int32
    ), np.zeros((2, _NUM_BUCKETS), np.float32)
    for batch in batches:
        # Use smaller slices: no subwords are filtered out here, so each character yields up to four of them.
        for chunk in slice_batch(batch, SLICE_BYTES // 8):
            text_ids, buckets = np.divmod(
                sorted_unique(_subword_occurrences(chunk["text"], identity_lookup)[0]),
                _NUM_BUCKETS,
            )
            np.add.at(doc_counts, buckets, np.float32(1))
            np.add.at(
                toxic_counts,
                buckets,
                chunk["toxic"].to_numpy().astype(np.float32)[text_ids],
            )
    seen = np.flatnonzero(doc_counts)
    yield from pa.table(
        {"bucket": seen, "docs": doc_counts[seen], "toxic": toxic_counts[seen]}
    ).to_batches(SLICE_BYTES // 16)


def _encode(buckets: np.ndarray, examples: pa.RecordBatch) -> list[pa.Array]:
    slots, frequencies, offsets = _build_subword_bags(
        examples["text"], _build_slot_lookup(buckets)
    )
    feature_columns = to_list_array(slots.astype(np.int32), offsets), to_list_array(
        frequencies.astype(np.float32), offsets
    )
    return [examples["draw"], examples["toxic"], *feature_columns]


def _predict_probabilities(
    slots: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    subword_logits: np.ndarray,
    bias: np.ndarray,
) -> np.ndarray:
    """Return the class probabilities of each bag.

    The output layer is linear, so averaging subword logits is equivalent to averaging subword embeddings.
    """
    text_ids = offsets_to_parent_indices(offsets)
    mean_logits = [
        np.bincount(text_ids, frequencies * column[slots], len(offsets) - 1)
        for column in subword_logits.T
    ]
    logits = np.stack(mean_logits, axis=1) + bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

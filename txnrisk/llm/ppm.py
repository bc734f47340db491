"""Prediction by partial matching (Cleary and Witten, 1984) with escape method C and symbol exclusion.

An n-gram is a symbol and its preceding context, packed into one integer with the latest symbol in the lowest bits.
The alphabet is the 256 byte values plus a boundary symbol, which terminates a text and pads its initial context.
Masking an n-gram shortens its context, so the sorted n-grams of each length form one level of the context trie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnrisk.llm.arrays import sum_by_key

SYMBOL_BITS = 9
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257


def ngram_mask(order: int) -> int:
    """Return the bitmask covering a symbol and the ``order`` symbols before it."""
    return (1 << SYMBOL_BITS * (order + 1)) - 1


def extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for each byte in ``data`` and for each end of text, as a flat array with offsets."""
    text_indices = np.arange(len(offsets))
    # Each run of boundary symbols both terminates one text and pads the initial context of the next.
    symbols = np.insert(
        data.astype(np.int64), np.repeat(offsets, order), BOUNDARY_SYMBOL
    )
    ngrams = symbols[order:].copy()
    for lag in range(1, order + 1):
        ngrams |= symbols[order - lag : -lag] << SYMBOL_BITS * lag
    padding_indices = (offsets[1:] + order * text_indices[:-1])[:, None] + np.arange(
        1, order
    )
    return np.delete(ngrams, padding_indices.ravel()), offsets + text_indices


@dataclass(frozen=True)
class CountTable:
    """Sorted integer keys and their counts, such as the n-grams at one level of the trie."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, counts: np.ndarray) -> CountTable:
        return cls(*sum_by_key(keys[counts > 0], counts[counts > 0]))

    def count_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 for missing keys."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            np.append(self.keys, -1)[indices] == keys,
            np.append(self.counts, 0)[indices],
            0,
        )

    def shortened(self, order: int) -> CountTable:
        """Return the counts aggregated to contexts of ``order`` symbols."""
        return CountTable.summed(self.keys & ngram_mask(order), self.counts)

    def below(self, context: int) -> CountTable:
        """Return the n-grams with the given context."""
        start, end = np.searchsorted(
            self.keys, [context << SYMBOL_BITS, (context + 1) << SYMBOL_BITS]
        )
        return CountTable(self.keys[start:end], self.counts[start:end])

    def per_context(self, values: np.ndarray) -> CountTable:
        """Sum ``values`` (one per n-gram) by context."""
        return CountTable.summed(self.keys >> SYMBOL_BITS, values)


def log_probabilities(ngrams: np.ndarray, levels: list[CountTable]) -> np.ndarray:
    """Return the log10 probability of each n-gram's last symbol. ``levels[order]`` holds the counts for that order.

    If the symbol is unseen in a context, the model escapes to the next shorter context, with an escape count equal to
    the number of distinct non-excluded symbols. Symbols seen in the longer context are then excluded from the shorter
    context's counts. Escaping from the empty context falls back to a uniform distribution over the remaining symbols.
    """
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_count, excluded_distinct = np.zeros((2, len(ngrams)), np.int64)
    for order, level in reversed(list(enumerate(levels))):
        truncated = ngrams[pending] & ngram_mask(order)
        contexts = truncated >> SYMBOL_BITS
        count = level.count_of(truncated)
        distinct_count = level.per_context(np.ones_like(level.counts)).count_of(
            contexts
        )
        context_total = (
            level.per_context(level.counts).count_of(contexts) - excluded_count
        )
        escape_count = np.where(
            distinct_count < ALPHABET_SIZE, distinct_count - excluded_distinct, 0
        )
        probability = np.where(count > 0, count, escape_count) / np.maximum(
            context_total + escape_count, 1
        )
        log_probs[pending] += np.log10(np.where(context_total > 0, probability, 1))

        pending = pending[count == 0]
        contexts = contexts[count == 0]
        excluded_distinct = distinct_count[count == 0]
        if order:
            lower_order_counts = levels[order - 1].count_of(
                level.keys & ngram_mask(order - 1)
            )
            excluded_count = level.per_context(lower_order_counts).count_of(contexts)
    log_probs[pending] -= np.log10(ALPHABET_SIZE - excluded_distinct)
    return log_probs

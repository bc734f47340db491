"""Test language model scores against dict-based reference implementations of the PPM and unigram models."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, generate_text
from txnrisk.llm import ppm, queries
from txnrisk.llm.language_model import LanguageModelScorer

END = 256


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def context_symbol_pairs(text, order):
    symbols = (*[END] * order, *b" ".join(tokens(text)[:-1]), END)
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


def reference_ppm_probability(trie, context, symbol):
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            candidate: count
            for candidate, count in trie[context[start:]].items()
            if candidate not in excluded
        }
        if counts:
            probability *= counts.get(symbol, len(counts)) / (
                sum(counts.values()) + len(counts)
            )
            if symbol in counts:
                return probability
            excluded |= counts.keys()
    return probability / (257 - len(excluded))


def brute_force_scores(rows, order):
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    trie = defaultdict(Counter)
    unigram_counts = Counter()
    for text in (
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ):
        unigram_counts.update(tokens(text))
        for context, symbol in context_symbol_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1
    for (doc_id, text), is_held_out in zip(rows, held_out):
        token_counts, ngram_counts = [
            unigram_counts[token] for token in tokens(text)
        ], Counter(context_symbol_pairs(text, order))
        unigram_score = np.log10(
            (np.array(token_counts) + 1)
            / (unigram_counts.total() + len(unigram_counts) + 1)
        ).sum()
        ppm_score = sum(
            count * math.log10(reference_ppm_probability(trie, *ngram))
            for ngram, count in ngram_counts.items()
        )
        bits_per_byte = -ppm_score / math.log10(2) / ngram_counts.total()
        yield doc_id, is_held_out, len(token_counts), np.count_nonzero(
            token_counts
        ), unigram_counts.total(), unigram_score, ppm_score, bits_per_byte


@pytest.mark.parametrize(
    ("order", "broadcast_events"), [(4, 1_000_000), (4, 300), (2, 0)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_events
):
    edge_cases = [
        None,
        "",
        " \t",
        "UNSEEN Ünïcode 😀\x00",
        "Ba\x0bCE  ba\n",
        "a",
        generate_text(200_000, "long"),
    ]
    rows = [
        *enumerate([*edge_cases, *(generate_text(30, seed) for seed in range(30))]),
        (4, edge_cases[4]),
        (4, "same id"),
        (None, "no id"),
    ]
    scores = LanguageModelScorer(order, broadcast_events).score(
        documents(spark, rows), col("doc_id") % 3 == 0
    )
    assert_same_rows(scores.collect(), list(brute_force_scores(rows, order)))


@pytest.mark.parametrize("alphabet", [3, 256])
def test_probabilities_sum_to_one_for_any_context(alphabet):
    data = np.random.default_rng(0).integers(0, alphabet, 5_000, np.uint8)
    ngrams, _ = ppm.extract_ngrams(data, np.array([0, 0, 10, len(data)]), 3)
    count_tables = list(
        map(ppm.CountTable.summed(ngrams, np.ones_like(ngrams)).shortened, range(4))
    )
    for context in [*(ngrams[:20] >> ppm.SYMBOL_BITS), 1, 77 << ppm.SYMBOL_BITS, 77]:
        continuations = context << ppm.SYMBOL_BITS | np.arange(ppm.ALPHABET_SIZE)
        assert (
            10 ** ppm.log_probabilities(continuations, count_tables)
        ).sum() == pytest.approx(1)


def test_empty_training_set_gives_uniform_scores_and_empty_input_gives_no_rows(spark):
    row = LanguageModelScorer().score(documents(spark, ["ab"]), lit(True)).first()
    assert row[2:7] == (2, 0, 0, 0.0, pytest.approx(-3 * math.log10(257)))
    assert LanguageModelScorer().score(documents(spark, []), lit(False)).collect() == []


def test_query_gives_low_bits_per_byte_on_held_out_documents(spark, small_dir):
    scores = queries.language_model_scores(spark, small_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.bits_per_byte[~scores.held_out].median()
        < scores.bits_per_byte[scores.held_out].median()
        < 3
    )

"""Test near-duplicate detection and connected components against all-pairs reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.helpers import assert_matches_sql
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    without_broadcasts,
    words,
)
from txnrisk.llm import queries, queries_sql
from txnrisk.llm.components import connected_components
from txnrisk.llm.near_duplicates import NearDuplicateDetector
from txnrisk.llm.odd_sketch import OddSketcher
from txnrisk.runtime import create_local_dataframe


def brute_force_clusters(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    }


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.near_duplicate_documents(spark, small_dir)
    assert_matches_sql(result, small_dir, queries_sql.NEAR_DUPLICATE_DOCUMENTS)


def test_clusters_borderline_pairs_chains_and_edge_cases_in_small_blocks_without_broadcasts(
    spark,
):
    base_text = generate_text(120, 0)
    long_text = generate_text(100_000, 1)
    chain_words = words(400, 2)
    short_words = words(9, 3)
    texts = [
        *(replace_random_words(base_text, seed % 5, seed) for seed in range(60)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)),
        *(" ".join(short_words[:length]) for length in (9, 8, 7)),
        *(
            long_text,
            replace_random_words(long_text, 500, 4),
            long_text[: len(long_text) // 2],
        ),
        *(
            None,
            None,
            "",
            " \t\n",
            "One two",
            "one\x0b TWO ",
            "two one",
            "Élan",
            "élan",
            "a\N{NO-BREAK SPACE}b",
            "a b",
        ),
    ]
    random.Random(0).shuffle(texts)
    with without_broadcasts(spark):
        assert collect_by_id(
            NearDuplicateDetector(block_rows=4).groups(documents(spark, texts))
        ) == brute_force_clusters(texts)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = generate_text(150, 0)
    original_links = NearDuplicateDetector._links
    comparison_counts = []

    def links_spy(self, candidates, *tables):
        comparison_counts.append(candidates.filter("visits").distinct().count())
        return original_links(self, candidates, *tables)

    monkeypatch.setattr(NearDuplicateDetector, "_links", links_spy)
    clusters = NearDuplicateDetector().groups(
        documents(
            spark, [replace_random_words(base_text, 1, seed) for seed in range(1500)]
        )
    )
    assert clusters.groupBy("component_id").count().collect() == [(0, 1500)]
    (hub_comparisons,) = comparison_counts
    assert hub_comparisons < 0.01 * math.comb(1500, 2)


def test_drop_deduplicates_rows_and_preserves_blank_rows_and_schema(spark):
    text = generate_text(30, 0)
    docs = documents(
        spark,
        [
            (1, text),
            (1, text),
            (2, text),
            (None, text),
            (3, ""),
            (4, ""),
            (5, None),
            (5, "other"),
        ],
    )
    deduplicated = NearDuplicateDetector().drop(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(deduplicated.collect()) == Counter(
        {row for row in docs.collect() if row.doc_id != 2}
    )


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shared", [800, 900, 990])
def test_odd_sketch_estimates_high_jaccard_similarity_accurately(shared):
    sketcher = OddSketcher()
    n_exclusive = (1000 - shared) // 2
    unions = np.random.default_rng(0).integers(0, 2**64, (200, 1000), np.uint64)
    left, right = (
        sketcher.sketches(sketcher.minhashes(list(side)))
        for side in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    estimates = sketcher.similarities(left, right).diagonal()
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.004)
    assert estimates.std() < 0.05 * np.sqrt(1 - shared / 1000)
    assert estimates.min() > sketcher.lowest_estimate(shared / 1000)


def test_connected_components_handles_paths_and_star_split_across_tasks(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 450)
    first_path = nodes[:200]
    second_path = nodes[200:300]
    star = nodes[300:]
    edges = [
        *pairwise(first_path),
        *pairwise(second_path),
        *((max(star), node) for node in star),
    ]
    random.Random(1).shuffle(edges)
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_task=100
    ).rows.collect()
    expected = [
        (node, min(component))
        for component in (first_path, second_path, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(actual) == sorted(expected)

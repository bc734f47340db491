"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np

from tests.helpers import assert_matches_sql
from tests.llm.corpus import collect_by_id, with_conflicting_columns, without_broadcasts
from txnrisk.llm import queries, queries_sql
from txnrisk.llm.similar_vectors import EmbeddingDeduplicator
from txnrisk.runtime import create_local_dataframe


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def make_vectors_near_threshold(num_clusters, cluster_size):
    """Generate vector clusters with cosine similarities near the 0.93 threshold, the hardest case for the index."""
    rng = np.random.default_rng(0)
    return np.repeat(
        rng.normal(size=(num_clusters, 64)), cluster_size, axis=0
    ) + rng.normal(0, 0.27, (num_clusters * cluster_size, 64))


def brute_force_link_counts(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1


def compute_link_counts(spark, vectors, deduplicator):
    rows_by_id = collect_by_id(
        deduplicator.groups(
            embeddings(
                spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
            )
        )
    )
    return np.array([rows_by_id[vec_id].n_links for vec_id in range(len(vectors))])


def test_query_matches_sql_on_duplicates_chains_and_invalid_vectors(spark, tmp_path):
    arc_vectors = [
        [math.cos(angle), math.sin(angle), 0.0] for angle in np.arange(0, 3, 0.3)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    vectors = [
        *arc_vectors,
        *arc_vectors[:3],
        [0.0, 0.0, 5.0],
        [0.0, 0.0, 0.01],
        [-0.0, 0.0, 5.0],
        *invalid_vectors,
        *invalid_vectors,
    ]
    rows = [(vector, label) for label in (1, 2, None) for vector in vectors]
    df = embeddings(spark, [(100 - i, *row) for i, row in enumerate(rows)])
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_matches_sql(result, tmp_path, queries_sql.NEAR_DUPLICATE_EMBEDDINGS)


def test_recall_near_threshold_with_index_fitted_on_sample(spark):
    vectors = make_vectors_near_threshold(1500, 4)
    expected = brute_force_link_counts(vectors)
    actual = compute_link_counts(spark, vectors, EmbeddingDeduplicator(sample_rows=500))
    assert expected.sum() > 5_000
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_wide_probing_matches_brute_force_with_small_blocks_and_no_broadcast(spark):
    vectors = make_vectors_near_threshold(3, 150)
    with without_broadcasts(spark):
        actual = compute_link_counts(
            spark, vectors, EmbeddingDeduplicator(probe_deviations=8, block_rows=32)
        )
    assert list(actual) == list(brute_force_link_counts(vectors))


def test_handles_duplicate_rows_null_ids_mixed_dimensions_and_extreme_values(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1.0]),
        (3, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (4, [1.0] + [0.0] * 20),
        (5, [0.0] * 20 + [1.0]),
        (6, [0.1] + [0.0] * 19 + [1.0]),
    ]
    actual = (
        EmbeddingDeduplicator()
        .groups(embeddings(spark, [(*row, None) for row in rows]))
        .orderBy("vec_id")
        .collect()
    )
    linked_rows = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    assert actual == [
        (None, 0, None, True),
        *linked_rows,
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        EmbeddingDeduplicator().groups(embeddings(spark, []), "label").collect() == []
    )

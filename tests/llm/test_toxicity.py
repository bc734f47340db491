"""Tests for the toxicity model's held-out accuracy. The insults in the small corpus are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import table
from tests.llm.corpus import collect_by_id, documents, generate_text
from txnrisk.llm import queries
from txnrisk.llm.toxicity import ToxicityTrainer
from txnrisk.runtime import create_local_dataframe

INSULTS = ("grumbleworth", "snarfblatt", "plonkmeister")
TEXTS = [
    f"{generate_text(20, n)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(20, -n)}"
    for n in range(400)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]


def fit(spark, texts, labels, **trainer_kwargs):
    labels = create_local_dataframe(spark, labels, "doc_id long, toxic int")
    return ToxicityTrainer(**trainer_kwargs).fit(documents(spark, texts), labels)


def scores(spark, model, texts):
    rows_by_id = collect_by_id(
        documents(spark, texts).select("doc_id", model.score(col("text")))
    )
    return [rows_by_id[doc_id][1] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, TEXTS, LABELS)


def test_query_classifies_held_out_documents_accurately(spark, small_dir):
    result = queries.toxicity_scores(spark, small_dir).toPandas()
    assert sorted(result.doc_id) == sorted(table(small_dir, "documents").doc_id)
    assert list(result.predicted) == list(result.score >= 0.7)
    positive_rate_by_label = (
        result[result.held_out]
        .merge(table(small_dir, "labels"))
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rate_by_label[0] < 0.05
    assert positive_rate_by_label[1] > 0.7


def test_detects_unseen_misspellings_and_scores_edge_case_texts(spark, model):
    toxic_texts = [
        f"{generate_text(15, word)} {word}"
        for word in ("GRUMBLEWORTH!", "grumbelworth", "snarfblat", "pl0nkmeisters")
    ]
    text_with_toxic_suffix = f"{generate_text(50_000, 'first')} {'snarfblatt ' * 5_000}"
    assert min(scores(spark, model, [*toxic_texts, text_with_toxic_suffix])) > 0.7
    null_score, empty_score, blank_score, *non_toxic_scores = scores(
        spark, model, [None, "", " \n", "😀", "x" * 300_000, generate_text(40, "new")]
    )
    assert null_score == empty_score == blank_score
    assert 0 <= max(null_score, *non_toxic_scores) < 0.3


def test_fit_ignores_duplicate_rows_and_invalid_labels(spark, model):
    texts = [
        *reversed(list(enumerate(TEXTS))),
        (0, TEXTS[0]),
        (None, "snarfblatt"),
        (900, None),
    ]
    refitted_model = fit(
        spark, texts, [*LABELS, *LABELS[:50], (None, 1), (7, None), (8, 5), (12345, 1)]
    )
    np.testing.assert_allclose(refitted_model.vectors, model.vectors)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_label_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    models = []
    for name, label_expr in (("true", "toxic"), ("flipped", flipped_label_expr)):
        labels_df = create_local_dataframe(
            spark, LABELS, "doc_id long, toxic int"
        ).selectExpr("doc_id", label_expr)
        labels_df.write.parquet(str(tmp_path / name / "labels.parquet"))
        models.append(
            queries.fit_toxicity(documents(spark, TEXTS), str(tmp_path / name))
        )
    np.testing.assert_array_equal(models[0].vectors, models[1].vectors)


def test_falls_back_to_smoothed_prior_of_capped_sample_when_a_class_is_missing(spark):
    non_toxic_labels = [(doc_id, 0) for doc_id, _ in LABELS]
    assert scores(
        spark, fit(spark, TEXTS, non_toxic_labels, max_rows=98), ["snarfblatt", None]
    ) == pytest.approx([0.01] * 2)
    untrained_model = fit(spark, [], [])
    assert (
        scores(spark, untrained_model, ["anything"]),
        scores(spark, untrained_model, []),
    ) == ([0.5], [])

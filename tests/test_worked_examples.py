"""Check jobs on small inputs against hand-computed results."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows
from txnrisk.operators.comparing import categorical_associations, numeric_drift
from txnrisk.plans import encoding, evaluation, preparation, profiling
from txnrisk.runtime import create_local_dataframe


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given (schema, rows) tables to a data directory and runs a job on it."""

    def run_job(job, **tables):
        for name, (schema, rows) in tables.items():
            create_local_dataframe(
                spark, rows, f"transactionid bigint, {schema}"
            ).write.parquet(str(tmp_path / f"{name}.parquet"))
        return job(spark, str(tmp_path)).collect()

    return run_job


def test_amount_ratios(run):
    rows = [
        (1, 2.0, 7.0, "a"),
        (2, 4.0, 7.0, "a"),
        (3, 6.0, 7.0, None),
        (4, -1.25, 7.5, "b"),
        (5, 1.25, None, "b"),
    ]
    schema = "transactionamt double, card1 double, card4 string, isfraud int"
    assert_same_rows(
        run(
            preparation.amount_ratios,
            train_transaction=(schema, [(*row, 0) for row in rows]),
        ),
        [
            (1, 0.5, 2 / 3, 1.0, math.sqrt(2), 0.0),
            (2, 1.0, 4 / 3, 2.0, math.sqrt(8), 0.0),
            (3, 1.5, None, 3.0, None, 0.0),
            (4, 1.0, None, None, -math.sqrt(0.5), -0.25),
            (5, None, None, None, math.sqrt(0.5), 0.25),
        ],
    )


def test_card_features_by_count_uses_count_as_fraud_lookup_key(run):
    card_schema = "card1 double, card2 double, card3 double, card5 double"
    # Card 50 occurs three times, and card 3 has two frauds. Null and 999 map to the same card, which occurs twice.
    labelled_cards = [
        (0, 50.0),
        (1, 50.9),
        (0, 50.0),
        (1, 3.0),
        (1, 3.0),
        (1, None),
        (1, 999.0),
    ]
    train_rows = [
        (key, label, *[card] * 4) for key, (label, card) in enumerate(labelled_cards)
    ]
    test_rows = [
        (key, *[card] * 4)
        for key, card in [(10, 50.2), (10, 50.2), (11, None), (12, 8.0)]
    ]
    tables = {
        "train_transaction": (f"isfraud int, {card_schema}", train_rows),
        "test_transaction": (card_schema, test_rows),
    }
    expected = [
        (10, *[3.0, 2.0, 2 / 3] * 4),
        (11, *[2.0, 1.0, 0.5] * 4),
        (12, *[1.0, 1.0, 1.0] * 4),
    ]
    assert_same_rows(run(encoding.card_features_by_count, **tables), expected)


def test_ordinal_codes_are_ordered_by_min_transaction_id(run):
    rows = [
        (9, "a", "x", None, "s"),
        (2, "b", "x", "Unknown", "s"),
        *[(5, "B", None, "c", "s")] * 2,
    ]
    schema = "deviceinfo string, id_30 string, id_31 string, id_33 string"
    expected = [(2, 0, 0, 0, 0), (5, 1, 1, 1, 0), (9, 2, 0, 0, 0)]
    assert_same_rows(
        run(encoding.ordinal_encode, train_identity=(schema, rows)), expected
    )


def test_validation_loss_uses_only_payments_scored_by_all_scorers(run):
    scores = [
        (1, "a", 0.5),
        (1, "a", 0.5),
        (2, "a", 0.5),
        (3, "a", 0.9),
        (4, "a", 0.1),
        (4, "c", 0.1),
    ]
    scores += [(1, "b", 0.0), (2, "b", 0.25), (3, "b", None)]
    actual = run(
        evaluation.validation_loss_ranking,
        legacy_scores=("scorer string, score double", scores),
        train_transaction=("isfraud int", [(1, 1), (2, 0), (3, 1)]),
    )
    assert_same_rows(
        actual,
        [
            ("a", 2, math.log(2), 0.5, True),
            ("b", 2, -math.log(0.75e-7) / 2, 0.5, False),
        ],
    )


def test_histograms(run):
    rows = [
        (key, 0, amount, 4.0, None)
        for key, amount in enumerate([-5.0, -4.5, 0.0, 4.0, 5.0, None])
    ]
    schema = "isfraud int, transactionamt double, c1 double, d1 double"
    bins = [(0, 2, -5.0, -4.5), (5, 1, 0.0, 0.0), (9, 2, 4.0, 5.0)]
    expected = [("c1", 0, 6, 4.0, 4.0), *(("transactionamt", *row) for row in bins)]
    assert_same_rows(
        run(profiling.profile_histograms, train_transaction=(schema, rows)), expected
    )


def test_profile_duplicates_distinguishes_redeliveries_from_duplicate_payments(run):
    schema = "c1 double, c2 double, card4 string"
    train_rows = [
        (1, 1.0, None, "a"),
        (4, 1.0, None, "a"),
        (2, None, 1.0, "a"),
        (3, 1.0, None, "A"),
    ]
    test_rows = [(7, 1.0, None, "a"), *[(8, None, None, None)] * 3]
    actual = run(
        profiling.profile_duplicates,
        train_transaction=(schema, train_rows),
        test_transaction=(schema, test_rows),
    )
    assert_same_rows(actual, [("train", 1, 4, 2, 2), ("test", 8, 8, 3, 1)])


def test_numeric_drift(spark):
    train_df = create_local_dataframe(
        spark, [(0.0, 1.0), (1.0, 1.0), (2.0, None), (3.0, None)], "a double, b double"
    )
    test_df = create_local_dataframe(
        spark,
        [(value, None) for value in (-0.0, 3.0, 3.0, 9.0, None)],
        "a double, b double",
    )
    expected = [("a", 4, 4, 0.0, 0.2, 0.5), ("b", 2, 0, 0.5, 1.0, None)]
    assert_same_rows(numeric_drift(train_df, test_df, ["a", "b"]).collect(), expected)


def test_categorical_associations(spark):
    df = create_local_dataframe(
        spark,
        zip([*"xxxy", None], [True, True, False, False, True]),
        "a string, b boolean",
    )
    actual = categorical_associations(
        df.withColumns({"c": lit("same"), "d": lit(None).cast("string")}), "abcd"
    ).collect()
    defined_pairs = [("a", "b", 4, 2, 2, 4 / 3, math.sqrt(1 / 3))]
    undefined_pairs = [
        ("a", "c", 4, 2, 1),
        ("b", "c", 5, 2, 1),
        *((name, "d", 0, 0, 0) for name in "abc"),
    ]
    assert_same_rows(
        actual, defined_pairs + [(*row, None, None) for row in undefined_pairs]
    )

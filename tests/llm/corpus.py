"""Helpers for building small test corpora. All words are synthetic."""

import math
import random
import re
from collections import defaultdict
from contextlib import contextmanager

from txnrisk.operators.lookup import BROADCAST_BYTES
from txnrisk.runtime import default_settings, create_local_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = "bucket component count doc dropped item key kept line node probe row score shape size start words".split()


def words(count, seed):
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count, seed):
    return " ".join(words(count, seed))


def replace_random_words(text, count, seed):
    """Replace ``count`` randomly chosen words in the text with new ones."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), count):
        tokens[index] = "q" + "".join(words(3, f"{seed} {index}"))
    return " ".join(tokens)


def brute_force_contamination(texts, items):
    """Return {item index: similarity} for the benchmark items that each text matches, checking every window."""

    def tokenize(text):
        return tuple(re.findall(r"[^\W_]+", (text or "").lower()))

    def shingles(tokens):
        return list(zip(tokens, tokens[1:], tokens[2:]))

    items, items_by_shingle = list(map(tokenize, items)), defaultdict(set)
    distinct_items = {item for item in items if len(item) >= 5}
    for item in distinct_items:
        for shingle in shingles(item):
            items_by_shingle[shingle].add(item)

    def similarity(doc_shingles, item):
        weights = {
            shingle: math.log1p(len(distinct_items) / len(items_by_shingle[shingle]))
            for shingle in shingles(item)
        }
        windows = (
            doc_shingles[start : start + len(item) + 22]
            for start, first in enumerate(doc_shingles)
            if first in weights
        )
        max_overlap = max(
            sum(weights.get(shingle, 0) for shingle in set(window))
            for window in windows
        )
        return round(max_overlap / sum(weights.values()), 9)

    def find_matches(doc_shingles):
        scores = {
            item: similarity(doc_shingles, item)
            for item in {
                item
                for shingle in doc_shingles
                for item in items_by_shingle.get(shingle, ())
            }
        }
        return {
            index: scores[item]
            for index, item in enumerate(items)
            if scores.get(item, 0) >= 0.5
        }

    return [find_matches(shingles(tokenize(text))) for text in texts]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own {name}' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, texts):
    """Build a DataFrame from (doc_id, text) pairs or texts numbered from 0, adding columns to test name collisions."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


@contextmanager
def without_broadcasts(spark):
    """Disable broadcast joins to simulate a full-size corpus whose lookup tables are too large to broadcast."""
    with default_settings(
        spark, {BROADCAST_BYTES: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield

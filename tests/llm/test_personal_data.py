"""Test PII detection against reference Python regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, size

from tests.helpers import get_executed_plan, table
from tests.llm.corpus import collect_by_id, documents
from txnrisk.llm import queries
from txnrisk.llm.personal_data import detect_pii_spans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    rows = collect_by_id(
        documents(spark, texts).select("doc_id", detect_pii_spans(col("text")))
    )
    return [rows[doc_id][1] for doc_id in range(len(texts))]


def test_report_counts_and_hashes_core_pii_without_python_udfs_or_shuffle(
    spark, small_dir
):
    report = queries.personal_data_report(spark, small_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report))
    rows = collect_by_id(report)
    for doc in table(small_dir, "documents").itertuples():
        spans, row = brute_force(doc.text), rows[doc.doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_core_spans_match_reference_on_fuzzed_text(spark):
    fragments = [
        *"@@..+-_ ( )\n01éa😀",
        "a@b.c",
        "10.0.0.1",
        "256",
        "0255",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.1.1." + "0" * 400,
        "example order 1.1.1.1",
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == list(map(brute_force, texts))


def test_checksums_and_context_determine_matches_and_confidence(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 4, 31, 0.9)],
        "IBAN GB82WEST12345698765432": [("iban", 5, 27, 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "BE68 5390 0754 7034 BIC ABCDBEBB": [("iban", 0, 19, 0.9)],
        "ES9121000418450200051332 EUR 100": [("iban", 0, 24, 0.9)],
        "BE68539007547034 BE68539007547034": [
            ("iban", 0, 16, 0.9),
            ("iban", 17, 33, 0.9),
        ],
        "SSN: 123-45-6789": [("ssn", 5, 16, 0.75)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "123456780 is the routing code": [("routing_number", 0, 9, 0.65)],
        "123456781 is the routing code": [],
        "call (202) 555-0143": [("local_phone", 5, 19, 0.65)],
        "recall (202) 555-0143": [],
        "at 10.0.0.1": [("ip", 3, 11, 0.7)],
        "host 10.0.0.1": [("ip", 5, 13, 1.0)],
        "version 10.0.0.1": [("ip", 8, 16, 0.55)],
    }
    assert dict(zip(expected, detect_spans(spark, list(expected)))) == expected


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "1 " * 250_000,
        "x@" + "a." * 200_000 + "b",
        "é a@b.cd," * 30_000,
    ]
    *no_matches, long_email_spans, many_spans = detect_spans(spark, texts)
    assert no_matches == [[], [], []]
    assert [span[:3] for span in long_email_spans] == [("email", 0, len(texts[3]))]
    assert [span[:3] for span in many_spans] == brute_force(texts[4])


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    for rows in ([], [(None, "a@b.cd")] * 2):
        counts = documents(spark, rows).select(size(detect_pii_spans(col("text"))))
        assert counts.collect() == [(1,)] * len(rows)

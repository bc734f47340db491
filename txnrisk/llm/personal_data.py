"""Spans of personal data in text, found with SQL functions alone.

For each kind, a regular expression proposes spans, a validator confirms them, and words next to a span raise or
lower its score. Every row is handled where it is read, in time linear in its length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    forall,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.35
_NEGATIVE_CONTEXT_PENALTY = 0.15
# Words that suggest a made-up value, or a number that names a thing rather than a person.
_NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)
# Running totals are built by appending, which is quadratic, so long arrays are totalled in blocks of this length.
_PREFIX_SUM_BLOCK_SIZE = 256
# The countries whose IBANs have each length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_PREFIX_PATTERN = "[A-Z]{2}[0-9]{2}"


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the body uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda total, number: total + number)


def passes_luhn(value: Column) -> Column:
    """Whether the value has 13 to 19 digits, the last of which is their Luhn check digit."""

    def term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return size(_extract_digits(value)).between(13, 19) & (
        _total(transform(reverse(_extract_digits(value)), term)) % 10 == 0
    )


def passes_mod97(value: Column) -> Column:
    """Whether the value is an IBAN: with its first four characters moved to the end and A-Z as 10-35, 1 mod 97."""

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            when(code <= ord("9"), rest * 10 + code - ord("0")).otherwise(
                rest * 100 + code - ord("A") + 10
            )
            % 97
        )

    compact = replace(value, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return F.length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), step) == 1
    )


def passes_routing_check(value: Column) -> Column:
    """Whether nine digits, weighted 3, 7, 1 in turn, add up to a multiple of ten, as in a US bank routing number."""
    return (
        _total(
            transform(
                _extract_digits(value),
                lambda digit, place: digit * lit([3, 7, 1])[place % 3],
            )
        )
        % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _has_phone_length(value: Column) -> Column:
    return size(_extract_digits(value)).between(9, 15)


def _build_iban_pattern() -> str:
    """An IBAN ends at its country's length, so a "BIC" or "EUR" after it stays out. Others may have any length."""
    known = (
        f"(?:{'|'.join(countries.split())})(?: ?[A-Z0-9]){{{length - 2}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    other = _IBAN_PREFIX_PATTERN + "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return f"(?<![A-Za-z0-9])(?={_IBAN_PREFIX_PATTERN})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    The leftmost non-overlapping matches of ``pattern`` that pass ``confirm`` get ``score``, and more if one of the
    ``cues`` stands near. ``trace`` is a cheap pattern without which the text is not searched at all.
    """

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    trace: str = "[0-9]"


_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)

# The patterns are possessive and begin only where a run of their characters begins, so that a long run neither
# overflows the stack nor is scanned again from each of its positions.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
        trace="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        (
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        _has_phone_length,
        trace=r"\+",
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        0.9,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        passes_mod97,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("social security", "ssn"),
        _is_valid_ssn,
    ),
    Recognizer(
        "routing_number",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        0.3,
        ("aba", "routing"),
        passes_routing_check,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """The spans that score ``min_score`` or more, as an array of (kind, start, end, score), by kind and then start.

    Offsets count code points from 0 and the end is exclusive. Spans of different kinds may overlap. A null or empty
    text has none. At the default ``min_score``, confirmed emails, IP addresses, cards, international phone numbers
    and IBANs count whatever stands next to them, and the other kinds need a cue.
    """
    no_spans = array().cast(_SPANS_SCHEMA)
    per_kind = (
        when(text.rlike(recognizer.trace), _find_spans(text, recognizer))
        for recognizer in recognizers
    )
    return F.filter(
        concat(*(coalesce(spans, no_spans) for spans in per_kind)),
        lambda x: x["score"] >= min_score,
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """A span for each confirmed match and null for the others. Offsets follow from the gaps between the matches."""

    def located(found: Column, gaps: Column) -> Column:
        def span(end: Column, place: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[place], lit(_CONTEXT_CHARS)),
                left(gaps[place + 1], lit(_CONTEXT_CHARS)),
            )
            fields = struct(
                lit(recognizer.kind).alias("kind"),
                (end - F.length(found[place])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, context).alias("score"),
            )
            return when(recognizer.confirm(found[place]), fields)

        steps = transform(
            found, lambda match, place: F.length(gaps[place]) + F.length(match)
        )
        return transform(_bind_once(steps, _prefix_sums), span)

    def if_any_confirmed(found: Column) -> Column:
        spans = _bind_once(
            split(text, recognizer.pattern), lambda gaps: located(found, gaps)
        )
        return when(exists(found, lambda match: recognizer.confirm(match)), spans)

    return _bind_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), if_any_confirmed
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def mentions(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
        ).cast("int")

    bonus = _CONTEXT_BONUS * mentions(recognizer.cues) if recognizer.cues else 0
    return F.round(
        least(
            recognizer.score
            + bonus
            - _NEGATIVE_CONTEXT_PENALTY * mentions(_NEGATIVE_CONTEXT_WORDS),
            lit(1.0),
        ),
        2,
    )


def _prefix_sums(numbers: Column) -> Column:
    def appended(values: Column, start: Column) -> Column:
        return aggregate(
            values,
            array(start),
            lambda done, x: array_append(done, element_at(done, -1) + x),
        )

    def per_block(blocks: Column) -> Column:
        starts = F.slice(appended(transform(blocks, _total), lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                starts,
                lambda x, start: F.slice(appended(x, start), 2, _PREFIX_SUM_BLOCK_SIZE),
            )
        )

    firsts = sequence(lit(1), size(numbers), lit(_PREFIX_SUM_BLOCK_SIZE))
    return _bind_once(
        transform(
            firsts, lambda first: F.slice(numbers, first, _PREFIX_SUM_BLOCK_SIZE)
        ),
        per_block,
    )

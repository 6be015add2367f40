"""Candidate span generation and feature extraction for PII detection."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from tillroll.llm.columns import let
from tillroll.llm.spans import find_matches

KINDS = ("email", "ip", "card", "phone", "ssn")

# Context keywords for each PII kind, followed by keywords that indicate a non-PII number or name.
_CONTEXT_PATTERNS = {
    "email": r"e-?mail|mail|contact|write|reach",
    "ip": r"ip(?:v[46])?|host|server|client|addr(?:ess)?|ping|ssh",
    "card": r"card|visa|amex|mastercard|credit|debit|karte|carte|tarjeta",
    "phone": r"tel(?:ephone|efon|éfono)?|tél(?:éphone)?|phone|call|mobile|cell|fax|dial",
    "ssn": r"ssn|social security",
}
_NON_PII_CONTEXT_PATTERN = r"order|invoice|tracking|serial|isbn|sku|part|ref|version|build|release|total|price|page|id|visit|found"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAX_FEATURE_VALUE = 63


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum of a digit string, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return F.ascii(
            when(
                index % 2 == 1, translate(digit, "0123456789", "0246813579")
            ).otherwise(digit)
        ) - ord("0")

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: length(digits).between(16, 19) & (luhn_remainder(digits) == 0),
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(8, 15)


class CandidateGenerator(NamedTuple):
    """A regex that finds candidates of one PII kind, and a predicate that flags a match as definite PII."""

    kind: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda _: lit(False)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs of one character class.
_EMAIL_GENERATOR = CandidateGenerator(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda _: lit(True),
)
_DISGUISED_EMAIL_GENERATOR = CandidateGenerator(
    "email",
    r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[({]at[\])}] ?| at | @ )[\w-]++(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]++)++",
)
_NUMBER_GENERATORS = (
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator("phone", r"(?<![\w+])\(?[0-9][ ()./0-9-]{5,18}[0-9](?![0-9])"),
    CandidateGenerator("ssn", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
)


def generate_candidates(text: Column) -> Column:
    """Return the spans from all generators as `find_matches` structs plus `kind` and `certain`. Spans may overlap."""

    def generate_spans(generator: CandidateGenerator) -> Column:
        kind, pattern, is_certain = generator
        return transform(
            find_matches(text, pattern),
            lambda span: span.withField("kind", lit(kind)).withField(
                "certain", is_certain(span["value"])
            ),
        )

    return concat(
        when(text.contains("@"), generate_spans(_EMAIL_GENERATOR)).otherwise(array()),
        generate_spans(_DISGUISED_EMAIL_GENERATOR),
        when(
            text.rlike("[0-9]"), concat(*map(generate_spans, _NUMBER_GENERATORS))
        ).otherwise(array()),
    )


def extract_span_features(span: Column) -> Column:
    """Return a candidate span's format and context features as an array of small integers."""
    value = span["value"]
    before = lower(span["before"])
    after = span["after"]
    digits = extract_digits(value)

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(pattern: str) -> Column:
        return before.rlike(rf"(?U)\b(?:{pattern})\b")

    format_features = [
        length(value),
        length(digits),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        F.ascii(digits) % 16,
        *map(count_matches, ("[0-9]+", "[A-Za-z]", r"(?i)\bdot\b", "::")),
        *map(
            count_matches, (" ", "-", r"\.", ":", "/", "@", r"\+", r"[\[({]", r"[\])}]")
        ),
        length(digits).between(13, 19) & (luhn_remainder(digits) == 0),
        _is_ip(value),
        value.rlike(
            r"\A(?:(?:19|20)[0-9]{2}[./-][01][0-9][./-]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20))"
        ),
        value.rlike(r"(?i)\W(?:com|org|net|edu|gov|info|[a-z]{2})\z"),
    ]
    context_features = [
        coalesce(
            *(
                when(span["kind"] == kind, is_preceded_by(pattern))
                for kind, pattern in _CONTEXT_PATTERNS.items()
            )
        ),
        is_preceded_by(_NON_PII_CONTEXT_PATTERN),
        before.rlike(r"[\p{L}0-9_]\z|[0-9][.,-]\z"),
        before.rlike(r"(?<![$#])[$€£#]\z"),
        after.rlike(r"\A(?:[\p{L}0-9_]|[.,-][0-9])"),
    ]
    features = [
        *(span["kind"] == kind for kind in KINDS),
        *format_features,
        *context_features,
    ]
    return array(
        *(least(feature.cast("int"), lit(_MAX_FEATURE_VALUE)) for feature in features)
    )

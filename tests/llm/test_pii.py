"""Test PII redaction against reference regexes and hand-written sentences. All values are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.building import get_executed_plan
from tests.comparing import collect_tuples, sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_documents_with_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.pii import fit_pii_model, redact_pii
from tillroll.llm.pii_examples import generate_synthetic_examples


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def find_validated_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference_regexes(model):
    rng = random.Random(1)
    fragments = [
        *"@..--  +()_%aé😀\n019",
        "a@b.c",
        "10.0.0255.1",
        "256",
        "4111 1111-11111111",
        "+44 20 7946",
        "00",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1_500)
    ] + ["a@b.c_d@e.f"]
    for doc_id, spans in collect_tuples(
        redact_pii(make_documents(texts), model).select("doc_id", "pii")
    ):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        assert actual == find_validated_spans(texts[doc_id]), texts[doc_id]


def test_model_redacts_additional_formats_and_ignores_lookalikes(model):
    redacted = {
        "😀 Write to jo.smith [at] example [dot] com soon": "😀 Write to [EMAIL] soon",
        "Ring us on (202) 555-0143, or not": "Ring us on [PHONE], or not",
        "Her phone is 2025550143.": "Her phone is [PHONE].",
        "SSN: 078-05-1120": "SSN: [SSN]",
        "paid with 3782 822463 10005 today": "paid with [CARD] today",
        "two cards 4111111111111111 5555555555554444": "two cards [CARD] [CARD]",
        "from 2001:db8:85a3::8a2e:370:7334 at noon": "from [IP] at noon",
        "+1 (202) 555-0143 192.0.2.170﻿": "[PHONE] [IP]﻿",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "Born 1987-06-23, died 12.03.2021 at 10:45:07",
        "number 4111111111111112 fails its check",
        "pi is 3.141592653589793",
        "We met at home.Later we left",
        "commit 9f2c123456789ab04e",
    ]
    expected = redacted | {text: text for text in non_pii_texts}
    assert [
        row.text for row in redact_pii(make_documents(expected), model).collect()
    ] == list(expected.values())


def test_held_out_sentences_are_redacted_with_calibrated_scores(spark, model):
    held_out_df = generate_synthetic_examples(spark, 7_500).offset(6_000)
    rows = collect_tuples(redact_pii(held_out_df, model).select("spans", "pii"))
    false_negatives = [
        expected
        for expected, actual in rows
        if expected and expected[0]["kind"] not in [span["kind"] for span in actual]
    ]
    predictions = [
        (span["probability"], bool(expected))
        for expected, actual in rows
        for span in actual
        if not span["certain"]
    ]
    mean_probability, precision = (
        sum(values) / len(predictions) for values in zip(*predictions)
    )
    assert len(false_negatives) < 0.03 * sum(bool(expected) for expected, _ in rows)
    assert precision > 0.95 and abs(mean_probability - precision) < 0.05


def test_handles_edge_cases_long_texts_and_empty_input(spark, model):
    texts = [*EDGE_CASE_TEXTS, "7" * 50_000, "1 " * 25_000, "a." * 50_000]
    docs = with_conflicting_columns(
        make_documents_with_ids([*enumerate(texts), (None, None), (None, None)])
    )
    assert to_multiset(
        redact_pii(docs.withColumn("pii", lit(1)), model).drop("pii")
    ) == to_multiset(docs)
    dense_pii_df = make_documents(["é a@b.co " * 20_000, "a@b" + ".c" * 50_000])
    assert [row.text for row in redact_pii(dense_pii_df, model).collect()] == [
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
    ]
    assert redact_pii(make_documents([]), model).isEmpty()
    untrained_model = fit_pii_model(generate_synthetic_examples(spark, 0))
    assert (
        redact_pii(make_documents(["a@b.co (202) 555-0143"]), untrained_model)
        .first()
        .text
        == "[EMAIL] (202) 555-0143"
    )


def test_job_reports_pii_in_sample_data_without_python_udfs_or_shuffle(spark):
    report = jobs.personal_data(spark, sample_dir("sf0.01"))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report))
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    for doc_id, *counts, digest, reported_spans in report.collect():
        text = texts.pop(doc_id)
        spans = find_validated_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(reported_spans.split(","))
        # In the sample data, the regexes miss spans only where adjacent numbers run together.
        for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", reported_spans):
            assert find_validated_spans(text[int(start) : int(end)]) == [
                (kind, 0, int(end) - int(start))
            ]
    assert not texts

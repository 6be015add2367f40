"""Tests for secret detection and classification, using reference regexes. All credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, size

from tests.building import get_executed_plan, make_df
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
from tillroll.llm.secret_scan import scan_secrets
from tillroll.llm.spans import redact

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"==: \"'é😀\nx",
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        "AKIA",
        "Q7" * 8,
        "0123456789ab",
        "abc",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1_500)
    ]
    rows = collect_tuples(scan_secrets(make_documents(texts), "doc_id", "doc_id"))
    actual = {
        doc_id: [(s["kind"], s["start"], s["end"]) for s in secrets if s["base"]]
        for doc_id, secrets in rows
    }
    assert actual == dict(enumerate(map(base_spans, texts)))


def test_owner_count_distinguishes_examples_from_live_credentials(many_tasks):
    example_token = "ghp_" + "Zx81Qm5Lt" * 4
    live_token = "ghp_" + "Hw27Rb9Kd" * 4
    rows = [
        *((i, f"use {example_token}", f"owner{i}", "docs") for i in range(3)),
        (3, f"token={example_token}", "owner3", "docs"),
        *((i, f"use {live_token}", "acme", f"repo{i}") for i in range(4, 30)),
        (4, f"use {live_token}", "acme", "repo4"),
        (30, "password: changeme1", None, None),
        (31, "postgres://app:n4Vq82-zLp@db/main", None, None),
    ]
    docs_df = make_df("doc_id long, text string, owner string, repository string", rows)
    secrets_df = scan_secrets(docs_df, "repository", "owner")
    verdicts = {
        doc_id: [
            (s["kind"], s["owners"], s["repositories"], s["verdict"]) for s in secrets
        ]
        for doc_id, secrets in collect_tuples(secrets_df)
    }
    assert verdicts[0] == []
    assert verdicts[3] == [("assign", 4, 4, "example")]
    assert verdicts[4] == [("vendor", 1, 26, "live")]
    assert verdicts[30] == [("assign", 1, 1, "placeholder")]
    assert verdicts[31] == [("url", 1, 1, "live")]
    redacted_df = (
        docs_df.join(secrets_df, "doc_id")
        .where("doc_id = 5")
        .select(redact(col("text"), col("secrets")))
    )
    assert collect_tuples(redacted_df) == [("use [VENDOR]",)]


def test_handles_edge_case_rows_and_empty_input():
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "secret=Tq93kLm2"),
        (None, "secret=Tq93kLm2"),
    ]
    rows += [(20, "f" * 100_000), (21, "token=ab12cd34 " * 5_000)]
    counts_df = scan_secrets(
        with_conflicting_columns(make_documents_with_ids(rows)), "row", "label"
    ).select("doc_id", size("secrets"))
    assert to_multiset(counts_df) == {
        **{(doc_id, 0): 1 for doc_id in range(len(EDGE_CASE_TEXTS))},
        (None, 1): 2,
        (20, 1): 1,
        (21, 5_000): 1,
    }
    assert scan_secrets(make_documents([]), "doc_id", "doc_id").isEmpty()


def test_job_matches_reference_on_samples_without_python_udfs(spark):
    report_df = jobs.leaked_secrets(spark, sample_dir("sf0.01"))
    assert not re.search("Python|Arrow", get_executed_plan(report_df))
    expected = []
    for row in read_sample_rows("documents"):
        spans = base_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(row[:6] for row in collect_tuples(report_df)) == sorted(expected)

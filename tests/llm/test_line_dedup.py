"""Test the suffix array and line deduplication against brute-force implementations."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.building import get_executed_plan, make_df
from tests.comparing import collect_tuples, sample_dir
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_documents_with_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.line_dedup import dedupe_lines
from tillroll.llm.suffix_array import find_repeated_prefixes, rank_suffixes


def brute_force_dedupe_lines(texts, min_run, size_fn=lambda line: len(line) + 1):
    """Remove repeated runs by comparing each suffix with every earlier suffix that starts with the same line."""
    suffixes_by_line, results = defaultdict(list), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start, line in enumerate(lines):
            for earlier_suffix in suffixes_by_line[line]:
                match_length = [
                    *(a == b for a, b in zip(lines[start:], earlier_suffix)),
                    False,
                ].index(False)
                if sum(map(size_fn, earlier_suffix[:match_length])) >= min_run:
                    removed_indices.update(range(start, start + match_length))
            suffixes_by_line[line].append(lines[start:])
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_ranks_full_suffixes_and_finds_repeated_prefixes_across_partitions(many_tasks):
    rng = random.Random(1)
    sequences = [rng.choices(range(2), k=rng.randint(1, 14)) for _ in range(25)] + [
        [0] * 13
    ]
    suffixes = {
        (seq_id, pos): symbols[pos:]
        for seq_id, symbols in enumerate(sequences)
        for pos in range(len(symbols))
    }
    rows = [
        (*key, suffix[0], suffix[:3], [3] * (len(suffix) > 2))
        for key, suffix in suffixes.items()
    ]
    ranked_df = rank_suffixes(
        make_df(
            "sequence int, position int, symbol long, head array<long>, lengths array<int>",
            rows,
        )
    )
    ranks = {
        (seq_id, pos): rank
        for seq_id, pos, rank in collect_tuples(
            ranked_df.select("sequence", "position", "rank")
        )
    }
    assert all(
        (ranks[a] < ranks[b]) == (suffixes[a] < suffixes[b])
        for a in suffixes
        for b in suffixes
    )

    prefixes = {key: suffix[:3] for key, suffix in suffixes.items() if len(suffix) > 2}
    expected = [
        (*key, 3)
        for key, prefix in prefixes.items()
        if any(prefixes[other] == prefix for other in prefixes if other < key)
    ]
    assert (
        sorted(collect_tuples(find_repeated_prefixes(ranked_df, piece_bits=2)))
        == expected
    )


@pytest.mark.parametrize("min_run, unit", [(12, "characters"), (3, "lines")])
def test_removes_later_occurrences_of_maximal_runs(min_run, unit):
    rng = random.Random(min_run)
    common_lines = ["", "}", "end", "a longer one", "seven é"]
    texts = [
        "\n".join(
            rng.choice(common_lines) if rng.random() < 0.9 else str(rng.random())
            for _ in range(rng.randint(1, 12))
        )
        for _ in range(80)
    ]
    texts += [texts[3], "\n".join(["}"] * 40)]
    expected = brute_force_dedupe_lines(
        texts, min_run, *[lambda line: 1][: unit == "lines"]
    )
    assert [
        row.text
        for row in dedupe_lines(make_documents(texts), min_run, unit)
        .orderBy("doc_id")
        .collect()
    ] == expected


def test_handles_edge_cases_ties_and_long_documents():
    line = "a line that is long enough to count as a run all by itself"
    long_text = "\n".join(map(str, range(10**9, 10**9 + 20_000)))
    rows = [
        (10, line),
        (10, line),
        (None, line),
        (11, f"new\n{line}\nalso new\n{line}"),
    ]
    rows += [(12, long_text), (13, f"{long_text}\n.")]
    docs = with_conflicting_columns(
        make_documents_with_ids([*enumerate(EDGE_CASE_TEXTS), *rows])
    ).withColumn("removed_runs", lit("old"))
    result = dedupe_lines(docs).withColumn(
        "removed_runs", col("removed_runs").cast("string")
    )
    expected = [(doc_id, text, "[]") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (10, line, "[]"),
        (None, "", "[{0, 1}]"),
        (11, "new\nalso new", "[{1, 2}, {3, 4}]"),
        (12, long_text, "[]"),
        (13, ".", "[{0, 20000}]"),
    ]
    assert to_multiset(result) == {
        (doc_id, text, *CONFLICTING_COLUMNS, runs): 1 + (doc_id == 10)
        for doc_id, text, runs in expected
    }


def test_handles_empty_input_and_rejects_invalid_min_run():
    assert dedupe_lines(make_documents([])).isEmpty()
    with pytest.raises(ValueError):
        dedupe_lines(make_documents([]), 0)


def test_job_matches_brute_force_on_sample_data_without_python_udfs(spark):
    result = jobs.deduplicated_lines(spark, sample_dir("sf0.01"))
    assert not re.search("Python|Arrow", get_executed_plan(result))
    texts = [row["text"] for row in read_sample_rows("documents")]
    assert (
        [row.text for row in sorted(result.collect())]
        == brute_force_dedupe_lines(texts, 50)
        != texts
    )

"""Test BM25 retrieval against exhaustive scoring, and detection of benchmark leaks injected into clean text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import collect_tuples, sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    generate_text,
    make_documents_with_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.bm25 import SCORE_UNIT, build_index
from tillroll.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)

ITEMS_SCHEMA = "item_id string, question string, answer string"


@pytest.mark.parametrize(
    "block_size, threshold", [(1, 1.0), (4, 0.2), (4, 2.5), (32, 1.5)]
)
def test_block_max_wand_matches_exhaustive_bm25(block_size, threshold):
    rng = np.random.default_rng(block_size)
    hashes = rng.integers(0, 2**64, 400, np.uint64)
    entries, queries = (
        [rng.zipf(1.3, rng.integers(0, 40)) % 400 for _ in range(count)]
        for count in (150, 60)
    )
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def score(query, entry):
        def score_term(term, count):
            idf = math.log(
                1 + (150 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            ) / math.log(1 + 149.5 / 1.5)
            return math.ceil(
                SCORE_UNIT
                * idf
                * count
                * 1.9
                / (count + 0.9 * (0.6 + 0.4 * len(entry) / mean_length))
            )

        return sum(
            score_term(term, count)
            for term, count in Counter(entry).items()
            if term in query
        )

    def flatten(term_lists):
        return (
            np.repeat(np.arange(len(term_lists)), list(map(len, term_lists))),
            hashes[np.concatenate(term_lists)],
        )

    index = build_index(*flatten(entries), 150, block_size=block_size)
    query_ids, query_hashes = flatten(queries)
    positions, terms = index.find_terms(query_hashes)
    hits = index.search(query_ids[positions], terms, int(threshold * SCORE_UNIT))
    scores = [
        [q, e, score(set(query), entry)]
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    ]
    expected = [row for row in scores if row[2] >= int(threshold * SCORE_UNIT)]
    assert expected and sorted(hits.tolist()) == expected


@pytest.mark.parametrize("index_bytes", [10**6, 3_000])
def test_detects_leak_variants_at_any_offset_and_keeps_clean_documents(index_bytes):
    rng = random.Random(1)
    items = [
        (f"item-{i}", generate_text(rng, 20), generate_text(rng, 10)) for i in range(30)
    ]
    items.append(("long", generate_text(rng, 500), "yes"))
    _, question, answer = items[0]
    edited_question = " ".join(
        "edit" if i == 12 else word for i, word in enumerate(question.split())
    )
    injected_texts = [
        f"{question} {answer}",
        question.upper().replace(" ", ",\n") + f"? {answer}!",
        question,
        f"{edited_question} {answer}",
        " ".join(items[-1][1].split()[250:265]),
        answer,
        " ".join(question.split()[:7]),
        " ".join(sorted(f"{question} {answer}".split())),
    ]
    offsets = [20_000, *range(51, 58)]
    texts = [
        f"{generate_text(rng, offset)} x {text} x {generate_text(rng, 9)}"
        for offset, text in zip(offsets, injected_texts)
    ]
    docs, items = make_documents(texts), make_df(ITEMS_SCHEMA, items)
    assert sorted(
        collect_tuples(find_leaks(docs, items, index_bytes=index_bytes).drop("score"))
    ) == [
        (0, "item-0", 30, 1.0, 1.0),
        (1, "item-0", 30, 1.0, 1.0),
        (2, "item-0", 20, 1.0, 0.0),
        (3, "item-0", 29, 0.95, 1.0),
        (4, "long", 15, 0.03, 0.0),
    ]
    assert sorted(
        row.doc_id
        for row in drop_contaminated(docs, items, index_bytes=index_bytes).collect()
    ) == [5, 6, 7]


def test_detects_excerpt_across_passage_boundaries():
    rng = random.Random(2)
    items = [(str(i), generate_text(rng, 40), None) for i in range(20)]
    excerpt = " ".join(items[3][1].split()[5:18])
    docs = make_documents(f"{'pad ' * offset}{excerpt} end" for offset in range(140))
    assert (
        find_leaks(docs, make_df(ITEMS_SCHEMA, items))
        .where("item_id = '3' AND shared_words = 13")
        .count()
        == 140
    )


def test_detects_templated_item_but_not_template_alone():
    template = "Read the following question with care and give the number that follows {} as your answer"
    items = make_df(
        ITEMS_SCHEMA, [(str(i), template.format(i), None) for i in range(50)]
    )
    docs = make_documents([f"Quiz. {template.format(7)}.", template.format("it")])
    assert collect_tuples(find_leaks(docs, items).select("doc_id", "item_id")) == [
        (0, "7")
    ]


def test_handles_edge_cases_and_empty_input():
    question = generate_text(random.Random(3), 15)
    items = make_df(
        ITEMS_SCHEMA,
        [
            ("b", question, None),
            ("a", question, None),
            (None, None, None),
            ("tiny", "a b", "a"),
        ],
    )
    docs = with_conflicting_columns(
        make_documents_with_ids(
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, question),
                (9, question),
                (9, question),
            ]
        )
    )
    assert to_multiset(find_leaks(docs, items).select("doc_id", "item_id")) == {
        (None, "a"): 1,
        (9, "a"): 2,
    }
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        docs.where("doc_id < 9")
    )
    assert find_leaks(make_documents([]), items).isEmpty()
    assert drop_contaminated(docs, make_df(ITEMS_SCHEMA, [])).count() == docs.count()


def test_split_uses_last_sentence_as_answer():
    texts = ["One. Two?\nThree four. \n", "Only one.", None]
    items = split_questions_and_answers(
        make_df("item_id long, text string", enumerate(texts))
    )
    assert collect_tuples(items) == [
        (0, "One. Two?\n", "Three four."),
        (1, "Only one.", ""),
        (2, None, None),
    ]


def test_job_flags_sample_documents_with_13_gram_overlap(spark):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_sample_rows("benchmark"))
    )
    expected = {
        row["doc_id"]: not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"]))
        for row in read_sample_rows("documents")
    }
    flags = jobs.benchmark_contamination(spark, sample_dir("sf0.01")).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(collect_tuples(flags)) == expected

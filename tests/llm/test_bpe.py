"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.building import make_df
from tests.comparing import collect_tuples, sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import bpe, jobs


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_edge_case_texts():
    rng = random.Random(1)
    fragments = [
        *"   \n\t\r\x00\x1c\x85\xa0᠎ ​　́ΣςİßéA½7!.😀漢",
        "'s",
        "'LL",
        "the",
        "aa",
        "ab",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "한"]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    characters = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ] + [" "] * 20_000
    return [
        *EDGE_CASE_TEXTS,
        "ab" * 30_001,
        *mixed_texts,
        *("".join(rng.choices(characters, k=50)) for _ in range(300)),
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    vocabulary = bpe.load_vocabulary(tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))
    encoded_df = make_documents(make_edge_case_texts()).select(
        "text", bpe.encode(spark, vocabulary).alias("token_ids")
    )
    for text, ids, decoded in collect_tuples(
        encoded_df.select("*", bpe.decode(spark, vocabulary))
    ):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name == jobs.TOKENIZER_FILE or decoded == (text or "")


def test_decode_skips_invalid_token_ids(spark):
    ids_df = make_df("token_ids array<int>", zip([None, [], [0, None, -5, 10**6, 1]]))
    assert collect_tuples(
        ids_df.select(bpe.decode(spark, bpe.load_vocabulary(tokenizer_path())))
    ) == [("",), ("",), ('! "',)]


def test_tokenize_handles_missing_text_duplicates_and_empty_input():
    tokens_df = jobs.tokenize(
        with_conflicting_columns(
            make_documents_with_ids([(None, None), (1, ""), (1, "")])
        )
    )
    empty_digest = hashlib.sha256().hexdigest()
    assert collect_tuples(tokens_df) == [
        (doc_id, 0, empty_digest, empty_digest, []) for doc_id in (None, 1, 1)
    ]
    assert jobs.tokenize(make_documents([])).isEmpty()


def test_rejects_tokenizer_with_unsupported_options(tmp_path):
    spec = json.loads(Path(tokenizer_path()).read_text("utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_vocabulary(str(tmp_path / "dropout.json"))


def test_token_digests_match_reference_on_sample_data(spark):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for row in read_sample_rows("documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert (
        sorted(collect_tuples(jobs.token_digests(spark, sample_dir("sf0.01"))))
        == expected
    )

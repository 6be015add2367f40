"""Byte-pair encoding and decoding using the vocabulary from a `tokenizer.json` file.

Each task splits its texts into fragments at spaces, pre-tokenizes each distinct fragment into words, applies
merges to all distinct words at once using the pair occurrence index, and maps the token IDs back to the texts.

Texts and words can be any length and are never truncated. When occurrences of a pair overlap, the leftmost
is merged first. Duplicate rows get the same IDs, other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillroll.llm.arrays import concat_ranges, lengths_to_offsets, slices_by_size
from tillroll.llm.chunks import make_batch_udf, make_text_udf
from tillroll.llm.grams import Sequences
from tillroll.llm.pair_index import Merges, apply_merges

# Maximum bytes of a partition per pair index. Larger values deduplicate more words but use more memory.
INDEX_BYTES = 16 * 2**20
_ITEM_BATCH_SIZE = 2**16
_SPLIT_BATCH_SIZE = 2**12

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# Lookup table by UTF-8 leading byte: true if the character cannot be whitespace.
_BEGINS_NON_SPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


@dataclass(frozen=True)
class BpeVocabulary:
    """A tokenizer's tokens and merges. `text_rules` is its JSON config reduced to the text-processing rules."""

    tokens: list[str]
    merges: Merges
    word_end: str
    special_tokens: dict[str, int]
    text_rules: str


def load_vocabulary(path: str) -> BpeVocabulary:
    """Load a byte-level BPE tokenizer with bracketed special tokens.

    Its pre-tokenizer must not produce words that span a space followed by non-whitespace text.
    """
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or not all(
            re.fullmatch(r"[<\[]\S+", token["content"]) for token in added_tokens
        )
        or (config["normalizer"] and any(token["normalized"] for token in added_tokens))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    id_to_token = {
        token_id: token for token, token_id in (model["vocab"] | special_tokens).items()
    }
    merge_pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    return BpeVocabulary(
        tokens=[
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ],
        merges=Merges.of(merge_pairs, model["vocab"]),
        word_end=model.get("end_of_word_suffix") or "",
        special_tokens=special_tokens,
        text_rules=json.dumps(
            config
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
    )


def encode(
    spark: SparkSession, vocabulary: BpeVocabulary, text: Column | str = "text"
) -> Column:
    """Encode text as token IDs, preserving special tokens. Null or empty text gives an empty array."""
    return make_text_udf(
        spark, partial(_encode, vocabulary), "array<int>", INDEX_BYTES
    )(text)


def decode(
    spark: SparkSession,
    vocabulary: BpeVocabulary,
    token_ids: Column | str = "token_ids",
) -> Column:
    """Decode token IDs to text, including special tokens.

    Null and unknown IDs are skipped, and a null array gives an empty string. If the tokenizer has no
    decoder, tokens are joined with spaces.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = _make_decoder(vocabulary)
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                decode_ids(id_lists[row_slice])
                for row_slice in slices_by_size(lengths, _ITEM_BATCH_SIZE)
            )

    return make_batch_udf(spark, decode_batches, "string")(token_ids)


def encode_and_decode(
    spark: SparkSession, vocabulary: BpeVocabulary, text: Column | str = "text"
) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of `token_ids` and `decoded`."""

    def round_trip(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = _make_decoder(vocabulary)
        for id_lists in _encode(vocabulary, chunks):
            yield pa.StructArray.from_arrays(
                [id_lists, decode_ids(id_lists)], ["token_ids", "decoded"]
            )

    return make_text_udf(
        spark, round_trip, "struct<token_ids: array<int>, decoded: string>", INDEX_BYTES
    )(text)


def _encode(
    vocabulary: BpeVocabulary, chunks: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Encode each chunk of texts, yielding their token ID lists in small batches."""
    split = _with_fast_path(_make_word_splitter(vocabulary))
    for texts in chunks:
        fragments, text_fragments = _distinct_fragments(texts)
        words, fragment_words = _distinct_words(fragments, split)
        pa.default_memory_pool().release_unused()
        fragment_token_ids = _expand_sequences(
            fragment_words, _encode_words(words, vocabulary)
        )
        for row_slice in slices_by_size(text_fragments.lengths(), _ITEM_BATCH_SIZE):
            offsets = text_fragments.offsets[row_slice.start : row_slice.stop + 1]
            batch_fragments = Sequences(
                text_fragments.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            token_ids = _expand_sequences(batch_fragments, fragment_token_ids)
            yield pa.ListArray.from_arrays(token_ids.offsets, token_ids.values)


def _utf8_bytes(texts: pa.Array) -> Sequences:
    """Return a zero-copy view of the UTF-8 bytes of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return Sequences(
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _distinct_fragments(texts: pa.Array) -> tuple[pa.Array, Sequences]:
    """Split texts before each space followed by non-whitespace, and dictionary-encode the fragments.

    Return the distinct fragments and each text's fragment indices.
    """
    data, offsets = _utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.equal(data[:-1], ord(" "), out=is_boundary[:-2])
    is_boundary[:-2] &= _BEGINS_NON_SPACE[data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    ).dictionary_encode()
    return encoded.dictionary, Sequences(
        encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


def _make_word_splitter(vocabulary: BpeVocabulary) -> Callable[[str], list[str]]:
    """Build a function that normalizes and pre-tokenizes a fragment into words in the byte-level alphabet.

    Delegates to the tokenizers library so results match its Unicode tables. Each special token becomes
    one word marked with a leading space, a character that is not in the byte-level alphabet.
    """
    tokenizer = Tokenizer.from_str(vocabulary.text_rules)
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
    special_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )

    def split(fragment: str) -> list[str]:
        words = []
        for i, part in enumerate(special_token_pattern.split(fragment)):
            words += (
                [f" {part}"]
                if i % 2
                else [word for word, _ in pre_tokenize(normalize(part))]
            )
        return words

    return split


def _with_fast_path(split: Callable[[str], list[str]]) -> Callable[[str], list[str]]:
    """Add a lookup-table fast path for plain Latin words with an optional trailing comma or period.

    Return `split` unchanged if the fast path disagrees with it on any probe string.
    """
    latin_word_pattern = re.compile(f"( [{_LATIN_LETTERS}]+)([,.])?")
    char_table = ["".join(split(chr(code_point))) for code_point in range(256)]

    def fast_split(fragment: str) -> list[str]:
        if match := latin_word_pattern.fullmatch(fragment):
            word, punctuation = match.groups()
            return (
                [word.translate(char_table), punctuation]
                if punctuation
                else [word.translate(char_table)]
            )
        return split(fragment)

    probes = [
        f" {word}{suffix}"
        for word in (_LATIN_LETTERS * 2, *_LATIN_LETTERS)
        for suffix in ("", ",", ".")
    ]
    return (
        fast_split
        if all(fast_split(probe) == split(probe) for probe in probes)
        else split
    )


def _distinct_words(
    fragments: pa.Array, split: Callable[[str], list[str]]
) -> tuple[pa.Array, Sequences]:
    """Return the distinct words and each fragment's word indices.

    Fragments are split in batches to limit the number of Python strings in memory.
    """
    batches = (
        fragments[start : start + _SPLIT_BATCH_SIZE]
        for start in range(0, len(fragments) + 1, _SPLIT_BATCH_SIZE)
    )
    word_lists = pa.concat_arrays(
        pa.array(
            map(split, batch.to_numpy(zero_copy_only=False)),
            pa.list_(pa.large_string()),
        )
        for batch in batches
    )
    encoded = word_lists.values.dictionary_encode()
    return encoded.dictionary, Sequences(
        encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def _encode_words(words: pa.Array, vocabulary: BpeVocabulary) -> Sequences:
    is_special = pc.starts_with(words, " ")
    masked_words = pc.if_else(is_special, " ", words)
    code_points = np.frombuffer(
        _utf8_bytes(masked_words).values.tobytes().decode().encode("utf-16-le"),
        np.uint16,
    )
    offsets = lengths_to_offsets(pc.utf8_length(masked_words).to_numpy())
    ids = _character_ids(vocabulary.tokens, "")[code_points]
    ids[offsets[1:] - 1] = _character_ids(vocabulary.tokens, vocabulary.word_end)[
        code_points[offsets[1:] - 1]
    ]
    ids[code_points == ord(" ")] = [
        vocabulary.special_tokens[word[1:]]
        for word in words.filter(is_special).to_pylist()
    ]
    # Drop out-of-vocabulary characters, matching the tokenizers library.
    oov_positions = np.flatnonzero(ids < 0)
    return apply_merges(
        Sequences(ids[ids >= 0], offsets - oov_positions.searchsorted(offsets)),
        vocabulary.merges,
    )


def _character_ids(tokens: Iterable[str], suffix: str) -> np.ndarray:
    """Build a lookup table from each code point to the token ID of that character plus `suffix`, or -1 if missing."""
    ids = np.full(2**16, -1, np.int32)
    for token_id, token in enumerate(tokens):
        if (
            len(token) == len(suffix) + 1
            and token.endswith(suffix)
            and ord(token[0]) < len(ids)
        ):
            ids[ord(token[0])] = token_id
    return ids


def _expand_sequences(outer: Sequences, inner: Sequences) -> Sequences:
    """Replace each index in `outer` with the values of the corresponding sequence in `inner`."""
    starts = inner.offsets[outer.values]
    lengths = inner.offsets[outer.values + 1] - starts
    return Sequences(
        inner.values[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[outer.offsets],
    )


def _make_decoder(vocabulary: BpeVocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes lists of token IDs to strings."""
    tokens = pa.array(vocabulary.tokens)
    tokenizer = Tokenizer.from_str(vocabulary.text_rules)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_idx = np.flatnonzero((ids >= 0) & (ids < len(tokens)))
        offsets = np.searchsorted(
            valid_idx,
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )
        token_lists = pa.ListArray.from_arrays(offsets, tokens.take(ids[valid_idx]))
        if tokenizer.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            map(tokenizer.decoder.decode, token_lists.to_pylist()), pa.string()
        )

    return decode_ids

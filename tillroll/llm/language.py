"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Predictions depend only on the text, which is never truncated, so duplicate rows get the same prediction.
Other columns may have any name and contain nulls. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, make_valid_utf8, pmod

from tillroll.llm.chunks import chunk_texts, make_text_udf
from tillroll.llm.ftrl import (
    SHARD_BYTES,
    Ftrl,
    LinearModel,
    SparseRows,
    count_features,
    fit_in_shards,
    sample_examples,
    sampling_rates,
    softmax,
    stack_rows,
)
from tillroll.llm.grams import Sequences, code_points, ngrams_by_row

UNDETERMINED = "und"
OPTIMIZER = Ftrl(alpha=1.0, beta=0.05, l1=0.02, l2=0.001, epochs=3)
MAX_LANGUAGES = 256

_HASH_BITS = 18
_NGRAM_SHAPES = ((0,), (0, 1), (0, 1, 2))
_EXCERPT_WORDS = (1, 2, 5)
_CALIBRATION_PARTS = 8
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: class labels, IDF per hashed n-gram, weights and softmax temperature."""

    languages: list[str]
    idf: np.ndarray
    linear: LinearModel
    temperature: float = 1.0


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = 10_000,
    optimizer: Ftrl = OPTIMIZER,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Train a classifier to predict `lang` from `text`, using FTRL with elastic-net regularization.

    Rows with a null id, text or language are ignored. Document frequencies are computed over all remaining rows,
    and weights are fitted on a class-balanced sample of at most `max_training_rows`. One eighth of the sample is
    held out for temperature calibration. If no rows remain, the only language is `und`. More than
    `MAX_LANGUAGES` distinct labels raise a `ValueError`, which bounds the size of the broadcast weights.
    """
    labelled_df = docs.select("doc_id", "text", "lang").dropna()
    class_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(class_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    class_counts = class_counts or {UNDETERMINED: 0}
    languages = list(class_counts)
    idf = _inverse_document_frequencies(labelled_df, sum(class_counts.values()))

    labels_df = labelled_df.select(
        "doc_id", (array_position(lit(languages), col("lang")) - 1).alias("label")
    )
    rates = sampling_rates(list(class_counts.values()), max_training_rows)
    sample_df = sample_examples(labelled_df, labels_df, rates, max_training_rows)
    is_holdout = pmod(F.hash("text"), lit(_CALIBRATION_PARTS)) == 0
    fit_shard = partial(_fit_shard, optimizer, idf, len(languages))
    linear = fit_in_shards(
        sample_df.where(~is_holdout), fit_shard, len(languages), shard_bytes
    )
    model = LanguageModel(
        languages, idf, linear._replace(bias=linear.bias - np.log(rates))
    )
    return replace(
        model, temperature=_fit_temperature(model, sample_df.where(is_holdout))
    )


def detect_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct with the predicted `lang` of the full text and its calibrated probability, `score`.

    Null texts and texts with no letters get `und` with a score of 0. Ties go to the language that sorts first.
    """
    return make_text_udf(
        spark, partial(_predict_languages, model), "struct<lang: string, score: double>"
    )(text)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the n-grams in each text after collapsing each run of ASCII non-letters into a single space."""
    char_codes, offsets = code_points(texts)
    is_word_char = (char_codes > 127) | (char_codes - ord("a") < 26)
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[offsets[:-1]] = True
    indices = np.flatnonzero(keep_mask)
    normalized = Sequences(
        np.maximum(char_codes * is_word_char, ord(" "))[indices],
        np.searchsorted(indices, offsets),
    )
    row_ids = normalized.rows()
    ngrams = (
        ngrams_by_row(normalized.values, row_ids, shape, _HASH_BITS)
        for shape in _NGRAM_SHAPES
    )
    return count_features(ngrams, _HASH_BITS, len(texts))


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    return counts._replace(
        values=values
        / counts.spread(np.sqrt(counts.row_sums(values * values), dtype=np.float32))
    )


def _inverse_document_frequencies(docs: DataFrame, doc_count: int) -> np.ndarray:
    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_HASH_BITS, np.int64)
        for texts in chunk_texts(batch["text"] for batch in batches):
            np.add.at(counts, _count_ngrams(texts).features, 1)
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "docs": counts[features]})

    valid_utf8_df = docs.select(make_valid_utf8("text").alias("text"))
    partial_counts_df = valid_utf8_df.mapInArrow(
        count_in_partition, "feature long, docs long"
    )
    totals = (
        partial_counts_df.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    frequencies = np.zeros(2**_HASH_BITS)
    frequencies[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    return (1 + np.log((1 + doc_count) / (1 + frequencies))).astype(np.float32)


def _fit_shard(
    optimizer: Ftrl,
    idf: np.ndarray,
    language_count: int,
    texts: list[pa.Array],
    labels: np.ndarray,
) -> LinearModel:
    """Fit on the texts augmented with short excerpts, since very few n-grams are enough to classify long texts."""
    rng = np.random.default_rng(0)
    excerpts = []
    for text in pa.chunked_array(texts):
        words = text.as_py().split()
        for length in _EXCERPT_WORDS:
            start = rng.integers(max(len(words) - length, 0) + 1)
            excerpts.append(" ".join(words[start : start + length]))
    features = stack_rows(
        [_tf_idf(chunk, idf) for chunk in chunk_texts([*texts, pa.array(excerpts)])]
    )
    targets = np.eye(language_count, dtype=np.float32)[
        np.append(labels, np.repeat(labels, len(_EXCERPT_WORDS)))
    ]
    return optimizer.fit(features, targets, softmax)


def _logits(
    model: LanguageModel, chunks: Iterator[pa.Array]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    slots = model.linear.slots(_HASH_BITS)
    return (
        (texts, model.linear.logits(_tf_idf(texts, model.idf), slots))
        for texts in chunks
    )


def _fit_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    """Return the temperature that minimizes log loss on the bounded holdout set, or 1 if the set is too small.

    As in Platt scaling, labels are smoothed to allow for one unseen error. Otherwise, a model with perfect
    accuracy would drive the temperature towards zero.
    """

    def predict_logits(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(logits.tolist()) for _, logits in _logits(model, chunks))

    logits_udf = make_text_udf(holdout_df.sparkSession, predict_logits, "array<double>")
    table = holdout_df.select(logits_udf("text").alias("logits"), "label").toArrow()
    if table.num_rows < 10 * len(model.languages):
        return 1.0
    logits = np.array(table["logits"].to_pylist())
    smoothing = 1 / (table.num_rows + 2)
    targets = np.eye(len(model.languages))[table["label"].to_numpy()] * (
        1 - smoothing
    ) + smoothing / len(model.languages)

    def log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (targets * scaled_logits).sum()
        )

    return float(min(_TEMPERATURES, key=log_loss))


def _predict_languages(
    model: LanguageModel, chunks: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts, logits in _logits(model, chunks):
        probabilities = softmax(logits / model.temperature)
        has_letter = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        languages = pc.if_else(
            has_letter,
            pa.array(model.languages).take(probabilities.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(
            pc.equal(languages, UNDETERMINED), 0.0, probabilities.max(axis=1)
        )
        yield pa.StructArray.from_arrays([languages, scores], ["lang", "score"])

"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Scores depend only on the text, which is never truncated. Duplicate rows therefore get the same score,
other columns may have any names or contain nulls, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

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
    sigmoid,
    stack_rows,
)
from tillroll.llm.grams import ngrams_by_row, hashed_words

TOXICITY_THRESHOLD = 0.7
OPTIMIZER = Ftrl(alpha=8.0, beta=0.1, l1=0.25, l2=0.0, epochs=10, dropout=0.5)

# A single toxic n-gram can decide a score, so use enough bits to make collisions with benign n-grams rare.
_HASH_BITS = 31
# Scoring pre-filters n-grams by their low hash bits, dropping those that match no model feature.
_FILTER_MASK = 2**22 - 1
# Unigrams, bigrams and skip-grams with a one-word gap.
_NGRAM_SHAPES = ((0,), (0, 1), (0, 2))
# An n-gram reaches full weight at one occurrence per this many words, so chance hits do not add up in long texts.
_FULL_WEIGHT_WORDS = 300
_PRIOR_EXAMPLES = 3


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    optimizer: Ftrl = OPTIMIZER,
    shard_bytes: int = SHARD_BYTES,
) -> LinearModel:
    """Train with FTRL-proximal on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_training_rows` documents are sampled, half per class, and the bias is corrected for the
    sampling rates. Other label values, null ids and labels without a matching document are ignored. With no
    training examples, the model always predicts 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").try_cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    rates = sampling_rates(
        [class_counts.get(0, 0), class_counts.get(1, 0)], max_training_rows
    )
    examples = sample_examples(docs, valid_labels, rates, max_training_rows)
    model = fit_in_shards(examples, partial(_fit_shard, optimizer), 1, shard_bytes)
    return model._replace(bias=model.bias + np.log(rates[0] / rates[1]))


def toxicity_score(
    spark: SparkSession, model: LinearModel, text: Column | str = "text"
) -> Column:
    """Return the probability that the full text is toxic. Null texts and texts with no words use only the bias."""
    return make_text_udf(spark, partial(_score, model), "double")(text)


def drop_toxic(
    docs: DataFrame, model: LinearModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score strictly below `threshold`, preserving all columns."""
    return docs.where(toxicity_score(docs.sparkSession, model) < threshold)


def _extract_features(
    texts: pa.Array, feature_filter: np.ndarray | None = None
) -> SparseRows:
    """Extract n-gram features with values capped at 1, dropping those whose low bits fail `feature_filter`."""
    words = hashed_words(texts)
    word_rows = words.rows()
    parts = []
    for shape in _NGRAM_SHAPES:
        features, rows = ngrams_by_row(words.values, word_rows, shape, _HASH_BITS)
        selected = (
            slice(None)
            if feature_filter is None
            else np.flatnonzero(feature_filter[features.view(np.int64) & _FILTER_MASK])
        )
        parts.append((features[selected], rows[selected]))
    counts = count_features(parts, _HASH_BITS, len(texts))
    occurrence_weights = (_FULL_WEIGHT_WORDS / np.maximum(words.lengths(), 1)).astype(
        np.float32
    )
    return counts._replace(
        values=np.sqrt(np.minimum(counts.values * counts.spread(occurrence_weights), 1))
    )


def _fit_shard(
    optimizer: Ftrl, texts: list[pa.Array], labels: np.ndarray
) -> LinearModel:
    """Fit on features scaled by their association with the label, then fold the scale into the weights.

    Only a few of a text's thousands of n-grams are informative. Without scaling, the model would overfit
    the noise in a small training set before the informative n-grams gained much weight.
    """
    rows = _drop_singleton_features(
        stack_rows([_extract_features(chunk) for chunk in chunk_texts(texts)])
    )
    features, columns = np.unique(rows.features, return_inverse=True)
    totals = np.bincount(columns, rows.values)
    toxic_totals = np.bincount(columns, rows.values * rows.spread(labels))
    base_rate = toxic_totals.sum() / max(totals.sum(), 1)
    scale = (
        (toxic_totals - base_rate * totals)
        / (totals + _PRIOR_EXAMPLES)
        / max(base_rate, 1 - base_rate)
    ) ** 2
    scaled = rows._replace(values=rows.values * scale.astype(np.float32)[columns])
    model = optimizer.fit(scaled, labels.astype(np.float32)[:, None], sigmoid)
    return model._replace(
        weights=model.weights * scale[np.searchsorted(features, model.features), None]
    )


def _drop_singleton_features(rows: SparseRows) -> SparseRows:
    """Drop features that occur in only one example, since they do not generalize."""
    sorted_features = np.sort(rows.features)
    shared_features = pc.unique(
        sorted_features[1:][sorted_features[1:] == sorted_features[:-1]]
    )
    return rows.only(
        pc.is_in(rows.features, shared_features).to_numpy(zero_copy_only=False)
    )


def _score(model: LinearModel, chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    feature_filter = np.zeros(_FILTER_MASK + 1, bool)
    feature_filter[model.features & _FILTER_MASK] = True
    for texts in chunks:
        yield pa.array(
            sigmoid(model.logits(_extract_features(texts, feature_filter))[:, 0])
        )

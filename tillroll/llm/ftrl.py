"""Sparse linear classifiers over hashed text features, trained with FTRL-proximal (McMahan et al., 2013).

Spark draws a bounded stratified sample and hash-partitions it into shards. Each task trains online on its shard,
and Spark averages the weights across shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import lengths_to_offsets, run_starts
from tillroll.sources.scratch import materialize

# Approximate amount of training text per task.
SHARD_BYTES = 8 * 2**20
_BIAS = -1


class SparseRows(NamedTuple):
    """A CSR sparse matrix: row i has the `features` and `values` from `offsets[i]` to `offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once for every feature in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one value per stored entry."""
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def only(self, mask: np.ndarray) -> SparseRows:
        """Return a matrix containing only the entries selected by `mask`."""
        indices = np.flatnonzero(mask)
        return SparseRows(
            np.searchsorted(indices, self.offsets),
            self.features[indices],
            self.values[indices],
        )


def count_features(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], bits: int, row_count: int
) -> SparseRows:
    """Build a feature count matrix from (features, row indices) array pairs. Features must be below `2**bits`."""
    key_type = np.uint32 if row_count < 2 ** (32 - bits) else np.uint64
    keys = np.concatenate(
        [
            rows.astype(key_type) << bits | features.astype(key_type)
            for features, rows in parts
        ]
    )
    keys.sort()
    group_starts = run_starts(keys)
    unique_keys = keys[group_starts]
    offsets = np.searchsorted(
        unique_keys, np.arange(row_count + 1, dtype=key_type) << bits
    )
    counts = np.diff(group_starts, append=len(keys)).astype(np.float32)
    return SparseRows(offsets, (unique_keys & (2**bits - 1)).astype(np.int32), counts)


def stack_rows(matrices: Sequence[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically."""
    offsets, features, values = zip(*matrices)
    lengths = np.concatenate([np.diff(matrix_offsets) for matrix_offsets in offsets])
    return SparseRows(
        lengths_to_offsets(lengths), np.concatenate(features), np.concatenate(values)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities that sum to one along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class LinearModel(NamedTuple):
    """A sparse linear model: the features with nonzero weights, their weights (features x outputs) and the biases."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def slots(self, bits: int) -> np.ndarray:
        """Build a lookup table from every possible feature to its row in `weights`, or -1 if it has none."""
        lookup = np.full(2**bits, -1, np.int32)
        lookup[self.features] = np.arange(len(self.features))
        return lookup

    def logits(self, rows: SparseRows, lookup: np.ndarray | None = None) -> np.ndarray:
        """Compute the logits (rows x outputs). A `lookup` table from `slots` speeds this up for short hashes."""
        if lookup is None:
            indices = (
                pc.index_in(rows.features, pa.array(self.features))
                .fill_null(-1)
                .to_numpy()
            )
        else:
            indices = lookup[rows.features]
        rows = rows._replace(features=indices).only(indices >= 0)
        sums = [
            rows.row_sums(weights[rows.features] * rows.values)
            for weights in self.weights.T
        ]
        return np.column_stack(sums) + self.bias


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-proximal optimizer and its hyperparameters.

    Each weight has its own learning rate, `alpha / (beta + sqrt(sum of its squared gradients))`.
    `l1` keeps a weight at exactly zero until its accumulated gradient exceeds that value, and `l2` shrinks it.

    Each step drops the fraction `dropout` of the example's features, so that a feature that has only ever
    co-occurred with others still learns a weight that is sufficient on its own.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    dropout: float = 0.0

    def fit(
        self,
        rows: SparseRows,
        targets: np.ndarray,
        link: Callable[[np.ndarray], np.ndarray],
    ) -> LinearModel:
        """Train on one row at a time, in a deterministically shuffled order. `targets` is rows x outputs."""
        features = np.unique(rows.features)
        examples = [
            (
                np.append(features.searchsorted(active), _BIAS),
                np.append(values, np.float32(1)),
            )
            for active, values in zip(
                *(
                    np.split(part, rows.offsets[1:-1])
                    for part in (rows.features, rows.values)
                )
            )
        ]
        linear_terms = np.zeros((len(features) + 1, targets.shape[1]), np.float32)
        grad_norms = np.zeros_like(linear_terms)
        rng = np.random.default_rng(0)
        for row in np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.epochs)]
        ):
            active, values = examples[row]
            if self.dropout and len(active) > 1:
                keep_mask = np.append(self._shown(values[:_BIAS], rng), True)
                active, values = active[keep_mask], values[keep_mask]
            linear_term = linear_terms.take(active, axis=0)
            grad_norm = grad_norms.take(active, axis=0)
            weights = self._weights(linear_term, grad_norm)
            gradient = np.outer(values, link(values @ weights) - targets[row])
            grad_norms[active] = new_grad_norm = np.sqrt(
                grad_norm * grad_norm + gradient * gradient
            )
            linear_terms[active] = (
                linear_term
                + gradient
                - (new_grad_norm - grad_norm) / self.alpha * weights
            )
        weights = self._weights(linear_terms, grad_norms)
        nonzero = weights[:_BIAS].any(axis=1)
        return LinearModel(features[nonzero], weights[:_BIAS][nonzero], weights[_BIAS])

    def _shown(self, values: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample a dropout keep mask. One large-valued feature is always kept to avoid fitting spurious features."""
        draws = rng.random(len(values))
        return draws >= min(self.dropout, draws[values >= values.max() / 2].max())

    def _weights(self, linear_terms: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (linear_terms.clip(-self.l1, self.l1) - linear_terms) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )


def sampling_rates(class_sizes: Sequence[int], max_rows: int) -> np.ndarray:
    """Return per-class sampling fractions that cap each class at an equal share of `max_rows`."""
    return np.minimum(1, max_rows / len(class_sizes) / np.maximum(class_sizes, 1))


def sample_examples(
    docs: DataFrame, labels: DataFrame, rates: np.ndarray, max_rows: int
) -> DataFrame:
    """Sample the `text` and `label` of at most `max_rows` documents. Labels are zero-based class indices.

    Ids are sampled first, so only a bounded list of ids is broadcast and only the sampled texts are shuffled.
    An id with several texts or labels is deduplicated to its smallest (text, label) pair.
    """
    uniform = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    rate = get(lit(rates.tolist()), col("label").cast("int"))
    candidates = labels.select("doc_id", "label", (uniform / rate).alias("draw")).where(
        col("draw") < 1
    )
    sampled_labels = (
        candidates.distinct().orderBy("draw", "doc_id", "label").limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = examples.groupBy("doc_id").agg(
        F.min(struct("text", "label")).alias("example")
    )
    sanitized = deduplicated.select(
        make_valid_utf8("example.text").alias("text"), "example.label"
    )
    return materialize(sanitized, "examples", expected_rows=max_rows)


def fit_in_shards(
    examples: DataFrame,
    fit_shard: Callable[[list[pa.Array], np.ndarray], LinearModel],
    n_outputs: int,
    shard_bytes: int = SHARD_BYTES,
) -> LinearModel:
    """Fit a model to each shard's text batches and labels, and return the average (all zeros for empty input).

    Duplicate examples count once. The result has at most one row per hashed feature.
    """
    n_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 0
    sharded = examples.withColumn(
        "shard", pmod(xxhash64("text"), lit(math.ceil((n_bytes + 1) / shard_bytes)))
    )

    def fit(rows: pa.Table) -> pa.Table:
        rows = (
            rows.group_by(["text", "label"])
            .aggregate([])
            .sort_by([("text", "ascending"), ("label", "ascending")])
        )
        model = fit_shard(rows["text"].chunks, rows["label"].to_numpy())
        features = np.append(model.features, _BIAS).astype(np.int32)
        return pa.table(
            {
                "feature": features,
                "weights": np.vstack([model.weights, model.bias]).tolist(),
            }
        )

    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit, "feature int, weights array<double>"
    )
    sums = array(*(F.sum(col("weights")[output]) for output in range(n_outputs))).alias(
        "sums"
    )
    table = (
        shard_weights.groupBy("feature")
        .agg(sums, count("*").alias("shards"))
        .toArrow()
        .sort_by("feature")
    )
    if not table.num_rows:
        return LinearModel(
            np.zeros(0, np.int32),
            np.zeros((0, n_outputs), np.float32),
            np.zeros(n_outputs),
        )
    # The bias row sorts first and every shard emits one, so its count is the number of shards.
    means = (
        table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, n_outputs)
        / table["shards"][0].as_py()
    )
    return LinearModel(
        table["feature"].to_numpy()[1:], means[1:].astype(np.float32), means[0]
    )

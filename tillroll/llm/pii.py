"""PII detection: generate candidate spans, score them with boosted trees and filter by threshold.

Detection is a single per-row expression of built-in functions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    create_map,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.boosting import BoostedTrees, FeaturePatterns, fit_boosted_trees
from tillroll.llm.columns import let, sort_by
from tillroll.llm.ftrl import sigmoid
from tillroll.llm.pii_candidates import (
    KINDS,
    extract_span_features,
    generate_candidates,
)
from tillroll.llm.spans import flag_nested_spans, redact

# Minimum intersection over union for a candidate to match a ground-truth span of the same kind.
_MIN_IOU = 0.7


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and the per-kind calibrated probability thresholds above which a candidate is redacted."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii_model(
    annotated_df: DataFrame, recall_weight: float = 2.0, max_patterns: int = 50_000
) -> PiiModel:
    """Train a candidate classifier on `text` and its ground-truth `spans` (`kind`, `start`, `end`).

    Spark counts candidates per distinct feature pattern, and the trees are fitted on a sample of at most
    `max_patterns` patterns. One third of the texts is held out to calibrate scores and select the threshold that
    maximizes each kind's F-beta score, with `recall_weight` as beta. Null `spans` are treated as empty.
    With no training examples, the model detects only spans flagged as `certain`.
    """
    span = col("span")
    split_df = annotated_df.select(
        "text", "spans", (pmod(xxhash64("text"), lit(3)) == 0).alias("set_aside")
    )
    candidates_df = split_df.select(
        "spans", "set_aside", explode(generate_candidates(col("text"))).alias("span")
    )
    is_positive = exists(
        "spans",
        lambda true_span: (true_span["kind"] == span["kind"])
        & _spans_match(true_span, span),
    )
    features_df = candidates_df.where(~span["certain"]).select(
        "set_aside",
        span["kind"].alias("kind"),
        extract_span_features(span).alias("features"),
        is_positive.alias("right"),
    )
    counts_df = features_df.groupBy("set_aside", "kind", "features").agg(
        count("*"), count_if("right")
    )
    rows = (
        counts_df.orderBy(xxhash64("set_aside", "features"))
        .limit(max_patterns)
        .collect()
    )
    if not rows:
        return PiiModel(BoostedTrees([], depth=1), dict.fromkeys(KINDS, 0.5))

    is_holdout, kinds, *columns = map(np.array, zip(*rows))
    patterns = FeaturePatterns(*columns)
    trees = fit_boosted_trees(patterns.where(~is_holdout), patterns.where(is_holdout))
    holdout_by_kind = {
        kind: patterns.where(is_holdout & (kinds == kind)) for kind in KINDS
    }
    return PiiModel(
        trees,
        {
            kind: _select_threshold(trees, holdout_by_kind[kind], recall_weight)
            for kind in KINDS
        },
    )


def detect_pii_spans(text: Column, model: PiiModel) -> Column:
    """Return the PII spans in the full text as structs of `kind`, `start`, `end`, `certain` and `probability`.

    Well-formed emails, IPv4 addresses, card numbers and international phone numbers are flagged as `certain`
    and always returned. Other candidates must score above their kind's threshold, and are dropped if they are
    nested in another selected span or overlap a neighbour with a higher probability. Spans are sorted in `KINDS`
    order, then by start. Null text has no spans.
    """
    thresholds = create_map(
        *(lit(part) for entry in model.thresholds.items() for part in entry)
    )

    def score_span(span: Column) -> Column:
        probability = when(span["certain"], 1.0).otherwise(
            let(extract_span_features(span), model.trees.probability)
        )
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return struct(*fields, probability.alias("probability"))

    scored_spans = transform(generate_candidates(text), score_span)
    selected_spans = F.filter(
        scored_spans,
        lambda span: span["certain"] | (span["probability"] > thresholds[span["kind"]]),
    )
    ranked_spans = sort_by(
        selected_spans, lambda span: [~span["certain"], -span["probability"]]
    )
    outer_spans = F.filter(
        flag_nested_spans(ranked_spans), lambda span: span["certain"] | ~span["nested"]
    )
    sorted_spans = sort_by(
        let(outer_spans, _suppress_overlapping_spans),
        lambda span: [array_position(lit(list(KINDS)), span["kind"])],
    )
    return transform(sorted_spans, lambda span: span.dropFields("nested"))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact the spans that `detect_pii_spans` finds in `text` and add them as `pii`, overwriting any such column.

    Span offsets refer to the original text. Each row is processed independently and keeps its other columns, so
    duplicate rows, null ids and empty input need no special handling. Null and empty texts are unchanged, and
    long texts are scanned without truncation.
    """
    detected_df = docs.withColumn("pii", detect_pii_spans(col("text"), model))
    return detected_df.withColumn("text", redact(col("text"), col("pii")))


def _suppress_overlapping_spans(spans: Column) -> Column:
    """Drop spans that overlap a higher-probability neighbour, unless `certain`. Input must be sorted by start."""

    def should_keep(span: Column, index: Column) -> Column:
        def is_suppressed_by(other: Column) -> Column:
            overlaps = (other["start"] < span["end"]) & (span["start"] < other["end"])
            return (overlaps & (other["probability"] > span["probability"])).eqNullSafe(
                True
            )

        return span["certain"] | ~(
            is_suppressed_by(get(spans, index - 1))
            | is_suppressed_by(get(spans, index + 1))
        )

    return F.filter(spans, should_keep)


def _spans_match(left: Column, right: Column) -> Column:
    intersection = least(left["end"], right["end"]) - greatest(
        left["start"], right["start"]
    )
    return intersection >= _MIN_IOU * (
        greatest(left["end"], right["end"]) - least(left["start"], right["start"])
    )


def _select_threshold(
    trees: BoostedTrees, patterns: FeaturePatterns, recall_weight: float
) -> float:
    """Return the probability threshold that maximizes F-beta, or 0.5 if there are no positive examples.

    The threshold is the midpoint, in log odds, between the lowest accepted score and the next lower one.
    """
    neg_logits, groups = np.unique(
        -trees.log_odds(patterns.features), return_inverse=True
    )
    true_positives, predicted_positives = (
        np.bincount(groups, counts).cumsum()
        for counts in (patterns.positives, patterns.totals)
    )
    if not len(neg_logits) or not true_positives[-1]:
        return 0.5
    best_index = np.argmax(
        true_positives / (recall_weight**2 * true_positives[-1] + predicted_positives)
    )
    cutoff = (
        neg_logits[best_index : best_index + 2].mean()
        if best_index + 1 < len(neg_logits)
        else max(neg_logits[best_index] + 1, 0)
    )
    return float(sigmoid(-cutoff))

"""Resolve OCR store names to canonical stores using only receipt data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillroll.functions.text import fold_or_null, normalize_digits
from tillroll.operators.joins import lookup_join
from tillroll.operators.similarity import one_edit_pairs
from tillroll.sources.scratch import materialize

# Digits that OCR confuses with letters, and the corresponding letters.
_LOOKALIKE_DIGITS = "0158"
_LOOKALIKE_LETTERS = "oisb"
# A name is only corrected to one that is at least this many times as frequent.
_MIN_FREQUENCY_RATIO = 10


def store_name_spellings(receipts: DataFrame) -> DataFrame:
    """Map each store name `spelling` to its canonical `store`, with distinct receipt row counts for both.

    Spellings that differ only in spacing or lookalike digits share a normalized form. A form is corrected to the
    most frequent form that is at edit distance 1, has the same digits and is at least ten times as frequent.
    Corrections are transitive, and the store name is the most frequent spelling of the final form.
    """
    store_names = (
        receipts.distinct()
        .select(fold_or_null("ocr_vendor_name").alias("spelling"))
        .dropna()
    )
    counts = store_names.groupBy("spelling").agg(count("*").alias("line_rows"))
    spellings = materialize(
        counts.withColumn("form", _normalize_spelling(col("spelling"))), "spellings"
    )
    forms = spellings.groupBy("form").agg(
        F.sum("line_rows").alias("weight"),
        F.max(struct("line_rows", "spelling"))["spelling"].alias("store"),
    )
    corrected = lookup_join(spellings, _canonical_forms(forms), "form").withColumn(
        "form", coalesce("main", "form")
    )
    mapping = materialize(
        lookup_join(corrected, forms, "form").select("spelling", "store", "line_rows"),
        "stores",
    )
    return lookup_join(
        mapping,
        mapping.groupBy("store").agg(F.sum("line_rows").alias("store_rows")),
        "store",
    )


def _normalize_spelling(spelling: Column) -> Column:
    def replace_lookalike_digits(word: Column) -> Column:
        return when(
            word.rlike("[a-z]"), translate(word, _LOOKALIKE_DIGITS, _LOOKALIKE_LETTERS)
        ).otherwise(word)

    return array_join(transform(split(spelling, " "), replace_lookalike_digits), "")


def _canonical_forms(forms: DataFrame) -> DataFrame:
    """Map each misread `form` to its canonical form, `main`. Weights grow tenfold per hop, so chains are short."""
    frequent = (
        forms.where(col("weight") >= _MIN_FREQUENCY_RATIO)
        .select("form", "weight")
        .toDF("main", "main_weight")
    )
    pairs = lookup_join(
        lookup_join(one_edit_pairs(forms, frequent, "form", "main"), forms, "form"),
        frequent,
        "main",
    )
    same_digits = normalize_digits("form") == normalize_digits("main")
    is_ocr_error = same_digits & (
        col("main_weight") >= _MIN_FREQUENCY_RATIO * col("weight")
    )
    most_frequent = F.max(struct("main_weight", "main"))["main"].alias("main")
    corrections = materialize(
        pairs.where(is_ocr_error).groupBy("form").agg(most_frequent), "misreadings"
    )
    while (
        not (
            next_hops := lookup_join(
                corrections, corrections.toDF("main", "further"), "main"
            )
        )
        .dropna()
        .isEmpty()
    ):
        corrections = materialize(
            next_hops.select("form", coalesce("further", "main").alias("main")),
            "misreadings",
        )
    return corrections

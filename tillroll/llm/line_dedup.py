"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Unique lines cannot be part of a duplicate run, so they only split documents into segments of repeated lines.
Identical segments are deduplicated before sorting, so any number of copies of a document reduces to one sequence.
"""

from __future__ import annotations

from typing import Literal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    isnotnull,
    lead,
    length,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.columns import let, split_before
from tillroll.llm.documents import DOCUMENT_KEY_COLUMN, document_key, to_keyed_rows
from tillroll.llm.suffix_array import find_repeated_prefixes, rank_suffixes
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

MIN_RUN = 50
Unit = Literal["characters", "lines"]

# The two hashes total 96 bits, enough to make collisions unlikely even with a trillion distinct lines.
_LINE_ID_COLUMNS = ["hash", "check", "size"]


def dedupe_lines(
    docs: DataFrame, min_run: int = MIN_RUN, unit: Unit = "characters"
) -> DataFrame:
    """Remove from `text` every run of lines that is at least `min_run` long and has an earlier occurrence.

    Lines are split on line feeds and compared exactly. Lengths in characters include one for each line ending.
    Occurrences are ordered by `doc_id` (nulls last, ties broken by a hash of the text) and then by line number,
    so duplicates within a document are also removed and the first occurrence of every line is kept. Short lines,
    such as a closing brace, are removed only as part of a longer run.

    All rows and columns are returned, plus `removed_runs`, which overwrites any column of that name. It lists
    the maximal removed line ranges as zero-based `start` and exclusive `end`. Null text stays null, and text
    with all lines removed becomes empty. Rows with the same id and text are treated as one document and get
    the same result. There is no limit on text length, and empty input produces empty output.
    """
    joined_df = lookup_join(
        to_keyed_rows(docs),
        find_duplicate_lines(docs, min_run, unit),
        DOCUMENT_KEY_COLUMN,
    )
    text = col("row.text")
    removed = col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), F.size(lines) - 1), removed)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    removed_runs = transform(
        _group_consecutive(removed, removed),
        lambda run: struct(run[0].alias("start"), (run[0] + F.size(run)).alias("end")),
    )
    is_unchanged = removed.isNull()
    row = (
        col("row")
        .withField(
            "text",
            when(is_unchanged, text).otherwise(
                let(split(text, "\n"), join_remaining_lines)
            ),
        )
        .withField("removed_runs", when(is_unchanged, array()).otherwise(removed_runs))
    )
    return joined_df.select(row.alias("row")).select("row.*")


def find_duplicate_lines(
    docs: DataFrame, min_run: int = MIN_RUN, unit: Unit = "characters"
) -> DataFrame:
    """Return the sorted positions of the `removed` lines for each `document` that `dedupe_lines` changes."""
    if min_run < 1 or unit not in ("characters", "lines"):
        raise ValueError("min_run must be a positive number of characters or lines")
    lines_df = _hash_lines(docs, unit).persist(StorageLevel.DISK_ONLY)
    try:
        segments_df = materialize(
            _find_candidate_segments(lines_df, min_run),
            "stretches",
            expected_rows=lines_df.count(),
        )
    finally:
        lines_df.unpersist()
    first_occurrences_df = segments_df.groupBy("symbols").agg(
        F.min("sequence").alias("sequence")
    )
    duplicates_df = segments_df.join(
        first_occurrences_df.select("sequence"), "sequence", "left_anti"
    )

    suffixes_df = materialize(
        _build_suffixes(first_occurrences_df, min_run),
        "suffixes",
        expected_rows=segments_df.count(),
    )
    max_prefix_length = suffixes_df.agg(F.max(array_max("lengths"))).first()[0] or 0
    runs_df = find_repeated_prefixes(
        rank_suffixes(suffixes_df, max_prefix_length)
    ).union(duplicates_df.select("sequence", "sequence.start", F.size("symbols")))
    positions = explode(sequence("position", col("position") + col("length") - 1))
    removed_df = runs_df.select(
        f"sequence.{DOCUMENT_KEY_COLUMN}", positions.alias("line")
    )
    return removed_df.groupBy(DOCUMENT_KEY_COLUMN).agg(
        sort_array(collect_set("line")).alias("removed")
    )


def _hash_lines(docs: DataFrame, unit: Unit) -> DataFrame:
    """Return one row per line, containing only its document key, position and line id columns."""
    split_df = docs.select(document_key(), split("text", "\n").alias("lines"))
    lines_df = split_df.select(
        DOCUMENT_KEY_COLUMN, posexplode_outer("lines").alias("position", "line")
    ).where(isnotnull("line"))
    size = length("line") + 1 if unit == "characters" else lit(1)
    return lines_df.withColumns(
        dict(zip(_LINE_ID_COLUMNS, (xxhash64("line"), F.hash("line"), size)))
    ).drop("line")


def _find_candidate_segments(lines_df: DataFrame, min_run: int) -> DataFrame:
    """Return the location and line ids of each maximal segment of repeated lines that is at least `min_run` long."""
    repeated_df = lines_df.groupBy(*_LINE_ID_COLUMNS).count().where(col("count") > 1)
    sorted_lines = sort_array(
        collect_set(struct("position", struct(*_LINE_ID_COLUMNS).alias("symbol")))
    )
    grouped_df = (
        lookup_join(lines_df, repeated_df, _LINE_ID_COLUMNS, "left_semi")
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(sorted_lines.alias("lines"))
    )
    segments = let(
        col("lines.position"),
        lambda positions: _group_consecutive(col("lines"), positions),
    )
    segments_df = grouped_df.select(
        DOCUMENT_KEY_COLUMN, explode(segments).alias("stretch")
    ).select(
        struct(DOCUMENT_KEY_COLUMN, col("stretch")[0]["position"].alias("start")).alias(
            "sequence"
        ),
        col("stretch.symbol").alias("symbols"),
    )
    size = aggregate(
        "symbols", lit(0).cast("long"), lambda total, symbol: total + symbol["size"]
    )
    return segments_df.where(size >= min_run)


def _build_suffixes(segments_df: DataFrame, min_run: int) -> DataFrame:
    """Return one row per line, with the `lengths` of the minimal runs starting there and a `head` covering them.

    A run is minimal if dropping its first line, or its last, would make it shorter than `min_run`. Every line of
    a longer repeat belongs to a minimal run, so their union gives the maximal repeats. A minimal run has at most
    `min_run` lines, so a few rounds of prefix doubling are enough for repeats of any length.
    """
    lines_df = segments_df.select(
        "sequence", posexplode("symbols").alias("offset", "symbol")
    ).select(
        "sequence",
        (col("sequence.start") + col("offset")).alias("position"),
        "symbol",
        "symbol.size",
    )
    position_window = Window.partitionBy("sequence").orderBy("position")
    offsets_df = lines_df.withColumn(
        "begins", F.sum("size").over(position_window) - col("size")
    )
    run_window = (
        Window.partitionBy("sequence").orderBy("begins").rangeBetween(0, min_run - 1)
    )
    # Heads are compared only between adjacent suffix array entries, so a 64-bit hash per line is enough.
    line_hash = xxhash64("symbol")
    runs_df = offsets_df.withColumns(
        {
            "run": collect_list(line_hash).over(run_window),
            "reach": F.sum("size").over(run_window),
        }
    )

    runs_df = runs_df.withColumn(
        "next_run", coalesce(lead("run").over(position_window), array())
    )
    next_run_too_short = lead("reach", 1, 0).over(position_window) < min_run
    max_length = greatest(
        F.size("run"), F.size("next_run") + next_run_too_short.cast("int")
    )
    return runs_df.select(
        "sequence",
        "position",
        "symbol",
        F.slice(concat(array(line_hash), "next_run"), 1, max_length).alias("head"),
        when(col("reach") >= min_run, sequence(F.size("run"), max_length)).alias(
            "lengths"
        ),
    )


def _group_consecutive(items: Column, positions: Column) -> Column:
    """Group items into runs of consecutive positions."""
    return split_before(items, lambda i: positions[i] != positions[i - 1] + 1)

"""Corpus jobs that read from a directory of `documents`, `labels`, `benchmark` and `embeddings` Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_set,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillroll.llm import (
    bpe,
    decontamination,
    language,
    pii,
    secret_scan,
    sharding,
    simhash,
    top_k,
    toxicity,
)
from tillroll.llm.documents import is_held_out
from tillroll.llm.line_dedup import dedupe_lines
from tillroll.llm.pii_examples import generate_synthetic_examples
from tillroll.llm.spans import format_spans
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import output_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split each into a question and an answer."""
    return decontamination.split_questions_and_answers(
        read_corpus_table(spark, data_dir, "benchmark")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding those of held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item ids, and metrics for the leak sharing the most words."""
    docs = read_corpus_table(spark, data_dir)
    leaks = decontamination.find_leaks(docs, read_benchmark_items(spark, data_dir))
    top_leak = F.max(
        struct("shared_words", "question_overlap", "answer_overlap", "score")
    )
    item_ids = concat_ws(",", sort_array(collect_set("item_id")).cast("array<string>"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        item_ids.alias("items"), top_leak.alias("leak")
    )
    joined = lookup_join(
        docs.select("doc_id"), leaks_by_doc, "doc_id", match_nulls=True
    ).fillna({"items": ""})
    return joined.select(
        "doc_id", isnotnull("leak").alias("contaminated"), "items", "leak.*"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those identifiable by format alone."""
    model = pii.fit_pii_model(generate_synthetic_examples(spark))
    redacted = pii.redact_pii(read_corpus_table(spark, data_dir), model)
    return redacted.select(
        "doc_id",
        *_span_summary_columns(col("pii"), "certain", ("email", "ip", "card", "phone")),
    )


def corpus_shards(
    spark: SparkSession, data_dir: str, count: int = 64, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to `count` shards and return the slot and shard of each written document."""
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir), sharding.shard_names(count)
    )
    return sharding.write_shards(
        sharded, output_folder(spark, output_dir, "shards")
    ).select("doc_id", "slot", "shard")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed line count and ranges."""
    deduplicated = dedupe_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed_runs",
        lit(0).cast("long"),
        lambda acc, run: acc + run["end"] - run["start"],
    )
    ranges = array_join(
        transform("removed_runs", lambda run: concat_ws(":", run["start"], run["end"])),
        ",",
    )
    return deduplicated.select(
        "doc_id",
        "text",
        n_removed.alias("n_removed_lines"),
        ranges.alias("removed_runs"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    prediction = language.detect_language(
        spark, language.fit_language_model(docs.where(~is_held_out()))
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Quantize vectors to steps of 1/64 and find the top `k` inner products for each id divisible by `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 64).alias("vector")
    )
    return top_k.top_k_inner_products(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def tokenize(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each row and return `doc_id`, `n_tokens`, digests of the ids and the decoded text, and `token_ids`.

    The tokenizer defaults to `TOKENIZER_FILE` in the directory given by the TOKENIZER_DIR environment variable.
    """
    vocabulary = bpe.load_vocabulary(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenized = docs.select(
        "doc_id", bpe.encode_and_decode(docs.sparkSession, vocabulary).alias("coded")
    )
    token_ids = col("coded.token_ids")
    return tokenized.select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", token_ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return tokenize(read_corpus_table(spark, data_dir), tokenizer_path).drop(
        "token_ids"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count each document's credentials, treating `source` as the owner and `doc_id` as the repository."""
    scan = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir), "doc_id", "source"
    )
    secrets = col("secrets")
    return scan.select(
        "doc_id",
        *_span_summary_columns(secrets, "base", ("assign", "access", "hex")),
        *(
            _count_occurrences(secrets["verdict"], verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels of two thirds of the documents and score every document."""
    docs = read_corpus_table(spark, data_dir)
    score = toxicity.toxicity_score(
        spark, toxicity.fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def _span_summary_columns(
    spans: Column, flag_field: str, kinds: tuple[str, ...]
) -> list[Column]:
    """Return per-kind counts and a digest of the spans with `flag_field` set, plus the formatted list of all spans."""
    flagged = F.filter(spans, lambda span: span[flag_field])
    counts = [_count_occurrences(flagged["kind"], kind) for kind in kinds]
    return [
        *counts,
        sha2(format_spans(flagged), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _count_occurrences(values: Column, target: str) -> Column:
    return (
        size(F.filter(values, lambda value: value == target))
        .cast("long")
        .alias(f"n_{target}")
    )

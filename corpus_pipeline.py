"""From raw documents to token ids: drop toxic text, repeated lines, near-duplicates and leaked test items.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
including extra columns of any name. Texts are never truncated, null ids are valid and sort last,
and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from tillroll.llm import decontamination, jobs, line_dedup, simhash, toxicity
from tillroll.session import build_session
from tillroll.sources.scratch import output_folder, scratch_scope
from tillroll.sources.versions import VersionedFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`.

    Rows are scored independently, with null text treated as empty. Without usable labels, no rows are dropped.
    """
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_model(docs, jobs.read_training_labels(spark, sf_dir)),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs, and drop documents left blank as a result.

    `n_chars` is recomputed when the text changes. Duplicate rows and texts that were already null or blank are kept.
    """
    metadata = struct(
        *(
            lit(None).alias(name) if name == "text" else docs[f"`{name}`"]
            for name in docs.columns
        )
    )
    deduped_df = line_dedup.dedupe_lines(
        docs.select("doc_id", "text", metadata.alias("original"))
    )
    is_changed = size("removed_runs") > 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("original.n_chars"))
        )
    return (
        deduped_df.where(~is_changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_benchmark_items(spark, sf_dir)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return jobs.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    Checkpoints go to the shared scratch directory unless `stages_dir` is set. With `stages_dir`, a rerun on the same
    input directory resumes after the last completed stage. Use a new `stages_dir` if the input data has changed.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    source_path = sf_dir
    for name, stage in STAGES:
        checkpoint = VersionedFolder(spark, output_folder(spark, stages_dir, name))
        if not checkpoint.live or checkpoint.newest().batch != source_path:
            checkpoint.commit(
                stage(spark, docs, sf_dir).write.parquet, batch=source_path
            )
        source_path = checkpoint.path_of(checkpoint.newest())
        docs = spark.read.parquet(source_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line, then clean up its scratch tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder of documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    parser.add_argument(
        "--stages",
        help="folder that keeps each stage's result, so that a stopped run can go on",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or spark-defaults",
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    with scratch_scope(spark):
        run(spark, args.input, args.stages).write.parquet(args.output)


if __name__ == "__main__":
    main()

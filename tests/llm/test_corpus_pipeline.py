"""Test the pipeline on a corpus with one injected case per stage. The insult is synthetic."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.building import make_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tillroll.llm.__main__ import main
from tillroll.sources.scratch import materialize


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    base_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{generate_text(rng, 40)}{' blorg' * (i < 40)}\n{generate_text(rng, 40)}"
        for i in range(200)
    ]
    item = generate_text(rng, 30)
    injected_texts = {
        200: texts[50],
        201: f"{texts[51]}\nsomething new",
        202: texts[52].upper(),
        203: f"{generate_text(rng, 20)} {item} {generate_text(rng, 20)}",
        204: None,
        205: "",
        206: generate_text(rng, 40_000),
        None: "no id",
    }
    docs = make_documents_with_ids(
        [*enumerate(texts), (60, texts[60]), *injected_texts.items()]
    ).withColumn("n_chars", length("text"))
    tables = {
        "documents": with_conflicting_columns(docs).withColumns(
            {"removed_runs": lit(1), "original": lit(2)}
        ),
        "labels": make_df(
            "doc_id long, toxic int", [(i, int(i < 40)) for i in range(200)]
        ),
        "benchmark": make_df(
            "item_id long, text string",
            [(0, item), (1, generate_text(rng, 30)), (None, None)],
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus_dir), name)
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids[name] = sorted(
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .collect()
        )
        docs = filtered_df
    assert dropped_ids == {
        "toxicity": list(range(40)),
        "line_dedup": [200],
        "simhash_near_dedup": [60, 202, 205],
        "decontamination": [203],
    }
    assert docs.where("doc_id = 201").first() == (
        201,
        "something new",
        13,
        *CONFLICTING_COLUMNS,
        1,
        2,
    )
    token_counts = {
        row.doc_id: row.n_tokens
        for row in corpus_pipeline.tokenize(spark, docs, corpus_dir).collect()
    }
    assert len(token_counts) == 164 and (
        token_counts[201],
        token_counts[204],
        token_counts[None],
    ) == (2, 0, 2)


def test_pipeline_handles_empty_input(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    started_stages = []

    def run_pipeline(input_dir, *conditions):
        def make_stage(name, condition):
            return name, lambda _, docs, __: started_stages.append(name) or docs.where(
                condition
            )

        started_stages.clear()
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, "abc", conditions))
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, input_dir, f"{tmp_path}/stages"
            ).collect()
        )

    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline(
            corpus_dir,
            "doc_id < 9",
            "assert_true(doc_id < 5, 'stopped on purpose') IS NULL",
            "doc_id > 2",
        )
    conditions = "doc_id < 9", "doc_id < 5", "doc_id > 2"
    assert (run_pipeline(corpus_dir, *conditions), started_stages) == (
        [3, 4],
        ["b", "c"],
    )
    assert (run_pipeline(corpus_dir, *conditions), started_stages) == ([3, 4], [])
    make_documents_with_ids([(4, "another corpus")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (run_pipeline(str(tmp_path), *conditions), started_stages) == (
        [4],
        ["a", "b", "c"],
    )


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark, corpus_dir):
    # The invalid UTF-8 byte is intentional.
    invalid_df = make_documents_with_ids([(0, None)]).withColumn(
        "text", lit(b"ka \xff lo").cast("string")
    )
    valid_df = make_documents_with_ids([(0, "ka \ufffd lo")])
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_contaminated):
        assert (
            stage(spark, invalid_df, corpus_dir).count()
            == stage(spark, valid_df, corpus_dir).count()
        )
    assert (
        corpus_pipeline.tokenize(spark, invalid_df, "").first()
        == corpus_pipeline.tokenize(spark, valid_df, "").first()
    )


def test_cli_writes_job_output_and_lists_jobs(spark, corpus_dir, tmp_path, capsys):
    main(["benchmark_contamination", "--input", corpus_dir, "--output", str(tmp_path)])
    flags = spark.read.parquet(f"{tmp_path}/benchmark_contamination")
    assert [row.doc_id for row in flags.where("contaminated").collect()] == [203]
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out

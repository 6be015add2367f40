"""Test FTRL against the textbook algorithm, and both classifiers on held-out data. All insults are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.building import make_df
from tests.comparing import collect_tuples, sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    generate_text,
    make_documents_with_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.documents import is_held_out
from tillroll.llm.ftrl import (
    Ftrl,
    count_features,
    sample_examples,
    sampling_rates,
    sigmoid,
)
from tillroll.llm.language import fit_language_model, detect_language
from tillroll.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_score

LABELS_SCHEMA = "doc_id long, toxic int"
LANGUAGE_SYLLABLES = {
    "kk": "ka lo mi ne su ra",
    "ru": "жи ла но ст ве",
    "th": "th er on ing ka ne",
    "zh": "山 水 人 大 天",
}


def test_ftrl_matches_per_coordinate_update():
    rng, (alpha, beta, l1, l2) = np.random.default_rng(1), (0.5, 1.0, 0.8, 0.1)
    examples = rng.integers(0, 12, (40, 3))
    labels = rng.integers(0, 2, 40)
    z, n = [0.0] * 13, [0.0] * 13

    def weight(i):
        return (
            0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i]))
            / ((beta + math.sqrt(n[i])) / alpha + l2)
        )

    for row in np.random.default_rng(0).permutation(40):
        x = np.bincount([*examples[row], 12])
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x[i] for i in range(13)))) - labels[row]
        )
        for i, gradient in enumerate(error * x):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / alpha * weight(i)
            n[i] += gradient**2

    feature_counts = count_features(
        [(examples.ravel(), np.repeat(np.arange(40), 3))], 4, 40
    )
    model = Ftrl(alpha, beta, l1, l2, epochs=1).fit(
        feature_counts, labels[:, None], sigmoid
    )
    expected = {i: weight(i) for i in range(12) if weight(i)}
    assert 0 < len(expected) < 12
    assert dict(zip(model.features, model.weights[:, 0])) == pytest.approx(
        expected, abs=1e-5
    )


def test_sampling_caps_size_and_preserves_minority_class():
    labels = make_df(
        "doc_id long, label int",
        [(i, int(i < 10)) for i in range(2_000)] + [(3, 1)] * 500,
    )
    docs = make_documents_with_ids(
        [(i, str(i)) for i in range(2_000)] + [(3, f"variant {i}") for i in range(500)]
    )
    sample = collect_tuples(
        sample_examples(docs, labels, sampling_rates([1_990, 10], 100), 100)
    )
    assert sum(label for _, label in sample) == 10 and 40 < len(sample) <= 100


def test_toxicity_model_learns_words_and_skip_grams_across_shards():
    rng = random.Random(1)
    # The second insult differs from the non-toxic phrase only in word order.
    phrases = ["blorg", "you {} fool", "fool {} you", "", "", ""]
    texts = [
        f"{generate_text(rng, 30)} {phrases[i % 6].format(generate_text(rng, 1))} {generate_text(rng, 30)}"
        for i in range(1_500)
    ]
    labels = make_df(
        LABELS_SCHEMA,
        [(i, int(i % 6 < 2)) for i in range(1_200)]
        + [(None, 1), (1, None), (2, 7), (9_999, 1)],
    )
    model = fit_toxicity_model(
        with_conflicting_columns(make_documents(texts)),
        labels,
        max_training_rows=900,
        shard_bytes=100_000,
    )
    assert len(model.features) < 500

    held_out_rows = [
        *list(enumerate(texts))[1_200:],
        *((None, text) for text in [*EDGE_CASE_TEXTS, None]),
    ]
    clean_rows = [row for row in held_out_rows if row[0] is None or row[0] % 6 >= 2]
    toxic_suffix_row = (0, f"{generate_text(rng, 30_000)}{' blorg' * 120}")
    filtered_df = drop_toxic(
        with_conflicting_columns(
            make_documents_with_ids([*held_out_rows, toxic_suffix_row])
        ),
        model,
    )
    assert to_multiset(filtered_df) == to_multiset(
        with_conflicting_columns(make_documents_with_ids(clean_rows))
    )
    assert drop_toxic(make_documents([]), model).isEmpty()


def test_toxicity_model_generalizes_to_fewer_insults_per_document():
    rng = random.Random(3)
    insults = [f"blorg{i}" for i in range(30)]

    def make_text(num_insults):
        return " ".join(
            [
                generate_text(rng, 60),
                *(
                    f"{insult} {generate_text(rng, 5)}"
                    for insult in rng.sample(insults, num_insults)
                ),
            ]
        )

    labels = [(i, int(i % 5 == 0)) for i in range(1_000)]
    model = fit_toxicity_model(
        make_documents(make_text(4 * toxic) for _, toxic in labels),
        make_df(LABELS_SCHEMA, labels),
    )
    assert (
        drop_toxic(make_documents(make_text(2) for _ in range(200)), model).count()
        <= 10
    )
    assert (
        drop_toxic(make_documents(make_text(0) for _ in range(200)), model).count()
        == 200
    )


@pytest.mark.parametrize(
    "labels, least, most",
    [([], 0.5, 0.5), ([(0, 0), (1, 0)], 0, 0.5), ([(4, 1)], 0.5, 1)],
)
def test_toxicity_with_no_labels_or_one_class(spark, labels, least, most):
    docs = make_documents(EDGE_CASE_TEXTS)
    scores = docs.select(
        toxicity_score(spark, fit_toxicity_model(docs, make_df(LABELS_SCHEMA, labels)))
    )
    assert all(least <= score <= most for (score,) in collect_tuples(scores))


def test_language_model_trains_across_shards_and_handles_edge_cases(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, rng.randint(4, 40), LANGUAGE_SYLLABLES[lang]), lang)
        for i, lang in enumerate([*LANGUAGE_SYLLABLES] * 250)
    ]
    edge_case_rows = [
        (None, "ka lo", "xx"),
        (1, None, "xx"),
        (2, "ka lo", None),
        (2_000, "", "kk"),
        rows[0],
    ]
    schema = "doc_id long, text string, lang string"
    model = fit_language_model(
        with_conflicting_columns(make_df(schema, rows[:800] + edge_case_rows)),
        shard_bytes=40_000,
    )
    assert model.languages == list(LANGUAGE_SYLLABLES) and model.temperature != 1

    predictions = collect_tuples(
        make_df(schema, rows[800:]).select("lang", detect_language(spark, model))
    )
    assert all(
        pred["lang"] == lang and 0.5 < pred["score"] <= 1 for lang, pred in predictions
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"ka lo {generate_text(rng, 50_000, LANGUAGE_SYLLABLES['ru'])}",
    ]
    predictions = [
        pred
        for (pred,) in collect_tuples(
            make_documents(texts).select(detect_language(spark, model))
        )
    ]
    assert predictions[:4] == [{"lang": "und", "score": 0}] * 4
    assert {pred["lang"] for pred in predictions[4:]} <= set(
        LANGUAGE_SYLLABLES
    ) and predictions[-1]["lang"] == "ru"


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "ka lo", "kk")], ("kk", 1))]
)
def test_language_model_with_no_labels_or_one_class(spark, rows, expected):
    model = fit_language_model(make_df("doc_id long, text string, lang string", rows))
    assert (
        make_documents(["words"]).select(detect_language(spark, model)).first()[0]
        == expected
    )


def test_toxicity_job_precision_and_recall_on_held_out_data(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = jobs.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.75 * (
        true_positives + pairs.count((1, 0))
    ) and true_positives > 0.95 * (true_positives + pairs.count((0, 1)))


def test_language_job_accuracy_and_calibration_on_held_out_data(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = (
        jobs.document_languages(spark, sample_dir("sf0.01")).where("held_out").collect()
    )
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in rows])
    assert (
        accuracy > 0.99 and abs(np.mean([row.score for row in rows]) - accuracy) < 0.03
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    source_dir = sample_dir("sf0.001")
    for table, column, value in (("documents", "lang", "xx"), ("labels", "toxic", 1)):
        corrupted_label = when(is_held_out(), value).otherwise(col(column))
        jobs.read_corpus_table(spark, source_dir, table).withColumn(
            column, corrupted_label
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.toxicity_scores, jobs.document_languages):
        assert to_multiset(job(spark, str(tmp_path))) == to_multiset(
            job(spark, source_dir)
        )

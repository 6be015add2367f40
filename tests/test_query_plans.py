"""Tests for the physical plan properties needed to handle large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, lit, raise_error, when

from tests.building import configured, get_executed_plan
from tests.comparing import sample_dir
from tillroll.cli import BATCH_JOBS
from tillroll.operators.history import filter_after_first, latest_per_key
from tillroll.operators.joins import left_join_many
from tillroll.plans.catalog.candidates import build_catalog
from tillroll.plans.rebates.status import rebate_status_matrix
from tillroll.settings import EXAMPLE
from tillroll.sources.tables import read_table, read_tables


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with low AQE size thresholds and auto-broadcast disabled."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with configured(spark_conf):
        yield spark.range(0, 60_000, 1, 6).withColumn(
            "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
        )


def test_skew_join_optimization_applies_between_two_aggregations(skewed):
    counts_df = (
        filter_after_first(skewed, "key", ["id"], lit(True)).groupBy("key").count()
    )
    assert "skew=true" in get_executed_plan(counts_df)
    assert counts_df.collect() == [(0, 19_999)]


def test_skew_join_optimization_applies_to_right_side_of_left_join(spark, skewed):
    counts_df = left_join_many(spark.range(60_000).toDF("key"), skewed, "key").agg(
        count("*"), count("id")
    )
    assert "skew=true" in get_executed_plan(counts_df)
    assert counts_df.collect() == [(79_999, 60_000)]


def test_left_join_is_evaluated_lazily(spark, skewed):
    failing_df = skewed.where(raise_error("read too early").cast("boolean"))
    assert left_join_many(spark.range(100).toDF("key"), failing_df, "key").columns == [
        "key",
        "id",
    ]


def test_latest_per_key_uses_partial_aggregation_before_shuffle(skewed):
    plan = get_executed_plan(latest_per_key(skewed, "key", ["id"]))
    assert "partial_max" in plan and "Window" not in plan


def test_date_filters_are_pushed_down(spark):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        forecast_plan = get_executed_plan(
            BATCH_JOBS["weekday_forecast"](spark, sample_dir("sf0.001"))
        )
        rebates_df = read_table(spark, sample_dir("sf0.001"), "rebates")
        matrix_plan = get_executed_plan(
            rebate_status_matrix(rebates_df, as_of=EXAMPLE.as_of)
        )
    assert (
        "GreaterThanOrEqual(created_at,2025-10-02" in forecast_plan
        and "LessThan(created_at,2025-10-23" in forecast_plan
    )
    assert (
        "GreaterThanOrEqual(submission_date,2025-09-01), LessThan(submission_date,2025-10-01)"
        in matrix_plan
    )


def test_unused_attempt_fields_are_pruned_from_read_schema(spark):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            BATCH_JOBS["goal_burn_up"](spark, sample_dir("sf0.001"))
        )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<line_item_id:bigint,match_attempts:array<struct<matched_at:timestamp_ntz,reviewer_id:bigint>>>"
    ]


def test_build_catalog_uses_only_equi_joins_and_no_python_udfs(spark):
    table_names = (
        "scraped_products",
        "scrape_status",
        "vendor_products",
        "product_catalog",
    )
    plan = get_executed_plan(
        build_catalog(*read_tables(spark, sample_dir("sf0.001"), *table_names))
    )
    assert "Join" in plan and not re.search("NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        "build_catalog",
        "dedupe_vendor_feed",
        "catalog_candidate_outcomes",
        "dedupe_with_promotion",
    ],
)
def test_long_text_columns_are_not_range_partition_keys(spark, monkeypatch, job):
    plans = []

    def with_plan_capture(original_write):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return original_write(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    with configured(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    ):
        plans.append(get_executed_plan(BATCH_JOBS[job](spark, sample_dir("sf0.001"))))
    assert not re.search("rangepartitioning.*(description|url|line#)", "\n".join(plans))
    assert job == "dedupe_vendor_feed" or "EqualTo(status,Success)" in "\n".join(plans)

"""Streaming jobs over a data directory in which each streaming source is a subdirectory that receives new files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import date_or_today
from tillroll.settings import Settings
from tillroll.sources.tables import read_table
from tillroll.streaming import dashboards, sessions, worklists
from tillroll.streaming.batches import read_stream


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's entry point, its streaming source tables (`followed`) and its static tables."""

    start: Callable[..., StreamingQuery]
    followed: tuple[str, ...] = ("review_events",)
    static: tuple[str, ...] = ()


STREAM_JOBS = {
    job.start.__name__: job
    for job in (
        StreamJob(dashboards.live_productivity, static=("user_accounts",)),
        StreamJob(dashboards.stream_review_intake),
        StreamJob(dashboards.stream_rebate_status, followed=("rebates",)),
        StreamJob(worklists.stream_missed_matches),
        StreamJob(
            worklists.stream_ocr_gaps, static=("receipt_lines", "rebate_products")
        ),
        StreamJob(
            worklists.stream_unqueued_lines, followed=("receipt_lines", "review_events")
        ),
        StreamJob(sessions.stream_review_sessions),
    )
}


def start_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job that writes to `<output_dir>/<name>`, or a monthly subdirectory for `live_productivity`."""
    if not settings.output_dir:
        raise ValueError("A streaming job needs an output folder to resume from")
    job = STREAM_JOBS[name]
    target = f"{settings.output_dir}/{name}"
    options = {}
    if job.start is dashboards.live_productivity:
        month = date_or_today(spark, settings.as_of)
        target = f"{target}/{month:%Y-%m}"
        options = {
            "roster": settings.roster,
            "month": month,
            "daily_goal": settings.daily_goal,
        }
    elif job.start is worklists.stream_ocr_gaps:
        options = {"line_item_url_base": settings.line_item_url_base}
    streams = [
        read_stream(spark, f"{data_dir}/{table}.parquet", table)
        for table in job.followed
    ]
    static_tables = [read_table(spark, data_dir, table) for table in job.static]
    return job.start(*streams, *static_tables, target, interval=interval, **options)

"""The command line of the corpus jobs: `python -m tillroll.llm JOB --input FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillroll.llm import jobs
from tillroll.session import build_session
from tillroll.sources.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.document_languages,
        jobs.deduplicated_lines,
        jobs.near_duplicates,
        jobs.benchmark_contamination,
        jobs.personal_data,
        jobs.leaked_secrets,
        jobs.token_digests,
        jobs.corpus_shards,
        jobs.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet to `<output>/<job>`, which must not already exist."""
    parser = argparse.ArgumentParser(
        prog="python -m tillroll.llm",
        epilog="\n".join(f"{name:25}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--input", required=True, help="folder of the <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or spark-defaults",
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = JOBS[args.job]
    job_kwargs = {"output_dir": args.output} if job is jobs.corpus_shards else {}
    with scratch_scope(spark):
        job(spark, args.input, **job_kwargs).write.parquet(f"{args.output}/{args.job}")


if __name__ == "__main__":
    main()

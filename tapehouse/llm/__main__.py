"""Apply one corpus operator to the tables of a data folder and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from tapehouse.llm import jobs
from tapehouse.session import build_session
from tapehouse.sinks.tables import write_table
from tapehouse.workspace import scratch_space

JOBS = (
    jobs.token_digests,
    jobs.chat_trees,
    jobs.quality_scores,
    jobs.personal_data_report,
    jobs.benchmark_contamination,
    jobs.url_verdicts,
    jobs.near_duplicate_classes,
    jobs.toxicity_scores,
    jobs.license_report,
    jobs.embedding_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tapehouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=summary)
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument(
            "out_dir", help="the result is stored here under the job's name"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job = args.job
    spark = build_session(f"tapehouse {args.job.__name__}")
    with scratch_space(spark):
        write_table(job(spark, args.data_dir), args.out_dir, job.__name__).show()


if __name__ == "__main__":
    main()

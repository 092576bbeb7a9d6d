"""Run one of the ready-made corpus jobs over a data folder and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from swipeguard.llm.queries import JOBS
from swipeguard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m swipeguard.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    job_parsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = job_parsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet or embeddings.parquet",
        )
        job_parser.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(args.master), args.data
    ).write.parquet(args.save)


if __name__ == "__main__":
    main()

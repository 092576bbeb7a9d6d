"""Run jobs and SQL over a data folder, or services on live topics."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from swipeguard.operators.consumers import ServiceGroups
from swipeguard.operators.reports import standard_reports
from swipeguard.plans.catalog import jobs
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy, Signal
from swipeguard.session import build_session
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.database import Database
from swipeguard.sources.datasets import StoredEvents, read_stored
from swipeguard.sources.topics import open_topics
from swipeguard.streaming.correlation import get_overdue_transactions
from swipeguard.streaming.deployment import Deployment
from swipeguard.streaming.runtime import Progress

JOBS = jobs()
SERVICES = {
    name: method
    for name, method in vars(Deployment).items()
    if inspect.isfunction(method) and name[0] != "_"
}


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def policy_file(path: str) -> RiskPolicy:
    """Load a ``RiskPolicy`` from a JSON file whose fields override the defaults."""
    config = json_file(path)
    return RiskPolicy(
        **config
        | {
            "extra_signals": tuple(
                Signal(**entry) for entry in config.get("extra_signals", ())
            )
        }
    )


_OPTION_PARSERS = {
    "str": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": instant,
    "RiskPolicy": policy_file,
}


def _job_options(job_name: str) -> list[inspect.Parameter]:
    return list(inspect.signature(JOBS[job_name]).parameters.values())[2:]


def _add_save_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing its start",
    )


def _add_io_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder with the stored tables")
    source_group.add_argument(
        "--database",
        type=json_file,
        help="JSON file with a JDBC url and its properties",
    )
    _add_save_argument(parser)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="swipeguard", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the jobs and services")

    job_parsers = commands.add_parser("run", help="run a job").add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        job_parser = job_parsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        _add_save_argument(job_parser)
        for option in _job_options(name):
            option_type = _OPTION_PARSERS[option.annotation.removesuffix(" | None")]
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=option_type,
                default=option.default,
            )

    sql = commands.add_parser(
        "sql", help="query the stored tables as transactions, risk_scores and alerts"
    )
    sql.add_argument("statement")
    _add_io_arguments(sql)
    _add_io_arguments(
        commands.add_parser(
            "reports", help="show row counts, critical alerts and audit rows"
        )
    )

    overdue = commands.add_parser(
        "overdue", help="list the transactions that `serve outcomes` owes an answer"
    )
    overdue.add_argument(
        "--progress", required=True, help="that service's folder for offsets and state"
    )
    _add_save_argument(overdue)

    serve = commands.add_parser("serve", help="run a streaming service")
    serve.add_argument("service", choices=SERVICES)
    serve.add_argument(
        "--source",
        required=True,
        help="kafka://host:port[,host:port], or a folder of messages",
    )
    serve.add_argument(
        "--destination",
        help="where to publish, in the same form; the source by default",
    )
    serve.add_argument(
        "--store", required=True, help="folder for tables and rejected messages"
    )
    serve.add_argument("--progress", required=True, help="folder for offsets and state")
    serve.add_argument(
        "--interval",
        help="time between batches, such as '5 seconds'; without it, drain and stop",
    )
    serve.add_argument(
        "--kafka",
        type=json_file,
        default={},
        help="JSON file with further fields of KafkaTopics",
    )
    serve.add_argument(
        "--policy",
        type=policy_file,
        default=DEFAULT_RISK_POLICY,
        help="JSON file with rule settings",
    )
    serve.add_argument(
        "--since", type=instant, help="skip messages appended before this time"
    )
    serve.add_argument(
        "--known-devices",
        help="scoring: Parquet table of home devices for the first start",
    )
    serve.add_argument(
        "--database",
        type=json_file,
        help="persistence: JSON file with a JDBC url and its properties",
    )
    serve.add_argument(
        "--from-end",
        action="store_true",
        help="on the first start, skip all messages so far",
    )
    serve.add_argument(
        "--alert-partitions",
        type=int,
        default=1,
        help="outcomes, outages: partitions to wait for",
    )
    serve.add_argument(
        "--commits", help="takeover: Parquet table of the consumer groups' commits"
    )
    serve.add_argument(
        "--groups",
        type=json_file,
        default={},
        help="takeover: JSON file with fields of ServiceGroups",
    )
    return parser


def _run_service(spark: SparkSession, args: argparse.Namespace) -> None:
    source = open_topics(spark, args.source, **args.kafka)
    deployment = Deployment(
        source=source.from_end(args.progress) if args.from_end else source,
        destination=open_topics(spark, args.destination or args.source, **args.kafka),
        store=DataFolder(spark, args.store),
        progress=Progress(args.progress, args.interval),
        policy=args.policy,
        since=args.since,
        known_devices=(
            spark.read.parquet(args.known_devices) if args.known_devices else None
        ),
        database=Database(spark, **args.database) if args.database else None,
        commits=spark.read.parquet(args.commits) if args.commits else None,
        groups=ServiceGroups(**args.groups),
        alert_partitions=args.alert_partitions,
    )
    started = SERVICES[args.service](deployment)
    queries = started if isinstance(started, list) else [started]
    try:
        # Poll each query in turn so that a failure in any of them terminates the process.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _load_stored_events(spark: SparkSession, args: argparse.Namespace) -> StoredEvents:
    return (
        Database(spark, **args.database).read_stored()
        if args.database
        else read_stored(spark, args.data)
    )


def _save_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(25, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for command, functions in (("run", JOBS), ("serve", SERVICES)):
            for name, function in functions.items():
                print(f"{command:6}{name:33}{inspect.getdoc(function).splitlines()[0]}")
        return

    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "run":
        options = {
            option.name: getattr(args, option.name) for option in _job_options(args.job)
        }
        _save_or_show(JOBS[args.job](spark, args.data, **options), args.save)
    elif args.command == "sql":
        _load_stored_events(spark, args).register_views()
        _save_or_show(spark.sql(args.statement), args.save)
    elif args.command == "reports":
        _save_or_show(standard_reports(_load_stored_events(spark, args)), args.save)
    elif args.command == "overdue":
        _save_or_show(
            get_overdue_transactions(spark, Progress(args.progress)), args.save
        )
    else:
        _run_service(spark, args)

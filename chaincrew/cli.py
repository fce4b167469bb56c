"""The command line: list the jobs, run one, load a season, or bucket the tables."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from chaincrew.jobs import JOBS, JOBS_BY_TOPIC, Job
from chaincrew.plans.loading.bucketed import load_bucketed_tables
from chaincrew.plans.loading.provider_files import deliver_season, load_season
from chaincrew.plans.loading.raw import SEASONAL_TABLES
from chaincrew.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chaincrew", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs and their options").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job and show or save its result"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="for example seasons=[2023]"
    )
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--out", help="folder for the charts, tables or models that the job writes"
    )
    run_parser.add_argument(
        "--save", help="new folder in which to save the result as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="replace one season of a stored table"
    )
    ingest_parser.set_defaults(command=_run_ingest)
    ingest_parser.add_argument("dataset", choices=SEASONAL_TABLES)
    ingest_parser.add_argument("season", type=int)
    ingest_parser.add_argument(
        "source", help="Parquet file or folder with the season's rows"
    )
    ingest_parser.add_argument("--out", required=True, help="folder of stored tables")
    ingest_parser.add_argument(
        "--publish", action="store_true", help="republish the charts that read it"
    )

    bucket_parser = subparsers.add_parser(
        "bucket", help="copy the inputs into bucketed catalog tables"
    )
    bucket_parser.set_defaults(command=_run_bucketing)
    bucket_parser.add_argument(
        "database", help="existing database of the session's catalog"
    )
    bucket_parser.add_argument("buckets", type=int)
    bucket_parser.add_argument("--data", required=True, help="folder of input tables")
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(f"\n{topic.upper()}")
        for name, job in jobs.items():
            options = " ".join(f"[{option}]" for option in _get_job_options(job))
            print(f"  {name} {options}".rstrip())
            print(f"      {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = dict(map(_parse_option, arguments.options))
    if arguments.out:
        options["out_dir"] = arguments.out
    valid_options = _get_job_options(job)
    if unknown_options := sorted(set(options) - set(valid_options)):
        choices = ", ".join(valid_options) or "none"
        raise ValueError(
            f"{arguments.job} has no option {unknown_options[0]}; its options: {choices}"
        )
    result_df = job(start_session(arguments.master), arguments.data, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows)


def _run_ingest(arguments: argparse.Namespace) -> None:
    spark = start_session(arguments.master)
    dataset = arguments.dataset
    season = arguments.season
    if arguments.publish:
        published_df = deliver_season(
            spark, arguments.source, dataset, season, arguments.out
        )
        print(f"Republished {published_df.count()} records for {season}")
    else:
        stored_df = load_season(spark, arguments.source, dataset, season, arguments.out)
        n_rows = stored_df.filter(stored_df["season"] == season).count()
        print(f"{dataset} now has {n_rows} rows for {season}")


def _run_bucketing(arguments: argparse.Namespace) -> None:
    spark = start_session(arguments.master)
    source = load_bucketed_tables(
        spark, arguments.data, arguments.database, arguments.buckets
    )
    print(f"Run jobs with --data {source}")


def _get_job_options(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value

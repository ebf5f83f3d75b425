"""Command-line interface: `staffweave integrate`, `staffweave superseded`, `staffweave run` and `staffweave jobs`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from staffweave import runner
from staffweave.jobs.catalog import all_jobs
from staffweave.runner import ExitCode
from staffweave.session import build_session
from staffweave.settings import Settings
from staffweave.storage import OutputFolder, discard_intermediates


def main(argv: Sequence[str] | None = None) -> int:
    try:
        options = _build_parser().parse_args(argv)
    except SystemExit as exc:
        # argparse exits with code 2 on a usage error, which a scheduler would mistake for a failed quality gate.
        return ExitCode.FAILURE if exc.code else ExitCode.SUCCESS
    handlers = [
        logging.StreamHandler(sys.stderr),
        *([logging.FileHandler(options.log)] if options.log else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("staffweave").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staffweave", description="Merge the personnel records of two companies."
    )
    parser.add_argument(
        "--log", metavar="FILE", help="also append the log to this file"
    )
    subparsers = parser.add_subparsers(required=True)

    integrate = subparsers.add_parser(
        "integrate",
        help="run the integration; exits 2 at a closed gate, 3 without input",
    )
    integrate.add_argument("settings", help="a YAML file like examples/settings.yaml")
    integrate.set_defaults(command=_run_integration)

    superseded = subparsers.add_parser(
        "superseded", help="list the outputs that later runs have replaced"
    )
    superseded.add_argument("settings", help="the settings of those runs")
    superseded.set_defaults(command=_list_superseded)

    run = subparsers.add_parser("run", help="run one job on a folder of source tables")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--tables", required=True, help="the folder of source tables")
    run.add_argument(
        "--out",
        help="write the result and other outputs here instead of showing the first rows",
    )
    run.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    spark = build_session()
    try:
        yield spark
    finally:
        discard_intermediates(spark)


def _run_integration(options: argparse.Namespace) -> int:
    with _spark_session() as spark:
        return runner.run(spark, options.settings)


def _list_superseded(options: argparse.Namespace) -> int:
    for path in runner.build_run_folders(
        build_session(), Settings.load(options.settings)
    ).superseded():
        print(path)
    return ExitCode.SUCCESS


def _run_job(options: argparse.Namespace) -> int:
    job = all_jobs()[options.job]
    job_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    with _spark_session() as spark:
        result = job(spark, options.tables, **job_kwargs)
        if options.out:
            OutputFolder(spark, options.out).write_table("result", result)
        else:
            result.show(truncate=False)
    return ExitCode.SUCCESS


def _list_jobs(_options: argparse.Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")
    return ExitCode.SUCCESS

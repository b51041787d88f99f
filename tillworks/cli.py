"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tillworks import plans, streaming
from tillworks.session import build_session
from tillworks.streaming.runner import StreamSetup

JOBS = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

OPTION_HELP = {
    "data_dir": "the shop's tables: a folder of <table>.parquet, or an earlier job's output",
    "output_dir": "where the job publishes",
    "later_dir": "the later snapshot, to compare with the one in the data folder",
    "requests_dir": "take the request logs from here instead of the data folder",
    "csv_dir": "take the uploads from the *.csv files here instead of the data folder",
    "source_dir": "the folder in which new files arrive",
    "progress_dir": "where the stream records which files it has read",
    "every_seconds": "keep running and look for files this often, instead of stopping when done",
    "files_per_batch": "read at most this many files in one batch",
    "csv_files": "the source folder holds *.csv uploads rather than Parquet",
    "name": "search for this name term instead of the logged ones",
    "category": "search for this category term instead of the logged ones",
    "email": "only this customer",
    "table": "the name of the table",
    "url": "the database's JDBC address, if not the one in the settings",
    "owner_takes_rest": "give the owner all that the courier leaves",
    "within_seconds": "the longest gap between a request and its repeat",
    "relearn": "learn again although the output holds a saved model",
    "held_out_days": "how many of the last days to test on; 0 learns from all",
    "estimated_days": "how many of the last days to estimate",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillworks", description="Spark jobs for an online shop."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="where to run; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if name in plans.__all__:
            subparser.add_argument(
                "--result-dir",
                help="also write the job's result to this new folder, as Parquet",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code, which is 0 only if all outputs were published."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    master = options.pop("master")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = spark or build_session(master, spark_conf)
    try:
        (_run_batch if name in plans.__all__ else _run_stream)(
            spark, JOBS[name], **options
        )
    except Exception:
        logging.getLogger(__name__).exception("%s failed", name)
        return 1
    return 0


def _run_batch(
    spark: SparkSession, job: Callable, result_dir: str | None, **options: object
) -> None:
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def _run_stream(spark: SparkSession, job: Callable, **options: object) -> None:
    setup = StreamSetup(
        **{field.name: options.pop(field.name) for field in fields(StreamSetup)}
    )
    job(spark, setup, **options).awaitTermination()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding ``spark`` and expanding ``setup`` into the ``StreamSetup`` fields."""
    job_params = dict(inspect.signature(job).parameters)
    del job_params["spark"]
    setup_params = (
        inspect.signature(StreamSetup).parameters
        if job_params.pop("setup", None)
        else {}
    )
    return [*setup_params.values(), *job_params.values()]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=OPTION_HELP[parameter.name])
    else:
        # Require output_dir because CLI users could not locate results written to a scratch directory.
        required = (
            parameter.default is parameter.empty or parameter.name == "output_dir"
        )
        default = None if required else parameter.default
        parser.add_argument(
            flag,
            type=arg_type,
            required=required,
            default=default,
            help=OPTION_HELP[parameter.name],
        )

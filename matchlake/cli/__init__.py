"""Command-line interface with one subcommand per job, each taking its inputs, destinations and a run time."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from matchlake.cli.commands import COMMANDS
from matchlake.cli.options import OPTIONS, Run
from matchlake.scratch import scratch_scope
from matchlake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="matchlake", description="Ingest, serve and analyse match telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in COMMANDS.items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        if inspect.signature(job).return_annotation is DataFrame:
            options = [*options, "--report"]
        for option in [*options, "--keep-work"]:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or write its result. Intermediate tables are removed unless --keep-work is set."""
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("matchlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with nullcontext() if options.keep_work else scratch_scope(spark):
        result = options.job(Run(spark, options))
        if isinstance(result, DataFrame) and options.report:
            result.write.parquet(options.report)
        elif isinstance(result, DataFrame):
            result.show(truncate=40)
        elif result is not None:
            print(json.dumps(result))

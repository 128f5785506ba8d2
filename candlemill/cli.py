"""Command-line interface. Each job is a subcommand, with its keyword-only parameters exposed as flags."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from candlemill import files
from candlemill.errors import CandlemillError
from candlemill.functions.times import utc_now
from candlemill.plans import (
    cleaning,
    daily_bars,
    daily_run,
    database,
    datasets,
    features,
    forecast_reports,
    ingest,
    lookups,
    monitoring,
    quality,
    releases,
    scoring,
    training,
    upkeep,
    weekly_run,
)
from candlemill.session import build_session
from candlemill.settings import Settings
from candlemill.streaming import bars as bar_streams
from candlemill.streaming import features as feature_streams
from candlemill.streaming import monitoring as monitoring_streams
from candlemill.workspace import Workspace

Job = Callable[..., DataFrame]

_JOB_MODULES = [
    *(
        daily_run,
        weekly_run,
        releases,
        ingest,
        daily_bars,
        database,
        quality,
        cleaning,
        lookups,
        features,
        datasets,
    ),
    *(
        training,
        scoring,
        forecast_reports,
        monitoring,
        bar_streams,
        feature_streams,
        monitoring_streams,
        upkeep,
    ),
]


def discover_jobs() -> dict[str, Job]:
    """Return the functions in the job modules whose first parameters are ``(spark, data)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse",
        required=True,
        help="folder that jobs write their tables and models to",
    )
    common.add_argument(
        "--source", help="read-only folder with tables as <name>.parquet"
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the moment taken as now, in UTC",
    )
    common.add_argument("--tickers", nargs="+", help="work on these tickers only")
    common.add_argument("--config", help="JSON file with settings")
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    common.add_argument(
        "--output", help="new folder to save the job's result in, as Parquet"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )

    parser = argparse.ArgumentParser(
        prog="candlemill", description="Price bars, features and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[common], help=doc.partition("\n")[0], description=doc
        )
        for option in _get_job_options(job):
            _add_flag(subparser, option, get_type_hints(job)[option.name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    job = discover_jobs()[args.job]
    try:
        settings = (
            Settings.from_json(files.read_text(spark, args.config))
            if args.config
            else Settings()
        )
        workspace = Workspace(
            spark,
            args.warehouse,
            args.source,
            args.run_time or utc_now(),
            args.tickers,
            settings,
        )
        result = job(
            spark,
            workspace,
            **{
                option.name: getattr(args, option.name)
                for option in _get_job_options(job)
            },
        )
    except CandlemillError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    result.show(args.show, truncate=False)
    return 0


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_flag(
    parser: argparse.ArgumentParser, option: inspect.Parameter, type_hint: type
) -> None:
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(type_hint) is Literal:
        kwargs = {"choices": get_args(type_hint)}
    elif get_origin(type_hint) is Sequence:
        kwargs = {"type": get_args(type_hint)[0], "nargs": "+"}
    else:
        kwargs = {"type": (get_args(type_hint) or [type_hint])[0]}
    if option.default is option.empty:
        kwargs["required"] = True
    elif option.default is not None:
        kwargs |= {"default": option.default, "help": "default: %(default)s"}
    parser.add_argument("--" + option.name.replace("_", "-"), **kwargs)

"""Command-line interface for running any report or job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from playtally.catalog import FOLLOW_UP_JOBS, JOBS
from playtally.session import build_session
from playtally.sources.tables import FORMATS, write_rows
from playtally.streaming.runner import TriggerConfig

_COMMANDS = JOBS | FOLLOW_UP_JOBS


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    name, default = option.name, option.default
    flag = f"--{name.replace('_', '-')}"
    if option.annotation in (date, date | None):
        required = default is option.empty
        subparser.add_argument(
            flag,
            type=date.fromisoformat,
            default=default,
            required=required,
            metavar="YYYY-MM-DD",
        )
    elif option.annotation == datetime | None:
        subparser.add_argument(
            flag, type=datetime.fromisoformat, metavar="YYYY-MM-DDTHH:MM:SS"
        )
    elif default is option.empty:
        subparser.add_argument(flag, type=option.annotation, required=True)
    elif isinstance(default, TriggerConfig):
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files per micro-batch"
        )
        subparser.add_argument(
            "--every",
            help="keep running, with a micro-batch at this interval, e.g. '5 minutes'",
        )
    elif isinstance(default, bool):
        subparser.add_argument(flag, action="store_true")
    elif isinstance(default, Mapping):
        subparser.add_argument(
            flag,
            type=json.loads,
            default=default,
            help=f"default: '{json.dumps(default)}'",
        )
    else:
        choices = FORMATS if name == "file_format" else None
        subparser.add_argument(
            flag,
            type=type(default),
            default=default,
            choices=choices,
            help=f"default: {default}",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword-only parameters."""
    parser = argparse.ArgumentParser(
        prog="playtally", description="Analytics for free-to-play game telemetry."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "output_dir", help="folder for the tables that the job writes"
            )
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--show", type=int, default=100, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder instead",
        )
        subparser.add_argument("--save-format", choices=FORMATS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`, and print or save its result."""
    args = vars(build_parser().parse_args(argv))
    job_name, num_rows, save_dir, save_format = map(
        args.pop, ("job", "show", "save", "save_format")
    )
    if "every" in args:
        args["pace"] = TriggerConfig(args.pop("files_per_batch"), args.pop("every"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        result = _COMMANDS[job_name](build_session(), args.pop("data_dir"), **args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"playtally {job_name}: {error}") from error
    if save_dir:
        write_rows(result, save_dir, save_format, mode="error")
    else:
        result.orderBy(*result.columns).show(num_rows, truncate=60)

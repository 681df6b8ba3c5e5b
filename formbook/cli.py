"""Command-line interface: ``python -m formbook JOB --data-dir FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Literal, get_args, get_origin

from formbook.catalog import COMMANDS
from formbook.session import build_session
from formbook.sources.scratch import scratch_scope

PREVIEW_ROWS = 20


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="formbook", description="Run one formbook job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--result", help="new folder for the result; default: show a preview"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _spark, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.name == "data_dir":
            parser.add_argument(
                option, required=True, help="folder of the landed tables"
            )
        elif parameter.name == "output_dir":
            parser.add_argument(
                option, required=True, help="folder for tables, models and reports"
            )
        elif parameter.name == "run_date":
            today = datetime.now(UTC).date()
            parser.add_argument(
                option, type=date.fromisoformat, default=today, help="default: today"
            )
        else:
            default = parameter.default
            type_options = _argparse_type_options(parameter.annotation)
            parser.add_argument(
                option, default=default, help=f"default: {default}", **type_options
            )


def _argparse_type_options(annotation: object) -> dict:
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    value_type = (get_args(annotation) or [annotation])[0]
    return {"type": date.fromisoformat if value_type is date else value_type}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run the named job and save or preview its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)

    spark = build_session()
    with scratch_scope(spark):
        result = job(spark, **options)
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show(PREVIEW_ROWS)

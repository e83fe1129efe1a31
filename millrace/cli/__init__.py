"""Command-line interface: ``millrace FLOW JOB --option value``.

A job is a function that takes a SparkSession and keyword-only arguments. Its name, docstring and
annotated arguments define the subcommand, help text and options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import SparkSession

from millrace.cli import audit, fraud, orders, traffic, tuning
from millrace.session import build_session

FLOWS = {
    "audit": audit,
    "fraud": fraud,
    "orders": orders,
    "traffic": traffic,
    "tuning": tuning,
}

_TYPE_PARSERS = {datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Mapping[str, ModuleType] = FLOWS,
) -> None:
    """Run the selected job, creating a SparkSession if none is provided."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    command = options.pop("command")
    if spark is not None:
        job(spark, **options)
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    with build_session(command) as session:
        job(session, **options)


def build_parser(modules: Mapping[str, ModuleType] = FLOWS) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in each flow."""
    parser = argparse.ArgumentParser(prog="millrace")
    flow_subparsers = parser.add_subparsers(required=True, metavar="FLOW")
    for name, module in modules.items():
        flow_parser = flow_subparsers.add_parser(
            name, help=module.__doc__, description=module.__doc__
        )
        job_subparsers = flow_parser.add_subparsers(required=True, metavar="JOB")
        for job in module.JOBS:
            summary = inspect.getdoc(job)
            job_parser = job_subparsers.add_parser(
                _to_kebab_case(job.__name__), help=summary, description=summary
            )
            job_parser.set_defaults(job=job, command=job_parser.prog)
            _add_options(job_parser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        declared_type, help_text = get_args(parameter.annotation)
        option_type, *_ = get_args(declared_type) or [declared_type]
        if option_type is bool:
            parser.add_argument(
                f"--{_to_kebab_case(name)}", action="store_true", help=help_text
            )
        else:
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                type=_TYPE_PARSERS.get(option_type, option_type),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=help_text,
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

"""CLI entry point: ``python -m starsift <job> --data-dir ...`` runs one job and prints or saves its result."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from starsift.plans import (
    benchmark,
    catalogue,
    charts,
    clustering,
    evaluation,
    ingest,
    recommendation,
    serving,
    similarity,
    stored_models,
    tables,
    text,
    updates,
)
from starsift.reporting import logger
from starsift.session import build_session
from starsift.sources.tables import write_parquet
from starsift.streaming import jobs as streaming

_JOB_MODULES = (
    ingest,
    tables,
    updates,
    catalogue,
    charts,
    text,
    similarity,
    benchmark,
    clustering,
    recommendation,
    evaluation,
    serving,
    stored_models,
    streaming,
)


def find_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take a ``spark`` session and return a DataFrame."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                hints = typing.get_type_hints(function)
                if "spark" in hints and hints["return"] is DataFrame:
                    jobs[name] = function
    return jobs


def _argparse_kwargs(hint: object) -> dict[str, object]:
    """Map a parameter's type hint to ``add_argument`` keyword arguments."""
    if typing.get_origin(hint) in (UnionType, typing.Union):
        (hint,) = set(typing.get_args(hint)) - {NoneType}
    if typing.get_origin(hint) is Sequence:
        return {"type": typing.get_args(hint)[0], "nargs": "+"}
    return (
        {"action": argparse.BooleanOptionalAction} if hint is bool else {"type": hint}
    )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help="required" if required else "default: %(default)s",
                **_argparse_kwargs(hints[parameter.name]),
            )
        subparser.add_argument(
            "--result-dir",
            help="also store the returned rows as Parquet under this folder",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: %(default)s)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    args = vars(build_parser(modules).parse_args(argv))
    job, result_dir, n_rows_to_show = (
        args.pop(name) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    result = job(build_session(), **args)
    if result_dir:
        result = write_parquet(result, result_dir, f"{job.__name__}_result")
    result.show(n_rows_to_show, truncate=40)


if __name__ == "__main__":
    main()

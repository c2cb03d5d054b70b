"""Command-line interface: ``python -m quarterbook JOB DATA_DIR [options]``.

Each ``run_<job>(spark, data_dir, ...)`` function in the job packages becomes a subcommand, and its
remaining parameters become that subcommand's options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

import quarterbook
from quarterbook.errors import QuarterbookError
from quarterbook.session import build_session
from quarterbook.sinks.folders import publish_parquet
from quarterbook.storage.files import Location

log = logging.getLogger(__name__)

_JOB_PACKAGES = ("plans", "reports", "audits", "models", "streaming")


def find_jobs(
    packages: Sequence[str] = _JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover the job functions in the given subpackages and return them keyed by job name."""
    jobs = {}
    for package_name in packages:
        package = importlib.import_module(f"quarterbook.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_"):
                    jobs[name.removeprefix("run_")] = member
    return jobs


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        default = parameter.default
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            type=type(default) if isinstance(default, int | float) else str,
            nargs="+" if isinstance(default, tuple) else None,
            help=None if default is None else "default: %(default)s",
        )


def _parser(packages: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quarterbook", description=quarterbook.__doc__
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder of input tables, or a warehouse"
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _JOB_PACKAGES
) -> int:
    """Run one job, print the first rows of its result and return the exit status."""
    options = vars(_parser(packages).parse_args(argv))
    job, output_path, rows_to_show = (
        options.pop(name) for name in ("job", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(quarterbook.__name__).setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, **options)
        if output_path:
            result = publish_parquet(result, Location(spark, output_path))
    except (QuarterbookError, ValueError) as error:
        log.error("%s", error)
        return 1
    if rows_to_show:
        result.show(rows_to_show, truncate=60)
    return 0

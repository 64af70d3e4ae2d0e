"""Command-line interface: ``python -m martwright <job> <source folder> [options]``.

Every public function in a package's ``queries`` module is a job. Its parameters after the session and source
directory become CLI options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from martwright.session import get_session
from martwright.sources.reader import SourceError

JobRegistry = dict[str, Callable[..., DataFrame]]

_PACKAGES = "plans sources marts publishing quality reports incremental streaming network learning".split()

# argparse settings by parameter annotation. Any other type is parsed as a string.
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM:SS"},
    Sequence[str]: {"nargs": "+"},
}
_OPTION_HELP = {
    "output_dir": "where to store tables; if optional and left out, a new folder under spark.checkpoint.dir",
    "warehouse_dir": "read the marts stored here instead of deriving them from the exports",
    "changes_dir": "the folder of rows added to the exports since the last run",
    "publish_dir": "where other tools read the tables; if optional and left out, a new folder",
    "ids_per_range": "how many record ids are stored together; by default it follows from the first load",
    "as_of": "the day on which the books are closed",
    "cutoff": "learn from what was known before this day",
    "run_at": "when the project table was exported",
    "force": "also rebuild the tables that are up to date",
    "retrain": "train and store a new model instead of using the stored one",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "formats": "the date patterns to try, in order",
    "min_hours": "the hours on a project that link a consultant to it",
}


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the module's public functions whose first parameter is ``spark``, keyed by name."""
    functions = inspect.getmembers(
        module,
        lambda obj: inspect.isfunction(obj) and obj.__module__ == module.__name__,
    )
    public_functions = {
        name: job for name, job in functions if not name.startswith("_")
    }
    return {
        name: job
        for name, job in public_functions.items()
        if list(inspect.signature(job).parameters)[:1] == ["spark"]
    }


def discover_jobs() -> JobRegistry:
    """Return all jobs that run on the firm's exports, by name. Each takes a session and source directory first."""
    modules = [import_module(f"martwright.{package}.queries") for package in _PACKAGES]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    required = param.default is param.empty
    default = None if required else param.default
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        required=required,
        default=default,
        help=_OPTION_HELP.get(param.name, "")
        + ("" if default is None else " (default: %(default)s)"),
        **_OPTION_KWARGS_BY_TYPE.get(param.annotation, {}),
    )


def _build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martwright", description="Run one job on Spark, and print or save its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("source_dir", help="the folder of input tables")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, param)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print if it isn't saved",
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on this machine, on N cores",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Run the selected job and print or save its result. ``jobs`` defaults to ``discover_jobs()``."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    job, save_path, num_rows, local_cores = (
        options.pop(name) for name in ("job", "save", "show", "local_cores")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    try:
        result = job(get_session(local_cores), options.pop("source_dir"), **options)
    except (SourceError, FileNotFoundError) as error:
        raise SystemExit(f"martwright: {error}") from None
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=40)

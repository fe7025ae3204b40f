"""The command line: ``python -m doorplate``. Arguments can also be kept in a file, as ``@file``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import shlex
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from doorplate import jobs
from doorplate.errors import DoorplateError
from doorplate.plans.flatfile import FlatfileOptions
from doorplate.plans.properties import PREFERRED_SCHEME
from doorplate.session import build_session
from doorplate.settings import DEFAULT_CHUNKS, FOLDERS, TABLE_FORMAT, Settings
from doorplate.sources.outputs import FileFormat
from doorplate.steps.run import STEPS, run


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the modules in ``doorplate.jobs``, keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        if not module.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs_by_name |= {
                n: f
                for n, f in functions
                if f.__module__ == module.name and n[0] != "_"
            }
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("doorplate").setLevel(
        logging.WARNING if arguments.quiet else logging.INFO
    )
    try:
        arguments.command(arguments)
    except DoorplateError as error:
        print(f"doorplate: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "doorplate", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run steps on the way from archives to the flatfile"
    )
    run_parser.set_defaults(command=_run_steps)
    run_parser.add_argument("steps", nargs="+", choices=[*STEPS, "all"])
    run_parser.add_argument("--work-dir", required=True)
    for folder in FOLDERS:
        run_parser.add_argument(f"--{folder}-dir", help=f"default: WORK_DIR/{folder}")
    run_parser.add_argument("--chunks", type=int, default=DEFAULT_CHUNKS)
    run_parser.add_argument(
        "--buckets",
        type=int,
        help="bucket the tables by property; best a multiple of --chunks",
    )
    run_parser.add_argument("--compression", default=TABLE_FORMAT.compression)
    run_parser.add_argument("--compression-level", type=int, default=TABLE_FORMAT.level)
    run_parser.add_argument("--preferred-scheme", default=PREFERRED_SCHEME)
    run_parser.add_argument(
        "--tidy-spaces", action="store_true", help="collapse all white space"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on any damaged file or line"
    )
    run_parser.add_argument(
        "--handover",
        action="store_true",
        help="write parquet/raw/*.parquet and output/flatfile.chunk_*.parquet",
    )
    run_parser.add_argument(
        "--force", action="store_true", help="replace finished output"
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job and show or save its result"
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument("name", choices=sorted(available_jobs()), metavar="NAME")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("options", nargs="*", type=_option, metavar="OPTION=VALUE")
    job_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet to a new folder"
    )
    job_parser.add_argument("--show", type=int, default=50, metavar="ROWS")

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _option(text: str) -> tuple[str, Any]:
    """Parse an ``OPTION=VALUE`` job argument. The value is decoded as JSON, falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_steps(arguments: argparse.Namespace) -> None:
    settings = Settings(
        arguments.work_dir,
        **{f"{folder}_dir": getattr(arguments, f"{folder}_dir") for folder in FOLDERS},
        chunks=arguments.chunks,
        table_format=FileFormat(
            "parquet", arguments.compression, arguments.compression_level
        ),
        options=FlatfileOptions(arguments.preferred_scheme, arguments.tidy_spaces),
        strict=arguments.strict,
        buckets=arguments.buckets,
    )
    if arguments.handover:
        settings = settings.for_handover()
    run(
        build_session(arguments.master),
        settings,
        *arguments.steps,
        force=arguments.force,
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = available_jobs()[arguments.name]
    result_df = job(
        build_session(arguments.master), arguments.data_dir, **dict(arguments.options)
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(available_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")

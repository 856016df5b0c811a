"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any, get_args, get_origin, get_type_hints

from filmkin.jobs import discover_jobs
from filmkin.plans.live import current_list, refresh_store
from filmkin.plans.serving import look_up
from filmkin.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the job as `run`, its arguments, `show` and `save`."""
    parser = argparse.ArgumentParser(
        prog="filmkin", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    store_jobs = {job.__name__: job for job in (current_list, look_up, refresh_store)}
    for name, job in sorted((discover_jobs() | store_jobs).items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(run=job)
        table_kind = "stored" if name in store_jobs else "input"
        subparser.add_argument("data_dir", help=f"folder of the {table_kind} tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument("--save", help="new Parquet folder for the whole result")
        type_hints = get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_get_argument_options(type_hints[option]),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, num_rows, output_path = map(
        options.pop, ("run", "data_dir", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("filmkin").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, data_dir, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    result.show(num_rows, truncate=60)


def _get_argument_options(type_hint: Any) -> dict[str, Any]:
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(type_hint) is Sequence:
        return {"type": get_args(type_hint)[0], "nargs": "+"}
    return {"type": get_args(type_hint)[0] if get_args(type_hint) else type_hint}

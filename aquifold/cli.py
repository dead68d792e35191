"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Sequence
from datetime import date
from typing import Any

from aquifold.catalogue import WATER_PACKAGES, jobs
from aquifold.session import build_session


def parse_option(option: str) -> tuple[str, Any]:
    """Parse a ``name=value`` option. The value is JSON or a plain string; strings like ``2021-12-01`` become dates."""
    name, _, raw_value = option.partition("=")
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        value = raw_value
    return name, _parse_dates(value)


def _parse_dates(value: Any) -> Any:
    if isinstance(value, list):
        return [_parse_dates(item) for item in value]
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return date.fromisoformat(value)
    return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aquifold", description="Spark jobs for water-monitoring data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their options")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "source", help="folder of the raw tables, or several joined by commas"
    )
    run_parser.add_argument(
        "options",
        nargs="*",
        type=parse_option,
        metavar="name=value",
        help="options of the job",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    run_parser.add_argument(
        "--master", help="Spark master, when not run through spark-submit"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = WATER_PACKAGES
) -> None:
    parser = _build_parser()
    available_jobs = jobs(packages)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in available_jobs.items():
            options = ", ".join(list(inspect.signature(job).parameters)[2:])
            print(f"{name}({options})\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in available_jobs:
        parser.error(f"unknown job {args.job!r}; see 'aquifold list'")
    job = available_jobs[args.job]
    options = dict(args.options)
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(options.keys() - set(accepted)):
        parser.error(
            f"{args.job} has no option {', '.join(unknown)}; it takes: {', '.join(accepted) or 'none'}"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aquifold").setLevel(logging.INFO)
    source_dirs = args.source.split(",")
    result_df = job(
        build_session(args.master),
        source_dirs if len(source_dirs) > 1 else args.source,
        **options,
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)

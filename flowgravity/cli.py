"""Command-line interface: ``python -m flowgravity JOB DATA_DIR [--out-dir DIR] [--save DIR]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from flowgravity.jobs import discover_jobs
from flowgravity.session import build_session
from flowgravity.sources.inputs import FORMATS
from flowgravity.streaming.sinks import CATCH_UP, Pace


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="flowgravity", description="Bilateral trade analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the inputs")
        job_params = inspect.signature(job).parameters
        if "out_dir" in job_params:
            subparser.add_argument(
                "--out-dir", help="the folder of the stored tables, which jobs share"
            )
        if "pace" in job_params:
            trigger_help = "keep running, and look for new files at this interval, such as '1 minute'"
            subparser.add_argument(
                "--every",
                dest="pace",
                metavar="TIME",
                type=Pace,
                default=CATCH_UP,
                help=trigger_help,
            )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write the result to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--format", choices=FORMATS, default="parquet", help="the format for --save"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    args = build_parser().parse_args(argv)
    options = {
        name: value for name, value in vars(args).items() if name in ("out_dir", "pace")
    }
    result_df = args.job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.format(args.format).options(header=True, escape='"').save(
            args.save
        )
    else:
        result_df.show(args.rows, truncate=False)

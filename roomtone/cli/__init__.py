"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from roomtone.cli import batch, reports, streams
from roomtone.cli.arguments import SETTING_KWARGS, Command
from roomtone.session import build_session, local_mode_config


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, which stores the selected job's function in ``run``."""
    parser = argparse.ArgumentParser(
        "roomtone", description="Measure the mood of a chat."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    parser.add_argument("--conf", help="a Spark setting", **SETTING_KWARGS)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for module in (streams, batch, reports):
        for member in vars(module).values():
            if isinstance(member, Command):
                member.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roomtone").setLevel(logging.INFO)
    spark_conf = (local_mode_config(args.local) if args.local else {}) | dict(args.conf)
    args.run(build_session(f"roomtone {args.job}", spark_conf), args)

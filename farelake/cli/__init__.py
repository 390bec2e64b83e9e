"""Command-line interface. Commands print a one-line JSON report and omit routes unless --show is given.

The exit code is 0 on success, 1 if the job ran but its checks failed, 2 if the input was invalid, and 3 if
nothing failed but the next step must wait, for example during a cooldown.
"""

import json
import sys
from argparse import ArgumentParser

from pyspark.sql import SparkSession

from farelake.cli import captures, planning, reports, runs, stores, streams
from farelake.errors import InputError
from farelake.session import build_session, build_local_session

COMMAND_MODULES = (planning, captures, stores, runs, streams, reports)
COMMANDS = {
    command.name: command for module in COMMAND_MODULES for command in module.COMMANDS
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS.values():
        help_text = command.handler.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(handler=command.handler)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="also print rows, which may name routes",
        )
        subparser.add_argument(
            "--local",
            action="store_true",
            help="size the session for this machine alone",
        )
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        build_local_session() if args.local else build_session()
    )
    try:
        result = args.handler(spark, args)
    except InputError as error:
        print(f"farelake: {error}", file=sys.stderr)
        return 2
    if result is None:
        return 0
    if args.show:
        result.table.show(args.show, truncate=False)
    print(json.dumps({"ok": result.ok, **result.report}, default=str))
    if not result.ok:
        return 1
    return 3 if result.must_wait else 0

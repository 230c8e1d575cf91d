"""The command line, for a scheduler or a person: `staylake --warehouse FOLDER COMMAND`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from staylake.cli import commands
from staylake.cli.catalog import STREAM_JOBS
from staylake.cli.reports import FILE_AUDITS, REPORTS
from staylake.plans.late_merge import PIPE, SCHEDULED
from staylake.plans.warehouse import Warehouse
from staylake.session import build_session, tuned
from staylake.sources.csv import CsvDialect
from staylake.sources.landing import LandingArea

EXIT_CODES = "Exit status: 0 done, 1 stopped or crashed, 2 wrong usage, 3 done but a data check failed."


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staylake").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session()
    warehouse = Warehouse(
        spark, options.pop("warehouse"), options.pop("catalog_prefix")
    )
    if "landing" in options:
        dialect = CsvDialect(
            **{
                name: options.pop(name)
                for name in vars(CsvDialect())
                if name in options
            }
        )
        options["landing"] = LandingArea(spark, options["landing"], dialect)
    with tuned(spark):
        return command(warehouse, **options)


def build_parser() -> argparse.ArgumentParser:
    """The commands are the functions in `commands`, and their options are those functions' parameters."""
    parser = argparse.ArgumentParser(
        prog="staylake",
        description="Load rental feeds and keep a warehouse of them.",
        epilog=EXIT_CODES,
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="the folder that holds the tables",
    )
    parser.add_argument(
        "--catalog-prefix",
        default="",
        metavar="TEXT",
        help="starts the names of its databases",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., int], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=command.__doc__, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    landing = _landing_options()
    at = _shared_option(
        "--at",
        type=_moment,
        metavar="TIME",
        help="the stamp of the load; by default now, in UTC",
    )
    strict = _shared_option(
        "--strict",
        action="store_true",
        help="stop if an id is among the new rows twice",
    )
    patch = _shared_option(
        "--patch-mart",
        action="store_true",
        help="write only the changed rows of the mart",
    )
    every = _shared_option(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, take what is there and stop",
    )
    output = _shared_option(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder, as Parquet",
    )
    model = _shared_option(
        "--model", required=True, metavar="FOLDER", help="where the model is stored"
    )
    cutoff = _shared_option(
        "--cutoff",
        required=True,
        type=_moment,
        metavar="TIME",
        help="the first booking date to score",
    )

    add(commands.bootstrap, landing, at)
    add(commands.run, landing, at, strict, patch)
    add(commands.load, landing, at)
    add(commands.load_extract, landing, at).add_argument(
        "feed", choices=commands.FEED_BY_NAME
    )
    add(commands.backlog, landing, at, output)
    add(commands.pipes, landing, every)
    add(commands.refresh, strict, patch)
    add(commands.rebuild)
    add(commands.backfill)
    add(commands.recover_fact)
    add(commands.repair_orphans)
    add(commands.evict_keyless)
    add(commands.screen)
    add(commands.change_feed)
    merge_late = add(commands.merge_late)
    merge_late.add_argument(
        "origin", choices=(SCHEDULED, PIPE), help="the way by which the deliveries came"
    )
    merge_late.add_argument("deliveries", metavar="FOLDER")
    add(commands.calendar)
    add(commands.compact)
    add(commands.check, output).add_argument(
        "--violations", metavar="CHECK", help="give the rows that fail it"
    )
    stream = add(commands.stream, every)
    stream.add_argument(
        "job", choices=STREAM_JOBS, metavar="JOB", help="one of: %(choices)s"
    )
    stream.add_argument(
        "inboxes",
        nargs="+",
        metavar="INBOX",
        help="a folder in which Parquet deliveries arrive",
    )
    add(commands.report, output).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    add(commands.activity, output)
    add(commands.train_cancellations, model, cutoff)
    add(commands.score_cancellations, model, cutoff, output)
    add(commands.audit_files, landing, output).add_argument("name", choices=FILE_AUDITS)
    add(commands.mart_as_of, output).add_argument(
        "moment", type=_moment, metavar="TIME"
    )
    add(commands.sql, output).add_argument("statement")
    return parser


def _shared_option(*flags: str, **settings) -> argparse.ArgumentParser:
    """An option that several commands share."""
    holder = argparse.ArgumentParser(add_help=False)
    holder.add_argument(*flags, **settings)
    return holder


def _landing_options() -> argparse.ArgumentParser:
    """The landing folder, and whatever in its files' dialect differs from the default."""
    holder = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    holder.add_argument(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="the folder in which CSV files land",
    )
    holder.add_argument(
        "--delimiter", metavar="CHARACTER", help="what ends a field; by default a comma"
    )
    holder.add_argument(
        "--quote",
        metavar="CHARACTER",
        help="what may enclose a field; by default a double quote",
    )
    holder.add_argument(
        "--header-records",
        type=int,
        metavar="COUNT",
        help="the records to skip; by default 1",
    )
    holder.add_argument(
        "--null-token",
        dest="null_tokens",
        action="append",
        metavar="TEXT",
        help="a spelling of null",
    )
    holder.add_argument(
        "--strict-field-count",
        action="store_true",
        help="take short and long records for bad",
    )
    return holder


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    if moment.tzinfo:
        raise argparse.ArgumentTypeError("stamps have no time zone")
    return moment

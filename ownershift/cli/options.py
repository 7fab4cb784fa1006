"""The commands and their options."""

from __future__ import annotations

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable
from typing import Any

from ownershift.arguments import DEFAULT_BATCH_SIZE
from ownershift.cli import commands
from ownershift.functions.paths import MEDIA_ROOT
from ownershift.plans.reports import REPORTS
from ownershift.schemas import DUPLICATE_KEY, SCHEMAS


def _batch_size(text: str) -> int | None:
    return None if text == "all" else int(text)


def _data_dir(parser: ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="folder that holds each table as <name>.parquet"
    )


def _add_migration_arg(parser: ArgumentParser, flag: str, **details: Any) -> None:
    """An argument of ``Migration``. Left out, it keeps its default or its saved value."""
    parser.add_argument(flag, default=SUPPRESS, **details)


def _accounts(parser: ArgumentParser, required: bool = True) -> None:
    _add_migration_arg(
        parser, "--from", dest="src_user", required=required, help="email of the source"
    )
    _add_migration_arg(
        parser,
        "--to",
        dest="dest_user",
        required=required,
        help="email of the destination",
    )
    _add_migration_arg(
        parser, "--filter", dest="asset_filter", help="SQL condition on the asset table"
    )
    _duplicate_key(parser)


def _duplicate_key(parser: ArgumentParser) -> None:
    text = f"comma-separated columns in which duplicates agree (default: {','.join(DUPLICATE_KEY)})"
    _add_migration_arg(
        parser, "--duplicate-key", type=lambda names: tuple(names.split(",")), help=text
    )


def _batch(parser: ArgumentParser) -> None:
    text = f'number of assets, or "all" (default: {DEFAULT_BATCH_SIZE})'
    _add_migration_arg(
        parser, "--batch", dest="batch_size", type=_batch_size, help=text
    )


def _sidecars(parser: ArgumentParser) -> None:
    text = "let sidecars in the library tree follow their originals"
    _add_migration_arg(parser, "--library-sidecars", action="store_true", help=text)


def _media_root(parser: ArgumentParser) -> None:
    text = f"the media root as the catalog's paths have it (default: {MEDIA_ROOT})"
    _add_migration_arg(parser, "--media-root", help=text)


def _database(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", help="JDBC URL or SQLite file of a catalog to edit in place"
    )


def _media_dir(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--media-dir", required=True, help="the media root as the executors see it"
    )


def _version(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--version", type=int, help="take the table from this earlier version"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", help="write all rows to this new folder instead of showing a few"
    )
    parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )


def build_parser() -> ArgumentParser:
    """The parser of the command line; it puts the function of the chosen command in ``run``."""
    description = "Hand the assets of a media catalog from one account to another."
    parser = ArgumentParser(prog="ownershift", description=description)
    parser.add_argument(
        "workspace", help="folder that holds the catalog versions and ledgers"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for add_options in option_sets:
            add_options(added)
        return added

    command(commands.load, _data_dir)
    command(commands.attach, _data_dir).add_argument(
        "tables", nargs="+", choices=SCHEMAS
    )
    command(commands.scan, _media_dir)

    one_batch = _accounts, _batch, _sidecars, _media_root
    migrate = command(commands.migrate, *one_batch, _media_dir, _database)
    migrate.add_argument("--yes", action="store_true", help="apply without asking")

    plan = command(commands.plan, *one_batch).add_mutually_exclusive_group()
    plan.add_argument(
        "--with-linked", action="store_true", help="keep linked assets together"
    )
    plan.add_argument(
        "--with-skips", action="store_true", help="skip duplicates and unsafe paths"
    )
    _database(plan)
    command(commands.refresh)
    command(commands.check)
    _accounts(command(commands.apply, _database), required=False)
    move = command(
        commands.move, _media_dir, _media_root, _version
    ).add_mutually_exclusive_group()
    move.add_argument(
        "--table", help="a stored move list, such as reverse_move or bulk_move"
    )
    _database(move)
    text = "carry out the stored order in this media root, as the executors see it"
    command(commands.reorder).add_argument("--media-dir", help=text)
    command(commands.roots, _accounts, _sidecars).add_argument("roots", nargs="+")
    command(commands.drain, _accounts, _sidecars, _media_root)
    command(commands.rollback)

    queue = command(commands.queue, _sidecars, _media_root, _duplicate_key)
    queue.add_argument("mode", choices=("plan", "apply", "waves"))
    command(commands.repair).add_argument(
        "problem", choices=("collisions", "misplaced", "lost")
    )
    stream = command(commands.stream, _data_dir)
    stream.add_argument(
        "job", choices=("plan", "apply", "requests", "moves", "uploads")
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    command(commands.status)
    command(commands.report, _output).add_argument("name", choices=REPORTS)
    command(commands.show, _version, _output).add_argument("table")
    command(commands.compact)
    return parser

"""Command-line interface: ``python -m ownershift <workspace> <command>``."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ownershift.cli.options import build_parser
from ownershift.errors import MigrationError
from ownershift.session import build_session
from ownershift.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    try:
        options.run(Workspace(spark or build_session(), options.workspace), options)
    except MigrationError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0

"""Exceptions that abort a job before it modifies the catalog."""

from __future__ import annotations

from collections.abc import Mapping


class MigrationError(Exception):
    """Base class for all exceptions explicitly raised by this library."""


class InvalidArgument(MigrationError, ValueError):
    """An argument or session setting is missing or invalid."""


class InvalidFilter(InvalidArgument):
    """An asset filter is not a valid predicate on the asset table."""


class UnknownAccount(MigrationError):
    """No account has the given email."""


class InvalidTable(MigrationError):
    """A table is missing or violates its declared schema or key constraint."""


class ConcurrentWrite(MigrationError):
    """Another job committed to the workspace first; none of this job's writes are visible."""


class ApplyRefused(MigrationError):
    """The pending plan cannot be applied. ``causes`` maps each cause to its row count."""

    def __init__(self, causes: Mapping[str, int]):
        self.causes = dict(causes)
        summary = ", ".join(
            f"{cause}: {count}" for cause, count in sorted(self.causes.items())
        )
        super().__init__(f"apply refused, the catalog is unchanged ({summary})")

"""Migration arguments and options."""

from __future__ import annotations

from dataclasses import dataclass

from ownershift.errors import InvalidArgument
from ownershift.functions.paths import MEDIA_ROOT
from ownershift.schemas import DUPLICATE_KEY

MATCH_ALL = "1=1"
DEFAULT_BATCH_SIZE = 2
PLAN, APPLY = OPERATIONS = ("plan", "apply")


@dataclass(frozen=True)
class Migration:
    """Arguments for migrating assets matching ``asset_filter`` from ``src_user`` to ``dest_user``.

    Accounts are identified by exact email. The filter is a SQL predicate on the asset table. Each
    plan selects the ``batch_size`` matching assets with the lowest IDs; ``None`` selects all.
    With ``library_sidecars``, a sidecar in the library tree moves with its original instead of
    staying in the source directory. Only assets under ``media_root``, which contains the account
    directories, are migrated. Two assets are duplicates if their ``duplicate_key`` columns match.
    """

    src_user: str
    dest_user: str
    asset_filter: str = MATCH_ALL
    batch_size: int | None = DEFAULT_BATCH_SIZE
    library_sidecars: bool = False
    media_root: str = MEDIA_ROOT
    duplicate_key: tuple[str, ...] = DUPLICATE_KEY

    def continues(self, saved: Migration | None) -> bool:
        """Return whether this migration resumes ``saved``, meaning its ledgers are still valid.

        Strings must match exactly. The batch size may change between runs.
        """
        return (
            saved is not None
            and self.src_user == saved.src_user
            and self.dest_user == saved.dest_user
            and self.asset_filter == saved.asset_filter
            and self.media_root == saved.media_root
        )


@dataclass(frozen=True)
class QueueOptions:
    """Options shared by all requests in a queue. See ``Migration`` for details."""

    library_sidecars: bool = False
    media_root: str = MEDIA_ROOT
    duplicate_key: tuple[str, ...] = DUPLICATE_KEY


def parse_operation(op: str | None) -> str:
    """Parse ``op`` as ``plan`` or ``apply``, ignoring case and leading or trailing spaces."""
    name = (op or "").strip(" ").lower()
    if name not in OPERATIONS:
        raise InvalidArgument(f"op must be one of {', '.join(OPERATIONS)}; got {op!r}")
    return name

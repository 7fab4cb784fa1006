"""Account folders and path rewrites for ownership transfers.

A rewrite replaces every literal occurrence of a source folder. Folders have no trailing slash, so
the label ``admin`` also matches ``admin2``; ``operators.hazards`` detects such cases in advance.
Null, empty and unmatched paths are returned unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownershift.arguments import QueueOptions
from ownershift.functions.paths import (
    ENCODED_VIDEO,
    LIBRARY,
    MEDIA_ROOT,
    THUMBS,
    UPLOAD,
)
from ownershift.schemas import DUPLICATE_KEY


def storage_label() -> Column:
    """Return an ``app_user`` row's label, or its ID if null. Empty labels are preserved."""
    return F.coalesce("storageLabel", "id")


@dataclass(frozen=True, eq=False)
class Owner:
    """An account, given as literals for a single migration or as columns for a batch."""

    id: str | Column
    label: str | Column
    media_root: str = MEDIA_ROOT

    def folder(self, tree: str) -> Column:
        """Return the account's folder in ``tree``: named by label in the library, else by ID."""
        name = self.label if tree == LIBRARY else self.id
        return F.concat(F.lit(f"{self.media_root}/{tree}/"), F.lit(name))


@dataclass(frozen=True, eq=False)
class OwnershipTransfer:
    """A transfer between two accounts. See ``Migration`` for the options."""

    src: Owner
    dest: Owner
    library_sidecars: bool = False
    duplicate_key: tuple[str, ...] = DUPLICATE_KEY

    @classmethod
    def per_row(cls, options: QueueOptions = QueueOptions()) -> OwnershipTransfer:
        """Build a transfer from the ``src_id``, ``src_label``, ``dest_id`` and ``dest_label`` columns."""
        src = Owner(F.col("src_id"), F.col("src_label"), options.media_root)
        dest = Owner(F.col("dest_id"), F.col("dest_label"), options.media_root)
        return cls(src, dest, options.library_sidecars, options.duplicate_key)


def _rewrite_path(path: Column, handover: OwnershipTransfer, *trees: str) -> Column:
    for tree in trees:
        path = F.replace(path, handover.src.folder(tree), handover.dest.folder(tree))
    return path


def rewrite_original(path: Column, handover: OwnershipTransfer) -> Column:
    """Rewrite the path of an original file in the upload or library tree."""
    return _rewrite_path(path, handover, UPLOAD, LIBRARY)


def rewrite_encoded(path: Column, handover: OwnershipTransfer) -> Column:
    """Rewrite the path of a transcoded video."""
    return _rewrite_path(path, handover, ENCODED_VIDEO)


def rewrite_sidecar(path: Column, handover: OwnershipTransfer) -> Column:
    """Rewrite the path of a sidecar. By default, paths in the library tree are left unchanged."""
    if handover.library_sidecars:
        return rewrite_original(path, handover)
    return _rewrite_path(path, handover, UPLOAD)


def rewrite_thumb(path: Column, handover: OwnershipTransfer) -> Column:
    """Rewrite the path of a derived image of any type."""
    return _rewrite_path(path, handover, THUMBS)

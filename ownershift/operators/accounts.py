"""Look up accounts and join them to the assets they own."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.arguments import Migration
from ownershift.distributed.skew import lookup_join
from ownershift.errors import InvalidArgument, UnknownAccount
from ownershift.functions.folders import OwnershipTransfer, Owner, storage_label
from ownershift.functions.paths import ENCODED_VIDEO, LIBRARY, THUMBS, UPLOAD


def accounts_by_email(app_user: DataFrame) -> DataFrame:
    """Return ``(email, id, label)`` deduplicated by email, keeping the smallest id."""
    account = F.struct("id", storage_label().alias("label"))
    return (
        app_user.groupBy("email")
        .agg(F.min(account).alias("first"))
        .select("email", "first.*")
    )


def find_accounts(app_user: DataFrame, *emails: str) -> dict[str, Owner]:
    """Collect accounts by exact email match, so their values can be used in predicate pushdown."""
    rows = accounts_by_email(app_user.where(F.col("email").isin(*emails))).collect()
    return {row.email: Owner(row.id, row.label) for row in rows}


def resolve_users(app_user: DataFrame, migration: Migration) -> OwnershipTransfer:
    """Resolve a migration's source and destination emails to an ``OwnershipTransfer``.

    Raises if an email is missing or unknown. The source is validated first.
    """
    src_user = migration.src_user
    dest_user = migration.dest_user
    accounts = find_accounts(app_user, src_user, dest_user)
    for role, email in (("source", src_user), ("destination", dest_user)):
        if not email:
            raise InvalidArgument(f"the {role} account must be given")
        if email not in accounts:
            raise UnknownAccount(f"no {role} account has the email {email!r}")
    media_root = migration.media_root.rstrip("/")
    src, dest = (
        replace(accounts[email], media_root=media_root)
        for email in (src_user, dest_user)
    )
    return OwnershipTransfer(
        src, dest, migration.library_sidecars, migration.duplicate_key
    )


def join_owner(asset: DataFrame, app_user: DataFrame) -> DataFrame:
    """Add the owner's ``email`` and ``label``, dropping assets with no matching owner."""
    owners = app_user.select(
        F.col("id").alias("ownerId"), "email", storage_label().alias("label")
    )
    return lookup_join(asset, owners, "ownerId", "inner", spread_by=["id"])


def user_folders(app_user: DataFrame) -> DataFrame:
    """Return each account's storage label and its four media folder paths."""
    owner = Owner(F.col("id"), storage_label())
    return app_user.select(
        owner.id.alias("user_id"),
        "email",
        owner.label.alias("label"),
        owner.folder(UPLOAD).alias("upload_dir"),
        owner.folder(LIBRARY).alias("library_dir"),
        owner.folder(ENCODED_VIDEO).alias("encoded_dir"),
        owner.folder(THUMBS).alias("thumbs_dir"),
    )

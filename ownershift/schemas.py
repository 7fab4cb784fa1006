"""Schema definitions for the catalog, work tables and operational logs.

IDs are lowercase hyphenated UUIDs stored as strings, so they sort in byte order. The first column
of each catalog and work table is its primary key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import StructType


def _build_schema(**columns: str) -> StructType:
    """Build a schema from type names; a trailing ``?`` marks a column as nullable."""
    schema = StructType()
    for name, type_spec in columns.items():
        schema.add(name, type_spec.rstrip("?"), nullable=type_spec.endswith("?"))
    return schema


APP_USER = _build_schema(id="string", email="string", storageLabel="string?")

ASSET = _build_schema(
    id="string",
    deviceAssetId="string",
    ownerId="string",
    deviceId="string",
    type="string",
    originalPath="string",
    fileCreatedAt="timestamp",
    fileModifiedAt="timestamp",
    isFavorite="boolean",
    duration="string?",
    encodedVideoPath="string?",
    checksum="binary",
    livePhotoVideoId="string?",
    updatedAt="timestamp",
    createdAt="timestamp",
    originalFileName="string",
    sidecarPath="string?",
    thumbhash="binary?",
    isOffline="boolean",
    libraryId="string?",
    isExternal="boolean",
    deletedAt="timestamp?",
    localDateTime="timestamp",
    stackId="string?",
    duplicateId="string?",
    status="string",
    updateId="string",
    visibility="string",
)

ASSET_FILE = _build_schema(
    id="string",
    assetId="string",
    createdAt="timestamp",
    updatedAt="timestamp",
    type="string",
    path="string",
    updateId="string",
)

MIGRATION_STATE = _build_schema(
    id="string",
    src_user="string",
    dest_user="string",
    asset_filter="string",
    batch_size="integer",
    created_at="timestamp",
)

ASSET_LEDGER = _build_schema(
    asset_id="string",
    old_owner_id="string?",
    new_owner_id="string?",
    old_original_path="string",
    new_original_path="string?",
    old_encoded_video_path="string?",
    new_encoded_video_path="string?",
    old_sidecar_path="string?",
    new_sidecar_path="string?",
    is_skipped="boolean",
    skip_reason="string?",
    is_db_migrated="boolean",
    is_file_moved="boolean",
    mv_command_original="string?",
    mv_command_sidecar="string?",
    mv_command_encoded="string?",
    created_at="timestamp",
)

FILE_LEDGER = _build_schema(
    asset_file_id="string",
    asset_id="string?",
    old_path="string",
    new_path="string?",
    is_skipped="boolean",
    skip_reason="string?",
    is_db_migrated="boolean",
    is_file_moved="boolean",
    mv_command_thumb="string?",
    created_at="timestamp",
)

MIGRATION_REQUEST = _build_schema(
    request_id="long",
    src_user="string?",
    dest_user="string?",
    asset_filter="string?",
    batch_size="integer?",
    op="string?",
    requested_at="timestamp",
)

MEDIA_FILE = _build_schema(
    path="string", user_dir="string?", size_bytes="long?", modified_at="timestamp?"
)

MOVE_LOG = _build_schema(
    attempt_id="long",
    run_id="long",
    old_path="string",
    new_path="string",
    volume="string?",
    size_bytes="long?",
    exit_code="integer?",
    message="string?",
    duration_ms="long?",
    started_at="timestamp",
    logged_at="timestamp",
)

MOVE_QUEUE = _build_schema(move_id="long", old_path="string", new_path="string?")

CHAIN_PROGRESS = _build_schema(
    chain_id="long", stretch="long", reached="integer", message="string?"
)

BATCH_REPORT = _build_schema(
    round_no="integer",
    batch_size="long",
    num_assets="long",
    asset_migrated="long",
    asset_pending="long",
    asset_file_migrated="long",
    asset_file_pending="long",
    move_count="long",
)

SCHEMAS = {
    "app_user": APP_USER,
    "asset": ASSET,
    "asset_file": ASSET_FILE,
    "migration_state": MIGRATION_STATE,
    "asset_ledger": ASSET_LEDGER,
    "file_ledger": FILE_LEDGER,
    "migration_request": MIGRATION_REQUEST,
    "media_file": MEDIA_FILE,
    "move_log": MOVE_LOG,
    "move_queue": MOVE_QUEUE,
}

CATALOG_TABLES = ("app_user", "asset", "asset_file")
LEDGER_TABLES = ("asset_ledger", "file_ledger")
WORK_TABLES = ("migration_state", *LEDGER_TABLES)

# Default uniqueness key for the assets within an account.
DUPLICATE_KEY = ("checksum",)


class PathKind(NamedTuple):
    """Mapping from a file kind to its catalog column and its ledger path and command columns."""

    name: str
    column: str
    old: str
    new: str
    command: str


ORIGINAL = PathKind(
    "original",
    "originalPath",
    "old_original_path",
    "new_original_path",
    "mv_command_original",
)
ENCODED = PathKind(
    "encoded",
    "encodedVideoPath",
    "old_encoded_video_path",
    "new_encoded_video_path",
    "mv_command_encoded",
)
SIDECAR = PathKind(
    "sidecar",
    "sidecarPath",
    "old_sidecar_path",
    "new_sidecar_path",
    "mv_command_sidecar",
)
THUMB = PathKind("thumb", "path", "old_path", "new_path", "mv_command_thumb")

ASSET_PATHS = (ORIGINAL, ENCODED, SIDECAR)
ASSET_PATH_COLUMNS = tuple(kind.column for kind in ASSET_PATHS)

# Map each asset column that a migration updates to the ledger column holding its old or new value.
OLD_ASSET_VALUES = {
    "ownerId": "old_owner_id",
    **{kind.column: kind.old for kind in ASSET_PATHS},
}
NEW_ASSET_VALUES = {
    "ownerId": "new_owner_id",
    **{kind.column: kind.new for kind in ASSET_PATHS},
}

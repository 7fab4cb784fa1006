"""Migrate photos and videos between accounts in a media catalog using Spark."""

from ownershift.arguments import Migration, QueueOptions
from ownershift.errors import (
    ApplyRefused,
    ConcurrentWrite,
    InvalidArgument,
    InvalidFilter,
    InvalidTable,
    MigrationError,
    UnknownAccount,
)
from ownershift.plans.batches import (
    BatchReview,
    migrate_batch,
    migrate_in_rounds,
    review_plan,
)
from ownershift.plans.catalog import load_catalog
from ownershift.plans.file_moves import move_files
from ownershift.plans.in_database import DatabaseMigration
from ownershift.plans.media_roots import migrate_media_roots
from ownershift.plans.migration import MigrationJob, migrate
from ownershift.plans.ordered_moves import move_in_phases, plan_move_order
from ownershift.plans.rollback import roll_back
from ownershift.session import build_session
from ownershift.sources.jdbc import JdbcDatabase
from ownershift.sources.media_tree import MediaTree
from ownershift.sources.sqlite import SqliteDatabase
from ownershift.sources.workspace import Workspace

__all__ = [
    "ApplyRefused",
    "BatchReview",
    "ConcurrentWrite",
    "DatabaseMigration",
    "InvalidArgument",
    "InvalidFilter",
    "InvalidTable",
    "JdbcDatabase",
    "MediaTree",
    "Migration",
    "MigrationError",
    "MigrationJob",
    "QueueOptions",
    "SqliteDatabase",
    "UnknownAccount",
    "Workspace",
    "build_session",
    "load_catalog",
    "migrate",
    "migrate_batch",
    "migrate_in_rounds",
    "migrate_media_roots",
    "move_files",
    "move_in_phases",
    "plan_move_order",
    "review_plan",
    "roll_back",
]

"""A queue follows the media root, the sidecar rule and the duplicate key that it is given."""

import pytest

from ownershift import InvalidArgument, QueueOptions, Workspace
from ownershift.cli import main
from ownershift.plans import bulk
from ownershift.schemas import CATALOG_TABLES
from tests.small_catalog import ALICE, CAROL, TABLES, asset
from tests.support import column, collect_as_dict, write_tables

OWNERS_BEFORE = {"old": "A", "new": "A", "held": "C"}


@pytest.fixture
def workspace(spark, tmp_path):
    migration_request = {
        "src_user": ALICE,
        "dest_user": CAROL,
        "op": "plan",
        "batch_size": 9,
    }
    tables = {
        "asset": [
            asset(
                "old",
                "/srv/library/admin/1.jpg",
                sidecarPath="/srv/library/admin/1.xmp",
            ),
            asset("new", "/data/upload/A/2.jpg"),
            asset("held", "/srv/upload/C/3.jpg", owner="C", checksum=b"old"),
        ],
        "asset_file": [{"id": "f", "assetId": "old", "path": "/srv/thumbs/A/1.webp"}],
        "migration_request": [migration_request],
    }
    data_dir = write_tables(tmp_path, TABLES | tables)
    return Workspace.over(spark, data_dir, [*CATALOG_TABLES, "migration_request"])


@pytest.mark.parametrize("mode", ["apply", "waves"])
def test_cli_options_apply_to_catalog_and_moves(spark, workspace, mode):
    options = (
        "--media-root",
        "/srv",
        "--library-sidecars",
        "--duplicate-key",
        "checksum,id",
    )
    assert main([workspace.root, "queue", mode, *options], spark) == 0
    assert collect_as_dict(
        workspace.read("asset"), "id", "ownerId"
    ) == OWNERS_BEFORE | {"old": "C"}
    assert column(workspace.read("asset_file"), "path") == ["/srv/thumbs/C/1.webp"]
    assert column(workspace.read("bulk_move"), "new_path") == [
        "/srv/library/carol/1.jpg",
        "/srv/library/carol/1.xmp",
        "/srv/thumbs/C/1.webp",
    ]


@pytest.mark.parametrize("job", [bulk.migrate_all, bulk.migrate_in_waves])
def test_duplicate_on_custom_key_is_not_migrated(workspace, job):
    options = QueueOptions(duplicate_key=("type", "fileCreatedAt"))
    job(workspace, workspace.read("migration_request"), options)
    assert collect_as_dict(workspace.read("asset"), "id", "ownerId") == OWNERS_BEFORE


def test_unknown_duplicate_key_column_is_rejected(workspace):
    options = QueueOptions(duplicate_key=("album",))
    with pytest.raises(InvalidArgument, match="duplicate key"):
        bulk.plan_all(workspace, workspace.read("migration_request"), options)

"""A catalog small enough to work out by hand. All accounts and files are made up for the tests."""

from ownershift import Migration

ALICE, BOB, CAROL = (f"{name}@example.test" for name in ("alice", "bob", "carol"))


def alice_to_bob(batch_size=None, asset_filter="1=1"):
    return Migration(ALICE, BOB, asset_filter, batch_size)


def asset(asset_id, path, owner="A", **overrides):
    row = {
        "id": asset_id,
        "ownerId": owner,
        "originalPath": path,
        "checksum": asset_id.encode(),
    }
    return row | {"encodedVideoPath": ""} | overrides


TABLES = {
    "app_user": [
        {"id": "A", "email": ALICE, "storageLabel": "admin"},
        {"id": "B", "email": BOB},
        {"id": "C", "email": CAROL, "storageLabel": "carol"},
    ],
    "asset": [
        asset("a1", "/data/upload/A/1.heic", sidecarPath="/data/upload/A/1.xmp"),
        asset(
            "a2",
            "/data/library/admin/my pic.jpg",
            sidecarPath="/data/library/admin/2.xmp",
        ),
        asset(
            "a3", "/data/upload/A/3.mov", encodedVideoPath="/data/encoded-video/A/3.mp4"
        ),
        asset(
            "a4", "/data/library/admin2/4.jpg", sidecarPath="", encodedVideoPath=None
        ),
        asset("a5", "/data/other/5.jpg", status="trashed"),
        asset("a6", "/data/external/6.jpg", isExternal=True),
        asset("a7", "/data2/7.jpg"),
        asset("a8", "/data/upload/C/8.heic", owner="C", checksum=b"a1"),
    ],
    "asset_file": [
        {"id": "f1", "assetId": "a1", "path": "/data/thumbs/A/1.jpeg"},
        {"id": "f2", "assetId": "a1", "path": "/data/thumbs/A/1.webp"},
        {"id": "f3", "assetId": "a3", "path": "/elsewhere/3.webp"},
        {"id": "f4", "assetId": "a6", "path": "/data/thumbs/A/6.webp"},
    ],
}

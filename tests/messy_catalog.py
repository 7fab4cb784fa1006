"""Generate small random tables with many edge cases and skew (one key gets a third of the rows).

All data is synthetic, including the file names that resemble shell injection attempts.
"""

import random
import uuid
from datetime import UTC, datetime, timedelta

from ownershift.schemas import ASSET_PATHS, MOVE_QUEUE, THUMB

_LABELS = {
    "studio": "studio",
    "archive": None,
    "family": "fam$1 (\\E+",
    "field": "field",
    "gallery": "gallery",
    "studio2": "studio2",
    "twin": "studio2",
    "blank": "",
    "accent": "café\U0001f4f7",
    **{f"user{index}": None for index in range(14)},
}
_NAMES = [
    "IMG.jpg",
    "Screen\nshot.PNG",
    "a SCREENSHOT\r\n.png",
    'it\'s "$HOME" `id` \\.jpg',
    " café\t",
    "_hidden:1%20[x].gz",
    "..",
    "..b",
]
_FILTERS = [
    None,
    "1=1",
    "1=1",
    "1 = 1",
    "",
    '"isFavorite" OR "originalFileName" ILIKE \'%shot%\'',
    "asset.\"createdAt\" >= '2025-08-27'",
    "\"sidecarPath\" <> ''",
    "\"originalPath\" NOT LIKE '/data/library/studio/%'",
    '"noSuchColumn" = 1',
    '"createdAt" >=',
    "\"createdAt\" >= 'some day'",
    "batch_size > 0",
]
_MIDNIGHT = datetime(2025, 8, 27, tzinfo=UTC)


class _CatalogBuilder:
    def __init__(self, seed, obstacles):
        self.random = random.Random(seed)
        self.obstacles = obstacles
        self.users = {
            name: {
                "id": self.new_id(),
                "email": f"{name}@example.test",
                "storageLabel": label,
            }
            for name, label in _LABELS.items()
        }
        self.asset_ids = [self.new_id() for _ in range(260)]

    def new_id(self):
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def chance(self, probability):
        return self.random.random() < probability

    def one_of(self, *values):
        return self.random.choice(values)

    def skewed(self, values):
        return values[0] if self.chance(1 / 3) else self.random.choice(values)

    def mostly(self, default, *alternatives):
        return self.one_of(*alternatives) if self.chance(0.12) else default

    def instant(self):
        offset = timedelta(minutes=30) * self.random.randint(-12, 12)
        jitter = timedelta(microseconds=self.one_of(-1, 0, 0, 1))
        return (
            self.mostly(_MIDNIGHT, datetime(1970, 1, 1, tzinfo=UTC)) + offset + jitter
        )

    def folder(self, tree, user):
        use_label = tree == "library" and user["storageLabel"] is not None
        return f"/data/{tree}/{user['storageLabel'] if use_label else user['id']}"

    def path(self, user, *trees):
        folder = self.folder(
            self.one_of(*trees), self.mostly(user, *self.users.values())
        )
        edge_cases = (
            f"{folder}2",
            f"{folder}{folder}x",
            f"{folder}/..",
            f"/data2{folder}",
            "/data/other",
        )
        return f"{self.mostly(folder, *edge_cases)}/{self.random.randrange(25)}{self.skewed(_NAMES)}"

    def asset(self, asset_id):
        username = self.one_of(
            "studio", "studio", "field", *self.random.sample(list(self.users), 3)
        )
        user = self.mostly(
            self.users[username],
            self.users[username],
            {"id": "gone", "storageLabel": None},
        )
        shares_checksum = self.chance(0.4) and (
            self.obstacles or username not in ("archive", "gallery")
        )
        link_ids = self.asset_ids[:25]
        return {
            "id": asset_id,
            "ownerId": user["id"],
            "deviceId": self.mostly(
                f"{username} phone", "studio phone", "Studio phone", ""
            ),
            "originalPath": self.mostly(
                self.path(user, "upload", "library"), "", "/data/shared.jpg"
            ),
            "encodedVideoPath": self.one_of("", None, self.path(user, "encoded-video")),
            "sidecarPath": self.one_of("", None, self.path(user, "upload", "library")),
            "checksum": (
                bytes([self.skewed(range(30))])
                if shares_checksum
                else asset_id.encode()
            ),
            "originalFileName": self.one_of(*_NAMES),
            "createdAt": self.instant(),
            "deletedAt": self.mostly(None, _MIDNIGHT),
            "isExternal": self.chance(0.1),
            "isOffline": self.chance(0.1),
            "isFavorite": self.chance(0.3),
            "stackId": self.skewed(link_ids) if self.chance(0.3) else None,
            "duplicateId": self.one_of(*link_ids) if self.chance(0.2) else None,
            "livePhotoVideoId": self.mostly(
                None, asset_id, "gone", *self.random.sample(self.asset_ids, 6)
            ),
        }

    def asset_file(self, file_id, assets):
        parent = self.skewed(assets)
        path = self.path({"id": parent["ownerId"], "storageLabel": None}, "thumbs")
        return {
            "id": file_id,
            "assetId": self.mostly(parent["id"], "gone"),
            "path": self.mostly(path, ""),
            "type": "preview" if file_id < "8" else "thumbnail",
        }

    def ledger_row(self, row, kinds):
        """Build a ledger entry from user field to gallery, randomly applied to ``row`` or corrupted."""
        src_user = self.users["field"]
        dest_user = self.users["gallery"]
        is_applied = self.chance(0.6)
        entry = {"is_db_migrated": is_applied, "is_file_moved": self.chance(0.2)}
        for kind in kinds:
            old_path = row[kind.column]
            new_path = old_path and old_path.replace(
                src_user["id"], dest_user["id"]
            ).replace("/field", "/gallery")
            if is_applied and self.chance(0.9):
                row[kind.column] = new_path
            is_nullable = (
                is_applied or self.obstacles or kind.name in ("sidecar", "encoded")
            )
            entry[kind.old] = self.mostly(old_path, "", "/data/shared.jpg")
            entry[kind.new] = self.mostly(
                new_path,
                new_path,
                "/data/shared.jpg",
                None if is_nullable else new_path,
            )
            entry[kind.command] = self.mostly(f'mv "{old_path}" "{new_path}"', None)
        return entry | {"is_skipped": self.chance(0.1)}

    def asset_ledger_row(self, asset):
        entry = self.ledger_row(asset, ASSET_PATHS) | {
            "asset_id": self.mostly(asset["id"], self.new_id()),
            "old_owner_id": self.mostly(asset["ownerId"], None),
            "new_owner_id": self.mostly(
                self.users["gallery"]["id"], None, self.users["studio"]["id"]
            ),
        }
        if entry["is_db_migrated"] != self.chance(0.1):
            asset["ownerId"] = self.users["gallery"]["id"]
            asset["checksum"] = (
                asset["checksum"] if self.obstacles else asset["id"].encode()
            )
        return entry

    def request(self, request_id):
        emails = [user["email"] for user in self.users.values()]
        src_idx = self.skewed(range(len(emails)))
        dest_email = self.one_of(
            emails[src_idx - 1], emails[src_idx - 1], emails[1], self.one_of(*emails)
        )
        return {
            "request_id": request_id,
            "src_user": self.mostly(
                emails[src_idx],
                None,
                "",
                emails[src_idx].upper(),
                f" {emails[src_idx]}",
            ),
            "dest_user": self.mostly(
                dest_email, None, "", "nobody@example.test", emails[src_idx]
            ),
            "asset_filter": self.skewed(_FILTERS),
            "batch_size": self.mostly(self.one_of(None, 5, 50, 5000), 0, -1),
            "op": self.mostly(
                self.one_of("plan", " PLAN ", "Apply"), None, "", "plan\t", "undo"
            ),
            "requested_at": self.instant(),
        }

    def attempt(self, attempt_id, path_pairs):
        old_path, new_path = self.skewed(path_pairs)
        return {
            "attempt_id": attempt_id,
            "run_id": self.skewed(range(5)),
            "old_path": old_path,
            "new_path": new_path,
            "volume": self.one_of("flash", "remote", None),
            "size_bytes": self.size(),
            "exit_code": self.one_of(0, 1, None),
            "message": self.one_of(None, "", "two\nlines"),
            "duration_ms": self.one_of(None, 0, 7, 90),
            "started_at": self.instant(),
        }

    def size(self):
        return self.mostly(self.random.randrange(2**34), None, 0)

    def with_copies(self, rows):
        with_duplicates = rows + [self.skewed(rows) for _ in range(len(rows) // 2)]
        return self.random.sample(with_duplicates, len(with_duplicates))

    def move_queue(self, files):
        """Build move chains and cycles from ``files``, plus invalid moves that often reuse paths."""
        paths = dict.fromkeys(file["path"] for file in files)
        available = [
            path for path in paths if path.startswith("/data/") and "/../" not in path
        ]
        path_pairs = []
        for length in (1, 2, 2, 3, 4, 5, 8, 8, 9, 16, 17, 37):
            chain = available[:length]
            available = available[length:]
            last_dest = self.one_of(
                chain[0],
                chain[0],
                f"{chain[0]} free",
                f"{chain[0]} free",
                available.pop(),
            )
            path_pairs += zip(chain, [*chain[1:], last_dest])
        old_paths = [*available[:12], path_pairs[9][0], "/data/absent", "", "/data2/x"]
        new_paths = [
            "/data/wanted",
            None,
            "",
            "/data/a//b",
            "/data/./b",
            "/data/a/",
            "/data/..",
            *old_paths,
        ]
        path_pairs += [
            (self.skewed(old_paths), self.skewed(new_paths)) for _ in range(70)
        ] + path_pairs[:4]
        move_ids = self.random.sample(range(-50, 500), len(path_pairs))
        return [
            dict(zip(MOVE_QUEUE.names, (move_id, *pair)))
            for move_id, pair in zip(move_ids, path_pairs)
        ]

    def listing(self, paths):
        listed_paths = [
            path
            for path in dict.fromkeys(paths)
            if path and "//" not in path and self.chance(0.7)
        ]
        return [
            {
                "path": path,
                "user_dir": self.mostly(path.split("/")[-2], None),
                "size_bytes": self.size(),
            }
            for path in self.with_copies(listed_paths)
        ]


def tables(seed, obstacles=False):
    """Generate all tables. With ``obstacles``, some rows block applying the example migrations."""
    builder = _CatalogBuilder(seed, obstacles)
    assets = [builder.asset(asset_id) for asset_id in builder.asset_ids]
    file_ids = builder.asset_ids[:100] + [builder.new_id() for _ in range(300)]
    files = [builder.asset_file(file_id, assets) for file_id in file_ids]

    src_user = builder.users["field"]
    planned_assets = {
        a["id"]: a
        for a in assets
        if a["ownerId"] == src_user["id"] and builder.chance(0.8)
    }
    asset_ledger = [
        builder.asset_ledger_row(asset) for asset in planned_assets.values()
    ]
    file_ledger = [
        builder.ledger_row(file, [THUMB])
        | {"asset_file_id": builder.mostly(file["id"], builder.new_id())}
        | {"asset_id": builder.mostly(file["assetId"], None)}
        for file in files
        if file["assetId"] in planned_assets and builder.chance(0.8)
    ]
    path_pairs = [
        (row[kind.old], row[kind.new])
        for row in asset_ledger + file_ledger
        for kind in (*ASSET_PATHS, THUMB)
        if row.get(kind.old) is not None and row.get(kind.new) is not None
    ]
    catalog_paths = [
        row.get(kind.column) for row in assets + files for kind in (*ASSET_PATHS, THUMB)
    ]
    base_state = {
        "src_user": src_user["email"],
        "asset_filter": "\"createdAt\" >= '2025-08-26'",
    }
    rows_by_table = {
        "app_user": list(builder.users.values()),
        "asset": assets,
        "asset_file": files,
        "migration_state": [
            base_state
            | {"id": "b", "dest_user": "gallery@example.test", "batch_size": 12},
            base_state
            | {"id": "a", "dest_user": "family@example.test", "batch_size": 2},
        ],
        "asset_ledger": asset_ledger,
        "file_ledger": file_ledger,
        "migration_request": builder.with_copies(
            [builder.request(request_id) for request_id in range(110)]
        ),
        "media_file": builder.listing(
            catalog_paths + [path for pair in path_pairs for path in pair]
        ),
        "move_log": builder.with_copies(
            [builder.attempt(attempt_id, path_pairs) for attempt_id in range(240)]
        ),
    }
    return rows_by_table | {
        "move_queue": builder.move_queue(rows_by_table["media_file"])
    }

"""Plain Python reference implementation of the bulk jobs.

Requests are processed one at a time, and DuckDB evaluates the filters.
"""

from collections import Counter

import duckdb

from tests.support import create_arrow_table, read_stored_rows

PATH_TREES = {
    "originalPath": ("upload", "library"),
    "encodedVideoPath": ("encoded-video",),
    "sidecarPath": ("upload",),
}


def moment(request):
    return request["requested_at"], request["request_id"]


def is_eligible(asset):
    return not asset["isExternal"] and asset["originalPath"].startswith("/data/")


def folder(tree, user):
    use_label = tree == "library" and user["storageLabel"] is not None
    return f"/data/{tree}/{user['storageLabel'] if use_label else user['id']}"


def rewrite(path, request, trees):
    for tree in trees if path else ():
        path = path.replace(folder(tree, request["src"]), folder(tree, request["dest"]))
    return path


def transfer_asset(asset, request):
    paths = {
        name: rewrite(asset[name], request, trees) for name, trees in PATH_TREES.items()
    }
    return asset | paths | {"ownerId": request["dest"]["id"]}


class Catalog:
    def __init__(self, data_dir):
        self.assets = {row["id"]: row for row in read_stored_rows(data_dir, "asset")}
        self.files = read_stored_rows(data_dir, "asset_file")
        self.users = {
            row["email"]: row for row in read_stored_rows(data_dir, "app_user")
        }
        latest_by_source = {}
        for call in sorted(read_stored_rows(data_dir, "migration_request"), key=moment):
            src = self.users.get(call["src_user"])
            dest = self.users.get(call["dest_user"])
            if (
                (call["op"] or "").strip(" ").lower() == "plan"
                and src
                and dest
                and src != dest
            ):
                latest_by_source[call["src_user"]] = call | {"src": src, "dest": dest}
        self.standing = sorted(latest_by_source.values(), key=moment)
        self.engine = duckdb.connect()
        self.engine.execute("SET TimeZone = 'UTC'")

    def matching(self, request):
        """Return the source user's assets matching the filter, or None if the filter is invalid."""
        owned = [
            asset
            for asset in self.assets.values()
            if asset["ownerId"] == request["src"]["id"]
        ]
        self.engine.register(
            "asset", create_arrow_table("asset", [*owned, {"id": "filler"}])
        )
        condition = (
            "1=1" if request["asset_filter"] is None else request["asset_filter"]
        )
        try:
            ids = sorted(
                self.engine.sql(f"SELECT id FROM asset WHERE ({condition})").fetchall()
            )
        except duckdb.Error:
            return None
        return [self.assets[asset_id] for (asset_id,) in ids if asset_id in self.assets]

    def select(self, requests):
        """Return ``(request, asset, existing, incoming)`` for each asset in a request's next batch.

        The counts are of assets with the same checksum that the destination already owns, and that
        earlier requests send to it.
        """
        existing = Counter(
            (asset["ownerId"], asset["checksum"]) for asset in self.assets.values()
        )
        incoming, selection = Counter(), []
        for request in requests:
            batch_size = (
                2 if request["batch_size"] is None else max(request["batch_size"], 0)
            )
            batch = list(filter(is_eligible, self.matching(request) or []))[:batch_size]
            keys = [(request["dest"]["id"], asset["checksum"]) for asset in batch]
            selection += [
                (request, a, existing[key], incoming[key])
                for a, key in zip(batch, keys)
            ]
            incoming.update(keys)
        return selection

    def apply(self, transfers):
        request_by_asset = {asset["id"]: request for request, asset in transfers}
        for asset_id, request in request_by_asset.items():
            self.assets[asset_id] = transfer_asset(self.assets[asset_id], request)
        for file in self.files:
            if file["assetId"] in request_by_asset:
                file["path"] = rewrite(
                    file["path"], request_by_asset[file["assetId"]], ["thumbs"]
                )

    def waves(self):
        pending = self.standing
        while True:
            dest_users = {request["dest_user"] for request in pending}
            ready = [
                request for request in pending if request["src_user"] not in dest_users
            ]
            if not ready:
                return
            yield ready
            pending = [
                request for request in pending if request["src_user"] in dest_users
            ]

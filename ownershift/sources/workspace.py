"""A versioned directory of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, so a job writes new files and then publishes a small JSON
manifest listing the files of each table. Readers use only the latest manifest: partial output from
an interrupted job is never read, and no file is ever overwritten or deleted.

    <root>/versions/00000003.json
    <root>/data/<table>-<random>/part-*.parquet

A workspace supports a single writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.sizes import input_bytes
from ownershift.distributed.skew import lookup_join
from ownershift.errors import ConcurrentWrite, InvalidArgument, InvalidTable
from ownershift.schemas import LEDGER_TABLES, SCHEMAS, WORK_TABLES
from ownershift.session import run_concurrently
from ownershift.sources.files import HadoopPath
from ownershift.sources.scratch import new_scratch_path
from ownershift.sources.tables import empty_table, scan, table_path, merge_stored_schema

log = logging.getLogger(__name__)

_COMPACTION_DIR_THRESHOLD = 32

# Jobs rewrite these tables, but the media server owns their schemas and may have added columns.
_EXTENSIBLE_TABLES = ("asset", "asset_file")


def _get_relative_path(file: str) -> str:
    return "/".join(file.split("/")[-2:])


class Version:
    """A snapshot of a workspace's tables and exports as of one commit."""

    def __init__(self, workspace: Workspace, number: int, manifest: dict[str, Any]):
        self.workspace = workspace
        self.spark = workspace.spark
        self.number = number
        self._contents = manifest
        self._tables = manifest.setdefault("tables", {})
        self._exports = manifest.setdefault("exports", {})
        self.notes = manifest.setdefault("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def is_attached(self, name: str) -> bool:
        """Return whether the table is still read from its source path outside the workspace."""
        return "source" in self._tables.get(name, {})

    def read(self, name: str) -> DataFrame:
        """Read a table. A work table that has not been written yet is returned empty."""
        if self.is_attached(name):
            return self._scan(name, [self._tables[name]["source"]])
        if name in self:
            return self._scan(
                name, [self._absolute(part) for part in self._parts(name)]
            )
        if name in WORK_TABLES:
            return empty_table(self.spark, SCHEMAS[name])
        raise InvalidTable(
            f"the workspace at {self.workspace.root} has no table {name}"
        )

    def ledgers(self) -> list[DataFrame]:
        """Return the asset ledger and the file ledger."""
        return [self.read(name) for name in LEDGER_TABLES]

    def export_path(self, name: str) -> str:
        """Return the directory containing the current files of an export."""
        return self._absolute(self._exports[name])

    def _parts(self, name: str) -> list[str]:
        """Return a table's directories and individual files, relative to ``data`` or as URIs."""
        return self._tables.get(name, {}).get("parts", [])

    def _absolute(self, part: str) -> str:
        if ":/" in part:
            return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(part))
        return f"{self.workspace.root}/data/{part}"

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        return scan(
            self.spark, StructType.fromJson(self._tables[name]["schema"]), paths
        )


class DraftVersion(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers."""

    def __init__(self, base: Version):
        super().__init__(base.workspace, base.number + 1, copy.deepcopy(base._contents))

    def attach(self, name: str, path: str) -> None:
        """Register an external table without copying it.

        Its files must remain in place until jobs have replaced them all. A work table may be
        missing, as it is before the first plan.
        """
        source = HadoopPath(self.spark, path)
        schema = SCHEMAS[name]
        if source.exists():
            if (
                name in _EXTENSIBLE_TABLES
                and scan(self.spark, schema, [path]).inputFiles()
            ):
                schema = merge_stored_schema(
                    schema, self.spark.read.parquet(path).schema
                )
            self._tables[name] = {"schema": schema.jsonValue(), "source": source.uri}
        elif name not in WORK_TABLES:
            raise InvalidTable(f"there is no table {name} at {path}")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a scan of the written data."""
        return self._write(name, rows, beside=[])

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        run_concurrently(self.spark, *writes)

    def append(
        self, name: str, rows: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to a table and return a scan of the appended data.

        Sorting by ``order`` enables data skipping for selective lookups on those columns.
        """
        if self.is_attached(name):
            self.replace(name, self.read(name))
        self.merge_fragments(name, order)
        return self._write(
            name, rows.orderBy(*order) if order else rows, self._parts(name)
        )

    def merge_fragments(self, name: str, order: Sequence[str] = ()) -> None:
        """Compact the small directories left by many writes to a table, such as from a stream.

        The smaller half is always compacted. Any other directory is included only if the result
        is at least twice its size, so each row is rewritten a logarithmic number of times no
        matter how long the stream runs.
        """
        parts_by_dir = defaultdict(list)
        for part in self._parts(name):
            parts_by_dir[part.partition("/")[0]].append(part)
        if len(parts_by_dir) < _COMPACTION_DIR_THRESHOLD:
            return
        groups = parts_by_dir.values()
        by_size = sorted(
            (input_bytes(self._read_parts(name, parts)), parts) for parts in groups
        )
        parts_to_compact, total_bytes = set(), 0
        for index, (size_bytes, parts) in enumerate(by_size):
            if index >= len(by_size) // 2 and size_bytes > total_bytes:
                break
            parts_to_compact.update(parts)
            total_bytes += size_bytes
        df = self._read_parts(name, parts_to_compact)
        retained_parts = [
            part for part in self._parts(name) if part not in parts_to_compact
        ]
        self._write(name, df.orderBy(*order) if order else df, retained_parts)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table. Earlier versions are unaffected."""
        if name in self:
            self._tables[name] = {"schema": self._tables[name]["schema"], "parts": []}

    def rewrite(
        self,
        name: str,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        likely: Column | None = None,
        unique: bool = False,
    ) -> None:
        """Apply ``transform`` to the files containing any of ``keys`` (copy-on-write).

        ``transform`` must return unaffected rows unchanged. Other files are reused, so a small
        batch costs a scan of the key column and a few files regardless of table size. ``likely``
        is passed to ``prefilter_by_keys``. Set ``unique`` for a unique key, which cannot be
        skewed, to skip the hot key detection scan.
        """
        existing = self.read(name)
        files = self._files(name)
        if len(files) <= 1:
            self.replace(name, transform(existing))
            return
        part = F.substring_index("_metadata.file_path", "/", -2).alias("_part")
        candidates = prefilter_by_keys(
            existing.select("*", part, "_metadata.row_index"), keys, likely
        )
        join_keys = keys.columns
        if unique:
            matched = candidates.join(keys, join_keys, "left_semi")
        else:
            matched = lookup_join(
                candidates,
                keys,
                join_keys,
                "left_semi",
                spread_by=["_part", "row_index"],
            )
        # Safe to collect: at most one row per file, so no larger than the scan's own file listing.
        affected_files = {
            row[0] for row in matched.select("_part").distinct().collect()
        }
        rows = self._read_parts(name, [files.pop(file) for file in affected_files])
        self._write(name, transform(rows), beside=sorted(files.values()))

    def export(self, name: str, write_fn: Callable[[str], Any]) -> None:
        """Call ``write_fn`` with a new directory path, which supersedes the previous export."""
        part = f"{name}-{uuid.uuid4().hex}"
        write_fn(self._absolute(part))
        self._exports[name] = part

    def publish(self) -> None:
        """Commit all writes so far with a single rename of the manifest."""
        manifest_path = self.workspace.version_path(self.number)
        temp_path = HadoopPath(self.spark, f"{manifest_path}.{uuid.uuid4().hex}.draft")
        temp_path.write_text(json.dumps(self._contents))
        if not temp_path.rename_if_free(HadoopPath(self.spark, manifest_path)):
            raise ConcurrentWrite(f"another job has published {manifest_path}")

    def _files(self, name: str) -> dict[str, str]:
        """Map each of a table's files, keyed by ``directory/filename``, to its manifest entry.

        The result is empty for a partitioned source, because its files lack the partition columns.
        """
        files = self.read(name).inputFiles()
        if self.is_attached(name):
            is_unpartitioned = not any("=" in file.split("/")[-2] for file in files)
            return {
                _get_relative_path(file): file for file in files if is_unpartitioned
            }
        source_uris = {
            _get_relative_path(part): part for part in self._parts(name) if ":/" in part
        }
        return {
            key: source_uris.get(key, key) for key in map(_get_relative_path, files)
        }

    def _read_parts(self, name: str, parts: Iterable[str]) -> DataFrame:
        return self._scan(name, [self._absolute(part) for part in sorted(parts)])

    def _write(self, name: str, rows: DataFrame, beside: list[str]) -> DataFrame:
        part = f"{name}-{uuid.uuid4().hex}"
        rows.write.parquet(self._absolute(part))
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "parts": [*beside, part],
        }
        return self._scan(name, [self._absolute(part)])


class Workspace:
    """Storage for a migration's catalog versions, ledgers, saved arguments and reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._newest_seen = 0

    @classmethod
    def new(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the session's shared scratch directory."""
        workspace = cls(spark, new_scratch_path(spark, "workspace"))
        log.info("writing to the workspace %s", workspace.root)
        return workspace

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        tables: Iterable[str],
        root: str | None = None,
    ) -> Workspace:
        """Create a workspace from tables in ``data_dir``, without copying or modifying them.

        ``root`` defaults to a new path in the session's shared scratch directory.
        """
        workspace = cls(spark, root) if root else cls.new(spark)
        with workspace.change() as draft:
            for name in tables:
                draft.attach(name, table_path(data_dir, name))
        return workspace

    def version_path(self, number: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.root}/versions/{number:08d}.json"

    def version(self, number: int) -> Version:
        """Load a committed version. Numbering starts at 1; version 0 is the empty workspace."""
        if number == 0:
            return Version(self, number, {})
        manifest_path = HadoopPath(self.spark, self.version_path(number))
        if not manifest_path.exists():
            raise InvalidArgument(
                f"the workspace at {self.root} has no version {number}"
            )
        return Version(self, number, json.loads(manifest_path.read_text()))

    def latest(self) -> Version:
        """Return the latest committed version, even if earlier versions no longer exist."""
        number = self._newest_seen
        if not number:
            filename = HadoopPath(
                self.spark, f"{self.root}/versions/*.json"
            ).last_match()
            number = int(filename.removesuffix(".json")) if filename else 0
        while HadoopPath(self.spark, self.version_path(number + 1)).exists():
            number += 1
        self._newest_seen = number
        return self.version(number)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table as of ``version``, which defaults to the latest."""
        return (self.latest() if version is None else self.version(version)).read(name)

    def draft(self) -> DraftVersion:
        """Start the next version. Its changes are invisible until it is published."""
        return DraftVersion(self.latest())

    @contextmanager
    def change(self) -> Iterator[DraftVersion]:
        """Open a transaction: yield a draft and publish it if the block exits without an error."""
        draft = self.draft()
        yield draft
        draft.publish()

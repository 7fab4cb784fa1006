"""List, inspect and move media files on the executors.

``media_dir`` is the location of the media root on the executors: a shared mount, or a URI supported
by ``pyarrow.fs``. Files are renamed within a file system and copied across file systems. The
library never deletes media files or invokes a shell.
"""

from __future__ import annotations

import errno
import fcntl
import filecmp
import hashlib
import math
import os
import posixpath
import shutil
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.distributed.sizes import shuffle_partitions
from ownershift.errors import InvalidArgument
from ownershift.functions.paths import MEDIA_ROOT, parse_account_path
from ownershift.schemas import MEDIA_FILE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns added alongside a move's status: the error message and execution metrics.
MOVE_DETAIL_COLUMNS = {
    "message": "string",
    "size_bytes": "long",
    "started_at": "timestamp",
    "duration_ms": "long",
}

_FAN_OUT_LEVELS = 3
_ENTRIES_PER_BATCH = 10_000

# Moves are I/O-bound, so each task runs several concurrently.
_THREADS_PER_TASK = 8
_MOVES_PER_CHUNK = 256


def _fsync_path(path: str) -> None:
    descriptor = os.open(path, os.O_RDONLY)
    try:
        os.fsync(descriptor)
    finally:
        os.close(descriptor)


def _copy_atomically(src: str, dst: str) -> None:
    """Copy a file atomically, preserving its permissions and timestamps.

    Data is written to a hidden temporary file, which a retry reuses if the copy is interrupted.
    """
    directory, name = posixpath.split(dst)
    temp_path = f"{directory}/.{hashlib.sha256(os.fsencode(name)).hexdigest()}.part"
    flags = os.O_WRONLY | os.O_CREAT | os.O_NOFOLLOW
    owns_temp_file = not os.path.lexists(temp_path)
    with open(src, "rb") as src_file, open(
        os.open(temp_path, flags, 0o600), "wb"
    ) as temp_file:
        fcntl.flock(temp_file, fcntl.LOCK_EX)
        if not os.path.samestat(os.fstat(temp_file.fileno()), os.stat(temp_path)):
            raise FileExistsError(
                errno.EEXIST, "another attempt has made the copy", dst
            )
        try:
            temp_file.truncate()
            shutil.copyfileobj(src_file, temp_file)
            temp_file.flush()
            shutil.copystat(src, temp_path)
            os.fsync(temp_file.fileno())
            if os.path.lexists(dst):
                raise FileExistsError(errno.EEXIST, "the target exists", dst)
            os.rename(temp_path, dst)
        except OSError:
            if owns_temp_file:
                os.remove(temp_path)
            raise
    _fsync_path(directory)


class MediaTree:
    """Per-task access to media files, addressed by catalog paths under ``media_root``.

    Renames cannot cross file systems. In that case the file is copied, the original is kept and
    the status is ``copied``. If the caller supplies ``remove_original``, such as ``os.remove``, it
    is called with the original's storage path once the copy completes, and the status is ``moved``.
    """

    def __init__(
        self,
        media_dir: str,
        media_root: str = MEDIA_ROOT,
        remove_original: Callable[[str], None] | None = None,
    ):
        self._media_root = media_root
        self._remove_original = remove_original
        self.storage, base_path = FileSystem.from_uri(media_dir)
        self._is_local = isinstance(self.storage, LocalFileSystem)
        self._base = (
            os.path.realpath(base_path) if self._is_local else base_path
        ).rstrip("/")
        self._is_inside = lru_cache(4096)(self._resolves_inside)
        self.make_folder = lru_cache(4096)(self.storage.create_dir)

    def _resolves_inside(self, directory: str) -> bool:
        resolved = (
            os.path.realpath(directory)
            if self._is_local
            else posixpath.normpath(directory)
        )
        return f"{resolved}/".startswith(f"{self._base}/")

    def _is_link(self, storage_path: str) -> bool:
        return self._is_local and os.path.islink(storage_path)

    def locate(self, path: str) -> str:
        """Map a catalog path to a storage path; fail if its parent resolves outside the tree."""
        storage_path = self._base + path.removeprefix(self._media_root)
        if not self._is_inside(posixpath.dirname(storage_path)):
            raise PermissionError(errno.EACCES, "outside the media tree", path)
        return storage_path

    def _type_at(self, path: str) -> FileType:
        try:
            return self.storage.get_file_info(self.locate(path)).type
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return FileType.NotFound
            raise

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the file does not exist."""
        return self.storage.get_file_info(self.locate(path)).size

    def is_free(self, path: str) -> bool:
        """Return whether nothing exists at the path, including a directory or broken symlink."""
        return self._type_at(path) == FileType.NotFound and not self._is_link(
            self.locate(path)
        )

    def has_file(self, path: str) -> bool:
        return self._type_at(path) == FileType.File

    def rename(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, both given as storage paths."""
        self.storage.move(src, dst)

    def volume(self, storage_path: str) -> object:
        """Return an identifier for the file system that contains an existing file."""
        return os.stat(storage_path).st_dev if self._is_local else None

    def _was_copied(self, src: str, dst: str) -> bool:
        """Return whether a move across file systems stopped after completing its copy."""
        if self.volume(src) == self.volume(dst) or os.path.samefile(src, dst):
            return False
        same_mtime = os.stat(src).st_mtime_ns == os.stat(dst).st_mtime_ns
        return same_mtime and filecmp.cmp(src, dst, shallow=False)

    def judge(self, old_path: str, new_path: str) -> str:
        """Return a move's expected status, based on whether its source and target exist."""
        src_exists = self.has_file(old_path)
        dst_exists = self.has_file(new_path)
        if not (src_exists and dst_exists):
            return (
                "moved" if src_exists else "already_moved" if dst_exists else "missing"
            )
        src, dst = (
            posixpath.normpath(self.locate(path)) for path in (old_path, new_path)
        )
        if src == dst:
            return "already_moved"
        return "moved" if self._was_copied(src, dst) else "conflict"

    def move(self, old_path: str, new_path: str) -> str:
        """Move a file without overwriting the target. Retrying a completed move also succeeds."""
        try:
            return self._move(old_path, new_path)
        except OSError:
            if self.judge(old_path, new_path) != "already_moved":
                raise
        return "moved"

    def _move(self, old_path: str, new_path: str) -> str:
        src = self.locate(old_path)
        dst = self.locate(new_path)
        if self.is_free(new_path):
            self.make_folder(posixpath.dirname(dst))
            try:
                self.rename(src, dst)
                return "moved"
            except OSError as error:
                if error.errno != errno.EXDEV:
                    raise
            _copy_atomically(src, dst)
        elif not self._was_copied(src, dst):
            raise FileExistsError(errno.EEXIST, "the target exists", new_path)
        if self._remove_original is None:
            return "copied"
        self._remove_original(src)
        return "moved"

    def entries(self, directory: str, recursive: bool) -> Iterator[dict]:
        """Yield files and subdirectories, descending if ``recursive``. Skip directory symlinks."""
        for info in self.storage.get_file_info(
            FileSelector(self.locate(f"{directory}/"))
        ):
            path = f"{directory}/{info.base_name}"
            if info.type == FileType.File:
                yield {"path": path, "size_bytes": info.size, "modified_at": info.mtime}
            elif info.type == FileType.Directory and not self._is_link(info.path):
                if recursive:
                    yield from self.entries(path, recursive)
                else:
                    yield {"path": path, "is_folder": True}


# Creates a MediaTree within a task, given the media directory and the media root.
TreeConstructor = Callable[[str, str], MediaTree]
TreeFactory = Callable[[], MediaTree]


def repartition_for_file_io(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to use every core even for small inputs, since per-row file I/O is slow."""
    spark = df.sparkSession
    num_partitions = min(
        shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)


def require_media_root(spark: SparkSession, media_dir: str) -> None:
    """Fail unless an executor can see the directory; otherwise every file would appear missing."""

    def check_root_exists(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(media_dir)
        yield pa.record_batch(
            {"found": [filesystem.get_file_info(base_path).type == FileType.Directory]}
        )

    if not posixpath.isabs(media_dir) and ":/" not in media_dir:
        raise InvalidArgument(
            f"the media root must be an absolute path or a URI; got {media_dir}"
        )
    if (
        not spark.range(1, numPartitions=1)
        .mapInArrow(check_root_exists, "found boolean")
        .collect()[0]
        .found
    ):
        raise InvalidArgument(f"the executors find no media root at {media_dir}")


def _check_move(tree: MediaTree, old_path: str, new_path: str) -> dict:
    return {"status": tree.judge(old_path, new_path)}


def _execute_move(tree: MediaTree, old_path: str, new_path: str) -> dict:
    size = tree.size(old_path)
    started_at = datetime.now(UTC)
    start = time.perf_counter()
    status = tree.move(old_path, new_path)
    duration_ms = math.ceil(1000 * (time.perf_counter() - start))
    return {
        "status": status,
        "size_bytes": size,
        "started_at": started_at,
        "duration_ms": duration_ms,
    }


def _process_move_batches(
    step: Callable[[MediaTree, str, str], dict],
    open_tree: TreeFactory,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tree = open_tree()

    def process_move(move: dict) -> dict:
        if move["status"] is not None:
            return move
        try:
            return move | step(tree, move["old_path"], move["new_path"])
        except (OSError, ValueError) as error:
            return move | {"status": "error", "message": str(error)}

    with ThreadPoolExecutor(_THREADS_PER_TASK) as pool:
        for batch in batches:
            chunks = batched(batch.to_pylist(), _MOVES_PER_CHUNK)
            results = pool.map(
                lambda chunk: [process_move(move) for move in chunk], chunks
            )
            yield pa.RecordBatch.from_pylist(
                list(chain.from_iterable(results)), batch.schema
            )


def _map_pending_moves(
    moves_df: DataFrame, step: Callable, open_tree: TreeFactory
) -> DataFrame:
    missing_columns = {
        name: dtype
        for name, dtype in MOVE_DETAIL_COLUMNS.items()
        if name not in moves_df.columns
    }
    moves_df = moves_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in moves_df.dtypes)
    return repartition_for_file_io(moves_df, "row_id").mapInArrow(
        partial(_process_move_batches, step, open_tree), schema
    )


def check_moves(moves_df: DataFrame, open_tree: TreeFactory) -> DataFrame:
    """Fill in each null ``status`` by inspecting the files, without modifying them."""
    return _map_pending_moves(moves_df, _check_move, open_tree)


def execute_moves(moves_df: DataFrame, open_tree: TreeFactory) -> DataFrame:
    """Lazily run moves with a null ``status``, setting it to ``moved``, ``copied`` or ``error``."""
    return _map_pending_moves(moves_df, _execute_move, open_tree)


def _expand_directories(
    media_dir: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = MediaTree(media_dir)
    for batch in batches:
        entries = (
            entry
            for row in batch.to_pylist()
            for entry in (
                tree.entries(row["path"], recursive) if row["is_folder"] else [row]
            )
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def list_files(spark: SparkSession, media_dir: str) -> DataFrame:
    """List all files in the media tree as a ``media_file`` DataFrame.

    The top levels are expanded one at a time and repartitioned after each level, so that even a
    single very large account is listed by many tasks.
    """
    schema = "path string, is_folder boolean, size_bytes long, modified_at timestamp"
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        f"'{MEDIA_ROOT}' AS path",
        "nullif(true, false) AS is_folder",
        "bigint(NULL) AS size_bytes",
        "timestamp(NULL) AS modified_at",
    )
    for _ in range(_FAN_OUT_LEVELS):
        expanded_df = entries_df.mapInArrow(
            partial(_expand_directories, media_dir, False), schema
        )
        entries_df = repartition_for_file_io(expanded_df, "path")
    files_df = entries_df.mapInArrow(
        partial(_expand_directories, media_dir, True), schema
    )
    parsed_path = parse_account_path(F.col("path"))
    return files_df.withColumn(
        "user_dir", F.when(parsed_path.fits, parsed_path.folder)
    ).select(MEDIA_FILE.names)

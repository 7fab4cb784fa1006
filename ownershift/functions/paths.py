"""Column expressions for parsing and validating media paths."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Media storage layout: the root and four directory trees, each with one folder per account.
MEDIA_ROOT = "/data"
UPLOAD, LIBRARY, ENCODED_VIDEO, THUMBS = TREES = (
    "upload",
    "library",
    "encoded-video",
    "thumbs",
)


def is_present(path: Column) -> Column:
    """Check if the path is neither null nor empty. The result is never null."""
    return path.isNotNull() & (path != "")


def is_under(path: Column, folder: str = MEDIA_ROOT) -> Column:
    """Check if the path starts with ``folder`` and a slash; ``/data2/x`` is not under ``/data``."""
    return path.startswith(f"{folder}/")


def _drop_last_bytes(text: Column, num_bytes: Column | int) -> Column:
    """Drop trailing bytes. Slicing as binary avoids decoding the text to count characters."""
    return F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - num_bytes
    ).cast("string")


def before_last_slash(path: Column) -> Column:
    """Return the text before the last slash, or an empty string if there is no slash."""
    last_segment = F.substring_index(path, "/", -1)
    return _drop_last_bytes(path, F.octet_length(last_segment) + 1)


def dirname(path: Column) -> Column:
    """Return the parent directory of ``path``.

    The result has no trailing slash, so both ``/a`` and ``a`` give an empty string. One trailing
    slash in the input counts as part of the last segment: ``/a/b/`` gives ``/a``.
    """
    return F.rtrim(before_last_slash(_drop_last_bytes(path, 1)), F.lit("/"))


def with_tag(path: Column, tag: Column) -> Column:
    """Insert ``+<tag>`` before the file extension, or append it if there is no extension."""
    extension = F.regexp_extract(path, r"[^/](\.[^./]+)\z", 1)
    stem = _drop_last_bytes(path, F.octet_length(extension))
    return F.concat(stem, F.lit("+"), tag, extension)


def normalize_path(path: Column) -> Column:
    """Collapse repeated slashes and ``/./`` segments."""
    return F.regexp_replace(path, r"/(?:\.?/)++", "/")


def is_normalized_media_path(path: Column) -> Column:
    """Check if the path is under the media root and has no empty, ``.`` or ``..`` segment."""
    return path.isNotNull() & is_under(path) & ~path.rlike(r"/\.{0,2}(?:/|\z)")


def has_parent_segment(path: Column) -> Column:
    """Check if any path segment is exactly ``..``."""
    return F.concat(F.lit("/"), path, F.lit("/")).contains("/../")


def has_shell_special(path: Column) -> Column:
    """Check if the path contains a backslash, dollar sign, backtick or quote."""
    return path.rlike(r"""[\\$`'"]""")


def has_control_char(path: Column) -> Column:
    """Check if the path contains a character below U+0020, such as a tab or newline."""
    return path.rlike(r"[\x00-\x1f]")


def tree_name(path: Column) -> Column:
    """Return the name of the directory tree containing the path, or ``other``."""
    matches = (F.when(is_under(path, f"{MEDIA_ROOT}/{tree}"), tree) for tree in TREES)
    return F.coalesce(*matches, F.lit("other"))


class AccountPath(NamedTuple):
    """A path parsed as ``<root>/<tree>/<folder>/<rest>``; valid only where ``fits`` is true."""

    fits: Column
    tree: Column
    folder: Column
    rest: Column

    def with_folder(self, folder: Column) -> Column:
        """Return the path with its account folder replaced by ``folder``."""
        return F.concat_ws("/", F.lit(MEDIA_ROOT), self.tree, folder, self.rest)


def parse_account_path(path: Column) -> AccountPath:
    """Split a path into tree, account folder and relative path, all of which must be non-empty."""
    parts = F.split(F.substr(path, F.lit(len(MEDIA_ROOT) + 2)), "/", 3)
    tree, folder, rest = (F.get(parts, index) for index in range(3))
    is_valid = (
        is_under(path) & tree.isin(*TREES) & is_present(folder) & is_present(rest)
    )
    return AccountPath(is_valid, tree, folder, rest)

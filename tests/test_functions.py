"""Column expressions match their Python equivalents on edge-case strings."""

import subprocess

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownershift.functions import folders, paths
from ownershift.functions.commands import move_command
from ownershift.functions.sql import register_sql_functions
from ownershift.sources.tables import create_small_df

edge_case_paths = st.lists(
    st.text("/ab.\n\\ é\U0001f4f7", max_size=8), min_size=30, max_size=60
)


def evaluate(spark, expression, texts):
    df = create_small_df(
        spark, ({"text": text} for text in texts), StructType().add("text", "string")
    )
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


def handover(src_label="admin", dest_label="B", **options):
    src = folders.Owner("A", src_label)
    dest = folders.Owner("B", dest_label)
    return folders.OwnershipTransfer(src, dest, **options)


def test_dirname_matches_expected_values(spark):
    cases = {
        "/a/b/c.jpg": "/a/b",
        "/a/b//": "/a/b",
        "/a/b/": "/a",
        "/a//b": "/a",
        "/a/b/\n": "/a/b",
        "/a": "",
        "/": "",
        "c.jpg": "",
        "": "",
        None: None,
    }
    register_sql_functions(spark)
    for dirname in (paths.dirname, lambda path: F.call_function("dirname", path)):
        assert evaluate(spark, dirname, cases) == list(cases.values())


@settings(max_examples=15, deadline=None, database=None)
@given(texts=edge_case_paths)
def test_path_functions_match_python(spark, texts):
    def apply_path_functions(path):
        return F.struct(
            paths.dirname(path),
            paths.before_last_slash(path),
            paths.has_parent_segment(path),
        )

    expected = [
        (
            "/".join(text.removesuffix("/").split("/")[:-1]).rstrip("/"),
            text.rpartition("/")[0],
            ".." in text.split("/"),
        )
        for text in texts
    ]
    assert evaluate(spark, apply_path_functions, texts) == expected


@pytest.mark.parametrize(
    ("rewrite", "old", "new"),
    [
        (folders.rewrite_original, "/data/upload/A/1.jpg", "/data/upload/B/1.jpg"),
        (folders.rewrite_original, "/data/library/admin2/1", "/data/library/B2/1"),
        (
            folders.rewrite_original,
            "/data/upload/A/data/library/admin",
            "/data/upload/B/data/library/B",
        ),
        (folders.rewrite_original, "/data/library/Admin/1", "/data/library/Admin/1"),
        (
            folders.rewrite_sidecar,
            "/data/library/admin/1.xmp",
            "/data/library/admin/1.xmp",
        ),
        (folders.rewrite_sidecar, None, None),
        (folders.rewrite_encoded, "", ""),
        (folders.rewrite_encoded, "/data/encoded-video/A/1", "/data/encoded-video/B/1"),
        (
            folders.rewrite_thumb,
            "/x/data/thumbs/A/data/thumbs/A",
            "/x/data/thumbs/B/data/thumbs/B",
        ),
    ],
)
def test_path_rewrites(spark, rewrite, old, new):
    assert evaluate(spark, lambda path: rewrite(path, handover()), [old]) == [new]


def test_regex_characters_in_labels_are_treated_as_literals(spark):
    transfer = handover("a.(+", "$1\\")
    old_paths = ["/data/library/a.(+/x", "/data/library/ab(+/x"]
    new_paths = ["/data/library/$1\\/x", "/data/library/ab(+/x"]
    assert (
        evaluate(
            spark, lambda path: folders.rewrite_original(path, transfer), old_paths
        )
        == new_paths
    )


def test_library_sidecar_paths_are_rewritten_when_enabled(spark):
    transfer = handover(library_sidecars=True)
    new_paths = evaluate(
        spark, lambda p: folders.rewrite_sidecar(p, transfer), ["/data/library/admin/x"]
    )
    assert new_paths == ["/data/library/B/x"]


def test_move_command_escapes_shell_metacharacters(spark, tmp_path):
    # Synthetic file name with characters that a shell would expand if left unescaped.
    name = 'it\'s "$HOME" `id` $(id) \\ \\\n.jpg'
    old = tmp_path / name
    new = tmp_path / name.upper() / name
    old.write_text("content")
    (command,) = evaluate(
        spark, lambda path: move_command(path, F.lit(str(new))), [str(old)]
    )
    subprocess.run(["sh", "-c", command], check=True, cwd=tmp_path)
    assert new.read_text() == "content" and not old.exists()


def test_move_command_handles_empty_and_null_paths(spark):
    commands = evaluate(spark, lambda path: move_command(path, path), ["", None])
    assert commands == ['mkdir -p "" && mv "" ""', None]

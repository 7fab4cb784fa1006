"""Shell commands for file moves. The library generates them but never executes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownershift.functions.paths import dirname


def shell_quote(text: Column) -> Column:
    """Wrap the text in double quotes, escaping characters that the shell would interpret."""
    # Few paths need escaping, and four substring checks are much cheaper than the regex.
    needs_escaping = (
        text.contains('"')
        | text.contains("$")
        | text.contains("`")
        | text.contains("\\")
    )
    escaped = F.when(
        needs_escaping, F.regexp_replace(text, r'["$`\\]', r"\\$0")
    ).otherwise(text)
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def move_command(old_path: Column, new_path: Column) -> Column:
    """Return ``mkdir -p "DIR" && mv "OLD" "NEW"``, or null if either path is null."""
    return F.concat(
        F.lit("mkdir -p "),
        shell_quote(dirname(new_path)),
        F.lit(" && mv "),
        shell_quote(old_path),
        F.lit(" "),
        shell_quote(new_path),
    )

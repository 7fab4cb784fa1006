"""Validate and apply asset filters, which callers pass as SQL predicate strings.

Spark parses filters under standard SQL rules regardless of the session config: double quotes
delimit column names, which may be qualified with ``asset.``, backslashes in strings are literal,
and a date without a time means midnight UTC.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.errors import InvalidFilter
from ownershift.functions.sql import register_sql_functions
from ownershift.schemas import CATALOG_TABLES
from ownershift.session import scoped_settings

# Spark captures these settings when a predicate is applied, so they can be restored afterwards.
_STANDARD_SQL_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parser.escapedStringLiterals": "false",
    "spark.sql.session.timeZone": "UTC",
}

_QUOTED_OR_COMMENT = re.compile(
    r"""(?P<string> '(?:[^']|'')*' )
      | "(?P<name> (?:[^"]|"")* )"
      | (?P<spark_name> `[^`]*` )
      | --[^\r\n]* | /\*.*?\*/""",
    re.DOTALL | re.VERBOSE,
)
_SUBQUERY = re.compile(r"\(\s*(?:select|from|with|table|values)\b", re.IGNORECASE)
_RAISING_CALL = re.compile(r"\b(?:raise_error|assert_true)`?\s*\(", re.IGNORECASE)

# Spark can compile this many filters into one expression without a slow codegen fallback.
_FILTERS_PER_EXPRESSION = 128

# Reads a full catalog table by name.
ReadTable = Callable[[str], DataFrame]

# One value per column type that Spark cannot constant-fold, so the probe forces evaluation.
_PROBE_VALUES = {
    "string": "concat('text', id)",
    "binary": "binary(string(id))",
    "boolean": "id = 0",
    "timestamp": "timestamp_seconds(id)",
}


def _to_spark_quoting(text: str) -> str:
    """Convert standard SQL quoting for Spark, which parses double-quoted identifiers as strings."""

    def convert_token(match: re.Match) -> str:
        if match["name"] is not None:
            return "`" + match["name"].replace('""', '"').replace("`", "``") + "`"
        if match["string"] is not None:
            return match["string"].replace("\\", "\\\\")
        return match["spark_name"] or " "

    return _QUOTED_OR_COMMENT.sub(convert_token, text)


@contextmanager
def _suppress_error_logs() -> Iterator[None]:
    """Suppress the stack trace PySpark logs for an invalid expression even when it is handled."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled


def _strip_strings_and_comments(text: str) -> str:
    """Return the filter with string literals emptied and comments removed."""
    return _QUOTED_OR_COMMENT.sub(
        lambda match: match["spark_name"] or "''", _to_spark_quoting(text)
    )


def _apply_sql_filter(
    asset: DataFrame, text: str, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    condition = _to_spark_quoting(text)
    # Parse both forms: the bare one accepts a trailing word as an alias, and the parenthesized
    # one accepts an unmatched ")".
    try:
        asset.where(condition)
    except AnalysisException as error:
        if not tables or isinstance(error, ParseException):
            raise
    if not tables:
        return asset.where(f"({condition})")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    condition = condition.replace("{", "{{").replace("}", "}}")
    statement = f"WITH {ctes} SELECT * FROM {{rows}} asset WHERE ({condition})"
    return asset.sparkSession.sql(statement, rows=asset, **tables)


def _validate_filter(
    asset: DataFrame, text: str, tables: Mapping[str, DataFrame] | None = None
) -> None:
    """Raise if the filter is not a valid predicate. Does not trigger a Spark job."""
    if "dirname" in text.lower():
        register_sql_functions(asset.sparkSession)
    # inputFiles() triggers constant folding, which exposes malformed date literals.
    _apply_sql_filter(_build_probe_row(asset), text, tables).inputFiles()


def filter_expression(
    asset: DataFrame, text: str, read_table: ReadTable | None = None
) -> DataFrame:
    """Return the assets matching the filter. An invalid filter raises before any job runs.

    With ``read_table``, subqueries may reference the full, unfiltered catalog tables.
    """
    if text is None:
        raise InvalidFilter("a filter must be given; 1=1 matches every asset")
    stripped_sql = _strip_strings_and_comments(text).lower()
    tokens = (
        re.findall(r"\w+", stripped_sql)
        if read_table and _SUBQUERY.search(stripped_sql)
        else ()
    )
    tables = {name: read_table(name) for name in CATALOG_TABLES if name in tokens}
    with scoped_settings(
        asset.sparkSession, _STANDARD_SQL_CONF
    ), _suppress_error_logs():
        try:
            _validate_filter(asset, text, tables)
            return _apply_sql_filter(asset.alias("asset"), text, tables)
        except PySparkException as error:
            reason = str(error).strip().partition("\n")[0]
            raise InvalidFilter(f"cannot use the filter {text!r}: {reason}") from error


def find_referenced_columns(columns: Iterable[str], *filters: str) -> list[str]:
    """Return the ``columns`` that any filter may reference, so the rest can be pruned."""
    tokens = set(re.findall(r"\w+|\*", " ".join(filters).lower()))
    return [name for name in columns if name.lower() in tokens or "*" in tokens]


def _build_probe_row(asset: DataFrame) -> DataFrame:
    columns = (
        f"{_PROBE_VALUES.get(dtype, f'CAST(NULL AS {dtype})')} AS `{name.replace('`', '``')}`"
        for name, dtype in asset.dtypes
    )
    return (
        asset.sparkSession.range(1, numPartitions=1).selectExpr(*columns).alias("asset")
    )


def _safe_predicate(text: str) -> Column:
    """Build a predicate that treats a row-level filter error, such as an invalid cast, as false.

    With an interval operand, ``try_multiply`` returns null on any error, even in its arguments.
    """
    return F.expr(
        f"try_multiply(INTERVAL 1 DAY, int(({_to_spark_quoting(text)}))) <=> INTERVAL 1 DAY"
    )


def get_valid_filters(asset: DataFrame, filters: Iterable[str]) -> list[str]:
    """Return the queued filters that are well-formed and safe to evaluate together.

    Queued filters are untrusted input. They may call any deterministic scalar function, but must
    not contain subqueries, call into the JVM or deliberately raise errors.
    """
    probe_row = _build_probe_row(asset)

    def is_well_formed(text: str) -> bool:
        if _SUBQUERY.search(_strip_strings_and_comments(text)) or _RAISING_CALL.search(
            _strip_strings_and_comments(text)
        ):
            return False
        try:
            _validate_filter(asset, text)
            # Inside an aggregate, Spark accepts only deterministic scalar expressions.
            probe_row.agg(F.count_if(F.expr(_to_spark_quoting(text))))
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def get_compilable_filters(candidates: Sequence[str]) -> list[str]:
        """Bisect to drop failing filters; a malformed pattern only surfaces during codegen."""
        try:
            probe_row.select(*map(_safe_predicate, candidates)).collect()
        except (PySparkException, Py4JJavaError):
            mid = len(candidates) // 2
            halves = (candidates[:mid], candidates[mid:]) if mid else ()
            return [text for half in halves for text in get_compilable_filters(half)]
        return list(candidates)

    with scoped_settings(
        asset.sparkSession, _STANDARD_SQL_CONF
    ), _suppress_error_logs():
        batches = batched(filter(is_well_formed, filters), _FILTERS_PER_EXPRESSION)
        return [text for batch in batches for text in get_compilable_filters(batch)]


def apply_per_row_filters(asset: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Keep rows whose own ``asset_filter`` is in the validated ``filters`` and evaluates to true.

    An error on a row counts as a non-match, so one failing filter never blocks the others.
    """

    def apply_filter_batch(batch: Sequence[str]) -> DataFrame:
        matches = F.when(F.lit(False), False)
        for text in batch:
            matches = matches.when(F.col("asset_filter") == text, _safe_predicate(text))
        in_range = F.col("asset_filter").between(batch[0], batch[-1])
        return asset.alias("asset").where(in_range & matches)

    with scoped_settings(asset.sparkSession, _STANDARD_SQL_CONF):
        filtered_dfs = [
            apply_filter_batch(batch)
            for batch in batched(sorted(filters), _FILTERS_PER_EXPRESSION)
        ]
    return reduce(DataFrame.union, filtered_dfs) if filtered_dfs else asset.limit(0)

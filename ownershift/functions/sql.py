"""Spark SQL path functions for use in asset filters and ad hoc queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DIRNAME_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION dirname(path STRING) RETURNS STRING
RETURN trim(TRAILING '/' FROM regexp_extract(path, '(?s)^(.*)/.', 1))"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``dirname(path)``, the SQL equivalent of ``paths.dirname``, in this session."""
    spark.sql(_DIRNAME_DDL)

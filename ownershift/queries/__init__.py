"""Ready-to-run queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never modified. Queries that write
create a new workspace under ``spark.checkpoint.dir`` and log its path. Other arguments default to
the values in ``examples``. Each module has a companion ``<module>_sql`` with the equivalent queries
in DuckDB SQL.
"""

"""Catalog backed by any database that Spark can access over JDBC."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ownershift.sources.database import Database

_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class JdbcDatabase(Database):
    """Database at a JDBC ``url``. ``properties``, such as user and password, are passed through."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        with self._connection() as connection:
            yield connection.createStatement().executeUpdate
            connection.commit()

    def append(self, name: str, df: DataFrame) -> None:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": _JDBC_BATCH_SIZE,
        }
        df.write.jdbc(
            self.url, self.table(name), "append", {**options, **self.properties}
        )

    def has_table(self, name: str) -> bool:
        physical_name = self.table_names.get(name, name)
        with self._connection() as connection:
            metadata = connection.getMetaData()
            return metadata.getTables(
                None, connection.getSchema(), physical_name, None
            ).next()

    def _fetch(
        self, name: str, schema: StructType, predicates: Sequence[str]
    ) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            self.table(name),
            predicates=list(predicates),
            properties={"fetchsize": _JDBC_BATCH_SIZE, **self.properties},
        )
        return df.select(*(df[column.name].cast(column.dataType) for column in schema))

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection, rolling back any uncommitted changes on exit."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

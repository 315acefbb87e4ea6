"""Upserts into a relational database. Requires the database's JDBC driver on the cluster classpath."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tillstream.storage import materialize

_ON_DUPLICATE_KEY_URLS = ("jdbc:mysql:", "jdbc:mariadb:")
_STAGING_TEXT_TYPE = "VARCHAR(255)"


def upsert_statement(
    url: str, table: str, staging: str, columns: Sequence[str], keys: Sequence[str]
) -> str:
    """Build the SQL to upsert ``staging`` into ``table``. Spark creates ``staging`` with quoted column names."""
    column_list = ", ".join(columns)
    value_columns = [column for column in columns if column not in keys]
    if url.startswith(_ON_DUPLICATE_KEY_URLS):
        assignments = ", ".join(f"{column} = s.{column}" for column in value_columns)
        return f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging} s ON DUPLICATE KEY UPDATE {assignments}"
    merge_condition = " AND ".join(f't.{key} = s."{key}"' for key in keys)
    assignments = ", ".join(f'{column} = s."{column}"' for column in value_columns)
    insert_values = ", ".join(f's."{column}"' for column in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON ({merge_condition}) WHEN MATCHED THEN UPDATE SET {assignments}"
        f" WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({insert_values})"
    )


class JdbcTable:
    """An existing database table whose primary key is ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        table: str,
        schema: str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.table = table
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return a materialized snapshot of the table, unaffected by later upserts."""
        return materialize(
            self.spark.read.jdbc(self.url, self.table, properties=self.properties).to(
                self.schema
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Load ``df`` into a new staging table in parallel, then merge it with one statement.

        The target is updated in a single transaction, and errors propagate to the caller.
        """
        staging = f"{self.table}_{uuid4().hex[:12]}"
        varchar_defs = [
            f"{field.name} {_STAGING_TEXT_TYPE}"
            for field in self.schema
            if field.dataType == StringType()
        ]
        df = df.select(*self.schema.names)
        column_types = {"createTableColumnTypes": ", ".join(varchar_defs)}
        df.limit(0).write.jdbc(
            self.url, staging, properties=self.properties | column_types
        )
        try:
            df.write.jdbc(self.url, staging, mode="append", properties=self.properties)
            self._execute(
                upsert_statement(
                    self.url, self.table, staging, self.schema.names, self.keys
                )
            )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _execute(self, sql: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(sql)

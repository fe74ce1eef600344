"""Register external tables in the session's catalog so any catalog client can query them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aerostrata.sinks.table import Table


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Database:
    """A catalog database of external tables, created under `folder` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark = spark
        self._name = _quote_identifier(name)
        # Use a dedicated empty directory so that dropping the database cannot delete any data.
        location = _quote_literal(f"{folder}/_database")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {location}")

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{self._name}.{_quote_identifier(name)}"

    def declare(
        self,
        name: str,
        schema: StructType,
        file_format: str,
        options: Mapping[str, str],
        partition_column: str | None = None,
    ) -> None:
        """Create an external table at `options["path"]` if the table does not already exist."""
        columns_sql = ", ".join(
            f"{_quote_identifier(c.name)} {c.dataType.simpleString()}" for c in schema
        )
        options_sql = ", ".join(
            f"{option} {_quote_literal(value)}" for option, value in options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns_sql}) "
            f"USING {file_format} OPTIONS ({options_sql}) {partition_clause}"
        )

    def publish(self, name: str, table: Table) -> None:
        """Atomically point the catalog entry `name` at the table's current data.

        A snapshot is registered as a Parquet table, and a merged table as a view over its
        directories. No data is copied.
        """
        if table.keys:
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {table.as_query()}"
            )
            return
        folder = table.as_one_folder()
        self.declare(name, table.read().schema, "parquet", {"path": folder})
        self._spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION {_quote_literal(folder)}"
        )

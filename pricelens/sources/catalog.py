"""External tables and views in the Spark catalog. Replacing one never modifies its data files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {_location(path)}")


def register_external_table(
    spark: SparkSession, name: str, schema: str, path: str
) -> None:
    """Point an external table at a Parquet directory, atomically unless its schema changes."""
    table_type = _get_table_type(spark, name)
    if table_type == "TABLE" and spark.table(name).schema == StructType.fromDDL(schema):
        spark.sql(f"ALTER TABLE {name} SET {_location(path)}")
        return
    if table_type:
        spark.sql(f"DROP {table_type} {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet {_location(path)}")


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, replacing any view or external table with the same name."""
    if _get_table_type(spark, name) == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``TABLE`` or ``VIEW``, or None if the name is not in the catalog.

    Raises ValueError for a managed table, since dropping it would delete its data.
    """
    if not spark.catalog.tableExists(name):
        return None
    table_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        spark.catalog.getTable(name).tableType
    )
    if table_type is None:
        raise ValueError(f"{name} already exists and is not an external table")
    return table_type


def _location(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"

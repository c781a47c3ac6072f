"""Names and namespaces of catalog tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def catalog_name(spark: SparkSession, name: str) -> str:
    """A table name the session can use: a leading catalog that is not configured is dropped."""
    parts = name.split(".")
    if len(parts) == 3 and not spark.conf.get(f"spark.sql.catalog.{parts[0]}", None):
        return ".".join(parts[1:])
    return name


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(catalog_name(spark, name))


def ensure_namespace(spark: SparkSession, name: str) -> None:
    parts = catalog_name(spark, name).split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}")

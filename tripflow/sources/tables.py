"""Named tables kept as one Parquet data set each below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the Parquet data set ``<tables_dir>/<name>.parquet`` (filters and columns push down)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.parquet(*paths)


def read_catalog_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Scan a named catalog table; the namespace depends on the target environment."""
    return spark.table(f"{namespace}.{name}")

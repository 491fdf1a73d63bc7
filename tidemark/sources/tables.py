"""Parquet table reads with declared schemas, and versioned table folders.

A *table folder* holds numbered versions (``v000001``, ``v000002``...).  A writer always writes a
new version next to the old ones and never overwrites a version that a reader may be using, so a
job that dies half way leaves the previous version intact, and a rerun is safe.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.session import file_system


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema (or ``schema``)."""
    declared = schema or schemas.SCHEMAS.get(name)
    reader = spark.read
    if declared:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base_dir, name))


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Parquet scan of ``path`` with the file's own schema, or with ``schema`` when given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


_VERSION = re.compile(r"^v(\d{6})$")


def table_versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed version numbers in a table folder, ascending.

    A version counts as committed once Spark has written its ``_SUCCESS`` marker.
    """
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(file_system(spark, f"{status.getPath()}/_SUCCESS")[1]):
            found.append(int(m.group(1)))
    return sorted(found)


def write_table_version(df: DataFrame, folder: str, spark: SparkSession | None = None) -> str:
    """Write ``df`` as the next version of the table folder and return that version's path."""
    spark = spark or df.sparkSession
    versions = table_versions(spark, folder)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{folder.rstrip('/')}/v{nxt:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, folder: str, number: int,
                 schema: str | None = None) -> DataFrame:
    """Read one version of a table folder."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/v{number:06d}", schema)


def read_latest_version(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Read the newest committed version of a table folder."""
    versions = table_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no committed version in {folder}")
    return read_version(spark, folder, versions[-1], schema)

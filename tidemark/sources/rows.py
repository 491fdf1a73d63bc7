"""Small tables from literal rows, for reference data and examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: list[tuple], names: list[str] | str) -> DataFrame:
    """A DataFrame of ``rows``; ``names`` is a list of column names (types inferred) or a
    schema string."""
    return spark.createDataFrame(rows, names)

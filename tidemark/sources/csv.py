"""CSV files with a header row that survive any text: commas, quotes, line breaks, blanks.

Values are quoted where needed and quotes are doubled (RFC 4180); white space is kept as is;
timestamps are written with all six fractional digits.  NULL and the empty string are both
written as an empty field, so they read back alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a folder of UTF-8 CSV files with a header row."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)
    return folder


def read_csv_with_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV folder with the column names of its header, every column as a string."""
    return spark.read.options(**CSV_OPTIONS).csv(folder)


def read_csv_as_text(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder that holds exactly ``columns``, in order, every one as a string."""
    ddl = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_OPTIONS).schema(ddl).csv(folder)

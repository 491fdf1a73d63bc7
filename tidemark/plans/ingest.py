"""Loading party versions: typed Parquet load with validation, and CSV delivery round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.session import run_folder
from tidemark.sources.csv import read_csv_as_text, write_csv
from tidemark.sources.tables import read_latest_version, table_path, write_table_version

PARTY_COLUMNS = schemas.column_names(schemas.PARTY_VERSIONS)


def validate_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split party versions into valid distinct rows and distinct rejects with a ``reason``.

    Valid: a non-blank customer id, a start time, and an end that is NULL or not before the start.
    """
    cid = F.col("customer_id")
    start, end = F.col("record_start_ts"), F.col("record_end_ts")
    reason = (F.when(cid.isNull() | (F.trim(cid) == ""), "missing customer_id")
              .when(start.isNull(), "missing record_start_ts")
              .when(end.isNotNull() & (end < start), "record_end_ts before record_start_ts"))
    tagged = versions.dropDuplicates().withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejects = tagged.filter(F.col("reason").isNotNull())
    return valid, rejects


def run_typed_load(spark: SparkSession, path: str, out_dir: str) -> str:
    """Read party versions with the declared schema; write valid rows and the quarantine."""
    versions = spark.read.schema(schemas.PARTY_VERSIONS).parquet(path)
    valid, rejects = validate_versions(versions)
    write_table_version(rejects, f"{out_dir}/quarantine", spark)
    write_table_version(valid, f"{out_dir}/party_versions", spark)
    return out_dir


def party_versions_typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, validate and deduplicate party versions; return the valid table."""
    out = run_folder(spark, "party_versions_typed_load")
    run_typed_load(spark, table_path(base_dir, "party_versions"), out)
    return read_latest_version(spark, f"{out}/party_versions", schemas.PARTY_VERSIONS)


PARTY_VERSIONS_TYPED_LOAD_SQL = """
SELECT DISTINCT * FROM party_versions
WHERE customer_id IS NOT NULL AND trim(customer_id) <> '' AND record_start_ts IS NOT NULL
  AND (record_end_ts IS NULL OR record_end_ts >= record_start_ts)
"""


def cast_to_schema(text: DataFrame, ddl: str) -> DataFrame:
    """Cast all-text columns to a declared schema; empty text becomes NULL."""
    cols = []
    for field in StructType.fromDDL(ddl).fields:
        raw = F.col(field.name)
        value = F.when(raw == "", F.lit(None)).otherwise(raw)
        kind = field.dataType.simpleString()
        if kind == "timestamp_ntz":
            value = F.to_timestamp_ntz(value, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
        elif kind != "string":
            value = value.cast(field.dataType)
        cols.append(value.alias(field.name))
    return text.select(*cols)


def customers_csv_round_trip(spark: SparkSession, versions: DataFrame, folder: str) -> DataFrame:
    """Write ``versions`` as CSV with a header, read them back as text, cast to the schema."""
    write_csv(versions, folder)
    text = read_csv_as_text(spark, folder, PARTY_COLUMNS)
    return cast_to_schema(text, schemas.PARTY_VERSIONS).dropDuplicates()


def customers_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver party versions as CSV and ingest them back into the declared schema."""
    versions = spark.read.schema(schemas.PARTY_VERSIONS).parquet(
        table_path(base_dir, "party_versions"))
    folder = f"{run_folder(spark, 'customers_csv_ingest')}/csv"
    return customers_csv_round_trip(spark, versions, folder)


CUSTOMERS_CSV_INGEST_SQL = "SELECT DISTINCT " + ", ".join(
    c if c in ("change_scn", "record_start_ts", "record_end_ts") else f"NULLIF({c}, '') AS {c}"
    for c in PARTY_COLUMNS) + " FROM party_versions"

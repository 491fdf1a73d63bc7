"""One row per customer that sums up its address data, from customer tables stored in buckets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import changed_vs_previous
from tidemark.plans.common import CHANGED_SQL, CUSTOMER, VERSION_ORDER, VERSION_WINDOW_SQL, version_sequence
from tidemark.schemas import ADDRESS_LINES
from tidemark.session import run_folder
from tidemark.sources.buckets import BucketedTable
from tidemark.sources.tables import read_table


def customer_tables(spark: SparkSession, folder: str, prefix: str,
                    buckets: int) -> tuple[BucketedTable, BucketedTable]:
    """Versions and address rows in buckets of customers, below ``folder``."""
    return (BucketedTable(spark, f"{prefix}_versions", f"{folder}/versions", *CUSTOMER,
                          tuple(VERSION_ORDER), buckets),
            BucketedTable(spark, f"{prefix}_addresses", f"{folder}/addresses", "party_entity_number",
                          ("address_start_date",), buckets))


def customer_overview_of(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer: ``versions`` (distinct), ``address_changes``, ``since`` (start of the last version
    that changed the address; NULL without a change) and ``address_rows`` under exactly its number.

    Customers come from both tables.  Stored in buckets of customers, neither is shuffled.
    """
    ordered = version_sequence(versions, lags=ADDRESS_LINES)
    changed = changed_vs_previous(ADDRESS_LINES)
    histories = ordered.groupBy(*CUSTOMER).agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(changed).alias("address_changes"),
        F.max(F.when(changed, F.col("record_start_ts"))).alias("since"))
    rows = addresses.filter("party_entity_number IS NOT NULL").groupBy(
        F.col("party_entity_number").alias("customer_id")).agg(F.count(F.lit(1)).alias("address_rows"))
    counts = ("versions", "address_changes", "address_rows")
    return histories.join(rows, "customer_id", "full").select(
        "customer_id", "since", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def customer_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store both customer tables in buckets, then sum them up per customer."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    versions, addresses = customer_tables(
        spark, run_folder(spark, "customer_tables"), f"customers_{uuid.uuid4().hex}", buckets)
    return customer_overview_of(versions.write(read_table(spark, base_dir, "party_versions")),
                                addresses.write(read_table(spark, base_dir, "party_addresses")))


CUSTOMER_OVERVIEW_SQL = f"""
WITH f AS (SELECT *, {CHANGED_SQL} AS changed FROM (SELECT DISTINCT * FROM party_versions) v
           {VERSION_WINDOW_SQL}),
h AS (SELECT customer_id, COUNT(*) AS versions, COUNT_IF(changed) AS address_changes,
             MAX(record_start_ts) FILTER (changed) AS since FROM f GROUP BY customer_id),
a AS (SELECT party_entity_number AS customer_id, COUNT(*) AS address_rows FROM party_addresses
      WHERE party_entity_number IS NOT NULL GROUP BY 1)
SELECT COALESCE(h.customer_id, a.customer_id) AS customer_id, since,
       COALESCE(versions, 0) AS versions, COALESCE(address_changes, 0) AS address_changes,
       COALESCE(address_rows, 0) AS address_rows
FROM h FULL JOIN a ON h.customer_id = a.customer_id
"""

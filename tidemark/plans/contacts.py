"""Jobs over long-form contact points of parties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_text
from tidemark.operators.classify import classify_by_kind as _classify_by_kind
from tidemark.sources.tables import read_table


def _contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "party_contacts")


def classify_by_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address type code of each contact row from its party type and address kind."""
    out = _classify_by_kind(_contacts(spark, base_dir))
    return out.select("contact_id", "customer_id", "address_type_code")


CLASSIFY_BY_KIND_SQL = """
SELECT contact_id, customer_id,
       CASE WHEN lower(trim(type)) = 'street_address' AND upper(trim(party_type)) = 'INDIVIDUAL'
            THEN 'HOM'
            WHEN lower(trim(type)) = 'street_address' AND upper(trim(party_type)) = 'ORGANIZATION'
            THEN 'ROA'
            WHEN lower(trim(type)) = 'mail_address'
             AND upper(trim(party_type)) IN ('INDIVIDUAL', 'ORGANIZATION') THEN 'COM' END
         AS address_type_code
FROM party_contacts
"""


def duplicate_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of contact rows recording the same contact point, with the row to keep.

    The row to keep (latest update, then highest id) is a partial ``max`` per group, so a group
    holding many rows is reduced before the shuffle.
    """
    c = _contacts(spark, base_dir).select(
        F.trim("customer_id").alias("customer_id"), F.lower(F.trim("type")).alias("kind"),
        normalize_text("line_text").alias("line_key"), "updated_ts", "contact_id")
    c = c.filter(F.col("kind").isNotNull() & F.col("line_key").isNotNull())
    g = c.groupBy("customer_id", "kind", "line_key").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.max(F.struct("updated_ts", "contact_id")).alias("_keep"))
    return g.filter(F.col("contacts") >= 2).select(
        "customer_id", "kind", "line_key", "contacts",
        F.col("_keep.contact_id").alias("keep_contact_id"))


DUPLICATE_CONTACTS_SQL = """
WITH n AS (
  SELECT trim(customer_id) AS customer_id, lower(trim(type)) AS kind,
         NULLIF(lower(trim(regexp_replace(nfc_normalize(line_text), '\\s+', ' ', 'g'))), '')
           AS line_key, updated_ts, contact_id
  FROM party_contacts
)
SELECT customer_id, kind, line_key, COUNT(*) AS contacts,
       arg_max(contact_id, (updated_ts, contact_id)) AS keep_contact_id
FROM n WHERE kind IS NOT NULL AND line_key IS NOT NULL
GROUP BY customer_id, kind, line_key HAVING COUNT(*) >= 2
"""

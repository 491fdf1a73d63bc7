"""Jobs over all customer tables: one current record per customer, and deletion after retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import clean_party_number
from tidemark.plans.common import is_open
from tidemark.schemas import ntz_literal
from tidemark.session import materialize, run_folder
from tidemark.sources.tables import read_latest_version, read_table, write_table_version


def master_records(versions: DataFrame, addresses: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per customer: its latest version, newest contact values and registered office.

    Contacts and addresses belong to a customer if their party numbers are equal without surrounding
    blanks and leading zeros.  Each table is reduced to a row per party before they meet.
    """
    latest = versions.groupBy("customer_id").agg(F.max_by(
        F.struct("customer_type_desc", "street_address_1", "mailing_address_1", "record_end_ts"),
        F.struct("record_start_ts", "change_scn")).alias("v"))
    base = latest.select(
        "customer_id", clean_party_number("customer_id").alias("_party"),
        F.upper(F.trim("v.customer_type_desc")).alias("party_type"), "v.*").withColumn(
        "active", F.col("record_end_ts").isNull() | is_open())

    def newest(column: str, kind: str | None = None):
        text = F.trim(F.col(column))
        wanted = text != ""
        if kind:
            wanted = wanted & (F.lower(F.trim("type")) == kind)
        return F.max(F.when(wanted, F.struct("updated_ts", "contact_id", text.alias("value"))))["value"]

    reached = contacts.groupBy(clean_party_number("customer_id").alias("_party")).agg(
        newest("name").alias("name"), newest("line_text", "email").alias("email"),
        newest("line_text", "phone").alias("phone"))
    current = addresses.filter(F.col("address_line_1_text").isNotNull() & (
        F.col("address_end_date").isNull() | is_open("address_end_date")))
    offices = (current.groupBy(clean_party_number("party_entity_number").alias("_party"), "address_start_date")
               .agg(F.min("address_line_1_text").alias("line")).groupBy("_party")
               .agg(F.max(F.struct("address_start_date", "line"))["line"].alias("_office")))
    return base.join(reached, "_party", "left").join(offices, "_party", "left").select(
        "customer_id", "party_type", "active", "name", "street_address_1", "mailing_address_1",
        F.when(F.col("party_type") == "ORGANIZATION", F.col("_office")).alias("office_line"),
        "email", "phone")


def customer_master_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master records of a folder of tables."""
    return master_records(*[read_table(spark, base_dir, t)
                            for t in ("party_versions", "party_addresses", "party_contacts")])


CUSTOMER_MASTER_RECORD_SQL = """
WITH v AS (
  SELECT *, ltrim(trim(customer_id), '0') AS party FROM party_versions
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY record_start_ts DESC, change_scn DESC) = 1),
c AS (SELECT *, ltrim(trim(customer_id), '0') AS party, lower(trim(type)) AS kind FROM party_contacts),
n AS (SELECT party, arg_max(trim(name), (updated_ts, contact_id)) AS value FROM c WHERE trim(name) <> ''
      GROUP BY party),
l AS (SELECT party, kind, arg_max(trim(line_text), (updated_ts, contact_id)) AS value FROM c
      WHERE trim(line_text) <> '' GROUP BY party, kind),
o AS (SELECT ltrim(trim(party_entity_number), '0') AS party, address_line_1_text AS line
      FROM party_addresses
      WHERE address_line_1_text IS NOT NULL
        AND (address_end_date IS NULL OR address_end_date = TIMESTAMP '5999-01-01')
      QUALIFY ROW_NUMBER() OVER (PARTITION BY party ORDER BY address_start_date DESC NULLS LAST, line) = 1)
SELECT customer_id, upper(trim(customer_type_desc)) AS party_type,
       COALESCE(record_end_ts = TIMESTAMP '5999-01-01', TRUE) AS active, n.value AS name,
       street_address_1, mailing_address_1,
       CASE WHEN upper(trim(customer_type_desc)) = 'ORGANIZATION' THEN o.line END AS office_line,
       e.value AS email, p.value AS phone
FROM v LEFT JOIN n ON n.party = v.party LEFT JOIN o ON o.party = v.party
LEFT JOIN l e ON e.party = v.party AND e.kind = 'email'
LEFT JOIN l p ON p.party = v.party AND p.kind = 'phone'
"""

#: Customer tables and their column with the party number.
PARTY_NUMBERS = {"party_versions": "customer_id", "party_addresses": "party_entity_number",
                 "party_contacts": "customer_id"}
RETENTION_CUTOFF = dt.datetime(2021, 12, 1)


def purge_customers(tables: dict[str, DataFrame], cutoff: dt.datetime, out_dir: str) -> None:
    """Write each table without the parties whose versions all ended before ``cutoff``.

    ``tables`` has the names of ``PARTY_NUMBERS``.  Party numbers are compared without surrounding blanks
    and leading zeros; a number that is nothing else is never purged.  Other rows stay as they are,
    repeats and unknown parties included.

    ``out_dir/purged`` records each purged party and how many rows of each table it had.  It is written
    first, so a job that stops later can be repeated.
    """
    spark = tables["party_versions"].sparkSession
    party = {name: clean_party_number(column) for name, column in PARTY_NUMBERS.items()}
    end = F.col("record_end_ts")
    ended = tables["party_versions"].groupBy(party["party_versions"].alias("party_number")).agg(
        F.max(end).alias("last_end_ts"), F.count(F.lit(1)).alias("version_rows"),
        F.count_if(end.isNull() | (end >= ntz_literal(cutoff))).alias("_held")).filter(
        "_held = 0 AND party_number <> ''").drop("_held")
    ended = materialize(ended, "ended_parties")
    purged = ended
    for name, count in (("party_addresses", "address_rows"), ("party_contacts", "contact_rows")):
        rows = tables[name].groupBy(party[name].alias("party_number")).agg(F.count(F.lit(1)).alias(count))
        purged = purged.join(rows, "party_number", "left").fillna(0, [count])
    write_table_version(purged, f"{out_dir}/purged", spark)
    gone = ended.select(F.col("party_number").alias("_gone"))
    for name, table in tables.items():
        write_table_version(table.join(gone, party[name] == F.col("_gone"), "left_anti"),
                            f"{out_dir}/{name}", spark)


def customer_retention_purge(spark: SparkSession, base_dir: str,
                             cutoff: dt.datetime = RETENTION_CUTOFF) -> DataFrame:
    """Purge a copy of the tables and return the record of it."""
    out = run_folder(spark, "customer_retention_purge")
    purge_customers({t: read_table(spark, base_dir, t) for t in PARTY_NUMBERS}, cutoff, out)
    return read_latest_version(spark, f"{out}/purged")


CUSTOMER_RETENTION_PURGE_SQL = """
WITH p AS (
  SELECT ltrim(trim(customer_id), '0') AS party_number, MAX(record_end_ts) AS last_end_ts,
         COUNT(*) AS version_rows
  FROM party_versions GROUP BY 1
  HAVING party_number <> '' AND bool_and(COALESCE(record_end_ts < TIMESTAMP '2021-12-01', FALSE)))
SELECT *,
       (SELECT COUNT(*) FROM party_addresses WHERE ltrim(trim(party_entity_number), '0') = party_number)
         AS address_rows,
       (SELECT COUNT(*) FROM party_contacts WHERE ltrim(trim(customer_id), '0') = party_number)
         AS contact_rows
FROM p
"""

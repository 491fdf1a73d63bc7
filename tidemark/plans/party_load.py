"""Loading newly delivered customer records, and mapping misspelt party numbers to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import clean_party_number
from tidemark.operators.sequence import find_segments, sequence
from tidemark.plans.common import CUSTOMER
from tidemark.schemas import OPEN_END, PARTY_DESCRIPTIVE, PARTY_VERSIONS, column_names, ntz_literal
from tidemark.session import run_folder
from tidemark.sources.tables import read_latest_version, read_table, write_table_version


def load_party_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """The versioned customer table after loading ``updates``.

    A delivered record becomes a version where it differs from the record that held just before it;
    late records are put in their place in time.  It ends where the customer's next version starts.
    A stored version that is followed by a new one ends there, unless it ended earlier; otherwise
    stored versions stay as they are, their gaps and overlaps included.  Loading the same records
    again changes nothing.
    """
    stored = versions.withColumn("_new", F.lit(0))
    delivered = (updates.withColumnRenamed("effective_ts", "record_start_ts")
                 .withColumns({"record_end_ts": F.lit(None).cast("timestamp_ntz"),
                               "_new": F.lit(1)}))
    rows = stored.unionByName(delivered).withColumn("_record", F.struct(*PARTY_DESCRIPTIVE))
    order = ["record_start_ts", "change_scn", "_new"]
    segments = find_segments(rows, CUSTOMER, order)
    compared = sequence(rows, CUSTOMER, order, lags=["_record"],
                        dedupe_on=["change_scn", "_new"], segments=segments)
    repeats = ((F.col("_new") == 1) & ~F.col("_first")
               & F.col("_record").eqNullSafe(F.col("prev__record")))
    kept = compared.filter(~repeats).drop("_record", "prev__record", "_first", "_last")
    placed = sequence(kept, CUSTOMER, order, leads=["record_start_ts", "_new"], segments=segments)
    start, end = F.col("next_record_start_ts"), F.col("record_end_ts")
    cut = (F.col("next__new") == 1) & (end.isNull() | (end > start))
    new_end = (F.when(F.col("_new") == 1, F.coalesce(start, ntz_literal(OPEN_END)))
               .when(cut, start).otherwise(end))
    return placed.withColumn("record_end_ts", new_end).select(*column_names(PARTY_VERSIONS))


def party_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer table with the delivered records as a new table version; return it."""
    folder = f"{run_folder(spark, 'party_history_load')}/party_versions"
    write_table_version(load_party_updates(read_table(spark, base_dir, "party_versions"),
                                           read_table(spark, base_dir, "party_updates")),
                        folder, spark)
    return read_latest_version(spark, folder, PARTY_VERSIONS)


_RECORD_SQL = ", ".join(PARTY_DESCRIPTIVE)

PARTY_HISTORY_LOAD_SQL = f"""
WITH u AS (
  SELECT DISTINCT customer_id, change_scn, record_start_ts, record_end_ts, 0 AS new, {_RECORD_SQL}
  FROM party_versions
  UNION ALL
  SELECT DISTINCT customer_id, change_scn, effective_ts, NULL, 1, {_RECORD_SQL} FROM party_updates
), p AS (
  SELECT *, ROW({_RECORD_SQL}) AS rec, LAG(ROW({_RECORD_SQL})) OVER w AS before,
         ROW_NUMBER() OVER w AS rn
  FROM u WINDOW w AS (PARTITION BY customer_id ORDER BY record_start_ts, change_scn, new)
), k AS (
  SELECT *, LEAD(record_start_ts) OVER w AS next_start, LEAD(new) OVER w AS next_new
  FROM p WHERE new = 0 OR rn = 1 OR rec IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY customer_id ORDER BY record_start_ts, change_scn, new)
)
SELECT customer_id, change_scn, record_start_ts,
       CASE WHEN new = 1 THEN COALESCE(next_start, TIMESTAMP '5999-01-01 00:00:00')
            WHEN next_new = 1 AND (record_end_ts IS NULL OR record_end_ts > next_start)
            THEN next_start ELSE record_end_ts END AS record_end_ts, {_RECORD_SQL}
FROM k
"""


def map_party_numbers(addresses: DataFrame, customers: DataFrame) -> DataFrame:
    """Per dirty party number of ``addresses``, the customer it means.

    A number is dirty when trimming it and removing leading zeros changes it.  It means the customer
    whose cleaned id equals its own cleaned form.  With several such customers ``ambiguous`` is true
    and none is chosen; a number that cleans to nothing has none.
    """
    number = F.col("party_entity_number")
    dirty = (addresses.groupBy("party_entity_number").agg(F.count(F.lit(1)).alias("address_rows"))
             .withColumn("_clean", clean_party_number("party_entity_number"))
             .filter(F.col("_clean") != number))
    known = (customers.select("customer_id").distinct()
             .groupBy(clean_party_number("customer_id").alias("_clean"))
             .agg(F.count(F.lit(1)).alias("_n"), F.min("customer_id").alias("_customer"))
             .filter(F.col("_clean") != ""))
    candidates = F.coalesce("_n", F.lit(0))
    return dirty.join(known, "_clean", "left").select(
        "party_entity_number", F.when(candidates == 1, F.col("_customer")).alias("customer_id"),
        candidates.alias("candidates"), (candidates > 1).alias("ambiguous"), "address_rows")


def party_number_repair_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dirty party numbers of the address table and the loaded or delivered customers they mean."""
    customers = (read_table(spark, base_dir, "party_versions").select("customer_id")
                 .unionByName(read_table(spark, base_dir, "party_updates").select("customer_id")))
    return map_party_numbers(read_table(spark, base_dir, "party_addresses"), customers)


PARTY_NUMBER_REPAIR_MAP_SQL = """
WITH c AS (SELECT customer_id, ltrim(trim(customer_id), '0') AS clean
           FROM (SELECT customer_id FROM party_versions UNION SELECT customer_id FROM party_updates)),
a AS (SELECT party_entity_number, ltrim(trim(party_entity_number), '0') AS clean,
             COUNT(*) AS address_rows
      FROM party_addresses GROUP BY party_entity_number)
SELECT party_entity_number,
       CASE WHEN COUNT(customer_id) = 1 THEN MIN(customer_id) END AS customer_id,
       COUNT(customer_id) AS candidates, COUNT(customer_id) > 1 AS ambiguous,
       ANY_VALUE(address_rows) AS address_rows
FROM a LEFT JOIN c ON a.clean = c.clean AND a.clean <> ''
WHERE a.clean <> party_entity_number GROUP BY party_entity_number
"""

"""Address history jobs: nested per-customer histories and their messages.

The flagship job answers "which past address changes did each customer have?": it flags the
versions whose address lines changed, keeps the closed ones, classifies each as home,
communication or registered office, nests them per customer in version order and publishes one
JSON message per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.changes import flag_changes
from tidemark.operators.classify import classify_strict
from tidemark.operators.history import (
    HISTORY_ENTRY,
    collect_history,
    history_messages as encode_messages,
    parse_history_messages,
)
from tidemark.operators.sequence import find_segments
from tidemark.plans.common import (
    CHANGED_SQL,
    CLOSED_SQL,
    CUSTOMER,
    KIND_SQL,
    LABEL_SQL,
    LINE_SQL,
    STRICT_CODE_SQL,
    VERSION_WINDOW_SQL,
    VERSION_ORDER,
    is_closed,
    matched_parties,
)
from tidemark.plans.ingest import cast_to_schema
from tidemark.schemas import ADDRESS_LINES
from tidemark.session import run_folder
from tidemark.sources.csv import read_csv_with_header
from tidemark.sources.messages import publish, read_messages
from tidemark.sources.tables import read_table, table_path


def change_history(versions: DataFrame, addresses: DataFrame,
                   exact_types: bool = False) -> DataFrame:
    """Nested history of closed versions whose address changed, per matched customer.

    Changes are flagged over all of a customer's versions before the closed filter, so the first
    version (never a change) and the open version (not closed) are both left out.
    """
    # Hot customers are searched in the version table alone, without the join.
    flagged = flag_changes(matched_parties(versions, addresses), CUSTOMER, VERSION_ORDER,
                           ADDRESS_LINES, dedupe_on=["change_scn"],
                           segments=find_segments(versions, CUSTOMER, VERSION_ORDER))
    kept = flagged.filter((F.col("address_changed") == 1) & is_closed())
    return collect_history(classify_strict(kept, exact_types=exact_types))


def run_change_history(spark: SparkSession, versions_path: str, addresses_path: str,
                       sink: str) -> str:
    """Read both tables with their declared schemas, build the histories, publish messages."""
    versions = spark.read.schema(schemas.PARTY_VERSIONS).parquet(versions_path)
    addresses = spark.read.schema(schemas.PARTY_ADDRESSES).parquet(addresses_path)
    return publish(encode_messages(change_history(versions, addresses)), sink)


#: Columns of delivered customer files that are named differently from the customer table's.
FILE_COLUMNS = {"customer_id": "party_number", "record_start_ts": "change_begin_date",
                "record_end_ts": "change_end_date"}


def run_change_history_from_csv(spark: SparkSession, versions_csv: str, addresses_csv: str,
                                sink: str, names: dict[str, str] | None = None,
                                exact_types: bool = True) -> str:
    """Build the histories from CSV files with a header row, and publish them as messages.

    ``names`` maps columns of the customer table to the customer file's (``FILE_COLUMNS`` by
    default).  Empty text counts as NULL.
    """
    names = FILE_COLUMNS if names is None else names
    text = read_csv_with_header(spark, versions_csv)
    versions = cast_to_schema(
        text.select(*[F.col(names.get(c, c)).alias(c)
                      for c in schemas.column_names(schemas.PARTY_VERSIONS)]),
        schemas.PARTY_VERSIONS)
    addresses = cast_to_schema(read_csv_with_header(spark, addresses_csv), schemas.PARTY_ADDRESSES)
    return publish(encode_messages(change_history(versions, addresses, exact_types)), sink)


def address_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the publishing job into a fresh folder and return the histories it published."""
    sink = f"{run_folder(spark, 'address_change_history')}/messages"
    run_change_history(spark, table_path(base_dir, "party_versions"),
                       table_path(base_dir, "party_addresses"), sink)
    return parse_history_messages(read_messages(spark, sink))


def history_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``key``/``value`` JSON message per customer with a change history."""
    sink = f"{run_folder(spark, 'history_messages')}/messages"
    run_change_history(spark, table_path(base_dir, "party_versions"),
                       table_path(base_dir, "party_addresses"), sink)
    return read_messages(spark, sink)


def change_history_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change histories without publishing them."""
    return change_history(read_table(spark, base_dir, "party_versions"),
                          read_table(spark, base_dir, "party_addresses"))


ADDRESS_CHANGE_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT * FROM party_versions
  WHERE customer_id IN (SELECT party_entity_number FROM party_addresses)
), f AS (
  SELECT *, {CHANGED_SQL} AS changed FROM v {VERSION_WINDOW_SQL}
), k AS (
  SELECT *, {STRICT_CODE_SQL} AS code FROM f WHERE changed AND {CLOSED_SQL}
)
SELECT customer_id,
       list({{'address_type_code': code,
              'address_type': {LABEL_SQL.format(code='code', default="'UNKNOWN'")},
              'address_line_1_text': {LINE_SQL.format(code='code')},
              'address_start_date': record_start_ts,
              'address_end_date': record_end_ts}} ORDER BY record_start_ts, change_scn)
         AS address_history
FROM k GROUP BY customer_id
"""


# --- histories and typed addresses of every closed version ------------------------------------

def _address_counts(addresses: DataFrame) -> DataFrame:
    """Address rows per exact party number (repeats counted), aggregated before the shuffle."""
    return (addresses.filter(F.col("party_entity_number").isNotNull())
            .groupBy(F.col("party_entity_number").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("_pairs")))


def paired_closed_versions(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Closed versions, each repeated once per address row of exactly its party number.

    The pairing only multiplies rows (no address column is used), so the versions are joined to
    a per-party count of address rows rather than to the address rows themselves.
    """
    closed = versions.filter(is_closed())
    joined = closed.join(_address_counts(addresses), "customer_id")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_pairs")))).drop(
        "_pairs", "_copy")


def closed_history(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer, the nested history of every closed version paired with its address rows."""
    from tidemark.operators.classify import classify_mailing_fallback

    return collect_history(classify_mailing_fallback(paired_closed_versions(versions, addresses)))


def closed_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of every closed version and address-row pair, with no change test."""
    return closed_history(read_table(spark, base_dir, "party_versions"),
                          read_table(spark, base_dir, "party_addresses"))


CLOSED_ADDRESS_HISTORY_SQL = f"""
WITH k AS (
  SELECT v.*, CASE WHEN upper(trim(customer_type_desc)) = 'INDIVIDUAL'
                    AND street_address_1 IS NOT NULL THEN 'HOM'
                   WHEN upper(trim(customer_type_desc)) = 'ORGANIZATION'
                    AND street_address_1 IS NOT NULL THEN 'ROA'
                   WHEN mailing_address_1 IS NOT NULL THEN 'COM' END AS code
  FROM party_versions v JOIN party_addresses a ON v.customer_id = a.party_entity_number
  WHERE {CLOSED_SQL.replace('record_end_ts', 'v.record_end_ts')}
)
SELECT customer_id,
       list({{'address_type_code': code,
              'address_type': {LABEL_SQL.format(code='code', default='NULL')},
              'address_line_1_text': {LINE_SQL.format(code='code')},
              'address_start_date': record_start_ts,
              'address_end_date': record_end_ts}} ORDER BY record_start_ts, change_scn)
         AS address_history
FROM k GROUP BY customer_id
"""


def typed_closed_addresses_of(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Typed street and mailing addresses of every closed version and address-row pair."""
    from tidemark.operators.classify import fan_out_addresses

    keep = ["customer_id", "record_start_ts", "record_end_ts"]
    rows = fan_out_addresses(paired_closed_versions(versions, addresses), keep=keep)
    return rows.select("customer_id", "address_type_code", "address_type",
                       "address_line_1_text", "record_start_ts", "record_end_ts")


def typed_closed_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed addresses of closed versions as a table and return it."""
    from tidemark.sources.tables import read_latest_version, write_table_version

    folder = f"{run_folder(spark, 'typed_closed_addresses')}/typed_addresses"
    rows = typed_closed_addresses_of(read_table(spark, base_dir, "party_versions"),
                                     read_table(spark, base_dir, "party_addresses"))
    write_table_version(rows, folder, spark)
    return read_latest_version(spark, folder)


TYPED_CLOSED_ADDRESSES_SQL = f"""
WITH p AS (
  SELECT v.*, {KIND_SQL.replace('customer_type_desc', 'v.customer_type_desc')} AS kind
  FROM party_versions v JOIN party_addresses a ON v.customer_id = a.party_entity_number
  WHERE {CLOSED_SQL.replace('record_end_ts', 'v.record_end_ts')}
)
SELECT customer_id,
       CASE kind WHEN 'INDIVIDUAL' THEN 'HOM' ELSE 'ROA' END AS address_type_code,
       CASE kind WHEN 'INDIVIDUAL' THEN 'Home' ELSE 'Registered office address' END
         AS address_type,
       street_address_1 AS address_line_1_text, record_start_ts, record_end_ts
FROM p WHERE kind IN ('INDIVIDUAL', 'ORGANIZATION') AND street_address_1 IS NOT NULL
UNION ALL
SELECT customer_id, 'COM', 'Communication Address', mailing_address_1, record_start_ts,
       record_end_ts
FROM p WHERE kind IN ('INDIVIDUAL', 'ORGANIZATION') AND mailing_address_1 IS NOT NULL
"""


def registered_office_fanout_of(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Typed entries per distinct version and distinct address row of exactly its party.

    Organizations take their registered office line (and its presence) from the address row.
    """
    from tidemark.operators.classify import fan_out_registered
    from tidemark.plans.common import distinct_versions

    v = distinct_versions(versions).select(
        "customer_id", "change_scn", "record_start_ts", "record_end_ts", "customer_type_desc",
        "street_address_1", "mailing_address_1")
    a = addresses.dropDuplicates().select(
        F.col("party_entity_number").alias("customer_id"), "address_line_1_text",
        "address_start_date", "address_end_date")
    keep = ["customer_id", "change_scn", "record_start_ts", "record_end_ts",
            "address_start_date", "address_end_date"]
    rows = fan_out_registered(v.join(a, "customer_id"), keep=keep)
    return rows.select("customer_id", "change_scn", "address_type_code", "address_type",
                       "address_line_1_text", "record_start_ts", "record_end_ts",
                       "address_start_date", "address_end_date")


def registered_office_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed addresses per version and address row; registered offices from the address table."""
    return registered_office_fanout_of(read_table(spark, base_dir, "party_versions"),
                                       read_table(spark, base_dir, "party_addresses"))


REGISTERED_OFFICE_FANOUT_SQL = f"""
WITH p AS (
  SELECT v.customer_id, v.change_scn, v.record_start_ts, v.record_end_ts, v.street_address_1,
         v.mailing_address_1, a.address_line_1_text AS office, a.address_start_date,
         a.address_end_date, {KIND_SQL.replace('customer_type_desc', 'v.customer_type_desc')}
           AS kind
  FROM (SELECT DISTINCT * FROM party_versions) v
  JOIN (SELECT DISTINCT * FROM party_addresses) a ON v.customer_id = a.party_entity_number
)
SELECT customer_id, change_scn, 'HOM' AS address_type_code, 'Home' AS address_type,
       street_address_1 AS address_line_1_text, record_start_ts, record_end_ts,
       address_start_date, address_end_date
FROM p WHERE kind = 'INDIVIDUAL' AND street_address_1 IS NOT NULL
UNION ALL
SELECT customer_id, change_scn, 'ROA', 'Registered office address', office, record_start_ts,
       record_end_ts, address_start_date, address_end_date
FROM p WHERE kind = 'ORGANIZATION' AND office IS NOT NULL
UNION ALL
SELECT customer_id, change_scn, 'COM', 'Communication Address', mailing_address_1,
       record_start_ts, record_end_ts, address_start_date, address_end_date
FROM p WHERE kind IN ('INDIVIDUAL', 'ORGANIZATION') AND mailing_address_1 IS NOT NULL
"""


def touched_histories(versions: DataFrame, addresses: DataFrame, since_scn: int) -> DataFrame:
    """Full current histories of matched customers with a version loaded after ``since_scn``.

    A touched customer without any kept entry gets an empty history, which tells consumers to
    drop what they hold.
    """
    touched = (matched_parties(versions, addresses)
               .filter(F.col("change_scn") > F.lit(since_scn))
               .select("customer_id").distinct())
    scoped = versions.join(touched, "customer_id", "left_semi")
    hist = change_history(scoped, addresses)
    empty = F.array().cast(f"array<{HISTORY_ENTRY}>")
    return touched.join(hist, "customer_id", "left").select(
        "customer_id", F.coalesce("address_history", empty).alias("address_history"))


def run_incremental_history(spark: SparkSession, versions: DataFrame, addresses: DataFrame,
                            since_scn: int, out_dir: str) -> int | None:
    """Publish touched customers' histories to ``out_dir/messages``; record the next start.

    The largest change number read is appended to ``out_dir/state`` as the next run's
    ``since_scn``, after the messages are written, and returned.
    """
    publish(encode_messages(touched_histories(versions, addresses, since_scn)),
            f"{out_dir}/messages")
    row = versions.agg(F.max("change_scn").alias("next_since_scn")).first()
    nxt = None if row is None else row["next_since_scn"]
    spark.createDataFrame([(since_scn, nxt)], "since_scn bigint, next_since_scn bigint") \
        .write.mode("append").parquet(f"{out_dir}/state")
    return nxt


def incremental_history_messages(spark: SparkSession, base_dir: str,
                                 since_scn: int) -> DataFrame:
    """Republish customers with versions loaded after ``since_scn``; return what was published."""
    out = run_folder(spark, "history_incremental_messages")
    run_incremental_history(spark, read_table(spark, base_dir, "party_versions"),
                            read_table(spark, base_dir, "party_addresses"), since_scn, out)
    return parse_history_messages(read_messages(spark, f"{out}/messages"))


TYPED_ENTRY_FIELDS = ["address_type_code", "address_type", "address_line_1_text",
                      "record_start_ts", "record_end_ts", "address_start_date",
                      "address_end_date"]
TYPED_ENTRY = (
    "struct<address_type_code:string,address_type:string,address_line_1_text:string,"
    "record_start_ts:timestamp_ntz,record_end_ts:timestamp_ntz,"
    "address_start_date:timestamp_ntz,address_end_date:timestamp_ntz>"
)


def typed_address_history_of(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer paired with an address row, all registered-office fan-out entries, nested.

    There is no change or closed test.  A paired customer whose pairs yield no entry gets an
    empty list.  Entries are ordered by version start, load number, code and address dates.
    """
    from tidemark.operators.history import collect_ordered
    from tidemark.plans.common import distinct_versions

    entries = registered_office_fanout_of(versions, addresses)
    order = ["record_start_ts", "change_scn", "address_type_code", "address_start_date",
             "address_end_date", "address_line_1_text"]
    nested = collect_ordered(entries, ["customer_id"], order,
                             {c: F.col(c) for c in TYPED_ENTRY_FIELDS}, "addresses")
    paired = (distinct_versions(versions).select("customer_id").distinct()
              .join(addresses.select(F.col("party_entity_number").alias("customer_id")),
                    "customer_id", "left_semi"))
    empty = F.array().cast(f"array<{TYPED_ENTRY}>")
    return paired.join(nested, "customer_id", "left").select(
        "customer_id", F.coalesce("addresses", empty).alias("addresses"))


def typed_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested typed addresses (with address-row dates) of every paired customer."""
    return typed_address_history_of(read_table(spark, base_dir, "party_versions"),
                                     read_table(spark, base_dir, "party_addresses"))


TYPED_ADDRESS_HISTORY_SQL = f"""
WITH e AS ({REGISTERED_OFFICE_FANOUT_SQL}),
p AS (SELECT DISTINCT customer_id FROM party_versions
      WHERE customer_id IN (SELECT party_entity_number FROM party_addresses))
SELECT p.customer_id,
       COALESCE((SELECT list({{'address_type_code': e.address_type_code,
                               'address_type': e.address_type,
                               'address_line_1_text': e.address_line_1_text,
                               'record_start_ts': e.record_start_ts,
                               'record_end_ts': e.record_end_ts,
                               'address_start_date': e.address_start_date,
                               'address_end_date': e.address_end_date}}
                             ORDER BY e.record_start_ts, e.change_scn, e.address_type_code,
                                      e.address_start_date NULLS FIRST,
                                      e.address_end_date NULLS FIRST,
                                      e.address_line_1_text NULLS FIRST)
                 FROM e WHERE e.customer_id = p.customer_id), []) AS addresses
FROM p
"""

"""Jobs over versioned party rows: classification, change flags, point-in-time views, audits.

Every job works on distinct versions (exact repeats count once) and, where order matters, on the
customer's versions ordered by start time and then load number.  Ordered jobs use the
segmented sequence operator, so a customer with a very large share of the versions is split
across tasks; aggregations are computed partially before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.party_type import party_kind
from tidemark.functions.text import clean_party_number, normalize_text
from tidemark.operators.changes import changed_vs_previous, flag_changes, flag_superseded
from tidemark.operators.sequence import find_segments, sequence
from tidemark.operators.classify import (
    classify_default_org,
    classify_mailing_fallback,
    classify_strict,
    fan_out_addresses,
)
from tidemark.operators.history import collect_ordered
from tidemark.plans.common import (
    CHANGED_SQL,
    CUSTOMER,
    KIND_SQL,
    LABEL_SQL,
    LINE_SQL,
    STRICT_CODE_SQL,
    VERSION_ORDER,
    VERSION_WINDOW_SQL,
    distinct_versions,
    is_closed,
    is_open,
    version_sequence,
)
from tidemark.schemas import ADDRESS_LINES, OPEN_END, PARTY_DESCRIPTIVE, ntz_literal
from tidemark.session import run_folder
from tidemark.sources.tables import read_latest_version, read_table, write_table_version

TYPED = ["address_type_code", "address_type", "address_line_1_text"]


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "party_versions")


def _addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "party_addresses")


def _open_end() -> Column:
    return ntz_literal(OPEN_END)


# --- change flags -----------------------------------------------------------------------------

def change_flags_of(versions: DataFrame, null_safe: bool = False) -> DataFrame:
    """1 for versions whose address lines differ from the customer's previous version, else 0."""
    flagged = flag_changes(versions, CUSTOMER, VERSION_ORDER, ADDRESS_LINES, null_safe=null_safe,
                           dedupe_on=["change_scn"])
    return flagged.select("customer_id", "change_scn", "record_start_ts", "address_changed")


def change_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change flag per distinct version; a move to or from NULL alone is no change."""
    return change_flags_of(_versions(spark, base_dir))


def change_flags_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change flag per distinct version, counting a move to or from NULL as a change."""
    return change_flags_of(_versions(spark, base_dir), null_safe=True)


CHANGE_FLAGS_SQL = f"""
SELECT customer_id, change_scn, record_start_ts, CAST({CHANGED_SQL} AS INTEGER) AS address_changed
FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL}
"""

CHANGE_FLAGS_NULL_SAFE_SQL = f"""
SELECT customer_id, change_scn, record_start_ts,
       CASE WHEN ROW_NUMBER() OVER w > 1 AND (
              street_address_1 IS DISTINCT FROM LAG(street_address_1) OVER w
           OR street_address_2 IS DISTINCT FROM LAG(street_address_2) OVER w
           OR mailing_address_1 IS DISTINCT FROM LAG(mailing_address_1) OVER w
           OR mailing_address_2 IS DISTINCT FROM LAG(mailing_address_2) OVER w)
       THEN 1 ELSE 0 END AS address_changed
FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL}
"""


# --- classification ---------------------------------------------------------------------------

def _classified(versions: DataFrame, rule) -> DataFrame:
    out = rule(distinct_versions(versions))
    return out.select("customer_id", "change_scn", *TYPED)


def classify_strict_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One address type per distinct version; unknown party types get UNKNOWN."""
    return _classified(_versions(spark, base_dir), classify_strict)


def classify_mailing_fallback_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One address type per distinct version; any party type may fall back to COM, else NULL."""
    return _classified(_versions(spark, base_dir), classify_mailing_fallback)


def classify_default_org_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One address type per distinct version; every non-individual counts as an organization."""
    return _classified(_versions(spark, base_dir), classify_default_org)


def _classify_sql(code_sql: str, label_default: str) -> str:
    return f"""
SELECT customer_id, change_scn, code AS address_type_code,
       {LABEL_SQL.format(code='code', default=label_default)} AS address_type,
       {LINE_SQL.format(code='code')} AS address_line_1_text
FROM (SELECT *, {code_sql} AS code FROM (SELECT DISTINCT * FROM party_versions) d) c
"""


CLASSIFY_STRICT_SQL = _classify_sql(STRICT_CODE_SQL, "'UNKNOWN'")
CLASSIFY_MAILING_FALLBACK_SQL = _classify_sql(
    "CASE WHEN upper(trim(customer_type_desc)) = 'INDIVIDUAL' AND street_address_1 IS NOT NULL "
    "THEN 'HOM' WHEN upper(trim(customer_type_desc)) = 'ORGANIZATION' AND street_address_1 IS "
    "NOT NULL THEN 'ROA' WHEN mailing_address_1 IS NOT NULL THEN 'COM' END", "NULL")
CLASSIFY_DEFAULT_ORG_SQL = _classify_sql(
    "CASE WHEN upper(trim(customer_type_desc)) = 'INDIVIDUAL' AND street_address_1 IS NOT NULL "
    "THEN 'HOM' WHEN coalesce(upper(trim(customer_type_desc)), '') <> 'INDIVIDUAL' AND "
    "street_address_1 IS NOT NULL THEN 'ROA' WHEN mailing_address_1 IS NOT NULL THEN 'COM' END",
    "NULL")


# --- fan-out and supersession -----------------------------------------------------------------

def fanout_of(versions: DataFrame) -> DataFrame:
    """Typed address rows (0-2 per distinct version), open versions included."""
    keep = ["customer_id", "change_scn", "record_start_ts", "record_end_ts"]
    rows = fan_out_addresses(distinct_versions(versions), keep=keep)
    return rows.select("customer_id", "change_scn", *TYPED, "record_start_ts", "record_end_ts")


def address_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every present address of each distinct version as its own typed row."""
    return fanout_of(_versions(spark, base_dir))


def superseded_flags_of(versions: DataFrame) -> DataFrame:
    """Per customer and address type, flag typed addresses the next version replaces.

    Copies of a version give identical typed rows, which the sequence drops by load number.
    """
    keep = ["customer_id", "change_scn", "record_start_ts", "record_end_ts"]
    rows = fan_out_addresses(versions, keep=keep)
    flagged = flag_superseded(rows, ["customer_id", "address_type_code"], VERSION_ORDER,
                              "address_line_1_text", dedupe_on=["change_scn"])
    return flagged.select("customer_id", "change_scn", "address_type_code", "address_type",
                          "address_line_1_text", "record_start_ts", "superseded")


def superseded_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed addresses flagged true when the next version of that type has a different line."""
    return superseded_flags_of(_versions(spark, base_dir)).drop("address_type")


def superseded_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the typed addresses that were later replaced, in version order."""
    flagged = superseded_flags_of(_versions(spark, base_dir)).filter(F.col("superseded"))
    fields = {c: F.col(c) for c in TYPED}
    return collect_ordered(flagged, CUSTOMER, VERSION_ORDER + ["address_type_code"], fields,
                           "addresses")


_FANOUT_CTE = f"""
v AS (SELECT DISTINCT *, {KIND_SQL} AS kind FROM party_versions),
fan AS (
  SELECT customer_id, change_scn,
         CASE kind WHEN 'INDIVIDUAL' THEN 'HOM' ELSE 'ROA' END AS address_type_code,
         CASE kind WHEN 'INDIVIDUAL' THEN 'Home' ELSE 'Registered office address' END
           AS address_type,
         street_address_1 AS address_line_1_text, record_start_ts, record_end_ts
  FROM v WHERE kind IN ('INDIVIDUAL', 'ORGANIZATION') AND street_address_1 IS NOT NULL
  UNION ALL
  SELECT customer_id, change_scn, 'COM', 'Communication Address', mailing_address_1,
         record_start_ts, record_end_ts
  FROM v WHERE kind IN ('INDIVIDUAL', 'ORGANIZATION') AND mailing_address_1 IS NOT NULL
)"""

ADDRESS_FANOUT_SQL = f"WITH {_FANOUT_CTE} SELECT * FROM fan"

_SUPERSEDED_CTE = f"""{_FANOUT_CTE},
sup AS (
  SELECT *, LEAD(address_line_1_text) OVER (PARTITION BY customer_id, address_type_code
              ORDER BY record_start_ts, change_scn) <> address_line_1_text AS superseded
  FROM fan
)"""

SUPERSEDED_FLAGS_SQL = f"""WITH {_SUPERSEDED_CTE}
SELECT customer_id, change_scn, address_type_code, address_line_1_text, record_start_ts, superseded
FROM sup"""

SUPERSEDED_ADDRESS_HISTORY_SQL = f"""WITH {_SUPERSEDED_CTE}
SELECT customer_id,
       list({{'address_type_code': address_type_code, 'address_type': address_type,
              'address_line_1_text': address_line_1_text}}
            ORDER BY record_start_ts, change_scn, address_type_code) AS addresses
FROM sup WHERE superseded GROUP BY customer_id"""


# --- current and point-in-time views ----------------------------------------------------------

def current_addresses_of(versions: DataFrame) -> DataFrame:
    """The open version with the latest start (then highest load number) per customer."""
    opened = versions.filter(is_open())
    best = opened.groupBy("customer_id").agg(
        F.max(F.struct("record_start_ts", "change_scn", "customer_type_desc", "street_address_1",
                       "mailing_address_1")).alias("b"),
        F.count_distinct("change_scn").alias("open_versions"),
    )
    flat = best.select("customer_id", "b.change_scn", "b.customer_type_desc", "b.street_address_1",
                       "b.mailing_address_1", "open_versions")
    return classify_strict(flat).select(
        "customer_id", "change_scn", "customer_type_desc", "street_address_1",
        "mailing_address_1", "address_type_code", "open_versions")


def current_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the current (open) version's address lines and address type code."""
    return current_addresses_of(_versions(spark, base_dir))


CURRENT_ADDRESSES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM party_versions
           WHERE record_end_ts = TIMESTAMP '5999-01-01 00:00:00'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                   ORDER BY record_start_ts DESC, change_scn DESC) AS rn,
             COUNT(*) OVER (PARTITION BY customer_id) AS open_versions FROM o)
SELECT customer_id, change_scn, customer_type_desc, street_address_1, mailing_address_1,
       {STRICT_CODE_SQL} AS address_type_code, open_versions
FROM r WHERE rn = 1
"""

AS_OF = dt.datetime(2024, 1, 1)


def address_as_of_of(versions: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each customer's version valid at ``as_of`` (latest start, then highest load number).

    Valid means started at or before ``as_of`` and ending after it (a NULL end is open).  The
    choice is a partial ``max`` per customer, so repeats and hot customers cost nothing extra.
    """
    at = ntz_literal(as_of)
    valid = versions.filter((F.col("record_start_ts") <= at)
                            & (F.col("record_end_ts").isNull() | (at < F.col("record_end_ts"))))
    best = valid.groupBy("customer_id").agg(F.max(F.struct(
        "record_start_ts", "change_scn", "street_address_1", "street_country_code",
        "mailing_address_1")).alias("b"))
    return best.select("customer_id", "b.change_scn", "b.record_start_ts", "b.street_address_1",
                       "b.street_country_code", "b.mailing_address_1")


def address_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Point-in-time view of each customer's street and mailing lines."""
    return address_as_of_of(_versions(spark, base_dir), as_of)


ADDRESS_AS_OF_SQL = """
WITH v AS (SELECT DISTINCT * FROM party_versions
           WHERE record_start_ts <= TIMESTAMP '2024-01-01 00:00:00'
             AND (record_end_ts IS NULL OR TIMESTAMP '2024-01-01 00:00:00' < record_end_ts)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                   ORDER BY record_start_ts DESC, change_scn DESC) AS rn FROM v)
SELECT customer_id, change_scn, record_start_ts, street_address_1, street_country_code,
       mailing_address_1
FROM r WHERE rn = 1
"""


# --- change counts, months, countries ---------------------------------------------------------

def address_change_counts_of(versions: DataFrame) -> DataFrame:
    """Per customer: versions, address changes, street and mailing changes, first/last start."""
    seq = version_sequence(versions, lags=ADDRESS_LINES)
    street = changed_vs_previous(["street_address_1", "street_address_2"])
    mailing = changed_vs_previous(["mailing_address_1", "mailing_address_2"])
    rows = seq.select("customer_id", "record_start_ts", street.alias("s"), mailing.alias("m"))
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("s") | F.col("m"), 1)).alias("changes"),
        F.count(F.when(F.col("s"), 1)).alias("street_changes"),
        F.count(F.when(F.col("m"), 1)).alias("mailing_changes"),
        F.min("record_start_ts").alias("first_start"),
        F.max("record_start_ts").alias("last_start"),
    )


def address_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, how many versions and address changes there were."""
    return address_change_counts_of(_versions(spark, base_dir))


ADDRESS_CHANGE_COUNTS_SQL = f"""
WITH f AS (
  SELECT customer_id, record_start_ts,
         COALESCE(street_address_1 <> LAG(street_address_1) OVER w
                  OR street_address_2 <> LAG(street_address_2) OVER w, FALSE) AS s,
         COALESCE(mailing_address_1 <> LAG(mailing_address_1) OVER w
                  OR mailing_address_2 <> LAG(mailing_address_2) OVER w, FALSE) AS m
  FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL}
)
SELECT customer_id, COUNT(*) AS versions, COUNT(*) FILTER (WHERE s OR m) AS changes,
       COUNT(*) FILTER (WHERE s) AS street_changes, COUNT(*) FILTER (WHERE m) AS mailing_changes,
       MIN(record_start_ts) AS first_start, MAX(record_start_ts) AS last_start
FROM f GROUP BY customer_id
"""


def changed_versions(versions: DataFrame) -> DataFrame:
    """Distinct versions flagged as address changes (plain comparison of the four lines)."""
    seq = version_sequence(versions, lags=ADDRESS_LINES)
    return (seq.filter(changed_vs_previous(ADDRESS_LINES))
            .drop("_first", "_last", *[f"prev_{c}" for c in ADDRESS_LINES]))


def monthly_changes_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address changes and changing customers per calendar month and street country."""
    changed = changed_versions(_versions(spark, base_dir))
    month = F.trunc(F.to_date("record_start_ts"), "month").alias("month")
    return changed.groupBy(month, "street_country_code").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("customer_id").alias("customers"),
    )


_CHANGED_CTE = f"""
f AS (SELECT *, {CHANGED_SQL} AS changed
      FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL})"""

MONTHLY_CHANGES_BY_COUNTRY_SQL = f"""WITH {_CHANGED_CTE}
SELECT CAST(date_trunc('month', record_start_ts) AS DATE) AS month, street_country_code,
       COUNT(*) AS changes, COUNT(DISTINCT customer_id) AS customers
FROM f WHERE changed GROUP BY 1, 2
"""


def country_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each version whose street country differs from the previous version's (both known)."""
    seq = version_sequence(_versions(spark, base_dir), lags=["street_country_code"])
    rows = seq.select("customer_id", "change_scn", "record_start_ts",
                      F.col("prev_street_country_code").alias("from_country"),
                      F.col("street_country_code").alias("to_country"))
    return rows.filter(F.col("from_country") != F.col("to_country"))


COUNTRY_MOVES_SQL = f"""
SELECT * FROM (
  SELECT customer_id, change_scn, record_start_ts,
         LAG(street_country_code) OVER w AS from_country, street_country_code AS to_country
  FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL}) m
WHERE from_country <> to_country
"""


# --- validity audits and repairs --------------------------------------------------------------

def scd_integrity_audit_of(versions: DataFrame) -> DataFrame:
    """Customers whose version history breaks the rules of a clean validity history."""
    seq = version_sequence(versions, lags=["record_start_ts"],
                           leads=["record_start_ts", "change_scn"])
    start, end, scn = F.col("record_start_ts"), F.col("record_end_ts"), F.col("change_scn")
    nxt_start, nxt_scn = F.col("next_record_start_ts"), F.col("next_change_scn")

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("long")

    rows = seq.select(
        "customer_id",
        flag(is_open()).alias("open"), flag(end.isNull()).alias("null_end"),
        flag(end > nxt_start).alias("overlap"), flag(end < nxt_start).alias("gap"),
        flag(end == start).alias("zero"), flag(start == F.col("prev_record_start_ts")).alias("tied"),
        flag(scn > nxt_scn).alias("late"))
    per = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("open").alias("open_versions"),
        F.sum("null_end").alias("null_ends"), F.sum("overlap").alias("overlaps"),
        F.sum("gap").alias("gaps"), F.sum("zero").alias("zero_length"),
        F.sum("tied").alias("tied_starts"), F.sum("late").alias("late_loads"))
    raw = versions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    out = per.join(raw, "customer_id").withColumn(
        "repeated_rows", F.col("_rows") - F.col("versions")).drop("_rows")
    bad = ((F.col("open_versions") != 1) | (F.col("null_ends") > 0) | (F.col("overlaps") > 0)
           | (F.col("gaps") > 0) | (F.col("zero_length") > 0) | (F.col("tied_starts") > 0)
           | (F.col("late_loads") > 0) | (F.col("repeated_rows") > 0))
    return out.filter(bad)


def scd_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect counts for every customer whose validity history is not clean."""
    return scd_integrity_audit_of(_versions(spark, base_dir))


SCD_INTEGRITY_AUDIT_SQL = f"""
WITH raw AS (SELECT customer_id, COUNT(*) AS n FROM party_versions GROUP BY customer_id),
v AS (SELECT DISTINCT * FROM party_versions),
f AS (
  SELECT customer_id,
    CAST(record_end_ts = TIMESTAMP '5999-01-01 00:00:00' AS INT) AS open,
    CAST(record_end_ts IS NULL AS INT) AS null_end,
    CAST(COALESCE(record_end_ts > LEAD(record_start_ts) OVER w, FALSE) AS INT) AS overlap,
    CAST(COALESCE(record_end_ts < LEAD(record_start_ts) OVER w, FALSE) AS INT) AS gap,
    CAST(COALESCE(record_end_ts = record_start_ts, FALSE) AS INT) AS zero,
    CAST(COALESCE(record_start_ts = LAG(record_start_ts) OVER w, FALSE) AS INT) AS tied,
    CAST(COALESCE(change_scn > LEAD(change_scn) OVER w, FALSE) AS INT) AS late
  FROM v {VERSION_WINDOW_SQL}
),
a AS (
  SELECT f.customer_id, COUNT(*) AS versions,
         CAST(SUM(COALESCE(open, 0)) AS BIGINT) AS open_versions,
         CAST(SUM(null_end) AS BIGINT) AS null_ends, CAST(SUM(overlap) AS BIGINT) AS "overlaps",
         CAST(SUM(gap) AS BIGINT) AS gaps, CAST(SUM(zero) AS BIGINT) AS zero_length,
         CAST(SUM(tied) AS BIGINT) AS tied_starts, CAST(SUM(late) AS BIGINT) AS late_loads,
         ANY_VALUE(raw.n) - COUNT(*) AS repeated_rows
  FROM f JOIN raw USING (customer_id) GROUP BY f.customer_id
)
SELECT * FROM a
WHERE open_versions <> 1 OR null_ends > 0 OR "overlaps" > 0 OR gaps > 0 OR zero_length > 0
   OR tied_starts > 0 OR late_loads > 0 OR repeated_rows > 0
"""


def scd_validity_rebuild_of(versions: DataFrame) -> DataFrame:
    """Each version's end rebuilt from the next version's start; the last keeps its own end."""
    seq = version_sequence(versions, leads=["record_start_ts"])
    stored = F.col("record_end_ts")
    rebuilt = F.coalesce(F.col("next_record_start_ts"), stored, _open_end())
    changed = stored.isNull() | (rebuilt != stored)
    return seq.select("customer_id", "change_scn", "record_start_ts",
                      rebuilt.alias("record_end_ts"), changed.alias("was_changed"))


def scd_validity_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the repaired, gap-free history as a new table version and return it."""
    folder = f"{run_folder(spark, 'scd_validity_rebuild')}/party_versions_rebuilt"
    write_table_version(scd_validity_rebuild_of(_versions(spark, base_dir)), folder, spark)
    return read_latest_version(spark, folder)


SCD_VALIDITY_REBUILD_SQL = f"""
SELECT customer_id, change_scn, record_start_ts,
       COALESCE(LEAD(record_start_ts) OVER w, record_end_ts, TIMESTAMP '5999-01-01 00:00:00')
         AS record_end_ts,
       record_end_ts IS NULL
         OR COALESCE(LEAD(record_start_ts) OVER w, record_end_ts) <> record_end_ts AS was_changed
FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL}
"""


def _islands(versions: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct versions tagged with ``_run``: runs of consecutive versions equal on ``cols``.

    Equality is NULL-safe.  The run number is a running count of run starts in version order
    (a second ordered pass), and runs are then aggregated per (customer, run).
    """
    segments = find_segments(versions, CUSTOMER, VERSION_ORDER)
    seq = version_sequence(versions, lags=cols, segments=segments)
    starts = F.col("_first") | changed_vs_previous(cols, null_safe=True)
    tagged = seq.withColumn("_start", starts.cast("int")).drop(
        "_first", "_last", *[f"prev_{c}" for c in cols])
    runs = sequence(tagged, CUSTOMER, VERSION_ORDER, running_sums={"_run": "_start"},
                    segments=segments)
    return runs.drop("_first", "_last")


def history_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge runs of consecutive versions that repeat all descriptive columns."""
    runs = _islands(_versions(spark, base_dir), PARTY_DESCRIPTIVE)
    out = runs.groupBy("customer_id", "_run").agg(
        F.min(F.struct("record_start_ts", "change_scn")).alias("first"),
        F.max(F.struct("record_start_ts", "change_scn", "record_end_ts")).alias("last"),
        F.count(F.lit(1)).alias("versions"))
    return out.select("customer_id", F.col("first.change_scn").alias("first_change_scn"),
                      F.col("first.record_start_ts").alias("record_start_ts"),
                      F.col("last.record_end_ts").alias("record_end_ts"), "versions")


def street_address_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of consecutive versions at one street address (gaps and islands)."""
    runs = _islands(_versions(spark, base_dir), ["street_address_1"])
    out = runs.groupBy("customer_id", "_run").agg(
        F.min(F.struct("record_start_ts", "change_scn", "street_address_1")).alias("first"),
        F.max(F.struct("record_start_ts", "change_scn", "record_end_ts")).alias("last"),
        F.count(F.lit(1)).alias("versions"))
    return out.select("customer_id", F.col("first.street_address_1").alias("street_address_1"),
                      F.col("first.change_scn").alias("first_change_scn"),
                      F.col("first.record_start_ts").alias("from_ts"),
                      F.col("last.record_end_ts").alias("to_ts"), "versions")


def _islands_sql(cols: list[str]) -> str:
    diff = " OR ".join(f"{c} IS DISTINCT FROM LAG({c}) OVER w" for c in cols)
    return f"""
WITH f AS (
  SELECT *, CASE WHEN ROW_NUMBER() OVER w = 1 OR {diff} THEN 1 ELSE 0 END AS run_start
  FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL}
), g AS (
  SELECT *, SUM(run_start) OVER (PARTITION BY customer_id ORDER BY record_start_ts, change_scn
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
)"""


HISTORY_COMPACTION_SQL = _islands_sql(PARTY_DESCRIPTIVE) + """
SELECT customer_id, first(change_scn ORDER BY record_start_ts, change_scn) AS first_change_scn,
       MIN(record_start_ts) AS record_start_ts,
       last(record_end_ts ORDER BY record_start_ts, change_scn) AS record_end_ts,
       COUNT(*) AS versions
FROM g GROUP BY customer_id, run
"""

STREET_ADDRESS_TIMELINE_SQL = _islands_sql(["street_address_1"]) + """
SELECT customer_id, first(street_address_1 ORDER BY record_start_ts, change_scn)
         AS street_address_1,
       first(change_scn ORDER BY record_start_ts, change_scn) AS first_change_scn,
       MIN(record_start_ts) AS from_ts,
       last(record_end_ts ORDER BY record_start_ts, change_scn) AS to_ts, COUNT(*) AS versions
FROM g GROUP BY customer_id, run
"""


# --- normalised comparisons, party types ------------------------------------------------------

def normalized_address_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw versus normalised address-line changes, to tell real moves from cosmetic edits."""
    norm_cols = [f"_n{i}" for i in range(len(ADDRESS_LINES))]
    v = _versions(spark, base_dir).select(
        "customer_id", "change_scn", "record_start_ts", *ADDRESS_LINES,
        *[normalize_text(c).alias(n) for c, n in zip(ADDRESS_LINES, norm_cols)])
    seq = version_sequence(v, lags=[*ADDRESS_LINES, *norm_cols])
    return seq.select("customer_id", "change_scn",
                      changed_vs_previous(ADDRESS_LINES).alias("changed_raw"),
                      changed_vs_previous(norm_cols, null_safe=True).alias("changed_normalized"))


def _norm_sql(c: str) -> str:
    return f"NULLIF(lower(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g'))), '')"


NORMALIZED_ADDRESS_CHANGES_SQL = f"""
WITH n AS (
  SELECT customer_id, change_scn, record_start_ts, {", ".join(ADDRESS_LINES)},
         {", ".join(f"{_norm_sql(c)} AS n{i}" for i, c in enumerate(ADDRESS_LINES))}
  FROM (SELECT DISTINCT * FROM party_versions) v
)
SELECT customer_id, change_scn, {CHANGED_SQL} AS changed_raw,
       ROW_NUMBER() OVER w > 1 AND ({" OR ".join(
           f"n{i} IS DISTINCT FROM LAG(n{i}) OVER w" for i in range(4))}) AS changed_normalized
FROM n {VERSION_WINDOW_SQL}
"""


def party_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings of party type, how each normalises, with row and customer counts."""
    v = _versions(spark, base_dir)
    return v.groupBy("customer_type_desc").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"),
    ).select("customer_type_desc", party_kind("customer_type_desc").alias("normalized"),
             "rows", "customers")


PARTY_TYPE_PROFILE_SQL = f"""
SELECT customer_type_desc, {KIND_SQL} AS normalized, COUNT(*) AS rows,
       COUNT(DISTINCT customer_id) AS customers
FROM party_versions GROUP BY customer_type_desc
"""


def party_type_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions whose normalised party type differs from the previous version's."""
    v = _versions(spark, base_dir).withColumn("_kind", party_kind("customer_type_desc"))
    seq = version_sequence(v, lags=["_kind"])
    rows = seq.filter(~F.col("_first") & ~F.col("prev__kind").eqNullSafe(F.col("_kind")))
    return rows.select("customer_id", "change_scn", "record_start_ts",
                       F.col("prev__kind").alias("from_type"), F.col("_kind").alias("to_type"))


PARTY_TYPE_CHANGES_SQL = f"""
SELECT customer_id, change_scn, record_start_ts, from_type, to_type FROM (
  SELECT customer_id, change_scn, record_start_ts, LAG(kind) OVER w AS from_type,
         kind AS to_type, ROW_NUMBER() OVER w AS rn
  FROM (SELECT DISTINCT *, {KIND_SQL} AS kind FROM party_versions) v {VERSION_WINDOW_SQL}) c
WHERE rn > 1 AND from_type IS DISTINCT FROM to_type
"""


def address_sharing_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current street addresses held by two or more customers, after normalising the text."""
    v = _versions(spark, base_dir).filter(is_open())
    keyed = v.select(normalize_text("street_address_1").alias("line_key"), "customer_id")
    keyed = keyed.filter(F.col("line_key").isNotNull()).distinct()
    out = keyed.groupBy("line_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    return out.filter(F.col("customers") >= 2)


ADDRESS_SHARING_CUSTOMERS_SQL = f"""
WITH k AS (
  SELECT DISTINCT {_norm_sql('street_address_1')} AS line_key, customer_id
  FROM party_versions WHERE record_end_ts = TIMESTAMP '5999-01-01 00:00:00'
)
SELECT line_key, COUNT(*) AS customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM k WHERE line_key IS NOT NULL GROUP BY line_key HAVING COUNT(*) >= 2
"""


# --- party keys across the two tables ---------------------------------------------------------

def party_address_pairs_of(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every version paired with every address row of exactly its party number."""
    v = versions.select("customer_id", "change_scn", "record_start_ts", "record_end_ts")
    a = addresses.select("party_entity_number", "address_line_1_text", "address_start_date",
                         "address_end_date")
    return v.join(a, v["customer_id"] == a["party_entity_number"], "inner")


def party_address_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner join of versions and address rows on the exact party number, no time condition."""
    return party_address_pairs_of(_versions(spark, base_dir), _addresses(spark, base_dir))


PARTY_ADDRESS_PAIRS_SQL = """
SELECT v.customer_id, v.change_scn, v.record_start_ts, v.record_end_ts, a.party_entity_number,
       a.address_line_1_text, a.address_start_date, a.address_end_date
FROM party_versions v JOIN party_addresses a ON v.customer_id = a.party_entity_number
"""


def orphan_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party numbers of address rows that match no customer, and whether cleaning would help."""
    customers = _versions(spark, base_dir).select("customer_id").distinct()
    counts = (_addresses(spark, base_dir).filter(F.col("party_entity_number").isNotNull())
              .groupBy("party_entity_number").agg(F.count(F.lit(1)).alias("address_rows")))
    orphans = counts.join(customers, counts["party_entity_number"] == customers["customer_id"],
                          "left_anti")
    cleaned = customers.select(clean_party_number("customer_id").alias("_k")).distinct()
    joined = orphans.join(cleaned, clean_party_number("party_entity_number") == cleaned["_k"],
                          "left")
    return joined.select("party_entity_number", "address_rows",
                         F.col("_k").isNotNull().alias("matches_after_cleaning"))


def _clean_sql(c: str) -> str:
    return f"regexp_replace(trim({c}), '^0+', '')"


ORPHAN_ADDRESSES_SQL = f"""
WITH c AS (SELECT party_entity_number, COUNT(*) AS address_rows FROM party_addresses
           WHERE party_entity_number IS NOT NULL GROUP BY party_entity_number)
SELECT party_entity_number, address_rows,
       EXISTS (SELECT 1 FROM party_versions v
               WHERE {_clean_sql('v.customer_id')} = {_clean_sql('c.party_entity_number')})
         AS matches_after_cleaning
FROM c WHERE party_entity_number NOT IN (SELECT customer_id FROM party_versions)
"""


def parties_without_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with no address row under their exact party number."""
    counts = (_versions(spark, base_dir).groupBy("customer_id")
              .agg(F.count_distinct("change_scn").alias("versions")))
    numbers = _addresses(spark, base_dir).select("party_entity_number").distinct()
    missing = counts.join(numbers, counts["customer_id"] == numbers["party_entity_number"],
                          "left_anti")
    cleaned = numbers.select(clean_party_number("party_entity_number").alias("_k")).distinct()
    joined = missing.join(cleaned, clean_party_number("customer_id") == cleaned["_k"], "left")
    return joined.select("customer_id", "versions",
                         F.col("_k").isNotNull().alias("has_cleaned_match"))


PARTIES_WITHOUT_ADDRESSES_SQL = f"""
WITH c AS (SELECT customer_id, COUNT(DISTINCT change_scn) AS versions FROM party_versions
           GROUP BY customer_id)
SELECT customer_id, versions,
       EXISTS (SELECT 1 FROM party_addresses a
               WHERE {_clean_sql('a.party_entity_number')} = {_clean_sql('c.customer_id')})
         AS has_cleaned_match
FROM c WHERE customer_id NOT IN (SELECT party_entity_number FROM party_addresses
                                 WHERE party_entity_number IS NOT NULL)
"""


def temporal_party_address_join_of(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Versions joined to address rows of the same (cleaned) party whose validity overlaps.

    An equi-join on the cleaned party number with the interval test as a join condition: the
    shuffle is on the party key, and each party's pairs are bounded by its own rows.
    """
    v = distinct_versions(versions).select(
        "customer_id", "change_scn", "record_start_ts", "record_end_ts",
        clean_party_number("customer_id").alias("_k"))
    a = addresses.dropDuplicates().filter(
        F.col("address_end_date").isNull() | F.col("address_start_date").isNull()
        | (F.col("address_end_date") >= F.col("address_start_date")))
    a = a.select("address_line_1_text", "address_start_date", "address_end_date",
                 clean_party_number("party_entity_number").alias("_ak"))
    cond = ((v["_k"] == a["_ak"])
            & (a["address_end_date"].isNull()
               | (v["record_start_ts"] <= a["address_end_date"]))
            & (a["address_start_date"].isNull() | v["record_end_ts"].isNull()
               | (a["address_start_date"] < v["record_end_ts"])))
    j = v.join(a, cond, "inner")
    return j.select("customer_id", "change_scn", "address_line_1_text", "address_start_date",
                    "address_end_date",
                    F.greatest("record_start_ts", "address_start_date").alias("overlap_start"),
                    F.least("record_end_ts", "address_end_date").alias("overlap_end"))


def temporal_party_address_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version/address pairs with overlapping validity, matched on cleaned party numbers."""
    return temporal_party_address_join_of(_versions(spark, base_dir), _addresses(spark, base_dir))


TEMPORAL_PARTY_ADDRESS_JOIN_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM party_versions),
a AS (SELECT DISTINCT * FROM party_addresses
      WHERE address_end_date IS NULL OR address_start_date IS NULL
         OR address_end_date >= address_start_date)
SELECT v.customer_id, v.change_scn, a.address_line_1_text, a.address_start_date,
       a.address_end_date,
       greatest(v.record_start_ts, a.address_start_date) AS overlap_start,
       least(v.record_end_ts, a.address_end_date) AS overlap_end
FROM v JOIN a ON {_clean_sql('v.customer_id')} = {_clean_sql('a.party_entity_number')}
 AND (a.address_end_date IS NULL OR v.record_start_ts <= a.address_end_date)
 AND (a.address_start_date IS NULL OR v.record_end_ts IS NULL
      OR a.address_start_date < v.record_end_ts)
"""


# --- approximate statistics -------------------------------------------------------------------

def approx_changed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers with at least one address change, per street country.

    HyperLogLog++ sketches with 1% relative standard error are merged across executors, so the
    distinct count never needs the customer ids of a country in one place.
    """
    changed = changed_versions(_versions(spark, base_dir))
    return changed.groupBy("street_country_code").agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_est"))


def approx_version_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile version lifetimes in days per party type.

    Quantile summaries (rank error 1/10,000) are built per partition and merged.
    """
    v = distinct_versions(_versions(spark, base_dir)).filter(
        is_closed() & (F.col("record_end_ts") >= F.col("record_start_ts")))
    days = (F.timestamp_diff("MICROSECOND", F.col("record_start_ts"), F.col("record_end_ts"))
            / F.lit(86_400_000_000.0))
    rows = v.select(party_kind("customer_type_desc").alias("party_type"), days.alias("d"))
    out = rows.groupBy("party_type").agg(
        F.count(F.lit(1)).alias("versions"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], 10_000).alias("q"))
    return out.select("party_type", "versions", F.col("q")[0].alias("q50"),
                      F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


# --- moves ------------------------------------------------------------------------------------

MOVE_COLUMNS = ["street_address_1", "street_postal_code", "street_city_name", "street_country_code"]


def address_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each street-line change with how far it went: same postcode, same city, or further.

    A move is a distinct version whose street_address_1 differs from the previous version's
    (both non-NULL).  postal_changed, city_changed and country_changed compare the previous and
    new values NULL-safely.  move_kind is ``country`` when both countries are known and differ,
    else ``city`` when the city differs, else ``postcode`` when the postal code differs, else
    ``line_only`` (a new line at the same postcode, for instance a new unit in a building).
    """
    seq = version_sequence(_versions(spark, base_dir), lags=MOVE_COLUMNS)
    moved = seq.filter(F.col("street_address_1") != F.col("prev_street_address_1"))

    def differs(c: str) -> Column:
        return ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))

    kind = (F.when(F.coalesce(F.col("street_country_code") != F.col("prev_street_country_code"),
                              F.lit(False)), "country")
            .when(differs("street_city_name"), "city")
            .when(differs("street_postal_code"), "postcode")
            .otherwise("line_only"))
    return moved.select("customer_id", "change_scn", "record_start_ts",
                        F.col("prev_street_address_1").alias("from_line"),
                        F.col("street_address_1").alias("to_line"),
                        differs("street_postal_code").alias("postal_changed"),
                        differs("street_city_name").alias("city_changed"),
                        differs("street_country_code").alias("country_changed"),
                        kind.alias("move_kind"))


ADDRESS_MOVES_SQL = f"""
WITH s AS (
  SELECT customer_id, change_scn, record_start_ts, street_address_1, street_postal_code,
         street_city_name, street_country_code,
         LAG(street_address_1) OVER w AS p_line, LAG(street_postal_code) OVER w AS p_post,
         LAG(street_city_name) OVER w AS p_city, LAG(street_country_code) OVER w AS p_country
  FROM (SELECT DISTINCT * FROM party_versions) v {VERSION_WINDOW_SQL}
)
SELECT customer_id, change_scn, record_start_ts, p_line AS from_line, street_address_1 AS to_line,
       street_postal_code IS DISTINCT FROM p_post AS postal_changed,
       street_city_name IS DISTINCT FROM p_city AS city_changed,
       street_country_code IS DISTINCT FROM p_country AS country_changed,
       CASE WHEN COALESCE(street_country_code <> p_country, FALSE) THEN 'country'
            WHEN street_city_name IS DISTINCT FROM p_city THEN 'city'
            WHEN street_postal_code IS DISTINCT FROM p_post THEN 'postcode'
            ELSE 'line_only' END AS move_kind
FROM s WHERE street_address_1 <> p_line
"""

"""Jobs over address periods: previous values, change log, gap report, validation, coverage.

Address periods carry their dates as ``YYYY-MM-DD`` text.  Jobs that need dates parse them
strictly (anything else is NULL or quarantined), and jobs that order rows fall back to every
remaining column, so results never depend on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_iso_date, strict_iso_date_valid
from tidemark.operators.changes import changes_after_gap, flag_changes, with_previous
from tidemark.operators.intervals import coverage_gaps, overlapping_pairs
from tidemark.schemas import GAP_COLUMNS, PERIOD_COLUMNS
from tidemark.session import run_folder
from tidemark.sources.tables import read_latest_version, read_table, write_table_version

KEY = ["customer_id"]
# Row order inside a customer for the previous-row jobs; the last two keys only break ties.
ROW_ORDER = ["records_start_ts", "address_start_date", *PERIOD_COLUMNS, "address_end_date",
             "record_end_ts"]


def _periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "address_periods")


def _copies_key(periods: DataFrame) -> list[str]:
    """All non-key columns: address-period rows are copies only when every value is equal."""
    return [c for c in periods.columns if c not in KEY]


def previous_values_of(periods: DataFrame) -> DataFrame:
    """Each distinct row beside the previous row's eight address columns."""
    rows = with_previous(periods, KEY, ROW_ORDER, PERIOD_COLUMNS, dedupe_on=_copies_key(periods))
    return rows.select("customer_id", "records_start_ts", *PERIOD_COLUMNS,
                       *[f"prev_{c}" for c in PERIOD_COLUMNS])


def previous_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address rows next to the customer's previous row's values."""
    return previous_values_of(_periods(spark, base_dir))


def address_change_log_of(periods: DataFrame) -> DataFrame:
    """Rows that differ from the customer's previous row in any of eight address columns."""
    flagged = flag_changes(periods, KEY, ROW_ORDER, PERIOD_COLUMNS, name="_changed",
                           as_int=False, dedupe_on=_copies_key(periods))
    return flagged.filter(F.col("_changed")).select(
        "customer_id", *PERIOD_COLUMNS, "records_start_ts", "record_end_ts")


def address_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat log of changed address rows, open rows included."""
    return address_change_log_of(_periods(spark, base_dir))


_ROW_WINDOW_SQL = ("WINDOW w AS (PARTITION BY customer_id ORDER BY records_start_ts NULLS FIRST, "
                   + ", ".join(f"{c} NULLS FIRST" for c in ROW_ORDER[1:]) + ")")

PREVIOUS_VALUES_SQL = f"""
SELECT customer_id, records_start_ts, {", ".join(PERIOD_COLUMNS)},
       {", ".join(f"LAG({c}) OVER w AS prev_{c}" for c in PERIOD_COLUMNS)}
FROM (SELECT DISTINCT * FROM address_periods) p {_ROW_WINDOW_SQL}
"""

ADDRESS_CHANGE_LOG_SQL = f"""
SELECT customer_id, {", ".join(PERIOD_COLUMNS)}, records_start_ts, record_end_ts FROM (
  SELECT *, COALESCE({" OR ".join(f"{c} <> LAG({c}) OVER w" for c in PERIOD_COLUMNS)}, FALSE)
           AS changed
  FROM (SELECT DISTINCT * FROM address_periods) p {_ROW_WINDOW_SQL}) c
WHERE changed
"""


def address_gap_report_of(periods: DataFrame) -> DataFrame:
    """Periods that begin after a gap in coverage and differ from the previous address."""
    copies = _copies_key(periods)
    parsed = periods.withColumns({
        "_start": parse_iso_date("address_start_date"),
        "_end": parse_iso_date("address_end_date"),
    })
    kept = changes_after_gap(parsed, KEY, ["_start", "_end", *GAP_COLUMNS], "_start", "_end",
                             GAP_COLUMNS, dedupe_on=copies)
    return kept.select("customer_id", *GAP_COLUMNS, F.col("_start").alias("address_start_date"),
                       F.col("_end").alias("address_end_date"))


def address_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address periods starting after a gap, with a changed address."""
    return address_gap_report_of(_periods(spark, base_dir))


def _date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({c} AS DATE) END")


ADDRESS_GAP_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT *, {_date_sql('address_start_date')} AS s,
                  {_date_sql('address_end_date')} AS e FROM address_periods),
f AS (
  SELECT *, ROW_NUMBER() OVER w AS rn, LAG(e) OVER w AS prev_e,
         COALESCE({" OR ".join(f"{c} <> LAG({c}) OVER w" for c in GAP_COLUMNS)}, FALSE) AS changed
  FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY s NULLS FIRST, e NULLS FIRST,
                      {", ".join(f"{c} NULLS FIRST" for c in GAP_COLUMNS)})
)
SELECT customer_id, {", ".join(GAP_COLUMNS)}, s AS address_start_date, e AS address_end_date
FROM f
WHERE rn > 1 AND changed AND s > COALESCE(prev_e, DATE '1970-01-01') + INTERVAL 1 DAY
"""


# --- validation -------------------------------------------------------------------------------

VALID_PERIOD_COLUMNS = ["customer_id", *PERIOD_COLUMNS, "address_start_date", "address_end_date",
                        "records_start_ts", "record_end_ts"]


def validate_periods(periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split address periods into clean rows (typed dates, repeats removed) and rejects.

    A row is clean when its start is a valid ``YYYY-MM-DD`` date, its end is NULL or valid, and
    the end is not before the start.  Rejects keep their original text and get a ``reason``.
    """
    start_ok = F.coalesce(strict_iso_date_valid("address_start_date"), F.lit(False))
    end_ok = F.col("address_end_date").isNull() | F.coalesce(
        strict_iso_date_valid("address_end_date"), F.lit(False))
    s, e = parse_iso_date("address_start_date"), parse_iso_date("address_end_date")
    reason = (F.when(~start_ok, "bad start").when(~end_ok, "bad end")
              .when(e < s, "end before start"))
    tagged = periods.withColumn("reason", reason)
    clean = (tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates()
             .withColumns({"address_start_date": s, "address_end_date": e}))
    rejects = tagged.filter(F.col("reason").isNotNull())
    return clean.select(*VALID_PERIOD_COLUMNS), rejects


def run_period_validation(spark: SparkSession, periods: DataFrame, out_dir: str) -> str:
    """Write clean rows to ``out_dir/clean`` and rejects with their reason to ``quarantine``."""
    clean, rejects = validate_periods(periods)
    write_table_version(rejects, f"{out_dir}/quarantine", spark)
    write_table_version(clean, f"{out_dir}/clean", spark)
    return out_dir


def address_period_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate address periods into a run folder; return the clean table."""
    out = run_folder(spark, "address_period_validation")
    run_period_validation(spark, _periods(spark, base_dir), out)
    return read_latest_version(spark, f"{out}/clean")


_VALID_SQL = (f"{_date_sql('address_start_date')} IS NOT NULL AND (address_end_date IS NULL OR "
              f"{_date_sql('address_end_date')} IS NOT NULL) AND "
              f"({_date_sql('address_end_date')} IS NULL OR "
              f"{_date_sql('address_end_date')} >= {_date_sql('address_start_date')})")

ADDRESS_PERIOD_VALIDATION_SQL = f"""
SELECT DISTINCT customer_id, {", ".join(PERIOD_COLUMNS)},
       {_date_sql('address_start_date')} AS address_start_date,
       {_date_sql('address_end_date')} AS address_end_date, records_start_ts, record_end_ts
FROM address_periods WHERE {_VALID_SQL}
"""


def period_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, runs of days no valid address period covers."""
    clean, _ = validate_periods(_periods(spark, base_dir))
    return coverage_gaps(clean, "customer_id", "address_start_date", "address_end_date")


PERIOD_COVERAGE_GAPS_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, {_date_sql('address_start_date')} AS s,
                  COALESCE({_date_sql('address_end_date')}, DATE '9999-12-31') AS e
           FROM address_periods WHERE {_VALID_SQL}),
r AS (SELECT customer_id, s, MAX(e) OVER (PARTITION BY customer_id ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM c)
SELECT customer_id, CAST(reach + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(s - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(s - reach - 1 AS INTEGER) AS days
FROM r WHERE reach IS NOT NULL AND s > reach + INTERVAL 1 DAY
"""


def period_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of one customer's valid address periods that claim the same days."""
    clean, _ = validate_periods(_periods(spark, base_dir))
    return overlapping_pairs(clean, "customer_id", "address_start_date", "address_end_date")


PERIOD_OVERLAPS_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, {", ".join(PERIOD_COLUMNS)},
                  {_date_sql('address_start_date')} AS s, {_date_sql('address_end_date')} AS e,
                  records_start_ts, record_end_ts
           FROM address_periods WHERE {_VALID_SQL}),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                  ORDER BY s, COALESCE(e, DATE '9999-12-31'), {", ".join(PERIOD_COLUMNS)},
                           records_start_ts, record_end_ts) AS k FROM c)
SELECT a.customer_id, a.s AS start_a, a.e AS end_a, b.s AS start_b, b.e AS end_b,
       CASE WHEN a.e IS NULL AND b.e IS NULL THEN NULL
            ELSE CAST(least(COALESCE(a.e, DATE '9999-12-31'), COALESCE(b.e, DATE '9999-12-31'))
                      - b.s + 1 AS INTEGER) END AS overlap_days
FROM n a JOIN n b ON a.customer_id = b.customer_id AND a.k < b.k
 AND b.s <= COALESCE(a.e, DATE '9999-12-31')
"""

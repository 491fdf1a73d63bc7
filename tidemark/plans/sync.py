"""Incremental sync of alerts and cases into a keyed target, with SCN batches and a ledger.

A run reads the high-water mark (the largest alert SCN) once, reads both feeds by SCN range up to
it, joins them, updates the matching target rows and stamps the progress of every target row in
range.  All ranges are read, joined and merged in one distributed job, and the new target is
written once as a new table version; ledger rows are appended only after the data they describe
is committed.  A stopped run resumes from the ledger.

An alert and its case may arrive in different runs.  Runs that are to be continued therefore save the
few columns of alerts and cases that can still win a pair; ``continue_alert_case_sync`` reads only rows
above the last high-water mark and pairs them with those.  ``sync_runs`` does so for rows that arrive in
any order, and rewrites only the parts of the target that change.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.batches import (
    aligned_batch_start,
    disjoint_batch_id,
    disjoint_ranges,
    overlapping_batch_ids,
    range_join,
    stamp_value,
    with_overlapping_batches,
)
from tidemark.operators.sequence import sequence
from tidemark.plans.feeds import latest_alerts, union_deliveries
from tidemark.session import run_folder
from tidemark.sources.jdbc import JdbcSource, ParquetSource, high_water_mark, read_scn_range
from tidemark.sources.tables import read_latest_version, read_table, table_path, write_table_version

SIZE = 100_000

#: A feed is read from one source per delivery, the oldest first.
Feed = list[JdbcSource | ParquetSource]


def _source(base_dir: str, name: str) -> ParquetSource:
    return ParquetSource(table_path(base_dir, name), schemas.SCHEMAS[name])


def alert_hwm(spark: SparkSession, base_dir: str) -> int | None:
    """The largest alert SCN: the run's high-water mark, read once."""
    return high_water_mark(spark, _source(base_dir, "alerts"), "scn")


def feeds_of(base_dir: str) -> tuple[Feed, Feed]:
    """The alert and the case feed of a folder of Parquet tables."""
    return [_source(base_dir, "alerts")], [_source(base_dir, "cases")]


# --- range extraction and batches ---------------------------------------------------------------

def alert_range_extract(spark: SparkSession, base_dir: str, start: int = 0,
                        size: int = SIZE) -> DataFrame:
    """Alert rows with SCN in ``[start, hwm]``, read by range at the source, tagged with it."""
    hwm = alert_hwm(spark, base_dir)
    rows = read_scn_range(spark, _source(base_dir, "alerts"), "scn", start, hwm, size)
    return rows.withColumn("batch_start_scn", aligned_batch_start(F.col("scn"), start, size))


ALERT_RANGE_EXTRACT_SQL = """
SELECT *, CAST(FLOOR(scn / 100000) * 100000 AS BIGINT) AS batch_start_scn FROM alerts
WHERE scn BETWEEN 0 AND (SELECT MAX(scn) FROM alerts)
"""


def overlapping_batches(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """(alert row, batch) pairs for batches whose neighbours share an endpoint."""
    hwm = alert_hwm(spark, base_dir) or 0
    rows = read_table(spark, base_dir, "alerts").select("alert_id", "scn")
    return with_overlapping_batches(rows, "scn", size, hwm)


_HWM = "(SELECT MAX(scn) FROM alerts)"
_OVERLAP_CTE = f"""
b AS (SELECT k * 100000 AS batch_start_scn, LEAST((k + 1) * 100000, {_HWM}) AS batch_end_scn
      FROM range(0, CAST(CEIL({_HWM} / 100000) AS BIGINT)) t(k))"""

OVERLAPPING_BATCHES_SQL = f"""WITH {_OVERLAP_CTE}
SELECT a.alert_id, a.scn, b.batch_start_scn, b.batch_end_scn
FROM alerts a JOIN b ON a.scn BETWEEN b.batch_start_scn AND b.batch_end_scn
"""


def disjoint_batches(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """Every disjoint SCN range up to the high-water mark, with alert and case row counts."""
    hwm = alert_hwm(spark, base_dir)
    ranges = disjoint_ranges(spark, 0, size, hwm)

    def counts(name: str, alias: str) -> DataFrame:
        rows = read_table(spark, base_dir, name).select(
            disjoint_batch_id(F.col("scn"), 0, size, hwm).alias("batch_id"))
        return (rows.filter(F.col("batch_id").isNotNull()).groupBy("batch_id")
                .agg(F.count(F.lit(1)).alias(alias)))

    out = (ranges.join(counts("alerts", "alert_rows"), "batch_id", "left")
           .join(counts("cases", "case_rows"), "batch_id", "left"))
    return out.select("batch_start_scn", "batch_end_scn",
                      F.coalesce("alert_rows", F.lit(0)).alias("alert_rows"),
                      F.coalesce("case_rows", F.lit(0)).alias("case_rows"))


DISJOINT_BATCHES_SQL = f"""
WITH r AS (SELECT k * 100001 AS s, LEAST(k * 100001 + 100000, {_HWM}) AS e
           FROM range(0, CAST(FLOOR({_HWM} / 100001) + 1 AS BIGINT)) t(k))
SELECT s AS batch_start_scn, e AS batch_end_scn,
       (SELECT COUNT(*) FROM alerts WHERE scn BETWEEN s AND e) AS alert_rows,
       (SELECT COUNT(*) FROM cases WHERE scn BETWEEN s AND e) AS case_rows
FROM r
"""


def _derived_alerts(alerts: DataFrame) -> DataFrame:
    # An integer factor is a decimal(10,0): amount decimal(18,2) times it is decimal(29,2).
    factor = F.lit(2).cast("decimal(10,0)")
    return alerts.withColumn("processed_column_alert", F.col("original_column_alert") * factor)


def _derived_cases(cases: DataFrame) -> DataFrame:
    return cases.withColumn("processed_column_case", F.col("original_column_case") + 10)


def transform_feeds(alerts: DataFrame, cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Derived measures: alert amount times 2, case measure plus 10 (NULL stays NULL)."""
    return _derived_alerts(alerts), _derived_cases(cases)


def same_batch_feed_join(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """Alerts joined to cases on the link key only within the same overlapping SCN batch."""
    hwm = alert_hwm(spark, base_dir) or 0
    alerts, cases = transform_feeds(read_table(spark, base_dir, "alerts"),
                                    read_table(spark, base_dir, "cases"))
    a = with_overlapping_batches(
        alerts.filter(F.col("common_key_column").isNotNull()), "scn", size, hwm).select(
        "batch_start_scn", "common_key_column", "alert_id", F.col("scn").alias("alert_scn"),
        "processed_column_alert")
    c = with_overlapping_batches(
        cases.filter(F.col("common_key_column").isNotNull()), "scn", size, hwm).select(
        "batch_start_scn", "common_key_column", "case_id", F.col("scn").alias("case_scn"),
        "processed_column_case")
    j = a.join(c, ["batch_start_scn", "common_key_column"])
    return j.select("batch_start_scn", "common_key_column", "alert_id", "alert_scn", "case_id",
                    "case_scn", "processed_column_alert", "processed_column_case")


SAME_BATCH_FEED_JOIN_SQL = f"""WITH {_OVERLAP_CTE},
a AS (SELECT b.batch_start_scn, x.* FROM alerts x JOIN b
      ON x.scn BETWEEN b.batch_start_scn AND b.batch_end_scn),
c AS (SELECT b.batch_start_scn, y.* FROM cases y JOIN b
      ON y.scn BETWEEN b.batch_start_scn AND b.batch_end_scn)
SELECT a.batch_start_scn, a.common_key_column, a.alert_id, a.scn AS alert_scn, c.case_id,
       c.scn AS case_scn,
       CAST(a.original_column_alert * 2 AS DECIMAL(29,2)) AS processed_column_alert,
       c.original_column_case + 10 AS processed_column_case
FROM a JOIN c ON a.batch_start_scn = c.batch_start_scn
 AND a.common_key_column = c.common_key_column
"""


def split_batch_pairs(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """Alert/case pairs a per-batch join loses because their SCNs share no batch.

    Rows are grouped by (link key, set of batches holding the SCN) first; only groups whose
    batch sets do not meet are paired, and only those groups are expanded back to rows, so the
    work follows the number of lost pairs rather than all pairs of a busy link key.
    """
    hwm = alert_hwm(spark, base_dir) or 0

    def rows(name: str, idc: str, prefix: str) -> DataFrame:
        df = read_table(spark, base_dir, name).select(idc, "scn", "common_key_column").distinct()
        df = df.filter(F.col("scn").between(0, hwm) & F.col("common_key_column").isNotNull())
        return df.select("common_key_column", idc, F.col("scn").alias(f"{prefix}_scn"),
                         overlapping_batch_ids(F.col("scn"), size, hwm).alias(f"_{prefix}_b"))

    alerts = rows("alerts", "alert_id", "alert")
    cases = rows("cases", "case_id", "case")
    groups = (alerts.select("common_key_column", "_alert_b").distinct()
              .join(cases.select("common_key_column", "_case_b").distinct(), "common_key_column")
              .filter(F.size(F.array_intersect("_alert_b", "_case_b")) == 0))
    j = (groups.join(alerts, ["common_key_column", "_alert_b"])
         .join(cases, ["common_key_column", "_case_b"]))
    return j.select("common_key_column", "alert_id", "alert_scn", "case_id", "case_scn",
                    (F.floor(F.col("alert_scn") / size) * size).cast("long")
                    .alias("alert_batch_start"),
                    (F.floor(F.col("case_scn") / size) * size).cast("long")
                    .alias("case_batch_start"))


SPLIT_BATCH_PAIRS_SQL = f"""WITH {_OVERLAP_CTE},
a AS (SELECT DISTINCT alert_id, scn, common_key_column FROM alerts
      WHERE scn BETWEEN 0 AND {_HWM} AND common_key_column IS NOT NULL),
c AS (SELECT DISTINCT case_id, scn, common_key_column FROM cases
      WHERE scn BETWEEN 0 AND {_HWM} AND common_key_column IS NOT NULL)
SELECT a.common_key_column, a.alert_id, a.scn AS alert_scn, c.case_id, c.scn AS case_scn,
       CAST(FLOOR(a.scn / 100000) * 100000 AS BIGINT) AS alert_batch_start,
       CAST(FLOOR(c.scn / 100000) * 100000 AS BIGINT) AS case_batch_start
FROM a JOIN c ON a.common_key_column = c.common_key_column
WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.scn BETWEEN b.batch_start_scn AND b.batch_end_scn
                                    AND c.scn BETWEEN b.batch_start_scn AND b.batch_end_scn)
"""


# --- the incremental sync ---------------------------------------------------------------------

def ranked_winners(alerts: DataFrame, cases: DataFrame, batch: str | None = None) -> DataFrame:
    """Per target key, the joined alert/case pair that wins the merge, as ``w``: larger wins.

    The winner is the pair with the highest alert SCN, then case SCN, then alert id, then case id,
    then ``delivery`` of the alert, if there is such a column.  With ``batch``, only rows of the same
    batch are joined, and a later batch beats an earlier one.

    Because that order is lexicographic with the alert's fields first, the best pair of a (target
    key, link key) is its best alert with its link key's best case.  Both are reduced first (partial
    aggregates), so the join is one row to one row per link key and a hot key or link key never
    multiplies rows; the final per-key choice is again a partial ``max``.
    """
    by = [batch] if batch else []
    if "delivery" not in alerts.columns:
        alerts = alerts.withColumn("delivery", F.lit(0))
    a = alerts.filter(F.col("common_key_column").isNotNull() & F.col("key_col").isNotNull())
    best_alert = a.groupBy("key_col", "common_key_column", *by).agg(
        F.max(F.struct(F.col("scn").alias("a_scn"), "alert_id", "delivery", "column1")).alias("a"))
    c = cases.filter(F.col("common_key_column").isNotNull())
    best_case = c.groupBy("common_key_column", *by).agg(
        F.max(F.struct(F.col("scn").alias("c_scn"), "case_id", "column2")).alias("c"))
    pairs = best_alert.join(best_case, ["common_key_column", *by])
    ranked = F.struct(*by, F.col("a.a_scn"), F.col("c.c_scn"), F.col("a.alert_id"),
                      F.col("c.case_id"), F.col("a.delivery"), F.col("a.column1").alias("column1"),
                      F.col("c.column2").alias("column2"))
    return pairs.groupBy("key_col").agg(F.max(ranked).alias("w"))


def winner_values(winners: DataFrame) -> DataFrame:
    """What the winning pairs write into the target."""
    return winners.select("key_col", F.col("w.column1").alias("new_column1"),
                          F.col("w.column2").alias("new_column2"))


def sync_winners(alerts: DataFrame, cases: DataFrame, batch: str | None = None) -> DataFrame:
    """The values of ``ranked_winners``."""
    return winner_values(ranked_winners(alerts, cases, batch))


def merge_matched(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Overwrite ``column1``/``column2`` of target rows with a winner; no insert, no delete.

    A match marker (not ``coalesce``) decides, so a NULL winner value still overwrites.
    """
    w = winners.withColumn("_matched", F.lit(True))
    j = target.join(w, "key_col", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return j.select(
        "key_col",
        F.when(matched, F.col("new_column1")).otherwise(F.col("column1")).alias("column1"),
        F.when(matched, F.col("new_column2")).otherwise(F.col("column2")).alias("column2"),
        *[c for c in target.columns if c not in ("key_col", "column1", "column2")])


def stamp_processed(target: DataFrame, start: int, size: int, hwm: int | None) -> DataFrame:
    """Set ``processed_scn`` of target rows whose own SCN is in ``[start, hwm]``."""
    if hwm is None:
        return target
    stamp = stamp_value(F.col("scn"), start, size, hwm)
    return target.withColumn("processed_scn", F.coalesce(stamp, F.col("processed_scn")))


def read_feeds(spark: SparkSession, alerts: Feed, cases: Feed, start: int, size: int,
               hwm: int | None) -> tuple[DataFrame, DataFrame]:
    """Both feeds in ``[start, hwm]``, read by SCN range, with their derived measures."""
    def rows(feed: Feed) -> DataFrame:
        return union_deliveries([read_scn_range(spark, source, "scn", start, hwm, size)
                                 for source in feed])

    return transform_feeds(rows(alerts), rows(cases))


def read_ledger_ranges(spark: SparkSession, start: int, size: int, hwm: int | None) -> DataFrame:
    """The read ranges of a run, ``[start + k*size, min(start + (k+1)*size - 1, hwm)]``."""
    n = 0 if hwm is None or hwm < start else (hwm - start) // size + 1
    lo = F.lit(start) + F.col("id") * F.lit(size)
    return spark.range(0, n).select(
        lo.alias("batch_start_scn"),
        F.least(lo + F.lit(size - 1), F.lit(hwm or 0)).alias("batch_end_scn"))


def row_checksum(columns: list[str] | None) -> Column:
    """A sum of row hashes over ``columns``: equal for the same rows in any order, and sums of parts add
    up to that of the whole.  NULL without columns."""
    if not columns:
        return F.max(F.lit(None)).cast("decimal(38,0)")
    # Hashes as decimals: their sum outgrows a long.
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("decimal(38,0)")


def ledger_rows(ranges: DataFrame, rows: DataFrame, job_id: str, object_name: str, run_id: str,
                when: Column, checksum_on: list[str] | None = None) -> DataFrame:
    """One ledger row per range, from feed ``rows`` tagged with their range's ``batch_start_scn``."""
    stats = rows.groupBy("batch_start_scn").agg(
        F.count(F.lit(1)).alias("_n"), F.min("scn").alias("min_scn"), F.max("scn").alias("max_scn"),
        row_checksum(checksum_on).alias("checksum"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return ranges.join(stats, "batch_start_scn", "left").select(
        F.lit(job_id).alias("job_id"), F.lit(object_name).alias("object_name"),
        "batch_start_scn", "batch_end_scn", when.cast("timestamp_ntz").alias("batch_dttm"),
        F.to_json(F.struct(n.alias("rows"), "min_scn", "max_scn"),
                  {"ignoreNullFields": "false"}).alias("stats"),
        F.when(n > 0, "done").otherwise("empty").alias("status"),
        n.alias("rows"), "min_scn", "max_scn", F.lit(run_id).alias("run_id"), "checksum")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A ledger, rows of earlier jobs without typed statistics included."""
    return spark.read.schema(schemas.RUN_LEDGER).parquet(path)


def best_alerts(alerts: DataFrame) -> DataFrame:
    """Per target key and link key, the alert that any winning pair of the two would have."""
    rows = alerts.filter("key_col IS NOT NULL AND common_key_column IS NOT NULL AND scn >= 0")
    return rows.groupBy("key_col", "common_key_column").agg(
        F.max(F.struct("scn", "alert_id", "delivery", "column1")).alias("a")).select(
        "key_col", "common_key_column", "a.*")


def best_cases(cases: DataFrame, hwm: int | None) -> DataFrame:
    """Per link key, the best case up to ``hwm``, and all later ones: they may pair in a later run."""
    mark = F.lit(-1 if hwm is None else hwm)
    rows = cases.filter("common_key_column IS NOT NULL AND scn >= 0")
    return rows.groupBy("common_key_column", F.greatest("scn", mark).alias("_from")).agg(
        F.max(F.struct("scn", "case_id", "column2")).alias("c")).select("common_key_column", "c.*")


def run_alert_case_sync(spark: SparkSession, alerts: Feed, cases: Feed, target: DataFrame,
                        out_dir: str, start: int = 0, size: int = SIZE, *, deliveries: Feed = (),
                        per_batch: bool = False, continued: bool = False,
                        hwm_query: str | None = None, job_id: str | None = None) -> str:
    """One sync run: merge the feeds into ``target`` and write a new target version.

    The run reads SCNs from ``start`` to the high-water mark: the largest alert SCN, or the value of
    ``hwm_query`` in the alerts' database.  ``deliveries`` are further alert sources that no run has
    read yet; they are read from 0 on, and win a full tie.  ``per_batch`` pairs only rows that share a
    batch of ``size`` SCNs counted from 0, with the result of merging one batch after the other.

    A ``continued`` run saves the alerts and cases that can still win a pair in ``out_dir/saved``, and
    pairs the new rows with what earlier runs saved there.

    The new target goes to ``out_dir/target``; afterwards one ledger row per read range and feed
    is appended to ``out_dir/ledger``.
    """
    marks = [high_water_mark(spark, source, "scn", hwm_query) for source in [*alerts, *deliveries]]
    hwm = max((m for m in marks if m is not None), default=None)
    alert_rows, case_rows = read_feeds(spark, alerts, cases, start, size, hwm)
    if deliveries:
        number = F.col("delivery") + F.lit(len(alerts))
        late = _derived_alerts(union_deliveries(
            [read_scn_range(spark, source, "scn", 0, hwm, size) for source in deliveries]))
        alert_rows = alert_rows.unionByName(late.withColumn("delivery", number))
    if per_batch:
        winners = sync_winners(with_overlapping_batches(alert_rows, "scn", size, hwm or 0),
                               with_overlapping_batches(case_rows, "scn", size, hwm or 0),
                               "batch_start_scn")
    elif continued:
        best_alerts(alert_rows).write.mode("append").parquet(f"{out_dir}/saved/alerts")
        best_cases(case_rows, hwm).write.mode("append").parquet(f"{out_dir}/saved/cases")
        winners = sync_winners(spark.read.parquet(f"{out_dir}/saved/alerts"),
                               spark.read.parquet(f"{out_dir}/saved/cases"))
    else:
        winners = sync_winners(alert_rows, case_rows)
    stamped = stamp_processed(merge_matched(target, winners), start, size, hwm)
    write_table_version(stamped.select(*target.columns), f"{out_dir}/target", spark)

    ranges = read_ledger_ranges(spark, start, size, hwm)
    run_id = uuid.uuid4().hex
    job = job_id or f"sync-{run_id[:12]}"

    def ledger(rows: DataFrame, name: str) -> DataFrame:
        tagged = rows.filter(F.col("scn") >= start).select(
            "scn", aligned_batch_start(F.col("scn"), start, size).alias("batch_start_scn"))
        return ledger_rows(ranges, tagged, job, name, run_id, F.current_timestamp())

    (ledger(alert_rows, "alerts").unionByName(ledger(case_rows, "cases"))
     .write.mode("append").parquet(f"{out_dir}/ledger"))
    return out_dir


def continue_alert_case_sync(spark: SparkSession, alerts: Feed, cases: Feed, out_dir: str,
                             size: int = SIZE, **options) -> str:
    """The next run after a ``continued`` one into ``out_dir``, on its target and its ledger.

    It reads the feeds from where the ledger's coverage ends, and new ``deliveries`` whole.  An alert
    and its case may have come in different runs: the merged columns end as one run over everything
    would leave them.
    """
    start = resume_point(spark, read_ledger(spark, f"{out_dir}/ledger"), "alerts", FINISHED)
    target = read_latest_version(spark, f"{out_dir}/target", schemas.SYNC_TARGET)
    return run_alert_case_sync(spark, alerts, cases, target, out_dir, start, size, continued=True,
                               **options)


def alert_case_sync(spark: SparkSession, base_dir: str, start: int = 0, size: int = SIZE,
                    per_batch: bool = False) -> DataFrame:
    """Run the incremental sync into a fresh folder and return the new target."""
    out = run_folder(spark, "alert_case_sync")
    target = read_table(spark, base_dir, "sync_target")
    run_alert_case_sync(spark, *feeds_of(base_dir), target, out, start, size, per_batch=per_batch)
    return read_latest_version(spark, f"{out}/target")


def alert_case_sync_per_batch(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """The sync with pairs inside each SCN batch only, as if batches were merged one by one."""
    return alert_case_sync(spark, base_dir, size=size, per_batch=True)


_SYNC_WINNERS_CTE = f"""
a AS (SELECT * FROM alerts WHERE scn BETWEEN 0 AND {_HWM}),
c AS (SELECT * FROM cases WHERE scn BETWEEN 0 AND {_HWM}),
w AS (SELECT key_col, arg_max_null(a.column1, (a.scn, c.scn, a.alert_id, c.case_id)) AS new_column1,
             arg_max_null(c.column2, (a.scn, c.scn, a.alert_id, c.case_id)) AS new_column2
      FROM a JOIN c ON a.common_key_column = c.common_key_column
      WHERE key_col IS NOT NULL GROUP BY key_col)"""

ALERT_CASE_SYNC_SQL = f"""WITH {_SYNC_WINNERS_CTE}
SELECT t.key_col,
       CASE WHEN w.key_col IS NOT NULL THEN w.new_column1 ELSE t.column1 END AS column1,
       CASE WHEN w.key_col IS NOT NULL THEN w.new_column2 ELSE t.column2 END AS column2,
       t.scn,
       CASE WHEN t.scn BETWEEN 0 AND {_HWM}
            THEN CAST(LEAST((FLOOR(t.scn / 100000) + 1) * 100000, {_HWM}) AS BIGINT)
            ELSE t.processed_scn END AS processed_scn,
       t.account_name, t.updated_ts
FROM sync_target t LEFT JOIN w ON t.key_col = w.key_col
"""

ALERT_CASE_SYNC_PER_BATCH_SQL = f"""WITH {_OVERLAP_CTE},
w AS (SELECT a.key_col,
             arg_max_null(a.column1, (b.batch_start_scn, a.scn, c.scn, a.alert_id, c.case_id))
               AS new_column1,
             arg_max_null(c.column2, (b.batch_start_scn, a.scn, c.scn, a.alert_id, c.case_id))
               AS new_column2
      FROM b JOIN alerts a ON a.scn BETWEEN b.batch_start_scn AND b.batch_end_scn
             JOIN cases c ON c.scn BETWEEN b.batch_start_scn AND b.batch_end_scn
                         AND a.common_key_column = c.common_key_column
      WHERE a.key_col IS NOT NULL GROUP BY a.key_col),
p AS (SELECT t.key_col, MAX(b.batch_end_scn) AS batch_end_scn
      FROM sync_target t JOIN b ON t.scn BETWEEN b.batch_start_scn AND b.batch_end_scn GROUP BY 1)
SELECT t.key_col,
       CASE WHEN w.key_col IS NOT NULL THEN w.new_column1 ELSE t.column1 END AS column1,
       CASE WHEN w.key_col IS NOT NULL THEN w.new_column2 ELSE t.column2 END AS column2,
       t.scn, COALESCE(p.batch_end_scn, t.processed_scn) AS processed_scn,
       t.account_name, t.updated_ts
FROM sync_target t LEFT JOIN w ON t.key_col = w.key_col LEFT JOIN p ON t.key_col = p.key_col
"""


def target_merge_audit(spark: SparkSession, base_dir: str, start: int = 0,
                       size: int = SIZE) -> DataFrame:
    """Before and after values of every target row the sync's merge touches."""
    hwm = alert_hwm(spark, base_dir)
    alerts, cases = read_feeds(spark, *feeds_of(base_dir), start, size, hwm)
    target = read_table(spark, base_dir, "sync_target")
    j = target.join(sync_winners(alerts, cases), "key_col")
    changed = (~F.col("column1").eqNullSafe(F.col("new_column1"))
               | ~F.col("column2").eqNullSafe(F.col("new_column2")))
    return j.select("key_col", F.col("column1").alias("old_column1"), "new_column1",
                    F.col("column2").alias("old_column2"), "new_column2",
                    changed.alias("changed"))


TARGET_MERGE_AUDIT_SQL = f"""WITH {_SYNC_WINNERS_CTE}
SELECT t.key_col, t.column1 AS old_column1, w.new_column1, t.column2 AS old_column2,
       w.new_column2,
       t.column1 IS DISTINCT FROM w.new_column1 OR t.column2 IS DISTINCT FROM w.new_column2
         AS changed
FROM sync_target t JOIN w ON t.key_col = w.key_col
"""


def upsert_latest_alerts(target: DataFrame, alerts: DataFrame) -> DataFrame:
    """Upsert the newest alert per target key into the target.

    Winner per key: the latest alert versions with a key and an SCN, highest SCN then alert id.
    A target row takes the winner's ``column1`` and ``scn`` only when its own SCN is NULL or
    lower; unknown keys are inserted; nothing is deleted.  Applying it twice changes nothing.
    """
    latest = latest_alerts(alerts).filter(F.col("key_col").isNotNull() & F.col("scn").isNotNull())
    return apply_upsert(target, latest)


def upsert_winners(rows: DataFrame) -> DataFrame:
    """Per key, the newest alert row (highest SCN, then alert id): ``w_scn``, ``w_column1``.

    A partial ``max`` per key, so a hot key is reduced on every executor before the shuffle.
    """
    win = rows.groupBy("key_col").agg(
        F.max(F.struct("scn", "alert_id", "column1")).alias("w"))
    return win.select("key_col", F.col("w.scn").alias("w_scn"),
                      F.col("w.column1").alias("w_column1"))


def apply_upsert(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Apply alert rows (key_col, scn, alert_id, column1) to the target with upsert rules."""
    win = upsert_winners(rows).withColumn("_w", F.lit(True))
    t = target.withColumn("_t", F.lit(True))
    j = t.join(win, "key_col", "full_outer")
    take = F.col("_w").isNotNull() & (F.col("_t").isNull() | F.col("scn").isNull()
                                      | (F.col("scn") < F.col("w_scn")))
    return j.select(
        "key_col",
        F.when(take, F.col("w_column1")).otherwise(F.col("column1")).alias("column1"),
        "column2",
        F.when(take, F.col("w_scn")).otherwise(F.col("scn")).alias("scn"),
        "processed_scn", "account_name", "updated_ts")


def upsert_into_table(rows: DataFrame, table: str) -> None:
    """Apply alert rows to a catalog table that supports row-level MERGE (Delta, Iceberg...).

    Same rules as ``apply_upsert``, but only matched keys with an older (or NULL) SCN are
    updated and unknown keys inserted, in one MERGE commit, instead of writing a new snapshot
    of the whole target.
    """
    target = table.split(".")[-1]
    src = upsert_winners(rows).alias("src")
    (src.mergeInto(table, F.expr(f"{target}.key_col = src.key_col"))
        .whenMatched(F.expr(f"{target}.scn IS NULL OR {target}.scn < src.w_scn"))
        .update({"column1": F.col("src.w_column1"), "scn": F.col("src.w_scn")})
        .whenNotMatched()
        .insert({"key_col": F.col("src.key_col"), "column1": F.col("src.w_column1"),
                 "scn": F.col("src.w_scn")})
        .merge())


def target_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the upserted target as one new table version and return it."""
    folder = f"{run_folder(spark, 'target_upsert')}/target"
    target = read_table(spark, base_dir, "sync_target")
    out = upsert_latest_alerts(target, read_table(spark, base_dir, "alerts"))
    write_table_version(out, folder, spark)
    return read_latest_version(spark, folder)


TARGET_UPSERT_SQL = """
WITH la AS (SELECT * EXCLUDE (rn) FROM (
              SELECT *, ROW_NUMBER() OVER (PARTITION BY alert_id ORDER BY scn DESC NULLS LAST)
                AS rn FROM (SELECT DISTINCT * FROM alerts) d) r WHERE rn = 1),
w AS (SELECT key_col, arg_max_null(column1, (scn, alert_id)) AS w_column1, MAX(scn) AS w_scn
      FROM la WHERE key_col IS NOT NULL AND scn IS NOT NULL GROUP BY key_col)
SELECT COALESCE(t.key_col, w.key_col) AS key_col,
       CASE WHEN w.key_col IS NOT NULL AND (t.key_col IS NULL OR t.scn IS NULL OR t.scn < w.w_scn)
            THEN w.w_column1 ELSE t.column1 END AS column1,
       t.column2,
       CASE WHEN w.key_col IS NOT NULL AND (t.key_col IS NULL OR t.scn IS NULL OR t.scn < w.w_scn)
            THEN w.w_scn ELSE t.scn END AS scn,
       t.processed_scn, t.account_name, t.updated_ts
FROM sync_target t FULL OUTER JOIN w ON t.key_col = w.key_col
"""


# --- audited batches and the ledger -------------------------------------------------------------

def run_audited_batches(spark: SparkSession, feed: DataFrame, out_dir: str, job_id: str,
                        object_name: str = "alerts", start: int = 0, size: int = SIZE,
                        hwm: int | None = None,
                        transform: Callable[[DataFrame, str], DataFrame] | None = None,
                        batch_time: dt.datetime | None = None,
                        ledger: str | None = None,
                        checksum_on: list[str] | None = None) -> DataFrame:
    """Process ``feed`` in disjoint SCN ranges and append one ledger row per range.

    One job processes all ranges: ``transform(rows, range_column)`` gets their rows and the name of
    the column that tells the ranges apart.  It groups or partitions by that column what it
    aggregates, and keeps it in its result, which goes to ``out_dir/data/run_id=<run>``.  Only after
    that write commits are the ledger rows appended to ``ledger`` (``out_dir/ledger`` by default), so
    results of a run that the ledger does not name are leftovers of a failure.  With ``checksum_on``
    the ledger also holds a checksum of these columns, for ``changed_ranges``.  Returns the ledger rows
    of this run.
    """
    if hwm is None:
        hwm = feed.agg(F.max("scn")).first()[0]
    by = "batch_start_scn"
    number = disjoint_batch_id(F.col("scn"), start, size, hwm)
    rows = feed.withColumn(by, F.lit(start) + number * F.lit(size + 1)).filter(F.col(by).isNotNull())
    result = transform(rows, by) if transform else rows
    if by not in result.columns:
        raise ValueError(f"the transform must keep the column {by}")
    run_id = uuid.uuid4().hex
    result.write.parquet(f"{out_dir}/data/run_id={run_id}")
    when = F.lit(batch_time).cast("timestamp") if batch_time else F.current_timestamp()
    path = ledger or f"{out_dir}/ledger"
    ledger_rows(disjoint_ranges(spark, start, size, hwm), rows, job_id, object_name, run_id,
                when, checksum_on).write.mode("append").parquet(path)
    return read_ledger(spark, path).filter(F.col("run_id") == run_id).select(
        "job_id", "object_name", "batch_start_scn", "batch_end_scn",
        F.col("batch_dttm").cast("timestamp").alias("batch_dttm"), "rows", "min_scn", "max_scn",
        "stats", "status")


def audited_alert_batches(spark: SparkSession, base_dir: str, job_id: str = "audited-alerts",
                          start: int = 0, size: int = SIZE) -> DataFrame:
    """Process alerts in disjoint SCN ranges and return this run's ledger rows."""
    out = run_folder(spark, "audited_alert_batches")
    feed = read_table(spark, base_dir, "alerts")
    return run_audited_batches(spark, feed, out, job_id, "alerts", start, size,
                               hwm=alert_hwm(spark, base_dir))


def _ledger_cols(ledger_sql_hwm: str, start_sql: str) -> str:
    return f"""
r AS (SELECT {start_sql} + k * 100001 AS s,
             LEAST({start_sql} + k * 100001 + 100000, {ledger_sql_hwm}) AS e
      FROM range(0, CAST(FLOOR(({ledger_sql_hwm} - {start_sql}) / 100001) + 1 AS BIGINT)) t(k)
      WHERE {ledger_sql_hwm} >= {start_sql}),
st AS (SELECT s, e, COUNT(a.scn) AS rows, MIN(a.scn) AS min_scn, MAX(a.scn) AS max_scn
       FROM r LEFT JOIN alerts a ON a.scn BETWEEN r.s AND r.e GROUP BY s, e)"""


AUDITED_ALERT_BATCHES_SQL = f"""WITH {_ledger_cols(_HWM, '0')}
SELECT 'audited-alerts' AS job_id, 'alerts' AS object_name, s AS batch_start_scn,
       e AS batch_end_scn, rows, min_scn, max_scn,
       CASE WHEN rows > 0 THEN 'done' ELSE 'empty' END AS status
FROM st
"""


def covered_end(ledger: DataFrame, statuses: tuple[str, ...] = ("done",)) -> DataFrame:
    """Per object, the end of contiguous coverage from SCN 0 (NULL when none).

    Ranges with one of ``statuses`` are taken in start order with a running maximum of the ends
    before each (the segmented sequence, so a long ledger is not one task); the first range that starts more than
    one past that maximum (or after 0, for the first range) is the first hole, and coverage is
    the furthest end among the ranges before it.
    """
    done = (ledger.filter(F.col("status").isin(*statuses))
            .select("object_name", "batch_start_scn", "batch_end_scn").distinct())
    seq = sequence(done, "object_name", ["batch_start_scn", "batch_end_scn"],
                   maxes_before={"_reach": "batch_end_scn"})
    hole = (F.when(F.col("_reach").isNull(), F.col("batch_start_scn") > 0)
            .otherwise(F.col("batch_start_scn") > F.col("_reach") + 1))
    first_hole = seq.groupBy("object_name").agg(
        F.min(F.when(hole, F.col("batch_start_scn"))).alias("_first_hole"))
    covered = seq.join(first_hole, "object_name").filter(
        F.col("_first_hole").isNull() | (F.col("batch_start_scn") < F.col("_first_hole")))
    return covered.groupBy("object_name").agg(F.max("batch_end_scn").alias("covered_end"))


#: Runs that continue a ledger needn't repeat ranges that a run found empty.
FINISHED = ("done", "empty")


def resume_point(spark: SparkSession, ledger: DataFrame, object_name: str,
                 statuses: tuple[str, ...] = ("done",)) -> int:
    """Where a stopped run resumes: one past the covered end, or 0."""
    row = covered_end(ledger.filter(F.col("object_name") == object_name), statuses).first()
    return 0 if row is None or row["covered_end"] is None else int(row["covered_end"]) + 1


def resume_audited_batches(spark: SparkSession, feed: DataFrame, ledger: str, out_dir: str,
                           job_id: str, object_name: str = "alerts", size: int = SIZE,
                           statuses: tuple[str, ...] = ("done",), **options) -> DataFrame:
    """Process the ranges after the coverage of the ledger at ``ledger``, and append them to it.

    ``statuses`` tells which ranges count as covered.  With ``FINISHED``, nothing is appended without
    new rows in ``feed``, so it can be run after every delivery.
    """
    start = resume_point(spark, read_ledger(spark, ledger), object_name, statuses)
    return run_audited_batches(spark, feed, out_dir, job_id, object_name, start, size,
                               ledger=ledger, **options)


_COVER_CTE = """
d AS (SELECT DISTINCT object_name, batch_start_scn AS s, batch_end_scn AS e FROM batch_ledger
      WHERE status = 'done'),
o AS (SELECT *, MAX(e) OVER (PARTITION BY object_name ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM d),
h AS (SELECT object_name, MIN(s) FILTER (WHERE (reach IS NULL AND s > 0) OR s > reach + 1)
        AS hole FROM o GROUP BY object_name),
cov AS (SELECT o.object_name, MAX(e) AS covered_end FROM o JOIN h USING (object_name)
        WHERE h.hole IS NULL OR o.s < h.hole GROUP BY o.object_name)"""

SYNC_RESTART_FROM_LEDGER_SQL = f"""
WITH {_COVER_CTE},
rs AS (SELECT COALESCE((SELECT covered_end + 1 FROM cov WHERE object_name = 'alerts'), 0) AS r),
{_ledger_cols(_HWM, '(SELECT r FROM rs)')}
SELECT 'audited-alerts-resume' AS job_id, 'alerts' AS object_name, s AS batch_start_scn,
       e AS batch_end_scn, rows, min_scn, max_scn,
       CASE WHEN rows > 0 THEN 'done' ELSE 'empty' END AS status
FROM st
"""


def ledger_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: done ranges, contiguous coverage, resume point, failed/retried/running ranges."""
    ledger = read_table(spark, base_dir, "batch_ledger")
    per_range = ledger.groupBy("object_name", "batch_start_scn", "batch_end_scn").agg(
        F.max((F.col("status") == "done").cast("int")).alias("_done"),
        F.max((F.col("status") == "failed").cast("int")).alias("_failed"),
        F.max((F.col("status") == "running").cast("int")).alias("_running"))
    ranges = per_range.groupBy("object_name").agg(
        F.sum("_done").cast("long").alias("done_ranges"),
        F.sum("_failed").cast("long").alias("failed_ranges"),
        F.count(F.when((F.col("_failed") == 1) & (F.col("_done") == 1), 1)).alias("retried_ranges"),
        F.count(F.when((F.col("_running") == 1) & (F.col("_done") == 0), 1))
        .alias("running_ranges"))
    rows = ledger.groupBy("object_name").agg(F.count(F.lit(1)).alias("_rows"),
                                             F.max("batch_dttm").alias("last_dttm"))
    distinct_rows = ledger.distinct().groupBy("object_name").agg(
        F.count(F.lit(1)).alias("_distinct"))
    out = (ranges.join(rows, "object_name").join(distinct_rows, "object_name")
           .join(covered_end(ledger), "object_name", "left"))
    return out.select(
        "object_name", "done_ranges", "covered_end",
        F.coalesce(F.col("covered_end") + 1, F.lit(0)).cast("long").alias("resume_scn"),
        "failed_ranges", "retried_ranges", "running_ranges",
        (F.col("_rows") - F.col("_distinct")).alias("repeated_rows"), "last_dttm")


LEDGER_COVERAGE_AUDIT_SQL = f"""
WITH {_COVER_CTE},
pr AS (SELECT object_name, batch_start_scn, batch_end_scn,
              MAX(CAST(status = 'done' AS INT)) AS dn, MAX(CAST(status = 'failed' AS INT)) AS fl,
              MAX(CAST(status = 'running' AS INT)) AS rn
       FROM batch_ledger GROUP BY 1, 2, 3),
rg AS (SELECT object_name, SUM(dn) AS done_ranges, SUM(fl) AS failed_ranges,
              COUNT(*) FILTER (WHERE fl = 1 AND dn = 1) AS retried_ranges,
              COUNT(*) FILTER (WHERE rn = 1 AND dn = 0) AS running_ranges
       FROM pr GROUP BY object_name),
rw AS (SELECT object_name, COUNT(*) AS n, MAX(batch_dttm) AS last_dttm FROM batch_ledger
       GROUP BY object_name),
dr AS (SELECT object_name, COUNT(*) AS n FROM (SELECT DISTINCT * FROM batch_ledger) x
       GROUP BY object_name)
SELECT rg.object_name, CAST(done_ranges AS BIGINT) AS done_ranges, cov.covered_end,
       COALESCE(cov.covered_end + 1, 0) AS resume_scn,
       CAST(failed_ranges AS BIGINT) AS failed_ranges,
       retried_ranges, running_ranges, rw.n - dr.n AS repeated_rows, rw.last_dttm
FROM rg JOIN rw USING (object_name) JOIN dr USING (object_name)
LEFT JOIN cov USING (object_name)
"""


def _feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    alerts = read_table(spark, base_dir, "alerts").select(
        F.lit("alerts").alias("object_name"), F.col("alert_id").alias("row_id"), "scn",
        "extract_ts")
    cases = read_table(spark, base_dir, "cases").select(
        F.lit("cases").alias("object_name"), F.col("case_id").alias("row_id"), "scn",
        "extract_ts")
    return alerts.unionByName(cases)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows extracted after the ledger says their SCN range was already processed."""
    ledger = read_table(spark, base_dir, "batch_ledger").filter(F.col("status") == "done")
    ranges = ledger.groupBy("object_name", "batch_start_scn", "batch_end_scn").agg(
        F.min("batch_dttm").alias("processed_at"))
    rows = _feed_rows(spark, base_dir).filter(F.col("scn").isNotNull()).distinct()
    held = range_join(rows, "scn", ranges, "batch_start_scn", "batch_end_scn", ["object_name"])
    first = held.groupBy("object_name", "row_id", "scn", "extract_ts").agg(
        F.min(F.struct("processed_at", "batch_start_scn")).alias("r"))
    late = first.filter(F.col("extract_ts") > F.col("r.processed_at"))
    return late.select("object_name", "row_id", "scn", "extract_ts",
                       F.col("r.batch_start_scn").alias("batch_start_scn"),
                       F.col("r.processed_at").alias("processed_at"))


LATE_ARRIVALS_SQL = """
WITH rg AS (SELECT object_name, batch_start_scn, batch_end_scn, MIN(batch_dttm) AS processed_at
            FROM batch_ledger WHERE status = 'done' GROUP BY 1, 2, 3),
f AS (SELECT DISTINCT 'alerts' AS object_name, alert_id AS row_id, scn, extract_ts FROM alerts
      WHERE scn IS NOT NULL
      UNION
      SELECT DISTINCT 'cases', case_id, scn, extract_ts FROM cases WHERE scn IS NOT NULL),
h AS (SELECT f.*, rg.batch_start_scn, rg.processed_at,
             ROW_NUMBER() OVER (PARTITION BY f.object_name, f.row_id, f.scn, f.extract_ts
                                ORDER BY rg.processed_at, rg.batch_start_scn) AS rn
      FROM f JOIN rg ON f.object_name = rg.object_name
       AND f.scn BETWEEN rg.batch_start_scn AND rg.batch_end_scn)
SELECT object_name, row_id, scn, extract_ts, batch_start_scn, processed_at
FROM h WHERE rn = 1 AND extract_ts > processed_at
"""


def ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger row counts of completed ranges against the rows the feeds hold for them now."""
    ledger = read_table(spark, base_dir, "batch_ledger").filter(F.col("status") == "done")
    recorded = F.get_json_object("stats", "$.rows").try_cast("long")
    ranges = ledger.groupBy("object_name", "batch_start_scn", "batch_end_scn").agg(
        F.max(F.struct("batch_dttm", recorded.alias("n"))).alias("_latest"))
    ranges = ranges.select("object_name", "batch_start_scn", "batch_end_scn",
                           F.col("_latest.n").alias("ledger_rows"))
    rows = _feed_rows(spark, base_dir).filter(F.col("scn").isNotNull()).select("object_name", "scn")
    held = range_join(rows, "scn", ranges.select("object_name", "batch_start_scn",
                                                 "batch_end_scn"),
                      "batch_start_scn", "batch_end_scn", ["object_name"])
    counts = held.groupBy("object_name", "batch_start_scn", "batch_end_scn").agg(
        F.count(F.lit(1)).alias("actual_rows"))
    out = ranges.join(counts, ["object_name", "batch_start_scn", "batch_end_scn"], "left")
    actual = F.coalesce("actual_rows", F.lit(0))
    return out.select("object_name", "batch_start_scn", "batch_end_scn", "ledger_rows",
                      actual.alias("actual_rows"),
                      (actual - F.col("ledger_rows")).alias("difference"))


LEDGER_RECONCILIATION_SQL = """
WITH rg AS (SELECT object_name, batch_start_scn, batch_end_scn,
                   arg_max_null(TRY_CAST(json_extract_string(stats, '$.rows') AS BIGINT),
                           (batch_dttm, TRY_CAST(json_extract_string(stats, '$.rows') AS BIGINT)))
                     AS ledger_rows
            FROM batch_ledger WHERE status = 'done' GROUP BY 1, 2, 3),
f AS (SELECT 'alerts' AS object_name, scn FROM alerts WHERE scn IS NOT NULL
      UNION ALL SELECT 'cases', scn FROM cases WHERE scn IS NOT NULL)
SELECT rg.object_name, rg.batch_start_scn, rg.batch_end_scn, rg.ledger_rows,
       COUNT(f.scn) AS actual_rows, COUNT(f.scn) - rg.ledger_rows AS difference
FROM rg LEFT JOIN f ON f.object_name = rg.object_name
 AND f.scn BETWEEN rg.batch_start_scn AND rg.batch_end_scn
GROUP BY rg.object_name, rg.batch_start_scn, rg.batch_end_scn, rg.ledger_rows
"""


def changed_ranges(ledger: DataFrame, feed: DataFrame, object_name: str,
                   checksum_on: list[str]) -> DataFrame:
    """Ranges of which ``feed`` no longer holds the rows that were processed.

    Compares each range's latest finished ledger row with a checksum over the columns it was written for;
    rows replaced by as many others are found too, and so are rows in a range that was empty.  Ledger
    rows without a checksum are compared by count.  Returns ``batch_start_scn``, ``batch_end_scn``,
    ``ledger_rows`` and ``actual_rows``.
    """
    bounds = ["batch_start_scn", "batch_end_scn"]
    done = ledger.filter((F.col("object_name") == object_name) & F.col("status").isin(*FINISHED))
    latest = done.groupBy(*bounds).agg(
        F.max(F.struct("batch_dttm", "run_id", "rows", "checksum")).alias("_l"))
    keyed = latest.select(F.lit(1).alias("_all"), *bounds)
    rows = feed.filter("scn IS NOT NULL").withColumn("_all", F.lit(1)).select(
        "_all", "scn", *[c for c in checksum_on if c != "scn"])
    now = range_join(rows, "scn", keyed, *bounds, ["_all"]).groupBy(*bounds).agg(
        F.count(F.lit(1)).alias("_n"), row_checksum(checksum_on).alias("_sum"))
    actual = F.coalesce("_n", F.lit(0))
    replaced = (F.col("_l.rows") > 0) & F.col("_l.checksum").isNotNull() & (
        F.col("_l.checksum") != F.col("_sum"))
    return latest.join(now, bounds, "left").filter(
        (actual != F.col("_l.rows")) | F.coalesce(replaced, F.lit(False))).select(
        *bounds, F.col("_l.rows").alias("ledger_rows"), actual.alias("actual_rows"))


def ledger_gap_repair_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the SCN ranges a repair run must process to close every hole in done coverage.

    Done ranges are taken in start order with a skew-safe running maximum of their ends; a hole
    is the run of SCNs between that maximum and the next start, and a hole before the first done
    range starts at 0.  Holes after the last done range are not listed: that is where a resumed
    run continues.  Output: ``object_name``, ``repair_start_scn``, ``repair_end_scn`` (both
    included) and ``scn_values``.
    """
    return gap_repair_plan_of(read_table(spark, base_dir, "batch_ledger"))


def gap_repair_plan_of(ledger: DataFrame) -> DataFrame:
    """Holes in each feed's done coverage, from ledger rows."""
    done = (ledger.filter(F.col("status") == "done")
            .select("object_name", "batch_start_scn", "batch_end_scn").distinct())
    seq = sequence(done, "object_name", ["batch_start_scn", "batch_end_scn"],
                   maxes_before={"_reach": "batch_end_scn"})
    reach = F.coalesce(F.col("_reach"), F.lit(-1))
    holes = seq.filter(F.col("batch_start_scn") > reach + 1)
    return holes.select("object_name", (reach + 1).alias("repair_start_scn"),
                        (F.col("batch_start_scn") - 1).alias("repair_end_scn"),
                        (F.col("batch_start_scn") - reach - 1).alias("scn_values"))


LEDGER_GAP_REPAIR_PLAN_SQL = """
WITH d AS (SELECT DISTINCT object_name, batch_start_scn AS s, batch_end_scn AS e FROM batch_ledger
           WHERE status = 'done'),
o AS (SELECT *, COALESCE(MAX(e) OVER (PARTITION BY object_name ORDER BY s, e
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS reach FROM d)
SELECT object_name, reach + 1 AS repair_start_scn, s - 1 AS repair_end_scn,
       s - reach - 1 AS scn_values
FROM o WHERE s > reach + 1
"""

"""What the sync target said at any time, recovered from the feeds.

The sync overwrites values in place.  Which pair of an alert and a case it would have shown at some
moment follows from the rows that had arrived by then: the best alert and the best case of each link key
so far, and of those the best of each target key.  Running maxima in the order of arrival give all of
them at once, without listing the pairs of a link key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequence import sequence
from tidemark.plans.feeds import union_deliveries
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def value_history(target: DataFrame, alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """The values of each target row over time: one row per longest period without a change.

    Of alert rows equal in id and SCN, the one with the highest ``delivery`` counts.  The first version
    of a row holds what ``target`` says and has no start; the last one has no end.
    """
    hwm = alerts.agg(F.max("scn")).first()[0]
    in_range = F.col("scn").between(0, F.lit(hwm))
    known = alerts.filter(in_range).groupBy("alert_id", "scn").agg(F.max_by(
        F.struct("key_col", "common_key_column", "extract_ts", "column1"), "delivery").alias("r"))
    link = ["key_col", "common_key_column"]
    alert_events = known.select("r.key_col", "r.common_key_column", "r.extract_ts",
                                F.struct("scn", "alert_id", "r.column1").alias("a")).filter(
        "key_col IS NOT NULL AND common_key_column IS NOT NULL").join(
        target.select("key_col"), "key_col", "left_semi")
    alert_events = materialize(alert_events, "alert_events")
    case_events = (cases.filter(in_range).select("common_key_column", "extract_ts",
                                                 F.struct("scn", "case_id", "column2").alias("c"))
                   .join(alert_events.select(*link).distinct(), "common_key_column"))
    events = alert_events.unionByName(case_events, allowMissingColumns=True)
    best = sequence(events, link, ["extract_ts"], running_maxes={"_a": "a", "_c": "c"}).filter(
        "_a IS NOT NULL AND _c IS NOT NULL")
    # One state per key and moment; at one moment the last state of a link key is its largest.
    rank = F.struct("_a.scn", F.col("_c.scn").alias("c_scn"), "_a.alert_id", "_c.case_id", "_a.column1",
                    "_c.column2")
    states = materialize(best.groupBy("key_col", "extract_ts").agg(F.max(rank).alias("w")), "key_states")
    shown = sequence(states, "key_col", ["extract_ts"], running_maxes={"_w": "w"}).select(
        "key_col", F.col("extract_ts").alias("valid_from"),
        F.struct("_w.column1", "_w.column2").alias("value"))
    first = target.select("key_col", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                          F.struct("column1", "column2").alias("value"))
    compared = sequence(first.unionByName(shown), "key_col", ["valid_from"], lags=["value"])
    changes = compared.filter(F.col("_first") | ~F.col("value").eqNullSafe(F.col("prev_value"))).select(
        "key_col", "valid_from", "value", F.lit(1).cast("long").alias("_one"))
    return sequence(changes, "key_col", ["valid_from"], leads=["valid_from"],
                    running_sums={"version": "_one"}).select(
        "key_col", F.col("version").cast("int").alias("version"), "valid_from",
        F.col("next_valid_from").alias("valid_to"), "value.column1", "value.column2")


def target_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of a folder's target, from both alert tables and the cases."""
    alerts = union_deliveries([read_table(spark, base_dir, t) for t in ("alerts", "alert_updates")])
    return value_history(read_table(spark, base_dir, "sync_target"), alerts,
                         read_table(spark, base_dir, "cases"))


TARGET_VALUE_HISTORY_SQL = """
WITH a AS (SELECT * FROM (SELECT *, 0 AS d FROM alerts UNION ALL SELECT *, 1 FROM alert_updates)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY alert_id, scn ORDER BY d DESC) = 1),
h AS (SELECT MAX(scn) AS hwm FROM a),
p AS (SELECT key_col, GREATEST(a.extract_ts, c.extract_ts) AS ts, a.column1, c.column2,
             (a.scn, c.scn, a.alert_id, c.case_id) AS rank
      FROM a JOIN cases c ON a.common_key_column = c.common_key_column JOIN h
        ON a.scn BETWEEN 0 AND hwm AND c.scn BETWEEN 0 AND hwm
      WHERE key_col IN (SELECT key_col FROM sync_target)),
b AS (SELECT key_col, ts, MAX(rank) OVER (PARTITION BY key_col ORDER BY ts) AS best FROM p),
s AS (SELECT DISTINCT b.key_col, b.ts, p.column1, p.column2
      FROM b JOIN p ON p.key_col = b.key_col AND p.rank = b.best
      UNION ALL SELECT key_col, NULL, column1, column2 FROM sync_target),
g AS (SELECT *, ROW(column1, column2) IS DISTINCT FROM LAG(ROW(column1, column2)) OVER w
               OR ROW_NUMBER() OVER w = 1 AS new
      FROM s WINDOW w AS (PARTITION BY key_col ORDER BY ts NULLS FIRST))
SELECT key_col, CAST(ROW_NUMBER() OVER w AS INT) AS version, ts AS valid_from, LEAD(ts) OVER w AS valid_to,
       column1, column2
FROM g WHERE new WINDOW w AS (PARTITION BY key_col ORDER BY ts NULLS FIRST)
"""

"""How alerts develop over time: reopened alerts, and the daily backlog of open ones.

Both follow the versions of every alert over several deliveries of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import find_segments, sequence
from tidemark.plans.feeds import union_deliveries
from tidemark.sources.tables import read_table


def _deliveries(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in ("alerts", "alert_updates")]


def reopened_alerts(deliveries: list[DataFrame]) -> DataFrame:
    """Alerts that went back to OPEN after CLOSED or SUPPRESSED, per alert type and month.

    Other statuses in between change nothing, so only these three are followed.  A repeated row
    stands next to its copy and is no second reopening.
    """
    status = F.upper(F.trim("alert_status"))
    rows = union_deliveries(deliveries).select(
        "alert_id", "scn", "delivery", status.alias("status"),
        F.upper(F.trim("alert_type")).alias("alert_type"),
        F.trunc(F.to_date("alert_ts"), "month").alias("month"))
    decisive = rows.filter(F.col("status").isin("OPEN", "CLOSED", "SUPPRESSED"))
    seq = sequence(decisive, "alert_id", ["scn", "delivery"], lags=["status"])
    reopened = seq.filter((F.col("status") == "OPEN") & (F.col("prev_status") != "OPEN"))
    return reopened.groupBy("alert_type", "month").agg(
        F.count(F.lit(1)).alias("reopenings"), F.count_distinct("alert_id").alias("alerts"))


def alert_reopen_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reopened alerts per alert type and month, over both deliveries of the alert feed."""
    return reopened_alerts(_deliveries(spark, base_dir))


ALERT_REOPEN_REPORT_SQL = """
WITH u AS (SELECT *, MIN(d) AS delivery
           FROM (SELECT *, 0 AS d FROM alerts UNION ALL SELECT *, 1 FROM alert_updates)
           GROUP BY ALL),
s AS (SELECT DISTINCT * EXCLUDE (d), upper(trim(alert_status)) AS st FROM u),
o AS (SELECT *, LAG(st) OVER (PARTITION BY alert_id ORDER BY scn NULLS FIRST, delivery) AS before
      FROM s WHERE st IN ('OPEN', 'CLOSED', 'SUPPRESSED'))
SELECT upper(trim(alert_type)) AS alert_type, CAST(date_trunc('month', alert_ts) AS DATE) AS month,
       COUNT(*) AS reopenings, COUNT(DISTINCT alert_id) AS alerts
FROM o WHERE st = 'OPEN' AND before <> 'OPEN' GROUP BY 1, 2
"""


def open_backlog(deliveries: list[DataFrame]) -> DataFrame:
    """Open alerts and their amount at the end of each day with extracts, per alert type.

    An alert stands as its newest version extracted by then (highest SCN, then delivery).  Instead
    of repeating every alert on every day, each day on which an alert's standing version changes
    adds the new version and takes off the old one; running sums over the days give the backlog.
    """
    rows = union_deliveries(deliveries).withColumn("day", F.to_date("extract_ts"))
    version = F.struct(
        "scn", "delivery", (F.upper(F.trim("alert_status")) == "OPEN").alias("open"),
        F.upper(F.trim("alert_type")).alias("alert_type"),
        F.col("original_column_alert").alias("amount"))
    daily = rows.groupBy("alert_id", "day").agg(F.max(version).alias("_now"))
    seq = sequence(daily, "alert_id", ["day"], maxes_before={"_stood": "_now"},
                   segments=find_segments(rows, "alert_id", "day"))
    changed = seq.filter(F.col("_stood").isNull() | (F.col("_now") > F.col("_stood")))
    steps = changed.select("day", F.explode(F.array(
        F.struct(F.lit(1).alias("n"), F.col("_now").alias("v")),
        F.struct(F.lit(-1).alias("n"), F.col("_stood").alias("v")))).alias("s"))
    steps = steps.filter(F.col("s.v.open")).select(
        "day", "s.n", "s.v.alert_type", (F.col("s.v.amount") * F.col("s.n")).alias("amount"))
    per_day = steps.groupBy("alert_type", "day").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("n"))).alias("amounts"))
    # One row per alert type and day from here on, however many alerts there are.
    days = rows.select("day").distinct()
    last = days.agg(F.date_add(F.max("day"), 1).alias("_end"))
    w = Window.partitionBy("alert_type").orderBy("day")
    sums = per_day.select(
        "alert_type", "day", F.lead("day").over(w).alias("_next"),
        F.sum("n").over(w).alias("open_alerts"), F.sum("amount").over(w).alias("amount"),
        F.sum("amounts").over(w).alias("amounts")).filter(F.col("open_alerts") > 0)
    # ``last`` is a single row.
    spans = sums.join(F.broadcast(last), how="cross").withColumn("day", F.explode(F.sequence(
        "day", F.date_sub(F.coalesce("_next", "_end"), 1))))
    return spans.join(days, "day", "left_semi").select(
        "day", "alert_type", "open_alerts",
        F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(28,2)").alias("open_amount"))


def alert_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily backlog of open alerts per alert type, over both deliveries of the alert feed."""
    return open_backlog(_deliveries(spark, base_dir))


ALERT_BACKLOG_DAILY_SQL = """
WITH u AS (SELECT *, 0 AS delivery FROM alerts UNION ALL SELECT *, 1 FROM alert_updates),
d AS (SELECT DISTINCT CAST(extract_ts AS DATE) AS day FROM u),
s AS (SELECT d.day, u.*, ROW_NUMBER() OVER (PARTITION BY d.day, alert_id
                                            ORDER BY scn DESC NULLS LAST, delivery DESC) AS rn
      FROM d JOIN u ON u.extract_ts < d.day + INTERVAL 1 DAY)
SELECT day, upper(trim(alert_type)) AS alert_type, COUNT(*) AS open_alerts,
       CAST(SUM(original_column_alert) AS DECIMAL(28,2)) AS open_amount
FROM s WHERE rn = 1 AND upper(trim(alert_status)) = 'OPEN' GROUP BY 1, 2
"""

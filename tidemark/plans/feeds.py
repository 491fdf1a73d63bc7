"""Jobs over the alert and case change feeds: latest state, roll-ups, key reports, lag, links.

Alerts and cases arrive as change feeds: a later version of a row repeats its id with a higher
SCN, and some rows are exact repeats.  Target keys are heavily skewed (one key carries about a
tenth of all alerts), so every per-key computation here is an aggregation that Spark computes
partially before the shuffle, never a per-key window or list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.operators.graph import component_sizes, connected_components
from tidemark.operators.quantiles import nearest_rank
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def _alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alerts")


def _cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cases")


def union_deliveries(deliveries: list[DataFrame]) -> DataFrame:
    """All rows of a feed's deliveries, with their number in ``delivery`` (later ones are higher)."""
    numbered = [df.withColumn("delivery", F.lit(i)) for i, df in enumerate(deliveries)]
    return reduce(DataFrame.unionByName, numbered)


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """The version with the highest SCN of each alert (NULL SCN lowest)."""
    return latest_per_key(alerts, "alert_id", "scn")


def latest_cases(cases: DataFrame) -> DataFrame:
    """The version with the highest SCN of each case (NULL SCN lowest)."""
    return latest_per_key(cases, "case_id", "scn")


def alert_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the alert change feed to the latest version of each alert."""
    return latest_alerts(_alerts(spark, base_dir))


def case_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the case change feed to the latest version of each case."""
    return latest_cases(_cases(spark, base_dir))


def _latest_sql(table: str, key: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY scn DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM {table}) d) r
WHERE rn = 1
"""


ALERT_LATEST_STATE_SQL = _latest_sql("alerts", "alert_id")
CASE_LATEST_STATE_SQL = _latest_sql("cases", "case_id")


def alert_case_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target key: latest alerts, linked cases, amount, top score and open alerts."""
    alerts = latest_alerts(_alerts(spark, base_dir)).filter(F.col("key_col").isNotNull())
    cases = latest_cases(_cases(spark, base_dir))
    per_key = alerts.groupBy("key_col").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum("original_column_alert").alias("amount"),
        F.max("column1").alias("max_score"),
        F.count(F.when(F.upper(F.trim("alert_status")) == "OPEN", 1)).alias("open_alerts"))
    links = (alerts.filter(F.col("common_key_column").isNotNull())
             .select("key_col", "common_key_column").distinct())
    case_links = cases.select("case_id", "common_key_column")
    linked = (links.join(case_links, "common_key_column").groupBy("key_col")
              .agg(F.count_distinct("case_id").alias("cases")))
    out = per_key.join(linked, "key_col", "left")
    return out.select("key_col", "alerts", F.coalesce("cases", F.lit(0)).alias("cases"),
                      F.col("amount").cast("decimal(28,2)").alias("amount"), "max_score",
                      "open_alerts")


_LATEST_CTES = f"""
la AS ({_latest_sql("alerts", "alert_id")}),
lc AS ({_latest_sql("cases", "case_id")})"""

ALERT_CASE_ROLLUP_SQL = f"""WITH {_LATEST_CTES},
k AS (SELECT key_col, COUNT(*) AS alerts, SUM(original_column_alert) AS amount,
             MAX(column1) AS max_score,
             COUNT(*) FILTER (WHERE upper(trim(alert_status)) = 'OPEN') AS open_alerts
      FROM la WHERE key_col IS NOT NULL GROUP BY key_col),
c AS (SELECT l.key_col, COUNT(DISTINCT lc.case_id) AS cases
      FROM (SELECT DISTINCT key_col, common_key_column FROM la
            WHERE key_col IS NOT NULL AND common_key_column IS NOT NULL) l
      JOIN lc ON l.common_key_column = lc.common_key_column GROUP BY l.key_col)
SELECT k.key_col, k.alerts, COALESCE(c.cases, 0) AS cases,
       CAST(k.amount AS DECIMAL(28,2)) AS amount, k.max_score, k.open_alerts
FROM k LEFT JOIN c USING (key_col)
"""


def case_disposition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per case disposition: cases, linked alerts, alert amount and cases with no alert."""
    cases = latest_cases(_cases(spark, base_dir)).select(
        "case_id", "common_key_column", F.upper(F.trim("column2")).alias("disposition"))
    alerts = (latest_alerts(_alerts(spark, base_dir))
              .filter(F.col("common_key_column").isNotNull())
              .select("alert_id", "common_key_column", "original_column_alert"))
    alert_keys = alerts.select("common_key_column").distinct()
    linked_flag = (cases.join(alert_keys.withColumn("_linked", F.lit(True)),
                              "common_key_column", "left"))
    per_disp = linked_flag.groupBy("disposition").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(F.col("_linked").isNull(), 1)).alias("unlinked_cases"))
    disp_keys = cases.select("disposition", "common_key_column").distinct()
    linked = (disp_keys.join(alerts, "common_key_column")
              .select("disposition", "alert_id", "original_column_alert").distinct())
    per_alerts = linked.groupBy("disposition").agg(
        F.count(F.lit(1)).alias("linked_alerts"),
        F.sum("original_column_alert").alias("amount"))
    out = per_disp.join(per_alerts, per_disp["disposition"].eqNullSafe(per_alerts["disposition"]),
                        "left").select(per_disp["disposition"], "cases", "linked_alerts",
                                       "amount", "unlinked_cases")
    return out.select("disposition", "cases",
                      F.coalesce("linked_alerts", F.lit(0)).alias("linked_alerts"),
                      F.col("amount").cast("decimal(28,2)").alias("amount"), "unlinked_cases")


CASE_DISPOSITION_SUMMARY_SQL = f"""WITH {_LATEST_CTES},
c AS (SELECT case_id, common_key_column, upper(trim(column2)) AS disposition FROM lc),
a AS (SELECT alert_id, common_key_column, original_column_alert FROM la
      WHERE common_key_column IS NOT NULL),
pd AS (SELECT disposition, COUNT(*) AS cases,
              COUNT(*) FILTER (WHERE common_key_column NOT IN (SELECT common_key_column FROM a)
                               OR common_key_column IS NULL) AS unlinked_cases
       FROM c GROUP BY disposition),
l AS (SELECT DISTINCT c.disposition, a.alert_id, a.original_column_alert
      FROM c JOIN a ON c.common_key_column = a.common_key_column),
pa AS (SELECT disposition, COUNT(*) AS linked_alerts, SUM(original_column_alert) AS amount
       FROM l GROUP BY disposition)
SELECT pd.disposition, pd.cases, COALESCE(pa.linked_alerts, 0) AS linked_alerts,
       CAST(pa.amount AS DECIMAL(28,2)) AS amount, pd.unlinked_cases
FROM pd LEFT JOIN pa ON pd.disposition IS NOT DISTINCT FROM pa.disposition
"""


def unmatched_alerts_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link keys found only among alerts or only among cases, with row counts on each side."""
    a = (_alerts(spark, base_dir).filter(F.col("common_key_column").isNotNull())
         .groupBy("common_key_column").agg(F.count(F.lit(1)).alias("alert_rows")))
    c = (_cases(spark, base_dir).filter(F.col("common_key_column").isNotNull())
         .groupBy("common_key_column").agg(F.count(F.lit(1)).alias("case_rows")))
    j = a.join(c, "common_key_column", "full_outer")
    j = j.filter(F.col("alert_rows").isNull() | F.col("case_rows").isNull())
    return j.select("common_key_column",
                    F.when(F.col("case_rows").isNull(), "alert_only").otherwise("case_only")
                    .alias("side"),
                    F.coalesce("alert_rows", F.lit(0)).alias("alert_rows"),
                    F.coalesce("case_rows", F.lit(0)).alias("case_rows"))


UNMATCHED_ALERTS_CASES_SQL = """
WITH a AS (SELECT common_key_column, COUNT(*) AS n FROM alerts
           WHERE common_key_column IS NOT NULL GROUP BY 1),
c AS (SELECT common_key_column, COUNT(*) AS n FROM cases
      WHERE common_key_column IS NOT NULL GROUP BY 1)
SELECT COALESCE(a.common_key_column, c.common_key_column) AS common_key_column,
       CASE WHEN c.n IS NULL THEN 'alert_only' ELSE 'case_only' END AS side,
       COALESCE(a.n, 0) AS alert_rows, COALESCE(c.n, 0) AS case_rows
FROM a FULL OUTER JOIN c ON a.common_key_column = c.common_key_column
WHERE a.n IS NULL OR c.n IS NULL
"""


def key_counts(alerts: DataFrame) -> DataFrame:
    """Alert rows per non-NULL target key, repeats counted (partial aggregation)."""
    return (alerts.filter(F.col("key_col").isNotNull()).groupBy("key_col")
            .agg(F.count(F.lit(1)).alias("alert_rows")))


def hot_key_report(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """Top target keys by alert rows, their share of all alerts, and whether the target has them.

    The top-k is taken per partition and merged (no global sort); only ``top`` rows reach the
    final ranking and the lookup in the target.
    """
    alerts = _alerts(spark, base_dir)
    total = alerts.agg(F.count(F.lit(1)).alias("_n"))
    leaders = key_counts(alerts).orderBy(F.desc("alert_rows"), F.asc("key_col")).limit(top)
    # Every broadcast side is bounded: one total row, or at most ``top`` keys.
    target = (read_table(spark, base_dir, "sync_target").select("key_col")
              .join(F.broadcast(leaders.select("key_col")), "key_col", "left_semi")
              .withColumn("_in", F.lit(True)))
    ranked = leaders.join(F.broadcast(total), how="cross").join(F.broadcast(target), "key_col",
                                                                "left")
    w = F.row_number().over(Window.orderBy(F.desc("alert_rows"), F.asc("key_col")))
    return ranked.select(
        w.cast("int").alias("rank"), "key_col", "alert_rows",
        (F.col("alert_rows") / F.col("_n")).alias("share"),
        F.coalesce("_in", F.lit(False)).alias("in_target"))


HOT_KEY_REPORT_SQL = """
WITH c AS (SELECT key_col, COUNT(*) AS alert_rows FROM alerts WHERE key_col IS NOT NULL
           GROUP BY key_col),
t AS (SELECT * FROM c ORDER BY alert_rows DESC, key_col LIMIT 20)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY alert_rows DESC, key_col) AS INTEGER) AS rank, key_col,
       alert_rows, alert_rows / (SELECT COUNT(*) FROM alerts) AS share,
       key_col IN (SELECT key_col FROM sync_target) AS in_target
FROM t
"""


def approx_hot_keys(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Target keys carrying at least ``threshold`` of all alert rows, with their row counts.

    The counts are exact: a grouped count is aggregated partially on every executor, so it costs
    one small shuffle of per-key partial counts and needs no sketch.
    """
    alerts = _alerts(spark, base_dir)
    total = alerts.agg(F.count(F.lit(1)).alias("_n"))
    counts = key_counts(alerts).join(F.broadcast(total), how="cross")
    return (counts.filter(F.col("alert_rows") >= F.lit(threshold) * F.col("_n"))
            .select("key_col", F.col("alert_rows").alias("rows_est")))


APPROX_HOT_KEYS_SQL = """
SELECT key_col, COUNT(*) AS rows_est FROM alerts WHERE key_col IS NOT NULL GROUP BY key_col
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM alerts)
"""


def extraction_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from alert time to extraction per alert type and month: median, p95, max."""
    alerts = _alerts(spark, base_dir).select(
        "alert_id", "scn", "alert_type", "alert_ts", "extract_ts").distinct()
    # Difference of the wall-clock values, independent of the session time zone.
    lag = F.timestamp_diff("MICROSECOND", F.col("alert_ts"), F.col("extract_ts")) / F.lit(1e6)
    rows = materialize(alerts.select(F.upper(F.trim("alert_type")).alias("alert_type"),
                                     F.trunc(F.to_date("alert_ts"), "month").alias("month"),
                                     lag.alias("lag_s")), "extraction_lags")
    maxes = rows.groupBy("alert_type", "month").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.max("lag_s").alias("max_lag_s"))
    ranks = nearest_rank(rows, ["alert_type", "month"], "lag_s",
                         {"median_lag_s": 0.5, "p95_lag_s": 0.95})
    out = maxes.join(ranks.drop("n"), ["alert_type", "month"])
    return out.select("alert_type", "month", "rows", "median_lag_s", "p95_lag_s", "max_lag_s")


EXTRACTION_LAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM alerts),
l AS (SELECT upper(trim(alert_type)) AS alert_type,
             CAST(date_trunc('month', alert_ts) AS DATE) AS month,
             (epoch_us(extract_ts) - epoch_us(alert_ts)) / 1000000.0 AS lag_s FROM d),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY alert_type, month ORDER BY lag_s) AS rn,
             COUNT(*) OVER (PARTITION BY alert_type, month) AS n FROM l)
SELECT alert_type, month, ANY_VALUE(n) AS rows,
       MAX(lag_s) FILTER (WHERE rn = GREATEST(1, CEIL(0.5 * n))) AS median_lag_s,
       MAX(lag_s) FILTER (WHERE rn = GREATEST(1, CEIL(0.95 * n))) AS p95_lag_s,
       MAX(lag_s) AS max_lag_s
FROM r GROUP BY alert_type, month
"""


def linked_account_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target keys grouped transitively through alerts that share a case link key."""
    alerts = _alerts(spark, base_dir).filter(F.col("key_col").isNotNull())
    nodes = alerts.select(F.col("key_col").alias("node"))
    edges = alerts.select(F.col("key_col").alias("node"), F.col("common_key_column").alias("hub"))
    labels = component_sizes(connected_components(nodes, edges))
    return labels.select(F.col("node").alias("key_col"), F.col("component").alias("group_id"),
                         F.col("size").alias("group_size"))


def alert_case_lag_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from an alert to the first case opened on its link key at or after it, per type.

    Latest alert and case versions are merged into one time-ordered feed per link key; walking
    it backwards in time, the earliest case seen so far is a running maximum of negated case
    times (a skew-safe sequence, so a busy link key is split across tasks).  Per normalised alert
    type: alerts with a link key, linked_alerts (a case followed), and the exact nearest-rank
    median and 90th percentile of the lag in hours.
    """
    from tidemark.operators.sequence import sequence

    alerts = latest_alerts(_alerts(spark, base_dir)).filter(
        F.col("common_key_column").isNotNull())
    cases = latest_cases(_cases(spark, base_dir)).filter(F.col("common_key_column").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    a = alerts.select("common_key_column", F.col("alert_id").alias("_id"),
                      F.upper(F.trim("alert_type")).alias("alert_type"),
                      F.timestamp_diff("MICROSECOND", epoch, F.col("alert_ts")).alias("_us"),
                      F.lit(0).alias("_is_case"))
    c = cases.select("common_key_column", F.col("case_id").alias("_id"),
                     F.lit(None).cast("string").alias("alert_type"),
                     F.timestamp_diff("MICROSECOND", epoch, F.col("case_ts")).alias("_us"),
                     F.lit(1).alias("_is_case"))
    feed = a.unionByName(c).withColumns({
        "_neg_us": -F.col("_us"),
        "_case_neg": F.when(F.col("_is_case") == 1, -F.col("_us")),
        "_case_first": -F.col("_is_case"),
    })
    # Both are read several times: stored, they are a few short columns each.
    feed = materialize(feed, "case_lag_feed")
    # Descending time; at equal times cases come first, so a case at the alert's time counts.
    seq = sequence(feed, "common_key_column", ["_neg_us", "_case_first", "_id"],
                   running_maxes={"_next_case_neg": "_case_neg"})
    per_alert = seq.filter(F.col("_is_case") == 0).select(
        "alert_type",
        ((-F.col("_next_case_neg") - F.col("_us")) / F.lit(3_600_000_000.0)).alias("lag_h"))
    per_alert = materialize(per_alert, "case_lags")
    counts = per_alert.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("lag_h").alias("linked_alerts"))
    ranks = nearest_rank(per_alert, ["alert_type"], "lag_h",
                         {"median_lag_h": 0.5, "p90_lag_h": 0.9})
    out = counts.join(ranks.drop("n"), "alert_type", "left")
    return out.select("alert_type", "alerts", "linked_alerts", "median_lag_h", "p90_lag_h")


ALERT_CASE_LAG_DISTRIBUTION_SQL = f"""WITH {_LATEST_CTES},
a AS (SELECT alert_id, upper(trim(alert_type)) AS alert_type, common_key_column, alert_ts
      FROM la WHERE common_key_column IS NOT NULL),
l AS (SELECT a.alert_type, a.alert_id,
             (epoch_us(MIN(c.case_ts)) - epoch_us(ANY_VALUE(a.alert_ts))) / 3600000000.0 AS lag_h
      FROM a LEFT JOIN lc c ON c.common_key_column = a.common_key_column
                          AND c.case_ts >= a.alert_ts
      GROUP BY a.alert_type, a.alert_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY alert_type ORDER BY lag_h) AS rn,
             COUNT(lag_h) OVER (PARTITION BY alert_type) AS n FROM l WHERE lag_h IS NOT NULL)
SELECT t.alert_type, t.alerts, t.linked_alerts,
       (SELECT lag_h FROM r WHERE r.alert_type = t.alert_type
          AND rn = GREATEST(1, CEIL(0.5 * n))) AS median_lag_h,
       (SELECT lag_h FROM r WHERE r.alert_type = t.alert_type
          AND rn = GREATEST(1, CEIL(0.9 * n))) AS p90_lag_h
FROM (SELECT alert_type, COUNT(*) AS alerts, COUNT(lag_h) AS linked_alerts FROM l
      GROUP BY alert_type) t
"""

"""Sync runs over newly arrived rows, which rewrite only the parts of the target that change.

Rows may arrive in any order of SCNs.  Each run gets the alerts and cases that arrived since the one
before, and leaves the target's merged columns as one sync over everything arrived so far would:

* alerts and cases that can still win a pair are saved, in a few columns; cases above the high-water
  mark wait there until an alert passes them;
* a link key is paired again only where an alert or a case is new to it, and each target key's best
  pair so far is saved as well;
* saved rows are stored in buckets of the key that they are looked up by, so that a run shuffles what is
  new and not what all runs before it saved;
* the target is stored in buckets of keys.  Those without a change are left alone; the others are
  replaced together when their new files are complete.

Saving rows twice changes nothing, so a run that failed is repeated with the same rows.  The run is
logged last.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans.sync import (
    SIZE,
    best_alerts,
    best_cases,
    merge_matched,
    ranked_winners,
    stamp_processed,
    winner_values,
)
from tidemark.sources.buckets import BucketedTable

#: What runs save, and the key whose buckets it is stored in.
SAVED = {"alerts": "common_key_column", "cases": "common_key_column", "winners": "key_col"}
RUN_LOG = ("label string, alert_rows bigint, case_rows bigint, hwm bigint, changed_rows bigint, "
           "stamped_rows bigint, buckets_written int, run_ts timestamp")


@dataclass(frozen=True)
class SyncStore:
    """A target in ``buckets`` folders with what its sync runs saved, all under ``path``.

    Saved rows have ``saved_buckets``: choose as many as a shuffle of all of them would have partitions.
    """

    spark: SparkSession
    path: str
    buckets: int = 64
    saved_buckets: int = 64

    def create(self, target: DataFrame) -> None:
        """Store the target before its first run."""
        self._write(target.withColumn("bucket", self._bucket()), "errorifexists")

    def target(self) -> DataFrame:
        """The target as the last run left it."""
        return self._stored().drop("bucket")

    def log(self) -> DataFrame:
        """One row per finished run."""
        return self.spark.read.schema(RUN_LOG).parquet(f"{self.path}/log")

    def run(self, alerts: DataFrame, cases: DataFrame, label: str, previous: int | None,
            size: int = SIZE) -> int | None:
        """Merge newly arrived rows; ``previous`` is the high-water mark so far.  Returns the new one.

        Alert rows may tell in ``delivery`` which of two equal versions wins.
        """
        spark = self.spark
        if "delivery" not in alerts.columns:
            alerts = alerts.withColumn("delivery", F.lit(0))
        seen = alerts.select("scn", F.lit("a").alias("feed")).unionByName(
            cases.select(F.lit(None).cast("bigint").alias("scn"), F.lit("c").alias("feed"))).selectExpr(
            "max(scn)", "count_if(feed = 'a')", "count_if(feed = 'c')").first()
        hwm = max((m for m in (previous, seen[0]) if m is not None), default=None)
        run = f"r{uuid.uuid4().hex}"
        self._save(best_alerts(alerts), "alerts", run)
        self._save(best_cases(cases, hwm), "cases", run)
        changed = stamped = 0
        touched = []
        start = 0 if previous is None else previous + 1
        if hwm is not None:
            self._save(self._winners(run, start, hwm), "winners", run)
            values = winner_values(self._saved("winners").read().filter(F.col("run") == run))
            compared = merge_matched(self._stored().withColumns(
                {"_1": F.col("column1"), "_2": F.col("column2")}), values)
            counts = compared.groupBy("bucket").agg(
                F.count_if(F.expr("NOT (column1 <=> _1 AND column2 <=> _2)")).alias("changed"),
                F.count_if(F.col("scn").between(start, hwm)).alias("stamped")).filter(
                "changed + stamped > 0").collect()
            touched = [r.bucket for r in counts]
            changed, stamped = sum(r.changed for r in counts), sum(r.stamped for r in counts)
        if touched:
            part = self._stored().filter(F.col("bucket").isin(touched))
            self._write(stamp_processed(merge_matched(part, values), start, size, hwm), "overwrite")
        row = [F.lit(v).cast(t.split()[1]).alias(t.split()[0]) for v, t in zip(
            (label, seen[1], seen[2], hwm, changed, stamped, len(touched)), RUN_LOG.split(", "))]
        spark.range(1).select(*row, F.current_timestamp().alias("run_ts")).write.mode("append").parquet(
            f"{self.path}/log")
        return hwm

    def _winners(self, run: str, start: int, hwm: int) -> DataFrame:
        """The best pair so far of every target key with a new pair."""
        alerts = self._saved("alerts").read()
        cases = self._saved("cases").read().filter(F.col("scn") <= hwm)
        mine = F.col("run") == run
        links = alerts.filter(mine).select("common_key_column").unionByName(
            cases.filter(mine | (F.col("scn") >= start)).select("common_key_column")).distinct()
        pairs = ranked_winners(alerts.join(links, "common_key_column", "left_semi"), cases)
        if start == 0:
            return pairs
        before = self._saved("winners").read().groupBy("key_col").agg(F.max("w").alias("_before"))
        return pairs.join(before, "key_col", "left").select(
            "key_col", F.greatest("w", "_before").alias("w"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("key_col"), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(f"{schemas.SYNC_TARGET}, bucket int").parquet(f"{self.path}/target")

    def _save(self, rows: DataFrame, name: str, run: str) -> None:
        self._saved(name).append(rows.withColumn("run", F.lit(run)))

    def _saved(self, name: str) -> BucketedTable:
        store = hashlib.md5(self.path.encode()).hexdigest()
        return BucketedTable(self.spark, f"sync_{store}_{name}", f"{self.path}/{name}", SAVED[name],
                             buckets=self.saved_buckets)

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.repartition("bucket").write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{self.path}/target"))


def run_by_month(store: SyncStore, alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """One run for each calendar month in which a row of ``alerts`` or ``cases`` was extracted.

    Returns the log, with the month's first day as ``month``.
    """
    month = F.trunc("extract_ts", "month")
    months = alerts.select(month.alias("m")).unionByName(cases.select(month.alias("m"))).distinct()
    hwm = None
    for m in sorted(r.m for r in months.collect()):
        hwm = store.run(alerts.filter(month == F.lit(m)), cases.filter(month == F.lit(m)),
                        m.isoformat(), hwm)
    return store.log().select(F.col("label").cast("date").alias("month"), "alert_rows", "case_rows",
                              "hwm", "changed_rows", "stamped_rows")

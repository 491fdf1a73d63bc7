"""Streaming jobs: the final state after a stream equals the batch result over the whole table."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans import feeds, history, sync
from tidemark.sources.tables import read_table
from tidemark.streaming import alerts as sa
from tidemark.streaming import history as sh


def _feed(df, order, folder, files=4):
    """Lay the table out as ordered files with increasing modification times."""
    df.repartitionByRange(files, F.col(order).asc_nulls_first()).write.parquet(folder)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    base = time.time() - 10 * len(parts)
    for i, p in enumerate(parts):
        os.utime(os.path.join(folder, p), (base + 10 * i, base + 10 * i))
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_stream_equals_batch_upsert(spark, data_dir, tmp_path):
    both = feeds.union_deliveries([read_table(spark, data_dir, name)
                                   for name in ("alerts", "alert_updates")])
    target = read_table(spark, data_dir, "sync_target")
    feed = _feed(both, "extract_ts", str(tmp_path / "feed"))
    got = sa.run_alerts_upsert_stream(spark, feed, target, str(tmp_path / "out"), 1)
    # Of rows equal in id and SCN, the later delivery's counts.
    w = Window.partitionBy("alert_id", "scn").orderBy(F.desc("delivery"))
    newest = both.withColumn("n", F.row_number().over(w)).filter("n = 1").drop("n", "delivery")
    want = sync.upsert_latest_alerts(target, newest)
    assert _rows(got) == _rows(want)
    again = sa.run_alerts_upsert_stream(spark, feed, target, str(tmp_path / "out"), 1)
    assert _rows(again) == _rows(want)


def test_moved_alert_leaves_its_old_key(spark, tmp_path):
    # Made-up alert for the test: it names key 1, then key 2, then no key at all.
    when = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([(1, 7, None, None, None, "a", when)], schemas.SYNC_TARGET)
    folder, seen = str(tmp_path / "feed"), []
    for scn, key in ((1, 1), (2, 2), (3, None)):
        spark.createDataFrame([(5, scn, None, key, None, scn, "T", "OPEN", None, when, when)],
                              schemas.ALERTS).write.mode("append").parquet(folder)
        got = sa.run_alerts_upsert_stream(spark, folder, target, str(tmp_path / "out"))
        seen.append(sorted((r.key_col, r.column1) for r in got.collect()))
    assert seen == [[(1, 1)], [(1, 7), (2, 2)], [(1, 7)]]


def test_hourly_counts_equal_batch_counts(spark, data_dir, tmp_path):
    alerts = read_table(spark, data_dir, "alerts")
    feed = _feed(alerts, "extract_ts", str(tmp_path / "feed"))
    got = sa.run_hourly_counts_stream(spark, feed, str(tmp_path / "out"), 1)
    d = alerts.dropDuplicates(["alert_id", "scn"])
    want = d.groupBy(F.date_trunc("hour", "alert_ts").cast("timestamp_ntz").alias("ws"),
                     F.upper(F.trim("alert_type")).alias("t")).agg(
        F.count(F.lit(1)), F.count_distinct("alert_id"),
        F.sum("original_column_alert").cast("decimal(28,2)"))
    got_rows = {(r.window_start, r.alert_type): (r.rows, r.alerts, r.amount)
                for r in got.collect()}
    want_rows = {(r[0], r[1]): (r[2], r[3], r[4]) for r in want.collect()}
    assert got_rows == want_rows


def test_stream_join_equals_table_join(spark, data_dir, tmp_path):
    alerts = read_table(spark, data_dir, "alerts")
    cases = read_table(spark, data_dir, "cases")
    fa = _feed(alerts, "extract_ts", str(tmp_path / "a"))
    fc = _feed(cases, "extract_ts", str(tmp_path / "c"))
    got = sa.run_alert_case_stream_join(spark, fa, fc, str(tmp_path / "out"), 1)
    want = sa.alert_case_pairs(alerts, cases)
    assert _rows(got) == _rows(want)
    assert got.count() > 0


def test_republished_histories_equal_batch_histories(spark, data_dir, tmp_path):
    versions = read_table(spark, data_dir, "party_versions")
    addresses = read_table(spark, data_dir, "party_addresses")
    feed = _feed(versions, "change_scn", str(tmp_path / "feed"))
    got = {r.customer_id: r.address_history for r in sh.run_history_republish_stream(
        spark, feed, addresses, str(tmp_path / "out"), 1).collect()}
    full = {r.customer_id: r.address_history
            for r in history.change_history(versions, addresses).collect()}
    matched = {r.customer_id for r in versions.join(
        addresses.select(F.col("party_entity_number").alias("customer_id")), "customer_id",
        "left_semi").select("customer_id").distinct().collect()}
    assert set(got) == matched
    for cid in matched:
        assert got[cid] == full.get(cid, [])

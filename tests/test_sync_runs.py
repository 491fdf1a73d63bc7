"""Sync runs over rows in the order of their arrival."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidemark.plans.sync import alert_case_sync
from tidemark.plans.sync_runs import SyncStore, run_by_month
from tidemark.sources.tables import read_table


def test_runs_over_parts_end_like_one_sync_and_may_be_repeated(spark, small_dir, tmp_path):
    alerts, cases = read_table(spark, small_dir, "alerts"), read_table(spark, small_dir, "cases")
    store = SyncStore(spark, str(tmp_path / "store"), buckets=4)
    store.create(read_table(spark, small_dir, "sync_target"))
    part = lambda rows, of, i: rows.filter(F.pmod(F.xxhash64(of), F.lit(3)) == i)
    hwm = None
    for i in (2, 0, 1):
        arrived = part(alerts, "alert_id", i), part(cases, "case_id", i)
        before, hwm = hwm, store.run(*arrived, f"part {i}", hwm)
    values = ["key_col", "column1", "column2"]
    assert spark_rows(store.target().select(values)) == spark_rows(
        alert_case_sync(spark, small_dir).select(values))
    assert store.target().filter("scn >= 0").filter(F.col("scn") <= hwm).filter(
        "processed_scn IS NULL").count() == 0
    once = spark_rows(store.target())
    store.run(*arrived, "the last one again", before)
    assert spark_rows(store.target()) == once
    assert store.log().filter("label = 'the last one again'").first().changed_rows == 0


def test_a_case_waits_for_its_alert_and_other_buckets_stay(spark, tmp_path):
    # Made-up feeds for the test: the case has a higher SCN than all alerts of the first month.
    stamp = lambda month: f"timestamp_ntz'2024-0{month}-05 00:00:00'"
    alert = lambda scn, key, month: (
        f"SELECT {scn}L scn, {scn}L alert_id, 7L common_key_column, {key}L key_col, {scn}L column1, "
        f"{stamp(month)} extract_ts")
    alerts = spark.sql(f"{alert(5, 1, 1)} UNION ALL {alert(20, 99, 3)}")
    cases = spark.sql(f"SELECT 9L scn, 1L case_id, 7L common_key_column, 'new' column2, {stamp(2)} extract_ts")
    store = SyncStore(spark, str(tmp_path / "store"), buckets=8)
    store.create(spark.sql("SELECT id key_col, 0L column1, 'old' column2, CAST(NULL AS BIGINT) scn, "
                           "CAST(NULL AS BIGINT) processed_scn, 'x' account_name, "
                           "timestamp_ntz'2024-01-01 00:00:00' updated_ts FROM range(40)"))
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(tmp_path).rglob("store/target/bucket=*/*.parquet")}
    before = files()
    log = run_by_month(store, alerts, cases).orderBy("month").collect()
    assert [tuple(r)[1:] for r in log] == [(1, 0, 5, 0, 0), (0, 1, 5, 0, 0), (1, 0, 20, 1, 0)]
    assert store.target().filter("column2 = 'new'").select("key_col", "column1").collect() == [(1, 5)]
    assert len(before.items() - files().items()) == 1


def test_a_run_shuffles_only_link_keys_of_what_earlier_runs_saved(spark, small_dir, tmp_path):
    store = SyncStore(spark, str(tmp_path / "store"), buckets=4, saved_buckets=8)
    store.create(read_table(spark, small_dir, "sync_target"))
    hwm = store.run(read_table(spark, small_dir, "alerts"), read_table(spark, small_dir, "cases"), "first", None)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store._winners("next", hwm + 1, hwm)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(common_key_column") == 1
    assert plan.count("Exchange hashpartitioning") == 2  # the new pairs, by target key

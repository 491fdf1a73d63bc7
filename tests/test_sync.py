"""Sync, batching and ledger jobs against the SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark import schemas
from tidemark.plans import sync as s
from tidemark.sources.jdbc import JdbcSource, ParquetSource, high_water_mark, read_scn_range
from tidemark.sources.tables import read_latest_version, read_table, table_path

CASES = [
    (s.alert_range_extract, s.ALERT_RANGE_EXTRACT_SQL),
    (s.overlapping_batches, s.OVERLAPPING_BATCHES_SQL),
    (s.disjoint_batches, s.DISJOINT_BATCHES_SQL),
    (s.same_batch_feed_join, s.SAME_BATCH_FEED_JOIN_SQL),
    (s.split_batch_pairs, s.SPLIT_BATCH_PAIRS_SQL),
    (s.alert_case_sync, s.ALERT_CASE_SYNC_SQL),
    (s.alert_case_sync_per_batch, s.ALERT_CASE_SYNC_PER_BATCH_SQL),
    (s.target_merge_audit, s.TARGET_MERGE_AUDIT_SQL),
    (s.target_upsert, s.TARGET_UPSERT_SQL),
    (s.ledger_coverage_audit, s.LEDGER_COVERAGE_AUDIT_SQL),
    (s.late_arrivals, s.LATE_ARRIVALS_SQL),
    (s.ledger_reconciliation, s.LEDGER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


AUDIT_COLUMNS = ["job_id", "object_name", "batch_start_scn", "batch_end_scn", "rows", "min_scn",
                 "max_scn", "status"]


def test_audited_ledger_rows_match_sql(spark, data_dir):
    got = s.audited_alert_batches(spark, data_dir)
    assert dict(got.dtypes)["batch_dttm"] == "timestamp"
    assert_same(got.select(*AUDIT_COLUMNS), duck_for(data_dir), s.AUDITED_ALERT_BATCHES_SQL)


def test_restarts_continue_the_ledger_they_read(spark, data_dir, tmp_path):
    ledger, out = str(tmp_path / "ledger"), str(tmp_path / "out")
    earlier = read_table(spark, data_dir, "batch_ledger")
    earlier.write.parquet(ledger)
    alerts = read_table(spark, data_dir, "alerts")
    got = s.resume_audited_batches(spark, alerts, ledger, out, "audited-alerts-resume")
    added = assert_same(got.select(*AUDIT_COLUMNS), duck_for(data_dir),
                        s.SYNC_RESTART_FROM_LEDGER_SQL)
    assert s.read_ledger(spark, ledger).count() == earlier.count() + added
    again = lambda feed, job: s.resume_audited_batches(spark, feed, ledger, out, job,
                                                       statuses=s.FINISHED)
    assert again(alerts, "again").count() == 0

    more = alerts.unionByName(read_table(spark, data_dir, "alert_updates"))
    first = again(more, "next").orderBy("batch_start_scn")
    assert first.first()["batch_start_scn"] == s.alert_hwm(spark, data_dir) + 1


def test_empty_ranges_cover_only_where_asked(spark):
    # Made-up ledger for the test.
    ledger = spark.createDataFrame(
        [("alerts", 0, 100, "done"), ("alerts", 101, 200, "empty"), ("alerts", 201, 300, "done")],
        "object_name string, batch_start_scn bigint, batch_end_scn bigint, status string")
    assert s.covered_end(ledger).collect() == [("alerts", 100)]
    assert s.resume_point(spark, ledger, "alerts") == 101
    assert s.resume_point(spark, ledger, "alerts", s.FINISHED) == 301


def test_transform_works_on_each_range(spark, tmp_path):
    # Made-up feed for the test: two ranges of 10 SCNs with rows, an empty one between them.
    feed = spark.createDataFrame([(1, 5), (9, 6), (25, 7)], "scn bigint, amount bigint")

    def totals(rows, batch):
        return rows.groupBy(batch).sum("amount")

    out = str(tmp_path)
    ledger = s.run_audited_batches(spark, feed, out, "j", size=9, transform=totals)
    assert [r.status for r in ledger.orderBy("batch_start_scn").collect()] == [
        "done", "empty", "done"]
    written = spark.read.parquet(f"{out}/data").drop("run_id")
    assert sorted(map(tuple, written.collect())) == [(0, 11), (20, 7)]
    with pytest.raises(ValueError, match="batch_start_scn"):
        s.run_audited_batches(spark, feed, out, "j", transform=lambda rows, _: rows.select("scn"))


def test_next_run_reads_new_rows_and_merges_like_one_run(spark, data_dir, tmp_path, monkeypatch):
    alerts, cases = s.feeds_of(data_dir)
    delivery = ParquetSource(table_path(data_dir, "alert_updates"), schemas.ALERTS)
    target = read_table(spark, data_dir, "sync_target")
    s.run_alert_case_sync(spark, alerts, cases, target, str(tmp_path / "two"), continued=True)
    read = []
    monkeypatch.setattr(s, "read_scn_range", lambda spark, source, col, start, *rest: (
        read.append((source, start)), read_scn_range(spark, source, col, start, *rest))[1])
    s.continue_alert_case_sync(spark, alerts, cases, str(tmp_path / "two"), deliveries=[delivery])
    after = s.alert_hwm(spark, data_dir) + 1
    assert read == [(alerts[0], after), (cases[0], after), (delivery, 0)]
    s.run_alert_case_sync(spark, [*alerts, delivery], cases, target, str(tmp_path / "one"))
    two, one = (read_latest_version(spark, str(tmp_path / run / "target")).select(
        "key_col", "column1", "column2") for run in ("two", "one"))
    assert _sorted_rows(two) == _sorted_rows(one)
    ledger = s.read_ledger(spark, str(tmp_path / "two" / "ledger"))
    assert ledger.select("object_name", "batch_start_scn").distinct().count() == ledger.count()


def test_database_gets_the_range_predicates(spark, data_dir, monkeypatch):
    """A stand-in for the JDBC reader records what a database would be asked."""
    asked = []
    feeds = {name: read_table(spark, data_dir, name) for name in ("alerts", "cases")}

    def jdbc(self, url, table, predicates=None, properties=None):
        asked.append((table, predicates))
        return feeds[table] if predicates else spark.sql("SELECT 5250000 AS hwm")

    monkeypatch.setattr(type(spark.read), "jdbc", jdbc)
    source = {name: JdbcSource("jdbc:none", name) for name in feeds}
    alerts, _ = s.read_feeds(spark, [source["alerts"]], [source["cases"]], 5_000_000, 100_000,
                             high_water_mark(spark, source["alerts"]))
    assert asked == [("(SELECT MAX(scn) FROM alerts) hwm", None)] + [
        (name, ["scn >= 5000000 AND scn < 5100000", "scn >= 5100000 AND scn < 5200000",
                "scn >= 5200000 AND scn <= 5250000"]) for name in ("alerts", "cases")]
    assert "processed_column_alert" in alerts.columns


def test_ledger_gap_repair_plan_matches_sql(spark, data_dir):
    assert_same(s.ledger_gap_repair_plan(spark, data_dir), duck_for(data_dir),
                s.LEDGER_GAP_REPAIR_PLAN_SQL)


def test_gap_repair_plan_on_made_up_ledger(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # Made-up ledger rows for the test: a hole before the first done range, a failed range
    # never retried, a repeated row, and overlapping done ranges.
    rows = [("j", "alerts", 50, 99, t, None, "done"), ("j", "alerts", 100, 199, t, None, "done"),
            ("j", "alerts", 100, 199, t, None, "done"), ("j", "alerts", 200, 299, t, None, "failed"),
            ("j", "alerts", 300, 399, t, None, "done"), ("j", "alerts", 350, 450, t, None, "done"),
            ("j", "cases", 0, 99, t, None, "done"), ("j", "cases", 100, 199, t, None, "running")]
    ledger = spark.createDataFrame(rows, "job_id string, object_name string, "
                                         "batch_start_scn bigint, batch_end_scn bigint, "
                                         "batch_dttm timestamp_ntz, stats string, status string")
    got = sorted(map(tuple, s.gap_repair_plan_of(ledger).collect()))
    assert got == [("alerts", 0, 49, 50), ("alerts", 200, 299, 100)]


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_twice_changes_nothing(spark, data_dir):
    target = read_table(spark, data_dir, "sync_target")
    alerts = read_table(spark, data_dir, "alerts")
    once = s.upsert_latest_alerts(target, alerts)
    twice = s.upsert_latest_alerts(once, alerts)
    assert _sorted_rows(once) == _sorted_rows(twice)


def test_merge_keeps_rows_and_is_idempotent(spark, data_dir):
    target = read_table(spark, data_dir, "sync_target")
    hwm = s.alert_hwm(spark, data_dir)
    alerts, cases = s.read_feeds(spark, *s.feeds_of(data_dir), 0, s.SIZE, hwm)
    winners = s.sync_winners(alerts, cases)
    once = s.merge_matched(target, winners)
    twice = s.merge_matched(once.select(*target.columns), winners)
    assert once.count() == target.count()
    assert _sorted_rows(once.select(*target.columns)) == _sorted_rows(twice.select(*target.columns))


def test_ledger_finds_ranges_whose_rows_were_replaced(spark, tmp_path):
    # Made-up feed of 50 rows in ranges of 10 values; 20 to 29 are missing at first, one row repeats.
    rows = [(i, f"t{i}") for i in range(50) if not 20 <= i < 30] + [(3, "t3"), (None, "x")]
    frame = lambda data: spark.createDataFrame(data, "scn bigint, text string").repartition(3)
    columns = ["scn", "text"]
    s.run_audited_batches(spark, frame(rows), str(tmp_path), "job", size=9, checksum_on=columns)
    ledger = s.read_ledger(spark, f"{tmp_path}/ledger")
    changed = lambda data: sorted(map(tuple, s.changed_ranges(ledger, frame(data), "alerts",
                                                              columns).collect()))
    assert changed(rows[::-1]) == []
    replaced = [(i, "new" if i == 15 else t) for i, t in rows if i != 41]
    assert changed([*replaced, (25, "late")]) == [(10, 19, 10, 10), (20, 29, 0, 1), (40, 49, 10, 9)]
    assert changed([]) == [(0, 9, 11, 0), (10, 19, 10, 0), (30, 39, 10, 0), (40, 49, 10, 0)]
    # The checksums of parts add up to that of the whole.
    total = frame(rows).filter("scn IS NOT NULL").agg(s.row_checksum(columns)).first()[0]
    assert ledger.agg({"checksum": "sum"}).first()[0] == total

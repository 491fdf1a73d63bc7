"""Jobs over later deliveries: SQL statements of their results, and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for
from tidemark import schemas
from tidemark.plans import alert_trends as t
from tidemark.plans import party_load as p
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("job,sql", [
    (p.party_history_load, p.PARTY_HISTORY_LOAD_SQL),
    (p.party_number_repair_map, p.PARTY_NUMBER_REPAIR_MAP_SQL),
    (t.alert_reopen_report, t.ALERT_REOPEN_REPORT_SQL),
    (t.alert_backlog_daily, t.ALERT_BACKLOG_DAILY_SQL),
], ids=["party_history_load", "party_number_repair_map", "alert_reopen_report",
        "alert_backlog_daily"])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert assert_same(job(spark, data_dir), duck_for(data_dir), sql) > 0


def test_loading_again_changes_nothing(spark, data_dir):
    updates = read_table(spark, data_dir, "party_updates")
    once = p.load_party_updates(read_table(spark, data_dir, "party_versions"), updates)
    assert spark_rows(p.load_party_updates(once, updates)) == spark_rows(once)


def _day(n):
    return dt.datetime(2024, 1, n)


def test_late_record_is_put_between_stored_versions(spark):
    # Made-up versions for the test: A from day 1, B from day 10; a late C from day 5, a repeat of
    # B from day 12, and D from day 20.
    rest = [None] * (len(schemas.PARTY_DESCRIPTIVE) - 2)
    stored = spark.createDataFrame(
        [("c", 1, _day(1), _day(10), "x", "A", *rest),
         ("c", 2, _day(10), dt.datetime(5999, 1, 1), "x", "B", *rest)], schemas.PARTY_VERSIONS)
    updates = spark.createDataFrame(
        [("c", 3, _day(5), "x", "C", *rest), ("c", 4, _day(12), "x", "B", *rest),
         ("c", 5, _day(20), "x", "D", *rest), ("c", 5, _day(20), "x", "D", *rest)],
        schemas.PARTY_UPDATES)
    got = p.load_party_updates(stored, updates).orderBy("record_start_ts").collect()
    assert [(r.street_address_1, r.record_start_ts, r.record_end_ts) for r in got] == [
        ("A", _day(1), _day(5)), ("C", _day(5), _day(10)), ("B", _day(10), _day(20)),
        ("D", _day(20), dt.datetime(5999, 1, 1))]


def _alert(scn, status, day, amount=None, alert=1):
    return (alert, scn, None, None, amount, None, "wire ", status, None, _day(1), _day(day))


def test_reopening_counts_once_per_return_to_open(spark):
    # Made-up alert versions for the test, the second OPEN in a row and other statuses included.
    statuses = ["OPEN", "CLOSED", "REVIEW", "Open", "OPEN ", "SUPPRESSED", "OPEN"]
    rows = [_alert(n, s, 1) for n, s in enumerate(statuses)]
    feed = spark.createDataFrame(rows, schemas.ALERTS)
    got = t.reopened_alerts([feed.limit(0), feed.unionByName(feed)]).collect()
    assert [tuple(r) for r in got] == [("WIRE", dt.date(2024, 1, 1), 2, 1)]


def test_backlog_ignores_old_versions_that_come_late(spark):
    # Made-up alert versions for the test: open on day 1, closed on day 3; an older open version
    # arrives on day 4.  A second alert without amount stays open from day 3.
    rows = [_alert(1, "OPEN", 1, 5), _alert(9, "CLOSED", 3, 5), _alert(2, "OPEN", 4, 7),
            _alert(None, "OPEN", 3, None, alert=2)]
    rows = [(*r[:4], None if r[4] is None else Decimal(r[4]), *r[5:])
            for r in rows]
    feed = spark.createDataFrame(rows, schemas.ALERTS)
    got = t.open_backlog([feed]).orderBy("day").collect()
    assert [(r.day.day, r.open_alerts, r.open_amount) for r in got] == [
        (1, 1, 5), (3, 1, None), (4, 1, None)]

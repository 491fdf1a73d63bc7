"""Hourly alert counts over batches that repeat rows; the alerts are made up for the test."""

from __future__ import annotations

from datetime import datetime

from tidemark import schemas
from tidemark.streaming.alerts import hourly_counts_batch, latest_counts


def test_rows_without_scn_replays_and_an_empty_start_count_once(spark, tmp_path):
    names = spark.createDataFrame([], schemas.ALERTS).columns
    values = {"alert_id": 1, "alert_type": "fraud", "alert_ts": datetime(2024, 1, 1, 5, 30)}
    row = lambda **own: tuple((values | own).get(n) for n in names)
    handle = hourly_counts_batch(str(tmp_path / "seen"), str(tmp_path / "updates"))
    batches = [[], [row(), row(scn=4)], [row(), row(alert_id=2)], [row(), row(alert_id=2)]]
    for epoch, rows in enumerate(batches):
        handle(spark.createDataFrame(rows, schemas.ALERTS), epoch)
    got = latest_counts(spark, str(tmp_path / "updates")).collect()
    assert [(r.alert_type, r.rows, r.alerts) for r in got] == [("FRAUD", 3, 2)]

"""Triage model: held-out accuracy on made-up data with a known signal, and scoring shape."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.plans import escalation


def _made_up_feeds(spark, n=2000):
    # Made-up alerts and cases for the test: sanctions alerts with high scores get cases.
    rnd = random.Random(3)
    alerts, cases = [], []
    t0 = dt.datetime(2024, 1, 1)
    for i in range(n):
        typ = rnd.choice(["SANCTIONS", "FRAUD", "TXN"])
        score = rnd.randint(0, 1000)
        linked = typ == "SANCTIONS" and score > 400
        status = "OPEN" if i % 5 == 0 else "CLOSED"
        ts = t0 + dt.timedelta(hours=i)
        alerts.append((i, 100 + i, 10_000 + i, i % 50, None, score, typ, status, "x",
                       ts, ts + dt.timedelta(hours=1)))
        if linked:
            cases.append((i, 200 + i, 10_000 + i, 1, "NO_ACTION", "OPEN", "P2", ts, ts))
    a = spark.createDataFrame(alerts, "alert_id bigint, scn bigint, common_key_column bigint, "
                              "key_col bigint, original_column_alert decimal(18,2), "
                              "column1 bigint, alert_type string, alert_status string, "
                              "alert_text string, alert_ts timestamp_ntz, "
                              "extract_ts timestamp_ntz")
    c = spark.createDataFrame(cases, "case_id bigint, scn bigint, common_key_column bigint, "
                              "original_column_case bigint, column2 string, case_status string, "
                              "case_priority string, case_ts timestamp_ntz, "
                              "extract_ts timestamp_ntz")
    return a, c


def test_model_learns_a_planted_signal(spark):
    a, c = _made_up_feeds(spark)
    auc = escalation.held_out_auc(escalation.alert_features(a, c))
    assert auc > 0.9


def test_scores_every_open_alert_once(spark, small_dir):
    scored = escalation.alert_escalation_model(spark, small_dir)
    rows = scored.collect()
    ids = [r.alert_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(0.0 <= r.escalation_score <= 1.0 for r in rows)

"""Alert and case feed jobs against the SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.plans import feeds as f

CASES = [
    (f.alert_latest_state, f.ALERT_LATEST_STATE_SQL),
    (f.case_latest_state, f.CASE_LATEST_STATE_SQL),
    (f.alert_case_rollup, f.ALERT_CASE_ROLLUP_SQL),
    (f.case_disposition_summary, f.CASE_DISPOSITION_SUMMARY_SQL),
    (f.unmatched_alerts_cases, f.UNMATCHED_ALERTS_CASES_SQL),
    (f.hot_key_report, f.HOT_KEY_REPORT_SQL),
    (f.approx_hot_keys, f.APPROX_HOT_KEYS_SQL),
    (f.extraction_lag, f.EXTRACTION_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def test_alert_case_lag_distribution_matches_sql(spark, data_dir):
    assert_same(f.alert_case_lag_distribution(spark, data_dir), duck_for(data_dir),
                f.ALERT_CASE_LAG_DISTRIBUTION_SQL)

"""Ordered jobs give the same results when customers are split into segments.

The hot-key threshold is lowered to three rows, so most customers are treated as hot and their
versions are cut into ordered segments that are processed apart and stitched together.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.operators.sequence import HOT_ROWS_CONF
from tidemark.plans import alert_trends, feeds, history, party_load, periods, sync
from tidemark.plans import party as p

CASES = [
    (history.change_history_from_tables, history.ADDRESS_CHANGE_HISTORY_SQL),
    (p.change_flags, p.CHANGE_FLAGS_SQL),
    (p.change_flags_null_safe, p.CHANGE_FLAGS_NULL_SAFE_SQL),
    (p.superseded_flags, p.SUPERSEDED_FLAGS_SQL),
    (p.superseded_address_history, p.SUPERSEDED_ADDRESS_HISTORY_SQL),
    (p.address_change_counts, p.ADDRESS_CHANGE_COUNTS_SQL),
    (p.monthly_changes_by_country, p.MONTHLY_CHANGES_BY_COUNTRY_SQL),
    (p.country_moves, p.COUNTRY_MOVES_SQL),
    (p.scd_integrity_audit, p.SCD_INTEGRITY_AUDIT_SQL),
    (p.scd_validity_rebuild, p.SCD_VALIDITY_REBUILD_SQL),
    (p.history_compaction, p.HISTORY_COMPACTION_SQL),
    (p.street_address_timeline, p.STREET_ADDRESS_TIMELINE_SQL),
    (p.normalized_address_changes, p.NORMALIZED_ADDRESS_CHANGES_SQL),
    (p.party_type_changes, p.PARTY_TYPE_CHANGES_SQL),
    (p.address_moves, p.ADDRESS_MOVES_SQL),
    (periods.previous_values, periods.PREVIOUS_VALUES_SQL),
    (periods.address_change_log, periods.ADDRESS_CHANGE_LOG_SQL),
    (periods.address_gap_report, periods.ADDRESS_GAP_REPORT_SQL),
    (periods.period_coverage_gaps, periods.PERIOD_COVERAGE_GAPS_SQL),
    (feeds.alert_case_lag_distribution, feeds.ALERT_CASE_LAG_DISTRIBUTION_SQL),
    (party_load.party_history_load, party_load.PARTY_HISTORY_LOAD_SQL),
    (alert_trends.alert_backlog_daily, alert_trends.ALERT_BACKLOG_DAILY_SQL),
    (sync.ledger_gap_repair_plan, sync.LEDGER_GAP_REPAIR_PLAN_SQL),
]


@pytest.fixture()
def split_customers(spark):
    spark.conf.set(HOT_ROWS_CONF, "3")
    yield
    spark.conf.unset(HOT_ROWS_CONF)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_split_customers_give_same_result(spark, split_customers, job, sql):
    from tests.conftest import data_root

    folder = f"{data_root()}/odd"
    assert_same(job(spark, folder), duck_for(folder), sql)

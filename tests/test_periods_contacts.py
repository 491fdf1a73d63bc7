"""Address-period and contact jobs against the SQL statements of their results."""

from __future__ import annotations

import datetime

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.operators.intervals import overlapping_pairs
from tidemark.plans import contacts as c
from tidemark.plans import periods as p

CASES = [
    (p.previous_values, p.PREVIOUS_VALUES_SQL),
    (p.address_change_log, p.ADDRESS_CHANGE_LOG_SQL),
    (p.address_gap_report, p.ADDRESS_GAP_REPORT_SQL),
    (p.address_period_validation, p.ADDRESS_PERIOD_VALIDATION_SQL),
    (p.period_coverage_gaps, p.PERIOD_COVERAGE_GAPS_SQL),
    (p.period_overlaps, p.PERIOD_OVERLAPS_SQL),
    (c.classify_by_kind, c.CLASSIFY_BY_KIND_SQL),
    (c.duplicate_contacts, c.DUPLICATE_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("small_key", [1, 200])
def test_each_pair_of_overlapping_periods_is_found_once(spark, small_key):
    rows = [(1, "2020-01-01", "2020-03-31"), (1, "2020-01-01", "2020-03-31"), (1, "2020-01-01", "2020-03-31"),
            (1, "2020-03-31", None), (1, "2020-03-31", "9999-12-31"), (2, "2020-01-01", None)]
    periods = spark.createDataFrame(rows, "k int, s string, e string").selectExpr(
        "k", "CAST(s AS DATE) s", "CAST(e AS DATE) e")
    pairs = overlapping_pairs(periods, "k", "s", "e", small_key=small_key)
    got = sorted(tuple(map(str, r)) for r in pairs.collect())
    early, open_, far = (("2020-01-01", "2020-03-31"), ("2020-03-31", "None"), ("2020-03-31", "9999-12-31"))
    days = str((datetime.date(9999, 12, 31) - datetime.date(2020, 3, 31)).days + 1)
    assert got == sorted([("1", *early, *early, "91")] * 3 + [("1", *early, *open_, "1")] * 3
                         + [("1", *early, *far, "1")] * 3 + [("1", *far, *open_, days)])

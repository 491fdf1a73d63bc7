"""Results do not depend on the session time zone (timestamps have no zone)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.plans import history, party

CASES = [
    (history.change_history_from_tables, history.ADDRESS_CHANGE_HISTORY_SQL),
    (history.closed_address_history, history.CLOSED_ADDRESS_HISTORY_SQL),
    (party.current_addresses, party.CURRENT_ADDRESSES_SQL),
    (party.address_as_of, party.ADDRESS_AS_OF_SQL),
    (party.scd_validity_rebuild, party.SCD_VALIDITY_REBUILD_SQL),
    (party.scd_integrity_audit, party.SCD_INTEGRITY_AUDIT_SQL),
    (party.address_sharing_customers, party.ADDRESS_SHARING_CUSTOMERS_SQL),
]


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_ignore_session_time_zone(spark, small_dir, new_york, job, sql):
    assert_same(job(spark, small_dir), duck_for(small_dir), sql)

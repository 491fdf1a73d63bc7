"""Party-version jobs against the SQL statements of their results, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidemark.plans import party as p

CASES = [
    (p.change_flags, p.CHANGE_FLAGS_SQL),
    (p.change_flags_null_safe, p.CHANGE_FLAGS_NULL_SAFE_SQL),
    (p.classify_strict_versions, p.CLASSIFY_STRICT_SQL),
    (p.classify_mailing_fallback_versions, p.CLASSIFY_MAILING_FALLBACK_SQL),
    (p.classify_default_org_versions, p.CLASSIFY_DEFAULT_ORG_SQL),
    (p.address_fanout, p.ADDRESS_FANOUT_SQL),
    (p.superseded_flags, p.SUPERSEDED_FLAGS_SQL),
    (p.superseded_address_history, p.SUPERSEDED_ADDRESS_HISTORY_SQL),
    (p.current_addresses, p.CURRENT_ADDRESSES_SQL),
    (p.address_as_of, p.ADDRESS_AS_OF_SQL),
    (p.address_change_counts, p.ADDRESS_CHANGE_COUNTS_SQL),
    (p.monthly_changes_by_country, p.MONTHLY_CHANGES_BY_COUNTRY_SQL),
    (p.country_moves, p.COUNTRY_MOVES_SQL),
    (p.scd_integrity_audit, p.SCD_INTEGRITY_AUDIT_SQL),
    (p.scd_validity_rebuild, p.SCD_VALIDITY_REBUILD_SQL),
    (p.history_compaction, p.HISTORY_COMPACTION_SQL),
    (p.street_address_timeline, p.STREET_ADDRESS_TIMELINE_SQL),
    (p.normalized_address_changes, p.NORMALIZED_ADDRESS_CHANGES_SQL),
    (p.party_type_profile, p.PARTY_TYPE_PROFILE_SQL),
    (p.party_type_changes, p.PARTY_TYPE_CHANGES_SQL),
    (p.address_sharing_customers, p.ADDRESS_SHARING_CUSTOMERS_SQL),
    (p.party_address_pairs, p.PARTY_ADDRESS_PAIRS_SQL),
    (p.orphan_addresses, p.ORPHAN_ADDRESSES_SQL),
    (p.parties_without_addresses, p.PARTIES_WITHOUT_ADDRESSES_SQL),
    (p.temporal_party_address_join, p.TEMPORAL_PARTY_ADDRESS_JOIN_SQL),
    (p.address_moves, p.ADDRESS_MOVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)

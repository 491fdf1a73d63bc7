"""Declared schemas of the input tables and shared constants.

Jobs read their inputs with these schemas rather than trusting the file footers, so a file that
drifts (a renamed or retyped column) fails fast at the scan instead of deep inside a job.
"""

from __future__ import annotations

import datetime as _dt

# An open (still current) version or address ends at this instant.
OPEN_END = _dt.datetime(5999, 1, 1, 0, 0, 0)

_PARTY_RECORD = (
    "customer_type_desc string, "
    "street_address_1 string, street_address_2 string, street_city_name string, "
    "street_state_code string, street_state_name string, street_postal_code string, "
    "street_country_code string, street_country_name string, "
    "mailing_address_1 string, mailing_address_2 string, mailing_city_name string, "
    "mailing_state_code string, mailing_state_name string, mailing_postal_code string, "
    "mailing_country_code string, mailing_country_name string, "
    "residence_country_code string, residence_country_name string"
)

PARTY_VERSIONS = (
    "customer_id string, change_scn bigint, record_start_ts timestamp_ntz, "
    f"record_end_ts timestamp_ntz, {_PARTY_RECORD}"
)

# Customer records of the next delivery, each with the time from which it holds.
PARTY_UPDATES = f"customer_id string, change_scn bigint, effective_ts timestamp_ntz, {_PARTY_RECORD}"

PARTY_ADDRESSES = (
    "party_entity_number string, address_line_1_text string, address_line2_text string, "
    "city_name string, state_code string, state_name string, postal_code string, "
    "org_country_of_business_code string, org_country_of_business_name string, "
    "country_code string, country_name string, "
    "address_start_date timestamp_ntz, address_end_date timestamp_ntz"
)

PARTY_CONTACTS = (
    "contact_id bigint, customer_id string, name string, party_type string, type string, "
    "line_text string, updated_ts timestamp_ntz"
)

ADDRESS_PERIODS = (
    "customer_id bigint, address1 string, address2 string, area string, pincode string, "
    "state_code string, state_name string, country_code string, country_name string, "
    "address_start_date string, address_end_date string, "
    "records_start_ts timestamp_ntz, record_end_ts timestamp_ntz"
)

ALERTS = (
    "alert_id bigint, scn bigint, common_key_column bigint, key_col bigint, "
    "original_column_alert decimal(18,2), column1 bigint, alert_type string, "
    "alert_status string, alert_text string, alert_ts timestamp_ntz, extract_ts timestamp_ntz"
)

CASES = (
    "case_id bigint, scn bigint, common_key_column bigint, original_column_case bigint, "
    "column2 string, case_status string, case_priority string, case_ts timestamp_ntz, "
    "extract_ts timestamp_ntz"
)

SYNC_TARGET = (
    "key_col bigint, column1 bigint, column2 string, scn bigint, processed_scn bigint, "
    "account_name string, updated_ts timestamp_ntz"
)

BATCH_LEDGER = (
    "job_id string, object_name string, batch_start_scn bigint, batch_end_scn bigint, "
    "batch_dttm timestamp_ntz, stats string, status string"
)

# Ledger rows that this library appends hold the statistics as typed columns too, the run that wrote
# them, and a sum of row hashes if the run was asked for it.
RUN_LEDGER = (f"{BATCH_LEDGER}, rows bigint, min_scn bigint, max_scn bigint, run_id string, "
              "checksum decimal(38,0)")

SCHEMAS = {
    "party_versions": PARTY_VERSIONS,
    "party_updates": PARTY_UPDATES,
    "party_addresses": PARTY_ADDRESSES,
    "party_contacts": PARTY_CONTACTS,
    "address_periods": ADDRESS_PERIODS,
    "alerts": ALERTS,
    "alert_updates": ALERTS,
    "cases": CASES,
    "sync_target": SYNC_TARGET,
    "batch_ledger": BATCH_LEDGER,
}

# The four address lines whose change marks an address change of a party version.
ADDRESS_LINES = ["street_address_1", "street_address_2", "mailing_address_1", "mailing_address_2"]

# The eight address columns tracked on address-period rows.
PERIOD_COLUMNS = [
    "address1", "address2", "area", "pincode", "state_code", "state_name", "country_code",
    "country_name",
]

# The seven columns the gap report compares (the second address line is not among them).
GAP_COLUMNS = ["address1", "area", "pincode", "state_code", "state_name", "country_code",
               "country_name"]


def column_names(ddl: str) -> list[str]:
    """Column names of a flat ``name type, ...`` schema string, in order."""
    return [part.strip().split()[0] for part in ddl.split(",")]


def ntz_literal(value: _dt.datetime):
    """A timestamp-without-time-zone literal of ``value``.

    Built from text, so no session or machine time zone shifts it (a Python ``datetime`` literal
    would pass through a zone-aware timestamp first).
    """
    from pyspark.sql import functions as F

    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# Descriptive columns of a party version: everything except the key, load number and validity.
PARTY_DESCRIPTIVE = column_names(_PARTY_RECORD)

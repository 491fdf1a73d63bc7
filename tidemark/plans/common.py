"""Shared pieces of the party-version jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import distinct_rows
from tidemark.operators.sequence import sequence
from tidemark.schemas import OPEN_END, ntz_literal

# Version order inside a customer: start time, then load number (unique per distinct version).
VERSION_ORDER = ["record_start_ts", "change_scn"]
CUSTOMER = ["customer_id"]

# Within party_versions, rows that share a load number are copies of one another, so the
# load number alone identifies a distinct row.
VERSION_IDENTITY = ["customer_id", "change_scn"]


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Party versions with exact repeats removed."""
    return distinct_rows(versions, VERSION_IDENTITY)


def version_sequence(versions: DataFrame, lags: list[str] = (), leads: list[str] = (),
                     **kwargs) -> DataFrame:
    """Distinct versions of each customer in version order, with previous/next values.

    Copies share their load number and start, so they are dropped inside the same exchange that
    orders the versions (see ``tidemark.operators.sequence``).
    """
    return sequence(versions, CUSTOMER, VERSION_ORDER, lags=lags, leads=leads,
                    dedupe_on=["change_scn"], **kwargs)


def is_closed(end: str = "record_end_ts") -> Column:
    """A version is closed when its end is neither NULL nor the open-end sentinel."""
    return F.col(end).isNotNull() & (F.col(end) != ntz_literal(OPEN_END))


def is_open(end: str = "record_end_ts") -> Column:
    """A version is open when its end is the sentinel."""
    return F.col(end) == ntz_literal(OPEN_END)


def matched_parties(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Versions whose customer has at least one address row under exactly its party number."""
    keys = addresses.select(F.col("party_entity_number").alias("customer_id"))
    return versions.join(keys, "customer_id", "left_semi")


# SQL pieces used by the DuckDB statements that state what the party jobs return.
KIND_SQL = (
    "CASE WHEN customer_type_desc IS NULL THEN NULL "
    "WHEN upper(trim(customer_type_desc)) = 'INDIVIDUAL' THEN 'INDIVIDUAL' "
    "WHEN upper(trim(customer_type_desc)) = 'ORGANIZATION' THEN 'ORGANIZATION' ELSE 'OTHER' END"
)
STRICT_CODE_SQL = (
    "CASE WHEN upper(trim(customer_type_desc)) = 'INDIVIDUAL' AND street_address_1 IS NOT NULL "
    "THEN 'HOM' WHEN upper(trim(customer_type_desc)) = 'ORGANIZATION' AND street_address_1 IS NOT "
    "NULL THEN 'ROA' WHEN upper(trim(customer_type_desc)) IN ('INDIVIDUAL', 'ORGANIZATION') AND "
    "mailing_address_1 IS NOT NULL THEN 'COM' ELSE 'UNKNOWN' END"
)
LABEL_SQL = (
    "CASE {code} WHEN 'HOM' THEN 'Home' WHEN 'COM' THEN 'Communication Address' "
    "WHEN 'ROA' THEN 'Registered office address' ELSE {default} END"
)
LINE_SQL = (
    "CASE WHEN {code} IN ('HOM', 'ROA') THEN street_address_1 "
    "WHEN {code} = 'COM' THEN mailing_address_1 END"
)
CHANGED_SQL = (
    "COALESCE(street_address_1 <> LAG(street_address_1) OVER w "
    "OR street_address_2 <> LAG(street_address_2) OVER w "
    "OR mailing_address_1 <> LAG(mailing_address_1) OVER w "
    "OR mailing_address_2 <> LAG(mailing_address_2) OVER w, FALSE)"
)
VERSION_WINDOW_SQL = "WINDOW w AS (PARTITION BY customer_id ORDER BY record_start_ts, change_scn)"
CLOSED_SQL = "record_end_ts IS NOT NULL AND record_end_ts <> TIMESTAMP '5999-01-01 00:00:00'"

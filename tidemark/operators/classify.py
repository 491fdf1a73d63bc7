"""Address type classification of party versions and contact rows.

A party version carries a street and a mailing address side by side.  These operators decide
which of them is the party's address of record and what kind it is: a home address (``HOM``) for
individuals, a registered office (``ROA``) for organizations, or a communication address (``COM``)
from the mailing line.  All rules are native ``CASE WHEN`` expressions, so they stay inside
whole-stage code generation.  A present line is any non-NULL value, the empty string included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.labels import (
    COMMUNICATION,
    HOME,
    REGISTERED_OFFICE,
    UNKNOWN,
    address_label,
)
from tidemark.functions.party_type import INDIVIDUAL, ORGANIZATION, party_kind

CODE = "address_type_code"
LABEL = "address_type"
LINE = "address_line_1_text"


def _pick_line(code: Column, street: Column, mailing: Column) -> Column:
    """Street line for HOM and ROA, mailing line for COM, otherwise NULL."""
    return (F.when(code.isin(HOME, REGISTERED_OFFICE), street)
            .when(code == COMMUNICATION, mailing))


def _with_type(df: DataFrame, code: Column, street: str, mailing: str,
               label_default: str | None) -> DataFrame:
    df = df.withColumn(CODE, code)
    return df.withColumns({
        LABEL: address_label(F.col(CODE), label_default),
        LINE: _pick_line(F.col(CODE), F.col(street), F.col(mailing)),
    })


def classify_strict(df: DataFrame, party_type: str = "customer_type_desc",
                    street: str = "street_address_1", mailing: str = "mailing_address_1",
                    exact_types: bool = False) -> DataFrame:
    """One code per row; street beats mailing; unknown party types and empty rows get UNKNOWN.

    With ``exact_types`` only ``individual`` and ``organization``, spelt like this, are known.
    """
    kind = party_kind(party_type)
    if exact_types:
        kind = F.when(F.col(party_type).isin(INDIVIDUAL.lower(), ORGANIZATION.lower()), kind)
    s, m = F.col(street).isNotNull(), F.col(mailing).isNotNull()
    known = kind.isin(INDIVIDUAL, ORGANIZATION)
    code = (F.when((kind == INDIVIDUAL) & s, HOME)
            .when((kind == ORGANIZATION) & s, REGISTERED_OFFICE)
            .when(known & m, COMMUNICATION)
            .otherwise(UNKNOWN))
    return _with_type(df, code, street, mailing, UNKNOWN)


def classify_mailing_fallback(df: DataFrame, party_type: str = "customer_type_desc",
                              street: str = "street_address_1",
                              mailing: str = "mailing_address_1") -> DataFrame:
    """As ``classify_strict``, but any party type falls back to COM; otherwise NULL."""
    kind = party_kind(party_type)
    s, m = F.col(street).isNotNull(), F.col(mailing).isNotNull()
    code = (F.when((kind == INDIVIDUAL) & s, HOME)
            .when((kind == ORGANIZATION) & s, REGISTERED_OFFICE)
            .when(m, COMMUNICATION))
    return _with_type(df, code, street, mailing, None)


def classify_default_org(df: DataFrame, party_type: str = "customer_type_desc",
                         street: str = "street_address_1",
                         mailing: str = "mailing_address_1") -> DataFrame:
    """Every non-individual (unknown and NULL types included) counts as an organization."""
    kind = party_kind(party_type)
    individual = F.coalesce(kind == INDIVIDUAL, F.lit(False))
    s, m = F.col(street).isNotNull(), F.col(mailing).isNotNull()
    code = (F.when(individual & s, HOME)
            .when(~individual & s, REGISTERED_OFFICE)
            .when(m, COMMUNICATION))
    return _with_type(df, code, street, mailing, None)


def classify_by_kind(df: DataFrame, party_type: str = "party_type", kind: str = "type") -> DataFrame:
    """Long-form rows: street_address -> HOM/ROA by party type, mail_address -> COM, else NULL."""
    ptype = party_kind(party_type)
    akind = F.lower(F.trim(F.col(kind)))
    known = ptype.isin(INDIVIDUAL, ORGANIZATION)
    code = (F.when((akind == "street_address") & (ptype == INDIVIDUAL), HOME)
            .when((akind == "street_address") & (ptype == ORGANIZATION), REGISTERED_OFFICE)
            .when((akind == "mail_address") & known, COMMUNICATION))
    return df.withColumn(CODE, code)


def _fan_out(df: DataFrame, party_type: str, street_line: Column, mailing: str,
             keep: list[str], street_present: Column) -> DataFrame:
    kind = party_kind(party_type)
    street_code = (F.when(kind == INDIVIDUAL, HOME).when(kind == ORGANIZATION, REGISTERED_OFFICE))
    mail_code = F.when(kind.isin(INDIVIDUAL, ORGANIZATION), COMMUNICATION)
    entries = F.array(
        F.struct(F.when(street_present, street_code).alias(CODE), street_line.alias(LINE)),
        F.struct(F.when(F.col(mailing).isNotNull(), mail_code).alias(CODE),
                 F.col(mailing).alias(LINE)),
    )
    # Generate then filter: both compile into the scan's stage, unlike an array lambda.
    out = df.select(*keep, F.inline(entries)).filter(F.col(CODE).isNotNull())
    return out.withColumn(LABEL, address_label(F.col(CODE)))


def fan_out_addresses(df: DataFrame, party_type: str = "customer_type_desc",
                      street: str = "street_address_1", mailing: str = "mailing_address_1",
                      keep: list[str] | None = None) -> DataFrame:
    """Every present address of each row as its own typed row: street first, then mailing.

    Individuals give HOM and COM rows, organizations ROA and COM rows, other types none.  A row
    yields zero, one or two output rows; the generator runs inside the scan's stage.
    """
    keep = keep or [c for c in df.columns]
    return _fan_out(df, party_type, F.col(street), mailing, keep, F.col(street).isNotNull())


def fan_out_registered(df: DataFrame, party_type: str = "customer_type_desc",
                       street: str = "street_address_1", mailing: str = "mailing_address_1",
                       office_line: str = "address_line_1_text",
                       keep: list[str] | None = None) -> DataFrame:
    """As ``fan_out_addresses``, but a registered office takes its line from ``office_line``.

    Meant for party versions joined to their address rows: an organization's ROA entry carries the
    address row's line, and is present when that line is.
    """
    keep = keep or [c for c in df.columns if c != office_line]
    kind = party_kind(party_type)
    line = F.when(kind == ORGANIZATION, F.col(office_line)).otherwise(F.col(street))
    return _fan_out(df, party_type, line, mailing, keep, line.isNotNull())

"""Column expressions shared by many jobs."""

from tidemark.functions.dates import parse_iso_date, strict_iso_date_valid
from tidemark.functions.labels import (
    ADDRESS_TYPE_LABELS,
    COMMUNICATION,
    HOME,
    REGISTERED_OFFICE,
    UNKNOWN,
    address_label,
)
from tidemark.functions.party_type import INDIVIDUAL, ORGANIZATION, OTHER, party_kind
from tidemark.functions.text import clean_party_number, normalize_text

__all__ = [
    "ADDRESS_TYPE_LABELS", "COMMUNICATION", "HOME", "INDIVIDUAL", "ORGANIZATION", "OTHER",
    "REGISTERED_OFFICE", "UNKNOWN", "address_label", "clean_party_number",
    "normalize_text", "parse_iso_date", "party_kind", "strict_iso_date_valid",
]

"""Address type codes and the labels that go with them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address type codes: home, communication (mailing) address, registered office.
HOME = "HOM"
COMMUNICATION = "COM"
REGISTERED_OFFICE = "ROA"
UNKNOWN = "UNKNOWN"

# Label of each address type code, as consumers of the history messages expect them.
ADDRESS_TYPE_LABELS = {
    "HOM": "Home",
    "COM": "Communication Address",
    "ROA": "Registered office address",
}


def address_label(code: Column, default: str | None = None) -> Column:
    """Label for an address type code; ``default`` (a literal, or NULL) for any other code."""
    expr = F.when(code == HOME, ADDRESS_TYPE_LABELS[HOME])
    expr = expr.when(code == COMMUNICATION, ADDRESS_TYPE_LABELS[COMMUNICATION])
    expr = expr.when(code == REGISTERED_OFFICE, ADDRESS_TYPE_LABELS[REGISTERED_OFFICE])
    return expr.otherwise(F.lit(default).cast("string"))

"""Normalised party type.

Source systems spell the party type in many ways (``INDIVIDUAL``, ``Individual``, ``individual``,
padded with blanks...).  Jobs compare the trimmed, upper-cased value with the two known kinds;
everything else is ``OTHER`` and a missing type stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDIVIDUAL = "INDIVIDUAL"
ORGANIZATION = "ORGANIZATION"
OTHER = "OTHER"


def party_kind(col: Column | str) -> Column:
    """INDIVIDUAL, ORGANIZATION, OTHER, or NULL for a NULL party type."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.upper(F.trim(c))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(t == INDIVIDUAL, F.lit(INDIVIDUAL))
            .when(t == ORGANIZATION, F.lit(ORGANIZATION))
            .otherwise(F.lit(OTHER)))

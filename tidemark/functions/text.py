"""Text normalisation for matching addresses and names.

``normalize_text`` makes spellings of one address comparable: Unicode NFC form, runs of white
space collapsed to one space, trimmed and lower-cased, empty results NULL.  Spark has no built-in
Unicode normaliser, so the whole normalisation runs as one Arrow-batched pandas UDF using
vectorised string methods; the column is sent to Python once per use.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space as Spark's and most SQL engines' regular expressions define it (ASCII only).
_SPACE_RUN = r"[ \t\n\x0b\f\r]+"


@F.pandas_udf(StringType())
def _normalize_batch(values: pd.Series) -> pd.Series:
    out = (values.str.normalize("NFC").str.replace(_SPACE_RUN, " ", regex=True)
           .str.strip(" ").str.lower())
    return out.mask(out == "", None)


def normalize_text(col: Column | str) -> Column:
    """NFC, white-space runs collapsed to one space, trimmed, lower-cased.

    An empty result becomes NULL, so blank text never matches anything.
    """
    return _normalize_batch(F.col(col) if isinstance(col, str) else col)


def clean_party_number(col: Column | str) -> Column:
    """Party number with surrounding blanks and leading zeros removed, for tolerant matching."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.trim(c), r"^0+", "")

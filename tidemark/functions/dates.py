"""Strict parsing of ``YYYY-MM-DD`` date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date_valid(col: Column | str) -> Column:
    """True when the text is a real calendar date written exactly as ``YYYY-MM-DD``.

    NULL text gives NULL; other layouts, impossible dates and blanks give false.
    """
    c = F.col(col) if isinstance(col, str) else col
    shaped = (F.length(c) == 10) & c.rlike(_ISO_DATE)
    return shaped & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def parse_iso_date(col: Column | str) -> Column:
    """Date of ``YYYY-MM-DD`` text; any other text (or NULL) gives NULL, never an error."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(strict_iso_date_valid(c), F.try_to_date(c, "yyyy-MM-dd"))


def parse_dates(df, cols: list[str], strict: bool = False):
    """Replace ISO date-text columns by dates.

    Strict parsing fails the job on the first malformed value (under ANSI mode); lenient parsing
    turns anything that is not a real ``YYYY-MM-DD`` date into NULL.
    """
    if strict:
        return df.withColumns({c: F.to_date(F.col(c), "yyyy-MM-dd") for c in cols})
    return df.withColumns({c: parse_iso_date(c) for c in cols})

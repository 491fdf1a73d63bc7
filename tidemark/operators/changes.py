"""Change detection over ordered versions: previous values, change flags, gaps, supersession.

All operators work on each key's rows in a total order and are built on
``tidemark.operators.sequence.sequence``, which splits a key holding a large share of the rows
into ordered segments, so no key lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import sequence


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def changed_vs_previous(cols: list[str], null_safe: bool = False, prefix: str = "prev_") -> Column:
    """True if any column differs from its ``<prefix><col>`` (the previous row's value).

    Plain comparison: both values must be non-NULL, so a move to or from NULL alone is no change.
    ``null_safe``: NULL against a value differs, NULL against NULL is equal.  A key's first row
    (``_first``) is never a change.  The result is never NULL.
    """
    if null_safe:
        diff = _any([~F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in cols])
        return ~F.col("_first") & diff
    diff = _any([F.col(c) != F.col(f"{prefix}{c}") for c in cols])
    return F.coalesce(diff, F.lit(False))


def _clean(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.drop(*[c for c in ("_first", "_last") if c not in keep])


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                  dedupe_on: list[str] | None = None) -> DataFrame:
    """Add ``prev_<col>`` holding the previous row's value; NULL on a key's first row."""
    return _clean(sequence(df, keys, order, lags=cols, dedupe_on=dedupe_on), [])


def flag_changes(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                 name: str = "address_changed", null_safe: bool = False, as_int: bool = True,
                 dedupe_on: list[str] | None = None,
                 segments: list[DataFrame] | None = None) -> DataFrame:
    """Flag rows whose tracked columns differ from the previous row (1/0, or a boolean).

    ``segments``: the hot keys, when ``find_segments`` has found them already.
    """
    seq = sequence(df, keys, order, lags=cols, dedupe_on=dedupe_on, segments=segments)
    flag = changed_vs_previous(cols, null_safe)
    out = seq.withColumn(name, flag.cast("int") if as_int else flag)
    return _clean(out.drop(*[f"prev_{c}" for c in cols]), [])


def changes_after_gap(df: DataFrame, keys: list[str], order: list[str], start: str, end: str,
                      cols: list[str], dedupe_on: list[str] | None = None) -> DataFrame:
    """Rows that start more than one day after the previous row's end and changed a column.

    A NULL previous end counts as 1970-01-01.  Back-to-back and overlapping periods are never
    kept, even with a new address, and neither is a row with a NULL start.
    """
    seq = sequence(df, keys, order, lags=[*cols, end], dedupe_on=dedupe_on)
    prev_end = F.coalesce(F.col(f"prev_{end}"), F.lit("1970-01-01").cast("date"))
    keep = ~F.col("_first") & (F.col(start) > F.date_add(prev_end, 1)) & changed_vs_previous(cols)
    out = seq.filter(keep).drop(*[f"prev_{c}" for c in [*cols, end]])
    return _clean(out, [])


def flag_superseded(df: DataFrame, keys: list[str], order: list[str], col: str,
                    name: str = "superseded", dedupe_on: list[str] | None = None) -> DataFrame:
    """True when the next row's ``col`` differs, false when equal, NULL on the last row or NULLs.

    The flag marks the old value, the one being replaced.
    """
    seq = sequence(df, keys, order, leads=[col], dedupe_on=dedupe_on)
    out = seq.withColumn(name, F.col(f"next_{col}") != F.col(col)).drop(f"next_{col}")
    return _clean(out, [])

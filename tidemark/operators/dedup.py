"""Exact-repeat removal and latest-version compaction of change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.sequence import sequence


def distinct_rows(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Drop exact repeats.

    ``identity`` names columns whose equality already implies a repeated row (for instance a
    load number that is written once per version); deduplicating on them shuffles a few narrow
    keys instead of every column.  Without it, all columns are compared.
    """
    return df.dropDuplicates(identity) if identity else df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str, order: str, tie: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the highest ``order`` (NULL ranks lowest), then ``tie``.

    Rows that tie must be copies.  This is the last row of the key's sequence: one shuffle and one
    sort, with a hot key split over several tasks.  Columns that the caller does not use are not
    read.
    """
    last = sequence(df, key, [order, *(tie or [])]).filter("_last")
    return last.select(*df.columns)

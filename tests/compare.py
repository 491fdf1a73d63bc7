"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame, Row


def _norm(v, float_digits: int):
    if isinstance(v, Row):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, float_digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame, float_digits: int = 6) -> Counter:
    return Counter(_norm(tuple(r), float_digits) for r in df.collect())


def duck_rows(con, sql: str, float_digits: int = 6) -> Counter:
    return Counter(_norm(tuple(r), float_digits) for r in con.execute(sql).fetchall())


def assert_same(df: DataFrame, con, sql: str, float_digits: int = 6) -> int:
    got = spark_rows(df, float_digits)
    want = duck_rows(con, sql, float_digits)
    if got != want:
        missing = [repr(x)[:300] for x in list((want - got).elements())[:3]]
        extra = [repr(x)[:300] for x in list((got - want).elements())[:3]]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} duckdb={sum(want.values())}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}")
    return sum(got.values())

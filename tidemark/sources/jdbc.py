"""Reads of sequenced source tables by SCN range: from a database over JDBC, or from Parquet.

The range predicate always runs at the source.  Over JDBC, every range becomes one ``WHERE``
predicate of a single partitioned read (ranges are merged so that no more than
``max_partitions`` queries are sent; no more run at once than there are free cores).  Where SCNs are
clustered, ranges of equal width hold very different numbers of rows; ``rows_per_partition`` makes the
source count its rows first and gives ranges of similar row counts instead.  Over Parquet, the bounds reach the scan as pushed
filters, so row groups outside the range are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PARTITIONS = 10_000
#: Cells that a range of SCNs is counted in at once; full ones are counted again in finer cells.
CELLS = 256


@dataclass(frozen=True)
class JdbcSource:
    """A table or view in a database reachable over JDBC."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet table standing in for a database table."""

    path: str
    schema: str | None = None


def read_all(spark: SparkSession, source) -> DataFrame:
    """Every row of the source."""
    if isinstance(source, JdbcSource):
        return spark.read.jdbc(source.url, source.table, properties=source.properties)
    reader = spark.read.schema(source.schema) if source.schema else spark.read
    return reader.parquet(source.path)


def high_water_mark(spark: SparkSession, source, col: str = "scn",
                    query: str | None = None) -> int | None:
    """The run's upper SCN bound, read once: ``query``'s single value, or ``max(col)``.

    A database computes it itself, so that only one value is transferred.  For Parquet files the
    largest value comes from the files' statistics, where they have them.
    """
    if isinstance(source, JdbcSource):
        query = query or f"SELECT MAX({col}) FROM {source.table}"
        df = spark.read.jdbc(source.url, f"({query}) hwm", properties=source.properties)
        row = df.first()
        return None if row is None or row[0] is None else int(row[0])
    try:
        row = largest_by_statistics(spark, source, col).first()
    except (PySparkException, Py4JJavaError):
        # Some file lacks the statistics, for example because it holds only NULLs.
        row = read_all(spark, source).agg(F.max(col)).first()
    return None if row is None or row[0] is None else int(row[0])


def largest_by_statistics(spark: SparkSession, source: ParquetSource, col: str) -> DataFrame:
    """``max(col)`` from the footers of Parquet files, without reading the column.

    Spark does this only in its newer file reader, which a session of its own turns on.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return read_all(session, source).agg(F.max(col))


def range_predicates(col: str, start: int, hwm: int, size: int,
                     max_partitions: int = MAX_PARTITIONS) -> list[str]:
    """Half-open SCN predicates covering ``[start, hwm]`` (the last one closed), merged so that
    there are at most ``max_partitions`` of them; each row matches exactly one."""
    if hwm < start:
        return []
    n = (hwm - start) // size + 1
    per = -(-n // max_partitions)
    preds = []
    k = 0
    while k < n:
        lo = start + k * size
        k += per
        if k >= n:
            preds.append(f"{col} >= {lo} AND {col} <= {hwm}")
        else:
            preds.append(f"{col} >= {lo} AND {col} < {start + k * size}")
    return preds


def _count_cells(spark: SparkSession, source, col: str, start: int, width: int,
                 where: str) -> list[tuple[int, int]]:
    """First value and row count of every cell of ``width`` values that has rows, in order."""
    cell = f"{col} - MOD({col} - {start}, {width})"
    if isinstance(source, JdbcSource):
        query = f"SELECT {cell} AS cell, COUNT(*) AS n FROM {source.table} WHERE {where} GROUP BY {cell}"
        counts = spark.read.jdbc(source.url, f"({query}) cells", properties=source.properties)
    else:
        counts = read_all(spark, source).filter(where).groupBy(F.expr(cell)).count()
    return sorted((int(c), int(n)) for c, n in counts.collect())


def balanced_ranges(spark: SparkSession, source, col: str, start: int, hwm: int,
                    rows: int) -> list[tuple[int, int]]:
    """Consecutive ranges (both ends included) that cover ``[start, hwm]`` with at most ``rows`` rows
    each.  Only a single value with more rows than that exceeds it.

    The source counts its rows in cells; those with too many are counted again, ``CELLS`` times finer.
    Only counts reach the driver, fewer than ``CELLS`` for each range of the result.
    """
    if hwm < start:
        return []
    width = 1
    while width * CELLS <= hwm - start:
        width *= CELLS
    counted, where = [], f"{col} >= {start} AND {col} <= {hwm}"
    while True:
        cells = _count_cells(spark, source, col, start, width, where)
        full = [c for c, n in cells if n > rows and width > 1]
        counted += [(c, n) for c, n in cells if n <= rows or width == 1]
        if not full:
            break
        where = " OR ".join(f"({col} >= {c} AND {col} <= {min(c + width - 1, hwm)})" for c in full)
        width //= CELLS
    starts, held = [start], 0
    for cell, n in sorted(counted):
        if held and held + n > rows:
            starts.append(cell)
            held = 0
        held += n
    return list(zip(starts, [s - 1 for s in starts[1:]] + [hwm]))


def read_scn_range(spark: SparkSession, source, col: str, start: int, hwm: int | None,
                   size: int, max_partitions: int = MAX_PARTITIONS,
                   rows_per_partition: int | None = None) -> DataFrame:
    """Rows with ``start <= col <= hwm``, each once, filtered at the source.

    A database is read in ranges of ``size`` values, or of at most ``rows_per_partition`` rows.
    """
    if isinstance(source, JdbcSource):
        if hwm is None or hwm < start:
            return read_all(spark, source).limit(0)
        if rows_per_partition:
            preds = [f"{col} >= {lo} AND {col} <= {hi}" for lo, hi in balanced_ranges(
                spark, source, col, start, hwm, rows_per_partition)]
        else:
            preds = range_predicates(col, start, hwm, size, max_partitions)
        return spark.read.jdbc(source.url, source.table, predicates=preds,
                               properties=source.properties)
    df = read_all(spark, source)
    if hwm is None:
        return df.limit(0)
    return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(hwm)))

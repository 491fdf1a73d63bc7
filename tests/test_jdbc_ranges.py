"""Ranges of SCNs for partitioned reads: every row matches exactly one, within the caps."""

from __future__ import annotations

import duckdb
import pytest

from tidemark.sources import jdbc
from tidemark.sources.jdbc import (
    ParquetSource,
    balanced_ranges,
    high_water_mark,
    largest_by_statistics,
    range_predicates,
)


@pytest.mark.parametrize("start,hwm,size,cap", [
    (0, 0, 10, 4), (0, 249_975, 100_000, 64), (5, 1_000, 7, 16), (100, 99, 10, 4),
    (0, 10_000, 1, 3),
])
def test_predicates_partition_the_range(start, hwm, size, cap):
    preds = range_predicates("scn", start, hwm, size, cap)
    assert len(preds) <= cap
    if hwm < start:
        assert preds == []
        return
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT range AS scn FROM range({start - 5}, {hwm + 6})")
    hits = " + ".join(f"CAST(({p}) AS INT)" for p in preds)
    rows = con.execute(f"SELECT scn, {hits} FROM t").fetchall()
    for scn, n in rows:
        assert n == (1 if start <= scn <= hwm else 0), scn


@pytest.mark.parametrize("start,rows", [(0, 100), (5_000, 7), (10**15, 100)])
def test_clustered_scns_give_ranges_of_similar_row_counts(spark, tmp_path, start, rows):
    # Made-up SCNs: two dense clusters far apart, a few rows between, one value that repeats, NULLs.
    scns = [*range(5_000, 6_000), *range(10**15, 10**15 + 700), *range(0, 10**12, 10**11), None, None]
    scns += [10**14] * 300
    spark.createDataFrame([(s,) for s in scns], "scn bigint").write.parquet(str(tmp_path / "t"))
    hwm = 10**15 + 600
    ranges = balanced_ranges(spark, ParquetSource(str(tmp_path / "t")), "scn", start, hwm, rows)
    assert ranges[0][0] == start and ranges[-1][1] == hwm
    assert all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
    held = [[s for s in scns if s is not None and lo <= s <= hi] for lo, hi in ranges]
    assert all(len(h) <= rows or len(set(h)) == 1 for h in held)
    # Two neighbours together hold more than one range may.
    assert all(len(a) + len(b) > rows / 2 for a, b in zip(held, held[1:]))


def test_the_database_counts_its_rows_itself(spark):
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT 3 * range AS scn FROM range(1000)")

    class Reader:
        """Stands in for Spark's JDBC reader: it runs the same statements on an embedded database."""

        def jdbc(self, url, table, predicates=None, properties=None):
            if predicates:
                return [con.execute(f"SELECT scn FROM {table} WHERE {p}").fetchall() for p in predicates]
            rows = con.execute(f"SELECT * FROM {table}").fetchall()
            return spark.createDataFrame(rows, "cell bigint, n bigint")

    session = type("Session", (), {"read": Reader()})()
    parts = jdbc.read_scn_range(session, jdbc.JdbcSource("", "t"), "scn", 30, 2_000, 10,
                                rows_per_partition=50)
    assert sorted(s for p in parts for s, in p) == [s for s in range(0, 3000, 3) if 30 <= s <= 2000]
    assert max(map(len, parts)) <= 50 and len(parts) < 30


def test_largest_value_comes_from_file_statistics(spark, tmp_path):
    path = str(tmp_path / "feed")
    source = ParquetSource(path, "scn long, note string")
    write = lambda rows: (spark.createDataFrame(rows, source.schema).coalesce(1)
                          .write.mode("append").parquet(path))
    write([])
    assert high_water_mark(spark, source) is None
    write([(3, "a"), (None, "b"), (41, None)])
    write([(7, "a")])
    found = largest_by_statistics(spark, source, "scn")
    assert "PushedAggregation: [MAX(scn)]" in found._jdf.queryExecution().toString()
    assert found.first()[0] == high_water_mark(spark, source) == 41
    write([(None, "no value in this file")])
    assert high_water_mark(spark, source) == 41

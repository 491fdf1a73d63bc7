"""The segmented sequence operator equals plain windows, with and without hot keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import in_segments, segment_bounds, sequence


def _made_up(spark, n_hot=400):
    # Made-up versions for the test: one customer holds most rows, with tied starts and NULLs.
    rnd = random.Random(5)
    t0 = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n_hot):
        rows.append(("hot", i, t0 + dt.timedelta(hours=rnd.randint(0, 50)),
                     rnd.choice(["a", "b", None]), rnd.choice([0, 1, 3, None])))
    for c in range(30):
        for i in range(rnd.randint(1, 4)):
            rows.append((f"c{c}", 1000 + c * 10 + i, t0 + dt.timedelta(days=i),
                         rnd.choice(["x", None]), rnd.randint(0, 3)))
    rows += rows[:20]
    return spark.createDataFrame(rows, "k string, scn bigint, ts timestamp_ntz, line string, "
                                       "x int")


@pytest.mark.parametrize("hot_rows,sample", [(5, None), (10_000, None), (100, 0.5)])
def test_sequence_equals_plain_windows(spark, hot_rows, sample):
    df = _made_up(spark)
    got = sequence(df, "k", ["ts", "scn"], lags=["line", "scn"], leads=["line"],
                   running_sums={"rs": "x"}, running_maxes={"rm": "x"},
                   maxes_before={"mb": "x"}, dedupe_on=["scn"],
                   hot_rows=hot_rows, grid=8, sample_fraction=sample)
    d = df.dropDuplicates(["k", "scn"])
    w = Window.partitionBy("k").orderBy("ts", "scn")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = d.select(
        "k", "scn", (F.row_number().over(w) == 1).alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        F.lag("line").over(w).alias("prev_line"), F.lag("scn").over(w).alias("prev_scn"),
        F.lead("line").over(w).alias("next_line"), F.sum("x").over(upto).alias("rs"),
        F.max("x").over(upto).alias("rm"),
        F.max("x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mb"))
    cols = ["k", "scn", "_first", "_last", "prev_line", "prev_scn", "next_line", "rs", "rm", "mb"]
    a = sorted(map(tuple, got.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, want.select(*cols).collect()), key=repr)
    assert a == b


def test_sequence_with_two_key_columns(spark):
    df = _made_up(spark).withColumn("g", F.col("scn") % 2)
    got = sequence(df, ["k", "g"], ["ts", "scn"], lags=["line"], hot_rows=5, grid=8)
    w = Window.partitionBy("k", "g").orderBy("ts", "scn")
    want = df.select("k", "g", "scn", "ts", F.lag("line").over(w).alias("prev_line"))
    a = sorted(map(tuple, got.select("k", "g", "scn", "ts", "prev_line").collect()), key=repr)
    b = sorted(map(tuple, want.collect()), key=repr)
    assert a == b


def _parts(probe, levels, grid):
    cut = probe.withColumn("_seg", F.lit(0).cast("long"))
    for bounds in levels:
        cut = in_segments(cut.join(bounds, ["_key", "_seg"], "left"), grid).drop("_at")
    assert cut.filter("_key.k = 'small'").select("_seg").distinct().count() == 1
    return sorted(map(tuple, cut.filter("_key.k is null").groupBy("_seg").agg(
        F.count(F.lit(1)), F.min("_v"), F.max("_v")).collect()))


def test_segments_follow_the_rows_of_a_key(spark):
    # Made-up order values: a NULL key with 5,000 rows, a third of them tied, and a small key.
    rows = [(None, [i if i % 3 else 600]) for i in range(5000)] + [("small", [1])] * 20
    probe = spark.createDataFrame(rows, "k string, _v array<bigint>").select(
        F.struct("k").alias("_key"), "_v")
    levels = segment_bounds(probe, 50, grid=8)
    assert len(levels) > 1
    parts = _parts(probe, levels, 8)
    assert sum(n for _, n, _, _ in parts) == 5000
    assert all(n <= 50 or low == high for _, n, low, high in parts)
    assert all(a[3] < b[2] for a, b in zip(parts, parts[1:]))


def test_rows_that_share_their_first_value_are_cut_by_the_next(spark):
    # Made-up order values, so large that quantiles are rounded.
    far = 127_146_240_000_000_000
    rows = [(None, [far + i % 2, i]) for i in range(3000)] + [("small", [far, 1])] * 20
    probe = spark.createDataFrame(rows, "k string, _v array<bigint>").select(
        F.struct("k").alias("_key"), "_v")
    parts = _parts(probe, segment_bounds(probe, 50, grid=8), 8)
    assert sum(n for _, n, _, _ in parts) == 3000
    assert all(n <= 50 for _, n, _, _ in parts)
    assert all(a[3] < b[2] for a, b in zip(parts, parts[1:]))


@pytest.mark.parametrize("order", [["ts", "scn"], ["line", "scn"], ["d", "scn"], ["ts", "line", "scn"]])
def test_tied_rows_of_a_hot_key_keep_their_order(spark, order):
    # Made up for the test: all rows of the hot key start at the open-end time or have none.
    end = dt.datetime(5999, 1, 1)
    rows = [("hot", i, end if i % 5 else None, ["Ä", "a", "ab", None][i % 4], [0.1, -2.5, None][i % 3])
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, scn bigint, ts timestamp_ntz, line string, d double")
    got = sequence(df, "k", order, lags=["scn"], running_sums={"rs": "scn"}, hot_rows=10, grid=8)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("scn", F.lag("scn").over(w).alias("prev_scn"), F.sum("scn").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"))
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))

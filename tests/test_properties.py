"""Properties: SCN batches cover their range exactly, results ignore row order and partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.batches import (
    disjoint_batch_id,
    disjoint_range_count,
    disjoint_ranges,
    overlapping_batch_ids,
)
from tidemark.plans import party
from tidemark.sources.tables import read_table


@settings(max_examples=12, deadline=None)
@given(start=st.integers(0, 50), size=st.integers(1, 30), span=st.integers(0, 200))
def test_disjoint_ranges_cover_each_scn_once(spark, start, size, span):
    hwm = start + span
    ranges = disjoint_ranges(spark, start, size, hwm).collect()
    assert len(ranges) == disjoint_range_count(start, size, hwm)
    covered = [v for r in ranges for v in range(r.batch_start_scn, r.batch_end_scn + 1)]
    assert sorted(covered) == list(range(start, hwm + 1))
    scns = spark.range(start - 3, hwm + 4).select(F.col("id").alias("scn"))
    ids = {r.scn: r.k for r in scns.select("scn", disjoint_batch_id(
        F.col("scn"), start, size, hwm).alias("k")).collect()}
    for r in ranges:
        for v in (r.batch_start_scn, r.batch_end_scn):
            assert ids[v] == r.batch_id
    assert ids[start - 1] is None and ids[hwm + 1] is None


@settings(max_examples=12, deadline=None)
@given(size=st.integers(1, 40), hwm=st.integers(0, 300))
def test_overlapping_batches_share_only_positive_multiples(spark, size, hwm):
    scns = spark.range(0, hwm + 3).select(F.col("id").alias("scn"))
    rows = scns.select("scn", overlapping_batch_ids(F.col("scn"), size, hwm).alias("b")).collect()
    for r in rows:
        if r.scn > hwm or hwm == 0:
            assert r.b == []
        elif r.scn % size == 0 and 0 < r.scn < hwm:
            assert sorted(r.b) == [r.scn // size - 1, r.scn // size]
        else:
            assert len(r.b) == 1


def test_results_ignore_row_order_and_partitioning(spark, data_dir):
    base = read_table(spark, data_dir, "party_versions")
    shuffled = base.orderBy(F.rand(seed=3)).repartition(7)
    a = party.change_flags_of(base).collect()
    b = party.change_flags_of(shuffled).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)

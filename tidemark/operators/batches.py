"""SCN batch arithmetic: which range of system change numbers a row belongs to.

A batch is a range of SCN *values*, not a row count, so it can be empty.  Batch numbers are
computed arithmetically from the SCN, never by looping over ranges, so a sparse SCN space with
millions of empty ranges costs nothing; the list of ranges itself comes from ``spark.range``.

Two layouts exist:

* overlapping - batch ``k`` is ``[k*size, min((k+1)*size, hwm)]`` for every ``k*size < hwm``;
  neighbours share an endpoint, so a row on a positive multiple of ``size`` is in two batches.
* disjoint - range ``k`` is ``[start + k*(size+1), min(start + k*(size+1) + size, hwm)]`` while
  its start is at most ``hwm``; every SCN in ``[start, hwm]`` lies in exactly one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_quotient(value: Column, size: int) -> Column:
    """``value / size`` without its fraction, in whole numbers: exact for every SCN."""
    return F.call_function("div", value, F.lit(size))


def overlapping_batch_ids(scn: Column, size: int, hwm: int) -> Column:
    """Array of the overlapping batch numbers holding ``scn`` (empty when none)."""
    k = whole_quotient(scn, size)
    on_boundary = (scn > 0) & (scn % F.lit(size) == 0)
    cands = F.array(k, F.when(on_boundary, k - 1))

    def holds(b):
        lo = b * F.lit(size)
        hi = F.least((b + 1) * F.lit(size), F.lit(hwm))
        return b.isNotNull() & (b >= 0) & (lo < F.lit(hwm)) & (scn >= lo) & (scn <= hi)

    return F.when(scn.isNull(), F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(F.filter(cands, holds)))


def with_overlapping_batches(df: DataFrame, scn: str, size: int, hwm: int) -> DataFrame:
    """One row per (row, overlapping batch holding it): adds ``batch_start_scn`` and end."""
    out = df.withColumn("_k", F.explode(overlapping_batch_ids(F.col(scn), size, hwm)))
    return out.withColumns({
        "batch_start_scn": F.col("_k") * F.lit(size),
        "batch_end_scn": F.least((F.col("_k") + 1) * F.lit(size), F.lit(hwm)),
    }).drop("_k")


def disjoint_range_count(start: int, size: int, hwm: int | None) -> int:
    """Number of disjoint ranges from ``start`` to ``hwm``."""
    if hwm is None or hwm < start:
        return 0
    return (hwm - start) // (size + 1) + 1


def disjoint_ranges(spark: SparkSession, start: int, size: int, hwm: int | None) -> DataFrame:
    """All disjoint ranges: ``batch_id``, ``batch_start_scn``, ``batch_end_scn``."""
    n = disjoint_range_count(start, size, hwm)
    ids = spark.range(0, n).withColumnRenamed("id", "batch_id")
    lo = F.lit(start) + F.col("batch_id") * F.lit(size + 1)
    return ids.select("batch_id", lo.alias("batch_start_scn"),
                      F.least(lo + F.lit(size), F.lit(hwm if hwm is not None else 0))
                      .alias("batch_end_scn"))


def disjoint_batch_id(scn: Column, start: int, size: int, hwm: int | None) -> Column:
    """Disjoint range number of ``scn``; NULL outside ``[start, hwm]``."""
    inside = scn.isNotNull() & (scn >= F.lit(start)) & (scn <= F.lit(hwm))
    return F.when(inside, whole_quotient(scn - F.lit(start), size + 1))


def aligned_batch_start(scn: Column, start: int, size: int) -> Column:
    """``start + floor((scn - start) / size) * size``: the start of the read range of ``scn``."""
    return F.lit(start) + whole_quotient(scn - F.lit(start), size) * F.lit(size)


def stamp_value(scn: Column, start: int, size: int, hwm: int) -> Column:
    """Progress stamp of a row: end of the overlapping batch that last covered its SCN."""
    inside = scn.isNotNull() & (scn >= F.lit(start)) & (scn <= F.lit(hwm))
    end = F.lit(start) + (whole_quotient(scn - F.lit(start), size) + 1) * F.lit(size)
    return F.when(inside, F.least(end, F.lit(hwm)).cast("long"))


def range_join(points: DataFrame, point: str, ranges: DataFrame, start: str, end: str,
               keys: list[str] | None = None, bucket_width: int = 100_000) -> DataFrame:
    """Join points to every range ``[start, end]`` holding them, on optional equal ``keys``.

    Ranges are listed under each ``bucket_width`` bucket they cover and points under their own
    bucket, so the join is an equi-join on (keys, bucket) plus the exact bounds test; no point is
    compared with ranges far from it.
    """
    keys = keys or []
    r = ranges.withColumn("_bucket", F.explode(F.sequence(
        whole_quotient(F.col(start), bucket_width),
        whole_quotient(F.col(end), bucket_width))))
    p = points.withColumn("_bucket", whole_quotient(F.col(point), bucket_width))
    j = p.join(r, [*keys, "_bucket"])
    return j.filter((F.col(point) >= F.col(start)) & (F.col(point) <= F.col(end))).drop("_bucket")

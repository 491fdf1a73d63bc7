"""Interval operators on per-key date periods: coverage gaps and overlapping pairs.

Periods are closed ``[start, end]`` day ranges; a NULL end is open.  Neither operator compares
all pairs of a key's periods: coverage gaps come from a running maximum in start order, and
overlapping pairs from a range join on fixed-width date buckets in which each pair is found once,
in the bucket of the later start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import sequence
from tidemark.session import materialize

# Stand-in for an open end when days must be compared or counted.
FAR_DATE = "9999-12-31"


def coverage_gaps(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Maximal runs of uncovered days between a key's first start and its last covered day.

    Periods are taken in start order; a gap opens where a start lies more than one day past the
    furthest end seen before it (a skew-safe running maximum, see ``sequence``).
    Output: ``key``, ``gap_start``, ``gap_end``, ``days``.
    """
    far = F.lit(FAR_DATE).cast("date")
    rows = periods.select(key, F.col(start).alias("_s"), F.coalesce(F.col(end), far).alias("_e"))
    seq = sequence(rows, key, ["_s", "_e"], maxes_before={"_reach": "_e"})
    gaps = seq.filter(F.col("_reach").isNotNull()
                      & (F.col("_s") > F.date_add(F.col("_reach"), 1)))
    return gaps.select(
        key,
        F.date_add(F.col("_reach"), 1).alias("gap_start"),
        F.date_sub(F.col("_s"), 1).alias("gap_end"),
        (F.datediff(F.col("_s"), F.col("_reach")) - 1).cast("int").alias("days"),
    )


def overlapping_pairs(periods: DataFrame, key: str, start: str, end: str,
                      bucket_days: int = 32, small_key: int = 200) -> DataFrame:
    """Unordered pairs of a key's periods that share at least one day.

    Each row of ``periods`` is a period of its own.  Side ``a`` is the period with the earlier start,
    then the earlier end (open last).  Periods with equal dates are counted and travel as one row of
    dates, which is repeated for each pair at the end.

    Periods of keys with more than ``small_key`` different ones are listed under each ``bucket_days``
    bucket they cover up to the key's last start, and probed under the bucket of their own start; the
    pair (a, b) meets exactly in the bucket of b's start, which lies inside a.  Other keys have a single
    bucket.

    Output: ``key``, ``start_a``, ``end_a``, ``start_b``, ``end_b``, ``overlap_days``.
    """
    far = F.lit(FAR_DATE).cast("date")
    epoch = F.lit("1970-01-01").cast("date")

    def bucket(c):
        number = F.floor(F.datediff(c, epoch) / bucket_days).cast("int")
        return F.when(F.col("_size") > small_key, number).otherwise(0)

    rows = periods.filter(F.col(start).isNotNull()).groupBy(
        F.col(key).alias("_k"), F.col(start).alias("_s"), F.col(end).alias("_e")).agg(
        F.count(F.lit(1)).alias("_n"))
    # A key with one period has no pairs.
    keys = rows.groupBy("_k").agg(F.max("_s").alias("_last"), F.count(F.lit(1)).alias("_size"),
                                  F.sum("_n").alias("_all")).filter(F.col("_all") > 1)
    last = F.least(F.coalesce(F.col("_e"), far), F.col("_last"))
    rows = materialize(rows.join(keys, "_k").select(
        "_k", "_s", "_e", "_n", bucket(F.col("_s")).alias("_b"), bucket(last).alias("_to")), "dated_periods")
    a = rows.select("_k", *[F.col(c).alias(f"a{c}") for c in ("_s", "_e", "_n")],
                    F.explode(F.sequence("_b", "_to")).alias("_b"))
    b = rows.select("_k", *[F.col(c).alias(f"b{c}") for c in ("_s", "_e", "_n")], "_b")
    a_end, b_end = F.coalesce(F.col("a_e"), far), F.coalesce(F.col("b_e"), far)
    place_a = F.struct(F.col("a_s"), a_end, F.col("a_e").isNull())
    place_b = F.struct(F.col("b_s"), b_end, F.col("b_e").isNull())
    pairs = a.join(b, ["_k", "_b"]).filter((place_a <= place_b) & (F.col("b_s") <= a_end))
    # The i-th of the periods at ``a`` pairs with all at ``b``, or with those before it if they are the same.
    partners = F.when(place_a == place_b, F.col("_i") - 1).otherwise(F.col("b_n")).cast("int")
    pairs = (pairs.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("a_n"))))
             .withColumn("_j", F.explode(F.array_repeat(F.lit(True), partners))))
    days = F.when(F.col("a_e").isNull() & F.col("b_e").isNull(), F.lit(None)).otherwise(
        F.datediff(F.least(a_end, b_end), F.col("b_s")) + 1).cast("int")
    return pairs.select(F.col("_k").alias(key), F.col("a_s").alias("start_a"),
                        F.col("a_e").alias("end_a"), F.col("b_s").alias("start_b"),
                        F.col("b_e").alias("end_b"), days.alias("overlap_days"))

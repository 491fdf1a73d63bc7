"""Exact nearest-rank percentiles per group, without gathering a group in one task.

The nearest-rank ``p`` percentile of ``n`` values is the ``ceil(p * n)``-th smallest.  A sort
window per group would hold a whole group in one task, and Spark's discrete percentile keeps a
map of every distinct value per group; both break on a group that holds a large share of all rows.

Here the values are range-partitioned on (group, value), so a large group is spread over many
partitions in order.  Counts per (partition, group) are small; a running sum over them says in
which partition, and at which local rank, each wanted value sits.  Only those partitions' rows of
those groups are then ranked.  The range-partitioned rows are written to the shared folder first,
so the partition numbers stay fixed if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def nearest_rank(df: DataFrame, groups: list[str], value: str, fractions: dict[str, float],
                 partitions: int | None = None) -> DataFrame:
    """One row per group with one column per ``fractions`` entry: its nearest-rank percentile.

    NULL values are ignored.  Also returns ``n``, the number of non-NULL values.
    """
    spark = df.sparkSession
    # As one struct, groups with NULLs join like any other.
    vals = df.select(F.struct(*groups).alias("_grp"), F.col(value).alias("_v")).filter(
        F.col("_v").isNotNull())
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(vals.repartitionByRange(parts, "_grp", "_v")
                         .withColumn("_pid", F.spark_partition_id()), "ranked_values")
    cells = ranged.groupBy("_pid", "_grp").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("_grp").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    cells = cells.withColumns({
        "_before": F.coalesce(F.sum("_cnt").over(before), F.lit(0)),
        "n": F.sum("_cnt").over(Window.partitionBy("_grp")),
    })
    wanted = cells.select(
        "_pid", "_grp", "_cnt", "_before", "n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("_name"),
                     F.greatest(F.lit(1), F.ceil(F.lit(frac) * F.col("n")))
                     .cast("long").alias("_k"))
            for name, frac in fractions.items()])).alias("_t"))
    wanted = wanted.filter((F.col("_t._k") > F.col("_before"))
                           & (F.col("_t._k") <= F.col("_before") + F.col("_cnt")))
    wanted = wanted.select("_pid", "_grp", "n", F.col("_t._name").alias("_name"),
                           (F.col("_t._k") - F.col("_before")).alias("_local"))
    rows = ranged.join(wanted.select("_pid", "_grp").distinct(), ["_pid", "_grp"])
    local = Window.partitionBy("_pid", "_grp").orderBy("_v")
    ranked = rows.withColumn("_local", F.row_number().over(local))
    picked = ranked.join(wanted, ["_pid", "_grp", "_local"])
    out = picked.groupBy("_grp", "n").pivot("_name", list(fractions)).agg(F.first("_v"))
    return out.select("_grp.*", "n", *fractions)


def nearest_rank_of_column(df: DataFrame, value: str, fraction: float) -> object:
    """Nearest-rank percentile of one column over the whole table, as a Python value."""
    row = nearest_rank(df.withColumn("_all", F.lit(0)), ["_all"], value, {"q": fraction}).first()
    return None if row is None else row["q"]


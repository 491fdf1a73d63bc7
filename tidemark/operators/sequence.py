"""Ordered per-key sequences that stay balanced when one key holds a large share of the rows.

Previous and next rows, "is first/last" flags and running sums or maxima are window functions
over a key's rows in order.  A plain window puts every row of a key in one task, so a key holding
a third of the table becomes one enormous task.  Here each key is cut into consecutive segments:

1. rows per key are counted in a fixed-seed sample (all rows for small thresholds); keys above
   ``hot_rows`` rows are hot, however many there are;
2. approximate quantiles of the first ordering value in the same sample cut each hot key into
   segments, as many as its row count asks for; segments that are still too large are cut again.
   Where many rows share that value, they are cut by the next ordering column.  The bounds are
   written to the shared folder, and segments follow the order;
3. windows run per (key, segment); for every other key the single segment is the whole key;
4. per hot (key, segment), the first and last rows and the segment totals are aggregated; a
   window over that small table finds, for
   each segment, the last row before it, the first row after it and the running totals before
   it, which patch the segment's edge rows.

Step 1 runs as a small job of its own.  When no key is hot, the
plain per-key window is used: one exchange and one sort.  Copies (``dedupe_on``) are dropped
inside that same sort, as neighbours equal to their predecessor.  The
result equals the plain window result either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

HOT_ROWS_CONF = "spark.tidemark.sequence.hotKeyRows"
DEFAULT_HOT_ROWS = 2_000_000
# Quantiles taken in one pass over a key or segment; larger keys take further passes.
GRID = 256
# Hot keys are found in a sample of this share of the rows when the threshold is at least
# SAMPLE_ABOVE_ROWS; below that (small data, tests) every row is counted.
SAMPLE_FRACTION = 0.01
SAMPLE_ABOVE_ROWS = 200_000
SAMPLE_SEED = 17


def _hot_rows(df: DataFrame, hot_rows: int | None) -> int:
    if hot_rows is not None:
        return hot_rows
    conf = df.sparkSession.conf.get(HOT_ROWS_CONF, None)
    return int(conf) if conf else DEFAULT_HOT_ROWS


def order_value(col: Column, kind: str) -> tuple[Column | None, bool]:
    """A whole number that never decreases along ``col``'s order, for segmenting, and whether different
    values always differ in it.  None for types without such a number."""
    if kind == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                col), True
    if kind == "timestamp":
        return F.unix_micros(col), True
    if kind == "date":
        return F.datediff(col, F.lit("1970-01-01").cast("date")).cast("long"), True
    if kind in ("boolean", "tinyint", "smallint", "int", "bigint"):
        return col.cast("long"), True
    if kind in ("float", "double") or kind.startswith("decimal"):
        bounded = F.greatest(F.lit(-9e18), F.least(F.lit(9e18), col.cast("double") * 1e6))
        return F.when(col.isNotNull(), bounded.cast("long")), False
    if kind == "string":
        start = F.hex(F.substring(col.cast("binary"), 1, 7))
        return F.conv(F.rpad(start, 14, "0"), 16, 10).cast("long"), False
    return None, False


def order_values(df: DataFrame, order: list[str]) -> Column:
    """The ``order_value`` of each ordering column, NULL first, up to one that can't tell all values
    apart: rows that are equal in it may still differ, so later columns can't part them."""
    kinds = dict(df.dtypes)
    values = []
    for name in order:
        value, exact = order_value(F.col(name), kinds[name])
        if value is not None:
            values.append(F.coalesce(value, F.lit(-(1 << 63))))
        if not exact:
            break
    return F.array(*values).cast("array<bigint>")


def segment_bounds(probe: DataFrame, hot_rows: int, fraction: float = 1.0,
                   grid: int = GRID) -> list[DataFrame]:
    """Bounds that cut every key above ``hot_rows`` rows into segments of at most that many.

    ``probe`` is a ``fraction`` of the rows, as ``_key`` and ``_v`` (see ``order_values``).  Each
    table of the result cuts the segments that the one before it left too large, up to ``grid``
    ways, so their number grows with the logarithm of the largest key.  ``_at`` tells which of the
    values a segment is cut by: the next one once all its rows share the present one.  Rows that are
    equal in all values are never parted.  The list is empty when no key is hot.
    """
    probe = probe.withColumns({"_seg": F.lit(0).cast("long"), "_at": F.lit(0)})
    part = ["_key", "_seg"]
    value = F.get("_v", F.col("_at"))
    fractions = [i / grid for i in range(1, grid)]
    levels = []
    while True:
        large = probe.groupBy(*part, "_at").agg(
            (F.count(F.lit(1)) / F.lit(fraction)).alias("_n"), F.min(value).alias("_low"),
        ).filter((F.col("_n") > hot_rows) & F.col("_low").isNotNull())
        if large.isEmpty():
            return levels
        # Every ``_step``-th quantile gives segments of about half the allowed size.
        step = F.greatest(F.lit(1), F.floor(F.lit(grid * hot_rows / 2) / F.col("_n")))
        quantiles = (probe.drop("_at").join(large.select(*part, "_at", "_low", step.alias("_step")), part)
                     .groupBy(*part, "_at", "_low", "_step")
                     .agg(F.percentile_approx(value, fractions, 10 * grid).alias("_b")))
        chosen = F.filter("_b", lambda b, i: (i + 1) % F.col("_step") == 0)
        # The lowest value is always a bound, so that every pass parts something: quantiles of very
        # large numbers are rounded.
        bounds = materialize(quantiles.select(
            *part, "_at", F.array_distinct(F.concat(F.array("_low"), chosen)).alias("_b")),
            "sequence_bounds")
        levels.append(bounds)
        probe = in_segments(probe.drop("_at").join(bounds, part), grid)


def in_segments(rows: DataFrame, grid: int = GRID) -> DataFrame:
    """Renumber ``_seg`` by the bounds ``_b``: a value that is a bound has a segment of its own, which
    is cut by the next value (``_at``) from there on."""
    value = F.get("_v", F.col("_at"))
    below = F.size(F.filter("_b", lambda b: b < value))
    up_to = F.size(F.filter("_b", lambda b: b <= value))
    inner = F.when(F.col("_b").isNull(), F.lit(0)).otherwise(below + up_to)
    return rows.withColumns({"_seg": F.col("_seg") * (2 * grid + 1) + inner,
                             "_at": F.col("_at") + inner % 2}).drop("_b")


def find_segments(df: DataFrame, key: str | list[str], order: str | list[str],
                  hot_rows: int | None = None, grid: int = GRID,
                  sample_fraction: float | None = None) -> list[DataFrame]:
    """``segment_bounds`` of the hot keys of ``df``, for ``segments`` of ``sequence``.

    Jobs that order the same rows more than once find them once, on the table they read.
    """
    threshold = _hot_rows(df, hot_rows)
    # A key above a large threshold appears thousands of times in a 1% sample.
    fraction = sample_fraction or (1.0 if threshold < SAMPLE_ABOVE_ROWS else SAMPLE_FRACTION)
    probe = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=SAMPLE_SEED)
    value = order_values(df, [order] if isinstance(order, str) else order)
    return segment_bounds(probe.select(_packed(key), value.alias("_v")), threshold, fraction, grid)


def _packed(key: str | list[str]) -> Column:
    """The key columns as one struct: keys with NULLs join like any other."""
    return F.struct(*([key] if isinstance(key, str) else key)).alias("_key")


def sequence(df: DataFrame, key: str | list[str], order: list[str], *, lags: list[str] = (),
             leads: list[str] = (), running_sums: dict[str, str] | None = None,
             running_maxes: dict[str, str] | None = None,
             maxes_before: dict[str, str] | None = None, dedupe_on: list[str] | None = None,
             hot_rows: int | None = None, grid: int = GRID,
             sample_fraction: float | None = None,
             segments: list[DataFrame] | None = None) -> DataFrame:
    """Add sequence columns over each key's rows in ``order`` (ascending, NULLs first).

    ``key`` is a column name or a list of them.  Adds ``_first`` / ``_last`` (no previous / next
    row), ``prev_<c>`` for ``lags``, ``next_<c>`` for ``leads``, and for ``running_sums`` /
    ``running_maxes`` (output -> input column) the sum or maximum over the rows up to and
    including the current one; ``maxes_before`` gives the maximum over the rows before it.
    ``dedupe_on`` drops rows equal on (key, *dedupe_on) first; those columns must identify
    copies, which always share the ordering values.  They are appended to ``order`` as
    tie-breakers.  ``sample_fraction`` overrides the share of rows sampled to find hot keys;
    ``segments`` gives them as ``find_segments`` found them with the same ``grid``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    running_sums = running_sums or {}
    running_maxes = running_maxes or {}
    maxes_before = maxes_before or {}
    # The bounds are written to the shared folder, so every task (and every retry) assigns rows to
    # the same segments.
    levels = segments if segments is not None else find_segments(
        df, keys, order, hot_rows, grid, sample_fraction)
    if not levels:
        return _plain(df, keys, order, lags, leads, running_sums, running_maxes, maxes_before,
                      dedupe_on)
    # One row of bounds per hot key or segment; the planner broadcasts them when they are few.
    tagged = df.select("*", _packed(keys), order_values(df, order).alias("_v"),
                       F.lit(0).cast("long").alias("_seg"))
    for level, bounds in enumerate(levels):
        tagged = tagged.join(bounds, ["_key", "_seg"], "left")
        if level == 0:
            tagged = tagged.withColumn("_hot", F.col("_b").isNotNull())
        tagged = in_segments(tagged, grid).drop("_at")
    tagged, key = tagged.drop("_v"), "_key"
    if dedupe_on is not None:
        tagged, order = _drop_adjacent_copies(tagged, [key, "_seg"], order, list(dedupe_on))

    w = Window.partitionBy(key, "_seg").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = {
        "_rn": F.row_number().over(w),
        "_is_last_in_seg": F.lead(F.lit(1)).over(w).isNull(),
        **{f"_lag_{c}": F.lag(c).over(w) for c in lags},
        **{f"_lead_{c}": F.lead(c).over(w) for c in leads},
        **{f"_rs_{o}": F.sum(c).over(upto) for o, c in running_sums.items()},
        **{f"_rm_{o}": F.max(c).over(upto) for o, c in running_maxes.items()},
        **{f"_mb_{o}": F.max(c).over(prior) for o, c in maxes_before.items()},
    }
    seq = tagged.withColumns(cols)

    # Edge rows and totals of the hot keys' segments, and what each segment inherits.
    payload = sorted(set(lags) | set(leads))
    row = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload])
    edges = seq.filter(F.col("_hot")).groupBy(key, "_seg").agg(
        F.min(row).alias("_first_row"), F.max(row).alias("_last_row"),
        *[F.sum(c).alias(f"_tot_{o}") for o, c in running_sums.items()],
        *[F.max(c).alias(f"_tmax_{o}") for o, c in running_maxes.items()],
        *[F.max(c).alias(f"_tmb_{o}") for o, c in maxes_before.items()])
    sw = Window.partitionBy(key).orderBy("_seg")
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(
        key, "_seg",
        F.lag("_last_row").over(sw).alias("_before"),
        F.lead("_first_row").over(sw).alias("_after"),
        *[F.sum(f"_tot_{o}").over(before).alias(f"_carry_{o}") for o in running_sums],
        *[F.max(f"_tmax_{o}").over(before).alias(f"_cmax_{o}") for o in running_maxes],
        *[F.max(f"_tmb_{o}").over(before).alias(f"_cmb_{o}") for o in maxes_before])
    # One row per hot (key, segment), which hold text: only the planner may broadcast them.  The
    # windows have already dealt the rows out by these columns.
    seq = seq.join(edges, [key, "_seg"], "left")

    at_start = F.col("_rn") == 1
    at_end = F.col("_is_last_in_seg")
    out = {
        "_first": at_start & F.col("_before").isNull(),
        "_last": at_end & F.col("_after").isNull(),
        **{f"prev_{c}": F.when(at_start, F.col("_before")[f"_p_{c}"])
           .otherwise(F.col(f"_lag_{c}")) for c in lags},
        **{f"next_{c}": F.when(at_end, F.col("_after")[f"_p_{c}"])
           .otherwise(F.col(f"_lead_{c}")) for c in leads},
        **{o: F.when(F.col(f"_rs_{o}").isNull() & F.col(f"_carry_{o}").isNull(), F.lit(None))
           .otherwise(F.coalesce(F.col(f"_rs_{o}"), F.lit(0))
                      + F.coalesce(F.col(f"_carry_{o}"), F.lit(0)))
           for o in running_sums},
        **{o: F.greatest(F.col(f"_rm_{o}"), F.col(f"_cmax_{o}")) for o in running_maxes},
        **{o: F.greatest(F.col(f"_mb_{o}"), F.col(f"_cmb_{o}")) for o in maxes_before},
    }
    seq = seq.withColumns(out)
    drop = ["_key", "_seg", "_hot", "_rn", "_is_last_in_seg", "_before", "_after",
            *[f"_lag_{c}" for c in lags], *[f"_lead_{c}" for c in leads],
            *[f"_rs_{o}" for o in running_sums], *[f"_rm_{o}" for o in running_maxes],
            *[f"_carry_{o}" for o in running_sums], *[f"_cmax_{o}" for o in running_maxes],
            *[f"_mb_{o}" for o in maxes_before], *[f"_cmb_{o}" for o in maxes_before]]
    return seq.drop(*drop)


def _plain(df: DataFrame, keys: list[str], order: list[str], lags, leads, running_sums, running_maxes,
           maxes_before, dedupe_on) -> DataFrame:
    """The same columns from one window per key (no key is large enough to need splitting)."""
    if dedupe_on is not None:
        df, order = _drop_adjacent_copies(df, keys, order, list(dedupe_on))
    w = Window.partitionBy(*keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({
        "_first": F.row_number().over(w) == 1,
        "_last": F.lead(F.lit(1)).over(w).isNull(),
        **{f"prev_{c}": F.lag(c).over(w) for c in lags},
        **{f"next_{c}": F.lead(c).over(w) for c in leads},
        **{o: F.sum(c).over(upto) for o, c in running_sums.items()},
        **{o: F.max(c).over(upto) for o, c in running_maxes.items()},
        **{o: F.max(c).over(prior) for o, c in maxes_before.items()},
    })


def _drop_adjacent_copies(df: DataFrame, parts: list[str], order: list[str],
                          copy_cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Drop rows equal to their predecessor on ``copy_cols`` inside ordered partitions.

    The copy columns are appended to the order as tie-breakers, which makes copies neighbours;
    comparing with the previous row then removes them in the window's own sort, without a
    separate aggregation.  Returns the rows and the extended order.
    """
    full = order + [c for c in copy_cols if c not in order]
    w = Window.partitionBy(*parts).orderBy(*full)
    same = [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in copy_cols]
    is_copy = F.row_number().over(w) > 1
    for cond in same:
        is_copy = is_copy & cond
    out = df.withColumn("_copy", is_copy).filter(~F.col("_copy")).drop("_copy")
    return out, full

"""Mix text sources to target weights by thresholds on a hash, without sorting the documents.

Each source has a token budget.  A document's place in its source is a hash of its id and text.
Words are summed by source and hash range; cumulative sums of that small histogram show in which
range a budget ends, and only that range is summed again at a finer grain.  After
``len(LEVELS)`` refinements the threshold is exact to single documents, and taking a document is a
comparison of its hash with its source's threshold.  A larger budget has a larger threshold, so
smaller mixes are contained in larger ones.

A budget above a source's size repeats it: every document is taken once per whole multiple, and the
remainder is chosen by the threshold.  Because the hash depends on the row alone, reruns agree.

NULL texts have size 0, a NULL source is a source of its own.  Rows that repeat both id and text
share a hash and are taken together.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Bits of the hash that each histogram resolves, the coarsest first.
LEVELS = (12, 12, 12)
_SPACE = 1 << sum(LEVELS)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for NULL."""
    return F.coalesce(F.size(F.split(text, WORD, -1)) - 1, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, budget: Column | None = None,
                   max_repeats: int = 3) -> DataFrame:
    """Share a budget among sources by weight, none above ``max_repeats`` times its size.

    ``sizes`` has ``source`` and ``source_size``; ``weights`` has ``source`` and ``weight`` (above
    0).  The excess of capped sources goes to the others by weight until none is above its cap.
    ``budget`` is an aggregate over ``source_size``; by default the sum of all sizes.  Adds
    ``target``.

    A source is capped exactly when the budget is still not used up at the common rate (words per
    weight) at which that source reaches its cap, which one ordered pass over the sources tells.
    """
    w = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("_w"))
    t = sizes.join(w, F.col("source").eqNullSafe(F.col("_s")))
    total = sizes.agg((F.sum("source_size") if budget is None else budget)
                      .cast("double").alias("_total"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    # One row per source, already aggregated: these are the only globally ordered rows.
    upto = Window.orderBy("_rate").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = (t.withColumns({"_cap": cap, "_rate": cap / F.col("_w")})
         .withColumns({"_caps": F.sum("_cap").over(upto), "_ws": F.sum("_w").over(upto),
                       "_all_w": F.sum("_w").over(everything)})
         .crossJoin(F.broadcast(total))
         .withColumn("_full", F.col("_caps") + F.col("_rate") * (F.col("_all_w") - F.col("_ws"))
                     <= F.col("_total")))
    free = F.sum(F.when(~F.col("_full"), F.col("_w"))).over(everything)
    used = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(everything), F.lit(0.0))
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(
        (F.col("_total") - used) * F.col("_w") / free)
    return t.select("source", "source_size", target.alias("target"))


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each row of ``budgets`` the hash below which its source's words come nearest to it.

    ``rows`` has ``source``, ``size`` and ``place`` (0 to 2**36 - 1); ``budgets`` has ``source``,
    ``level`` (any number of nested budgets per source) and ``words``.  Returns ``source``,
    ``level`` and ``threshold``.
    """
    open_ = budgets.select("source", "level", F.col("words").cast("double").alias("left"),
                           F.lit(0).cast("long").alias("start"))
    rest = sum(LEVELS)
    for bits in LEVELS:
        rest -= bits
        width = 1 << rest
        # Only rows of the ranges in which a budget ends are summed at this level.
        ends = open_.select(F.col("source").alias("_s"), F.col("start").alias("_start")).distinct()
        span = width << bits
        cells = (rows.withColumn("_from", F.col("place") - F.col("place") % F.lit(span))
                 .join(ends, F.col("source").eqNullSafe(F.col("_s"))
                       & (F.col("_from") == F.col("_start")))
                 .groupBy("source", "_from",
                          (F.col("place") - F.col("place") % F.lit(width)).alias("_cell"))
                 .agg(F.sum("size").alias("_words")))
        upto = Window.partitionBy("source", "_from").orderBy("_cell")
        cells = cells.withColumn("_upto", F.sum("_words").over(upto)).select(
            F.col("source").alias("_s"), "_from", "_cell", "_words", "_upto")
        # The cell that holds the budget's end: the first whose running sum reaches it.
        hit = (open_.join(cells, F.col("source").eqNullSafe(F.col("_s"))
                          & (F.col("start") == F.col("_from")) & (F.col("_upto") >= F.col("left")),
                          "left")
               .groupBy("source", "level", "left", "start")
               .agg(F.min(F.struct("_cell", "_words", "_upto")).alias("_c")))
        # No cell reaches it (rounding, or an empty source): everything in the range is taken.
        over = F.col("_c").isNull()
        open_ = materialize(hit.select(
            "source", "level",
            F.when(over, F.col("left"))
            .otherwise(F.col("left") - (F.col("_c._upto") - F.col("_c._words"))).alias("left"),
            F.when(over, F.col("start") + F.lit(span - width)).otherwise(F.col("_c._cell"))
            .alias("start"),
            F.coalesce(F.col("_c._words"), F.lit(0)).alias("last")), "mix_thresholds")
    # The last cell holds single documents: take it when that comes nearer to the budget.
    near = (F.col("left") > 0) & (F.col("left") * 2 >= F.col("last"))
    return open_.select("source", "level",
                        (F.col("start") + F.when(near, F.lit(1)).otherwise(F.lit(0)))
                        .alias("threshold"))


def place_of(id_: Column, text: Column) -> Column:
    """A row's place in its source: the first bits of a hash of its id and text."""
    return F.shiftrightunsigned(F.xxhash64(id_, text), 64 - sum(LEVELS))


def _plan(rows: DataFrame, weights: DataFrame, shares: tuple[float, ...],
          max_repeats: int) -> DataFrame:
    """Per source (``_s``) its size and, per budget, the target, whole copies and threshold."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = None
    for level, share in enumerate(shares):
        t = source_targets(sizes, weights, F.sum("source_size") * F.lit(share), max_repeats)
        t = t.withColumn("level", F.lit(level))
        targets = t if targets is None else targets.unionByName(t)
    # Whole multiples of a source are taken in full; the histogram finds the remainder.
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = materialize(targets.withColumn("whole", whole.cast("long")), "mix_targets")
    cut = hash_thresholds(rows, targets.select(
        "source", "level",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("words")))
    cut = cut.select(F.col("source").alias("_s"), F.col("level").alias("_l"), "threshold")
    return materialize(
        targets.join(cut, F.col("source").eqNullSafe(F.col("_s")) & (F.col("level") == F.col("_l")))
        .groupBy(F.col("source").alias("_s"), "source_size")
        .agg(F.sort_array(F.collect_list(F.struct("level", "target", "whole", "threshold")))
             .alias("_plan")), "mix_plan")


def _copies(place: Column) -> Column:
    return F.transform("_plan", lambda p: p["whole"] + F.when(
        place < p["threshold"], F.lit(1)).otherwise(F.lit(0)))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        place_of(F.col(id_col), F.col(text_col)).alias("place")), "mix_sizes")


def mix(docs: DataFrame, weights: DataFrame, shares: tuple[float, ...] = (1.0,),
        max_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """How often each document is taken, for one or more nested budgets.

    ``weights`` has one row per source: ``source`` and ``weight``.  Each of ``shares`` is a budget
    as a share of all words.  Returns one row per input row: ``id``, ``source``, ``size`` (words),
    ``source_size``, and the arrays ``targets`` (the source's words per budget) and ``copies``
    (times this document is taken), in the order of ``shares``.
    """
    rows = _sized(docs, id_col, text_col, source_col)
    plan = _plan(rows, weights, shares, max_repeats)
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_s")))
            .select("id", "source", "size", "source_size", F.col("_plan.target").alias("targets"),
                    _copies(F.col("place")).alias("copies")))


def take(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 3,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of a mix with all their columns, each as often as ``mix`` takes it."""
    plan = _plan(_sized(docs, id_col, text_col, source_col), weights, (share,), max_repeats)
    rows = docs.select(F.struct("*").alias("_doc"), F.col(source_col).cast("string").alias("_source"),
                       place_of(F.col(id_col), F.col(text_col)).alias("_place"))
    return (rows.join(plan, F.col("_source").eqNullSafe(F.col("_s")))
            .select("_doc", F.explode(F.array_repeat(F.lit(1), _copies(F.col("_place"))[0]
                                                     .cast("int"))))
            .select("_doc.*"))


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1),
                   source_col: str = "source") -> DataFrame:
    """Weights for the sources in code-point order (NULL last), repeating ``cycle``."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(c) for c in cycle]), (rank % len(cycle) + 1).cast("int"))
    return sources.select("source", weight.alias("weight"))

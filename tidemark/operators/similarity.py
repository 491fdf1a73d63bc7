"""Set-similarity self-join: pairs of texts whose character 3-gram sets have Jaccard >= t.

Candidates come from prefix filtering: order every block's grams from rare to common, and keep
for each text the first ``|x| - ceil(t * |x|) + 1`` grams of its ordered set.  Two sets with
Jaccard at least ``t`` always share a gram among those prefixes, so joining texts on shared
prefix grams finds every true pair; each candidate is then verified exactly.  Rare grams make
small join groups, so a block holding many texts is never expanded into all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def char_grams(col: Column, n: int = 3) -> Column:
    """Distinct character n-grams of a string (empty for strings shorter than ``n``).

    One native regular expression: at each character a lookahead captures the next ``n``
    characters, then one whole character is consumed, so every match starts on a character
    boundary (a character outside the Basic Multilingual Plane counts once, as in ``substring``).
    """
    return F.array_distinct(F.regexp_extract_all(col, F.lit(f"(?s)(?=(.{{{n}}}))."), F.lit(1)))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays taken as sets."""
    return (F.size(F.array_intersect(a, b)).cast("double")
            / F.size(F.array_union(a, b)).cast("double"))


def similar_pairs(texts: DataFrame, block: str, text: str, threshold: float = 0.8,
                  n: int = 3) -> DataFrame:
    """Pairs (``line_a`` < ``line_b``) of distinct texts in one block with Jaccard >= threshold.

    ``texts`` holds ``block`` and ``text`` columns; NULLs and texts without any gram are skipped.
    Output: ``block``, ``line_a``, ``line_b``, ``similarity``.
    """
    # The texts are normalised and numbered once, and written to the shared folder, since every
    # later step reads them.  Only numbers travel with the grams.
    items = materialize(
        texts.select(F.col(block).alias("_blk"), F.col(text).alias("_t"))
        .filter(F.col("_blk").isNotNull() & F.col("_t").isNotNull()).distinct()
        .withColumn("_g", char_grams(F.col("_t"), n)).filter(F.size("_g") > 0)
        .withColumn("_id", F.monotonically_increasing_id()), "similarity_items")
    exploded = items.select("_blk", "_id", F.size("_g").alias("_n"), F.explode("_g").alias("_gram"))
    freq = exploded.groupBy("_blk", "_gram").agg(F.count(F.lit(1)).alias("_df"))
    # A gram that one text alone has finds no partner, but still takes its place in the order.
    ranked = exploded.join(freq, ["_blk", "_gram"])
    w = Window.partitionBy("_id").orderBy("_df", "_gram")
    prefix_len = F.col("_n") - F.ceil(F.lit(threshold) * F.col("_n")) + 1
    prefixes = (ranked.withColumn("_pos", F.row_number().over(w))
                .filter((F.col("_pos") <= prefix_len) & (F.col("_df") > 1))
                .select("_blk", "_gram", "_id", "_n"))
    a, b = (prefixes.select("_blk", "_gram", F.col("_id").alias(f"_{s}"),
                            F.col("_n").alias(f"_n{s}")) for s in "ab")
    # Size filter: Jaccard >= t needs t * |larger| <= |smaller|.
    pairs = a.join(b, ["_blk", "_gram"]).filter(
        (F.col("_a") < F.col("_b"))
        & (F.least("_na", "_nb") >= F.lit(threshold) * F.greatest("_na", "_nb"))
    ).select("_a", "_b").distinct()
    first, second = (items.select(F.col("_id").alias(f"_{s}"), F.col("_blk").alias(f"_blk{s}"),
                                  F.col("_t").alias(f"_t{s}"), F.col("_g").alias(f"_g{s}"))
                     for s in "ab")
    scored = pairs.join(first, "_a").join(second, "_b").withColumn(
        "similarity", jaccard(F.col("_ga"), F.col("_gb")))
    return scored.filter(F.col("similarity") >= threshold).select(
        F.col("_blka").alias(block), F.least("_ta", "_tb").alias("line_a"),
        F.greatest("_ta", "_tb").alias("line_b"), "similarity")

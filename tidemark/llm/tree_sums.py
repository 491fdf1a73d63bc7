"""Totals over every subtree of a forest, by parallel tree contraction.

Walking a tree level by level takes as many rounds as it is deep, and a conversation may be thousands
of turns deep.  Contraction alternates two steps that don't depend on depth:

* **compress**: a node with a single child is taken out and leaves its own values behind, so that a
  whole chain of such nodes collapses into the node at its lower end.  Chains are followed by
  doubling, in as many joins as the logarithm of the longest;
* **rake**: leaves are taken out after adding their totals to their parents.

After a compress step every inner node has two children or more, so each round at least halves the
forest.  Then the chains are re-expanded, the last ones first: a node's total is what its chain held
from there on, plus the total of the chain's lower end.

Every step is written to the shared folder, so plans stay small and a lost executor costs one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` (long) over the subtree below and including each node.

    ``tree`` has ``id`` (distinct), ``parent`` (NULL at a root, else an ``id``) and the values, never
    NULL.  Returns ``id`` and the sums under the same names, one row per node.
    """
    raked, chains = [], []
    live = materialize(tree.select("id", "parent", *values), "tree")
    while True:
        children = live.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
            F.count(F.lit(1)).alias("_degree"), F.max("id").alias("_child"))
        state = materialize(live.join(children, "id", "left"), "tree_children")
        inner, single = state.agg(F.count("_degree"), F.count_if(F.col("_degree") == 1)).first()
        if inner == 0:
            raked.append(state.select("id", *values))
            break
        rest = state.filter(F.coalesce(F.col("_degree"), F.lit(0)) != 1)
        gains = rest.filter(F.col("_degree").isNull())
        if single:
            links = _follow_chains(state.filter(F.col("_degree") == 1), values)
            chains.append(links.select("id", "_end", *values))
            # The lower end of a chain moves up to where the chain hung, and the chain's values go
            # there as well.
            tops = links.filter("_top")
            moved = tops.select(F.col("_end").alias("id"), F.col("parent").alias("_up"),
                                F.lit(True).alias("_moved"))
            rest = rest.join(moved, "id", "left").withColumn(
                "parent", F.when(F.col("_moved"), F.col("_up")).otherwise(F.col("parent")))
            rest = materialize(rest.drop("_up", "_moved"), "tree_compressed")
            gains = rest.filter(F.col("_degree").isNull()).select("parent", *values).unionByName(
                tops.select("parent", *values))
        raked.append(rest.filter(F.col("_degree").isNull()).select("id", *values))
        gained = gains.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
            *[F.sum(v).alias(f"_sum_{v}") for v in values])
        live = rest.filter(F.col("_degree").isNotNull()).join(gained, "id", "left").select(
            "id", "parent", *[(F.col(v) + F.coalesce(F.col(f"_sum_{v}"), F.lit(0))).alias(v)
                              for v in values])
    totals = raked
    for links in reversed(chains):
        below = reduce(DataFrame.unionByName, totals).select(
            F.col("id").alias("_end"), *[F.col(v).alias(f"_sum_{v}") for v in values])
        totals = [*totals, materialize(links.join(below, "_end").select(
            "id", *[(F.col(v) + F.col(f"_sum_{v}")).alias(v) for v in values]), "tree_chains")]
    return reduce(DataFrame.unionByName, totals)


def _follow_chains(single: DataFrame, values: list[str]) -> DataFrame:
    """For each node with one child, the first node below it that has none or several.

    Returns ``id``, ``parent``, ``_end``, the values summed from the node down to that end (without
    it), and ``_top``: no node with one child stands above this one.
    """
    inside = single.select(F.col("_child").alias("id"), F.lit(True).alias("_inside"))
    links = materialize(single.join(inside, "id", "left").select(
        "id", "parent", F.col("_child").alias("_end"), *values,
        F.col("_inside").isNull().alias("_top"), F.lit(True).alias("_open")), "tree_links")
    while True:
        onward = links.select(F.col("id").alias("_end"), F.col("_end").alias("_next"),
                              F.col("_open").alias("_more"), *[F.col(v).alias(f"_sum_{v}") for v in values])
        links = materialize(links.join(onward, "_end", "left").select(
            "id", "parent", F.coalesce("_next", "_end").alias("_end"),
            *[(F.col(v) + F.coalesce(F.col(f"_sum_{v}"), F.lit(0))).alias(v) for v in values],
            "_top", F.coalesce("_more", F.lit(False)).alias("_open")), "tree_links")
        if links.filter("_open").isEmpty():
            return links.drop("_open")

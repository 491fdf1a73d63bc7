"""What conversations share: the trie of their beginnings, with totals of every subtree.

A node stands for one distinct sequence of first turns, so conversations that begin alike share nodes
until they part.  It tells how often a prefix occurs and how many words a cache of prefixes would save.

A prefix is recognised by sums of hashes of its turns and their places, which one ordered pass adds
up; no conversation is gathered, and a very long one is cut into segments.  Nodes with a single member
have no branches below, so only the shared part of the trie is contracted (see ``tree_sums``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.mixing import word_count
from tidemark.llm.tree_sums import subtree_sums
from tidemark.operators.sequence import find_segments, sequence
from tidemark.session import materialize

#: The 128 bits of a turn's hash are added up in 4 parts, so that a sum of 2**31 turns fits a long.
PARTS = 4
#: Members of a node are joined to text in blocks of this many consecutive ids.
BLOCK = 1 << 16


def _member_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv``, ``depth``, ``key`` and ``above`` (this prefix and the one before it),
    ``words`` of the turn and ``ends`` (1 on a conversation's last turn)."""
    segments = find_segments(turns, "conv", "turn")
    numbered = sequence(turns.withColumn("_one", F.lit(1).cast("long")), "conv", ["turn", "digest"],
                        running_sums={"depth": "_one"}, segments=segments)
    placed = F.md5(F.concat_ws(" ", "depth", "digest").cast("binary"))
    part = lambda i: F.conv(F.substring("_placed", 8 * i + 1, 8), 16, 10).cast("long")
    parts = numbered.drop("_first", "_last").withColumn("_placed", placed).withColumns(
        {f"_h{i}": part(i) for i in range(PARTS)})
    summed = sequence(parts, "conv", ["turn", "digest"],
                      running_sums={f"_s{i}": f"_h{i}" for i in range(PARTS)}, segments=segments)
    here = F.struct("depth", *[F.col(f"_s{i}") for i in range(PARTS)])
    before = F.struct((F.col("depth") - 1).alias("depth"),
                      *[(F.col(f"_s{i}") - F.col(f"_h{i}")).alias(f"_s{i}") for i in range(PARTS)])
    return summed.select("conv", "depth", here.alias("key"), before.alias("above"), "words",
                         F.col("_last").cast("long").alias("ends"))


def _hash_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's members from blocks that arrive in order; only the hash is kept."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, members in zip(batch["depth"], batch["conv_id"], batch["members"]):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(members.encode())
        yield pd.DataFrame(done, columns=["depth", "conv_id", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "conv_id", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """The trie of ``turns``, one row per node, the root (no turns, depth 0) included.

    Turns follow ``turn_col``, NULL first; turns of equal number follow a hash of role and text, so
    the order is the same in every run.  A NULL role or text counts as empty, repeated rows are turns
    of their own, and rows without a conversation id are ignored.  ``conversations`` names further
    conversations that may have no turn.  Other columns are ignored.  An empty table has no node.

    Columns: ``conv_id`` (smallest member; with ``depth`` it identifies the node), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members: conversations that begin like this), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, the node included), ``saved_tokens`` (over the
    subtree, words of the last turn times members after the first), ``n_ends`` and ``ends_sha256``
    (members that end here, and the hash of their ids, ascending and joined by commas).
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.sha2(F.concat(F.length(text(role_col)), F.lit(":"), text(role_col), text(text_col))
               .cast("binary"), 256).alias("digest"),
        word_count(F.col(text_col)).alias("words"))
    rows = materialize(rows, "conversation_turns")  # read twice, and much smaller than the texts
    prefixes = materialize(_member_prefixes(rows), "conversation_prefixes")

    members = prefixes.filter(F.col("depth") == 1).select("conv").withColumn("ends", F.lit(0).cast("long"))
    if conversations is not None:
        others = conversations.select(F.col(id_col).alias("conv")).filter("conv IS NOT NULL").distinct()
        members = members.unionByName(others.join(members, "conv", "left_anti")
                                      .withColumn("ends", F.lit(1).cast("long")))
    top = F.struct(F.lit(0).cast("long").alias("depth"),
                   *[F.lit(0).cast("long").alias(f"_s{i}") for i in range(PARTS)])
    at_root = members.select("conv", F.lit(0).cast("long").alias("depth"), top.alias("key"),
                             F.lit(None).cast(prefixes.schema["above"].dataType).alias("above"),
                             F.lit(0).cast("long").alias("words"), "ends")
    everything = prefixes.unionByName(at_root)
    nodes = materialize(everything.groupBy("key").agg(
        F.max("above").alias("above"), F.min("conv").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.sum("ends").alias("n_ends")), "conversation_nodes")

    children = nodes.groupBy(F.col("above").alias("key")).agg(
        F.count(F.lit(1)).alias("n_children"),
        F.count_if(F.col("n_convs") == 1).alias("_tails"))
    parents = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    tree = materialize(
        nodes.join(children, "key", "left").join(parents, "above", "left").select(
            F.col("key.depth").alias("depth"), "conv_id", "parent_conv_id", "n_convs", "n_ends",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            # Each child with a single member heads a path that ends in one leaf.
            F.when(F.col("n_children").isNull(), 1).otherwise(F.col("_tails")).alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "conversation_tree")

    node = lambda depth, conv: F.struct(depth.alias("depth"), conv.alias("conv_id"))
    shared = tree.filter((F.col("n_convs") > 1) | (F.col("depth") == 0)).select(
        node(F.col("depth"), F.col("conv_id")).alias("id"),
        F.when(F.col("depth") > 0, node(F.col("depth") - 1, F.col("parent_conv_id"))).alias("parent"),
        "n_leaves", "saved_tokens")
    alone = tree.filter((F.col("n_convs") == 1) & (F.col("depth") > 0)).select(
        "depth", "conv_id", F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    totals = subtree_sums(shared, ["n_leaves", "saved_tokens"]).select(
        "id.depth", "id.conv_id", "n_leaves", "saved_tokens").unionByName(alone)
    return (tree.drop("n_leaves", "saved_tokens").join(totals, ["depth", "conv_id"])
            .join(_ends(everything, nodes), ["depth", "conv_id"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", "n_ends",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def _ends(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``depth``, ``conv_id`` and ``ends_sha256`` of the nodes where conversations end."""
    blocks = prefixes.filter(F.col("ends") == 1).groupBy(
        "key", F.floor(F.col("conv") / BLOCK).alias("_block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("members"))
    named = blocks.join(nodes.select("key", "conv_id"), "key").select(
        F.col("key.depth").alias("depth"), "conv_id", "_block", "members")
    ordered = named.repartition("depth", "conv_id").sortWithinPartitions("depth", "conv_id", "_block")
    return ordered.drop("_block").mapInPandas(
        _hash_members, "depth long, conv_id long, ends_sha256 string")

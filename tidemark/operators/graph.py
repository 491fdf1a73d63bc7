"""Connected components of entities linked through shared attributes.

Links are given as (node, hub) edges: two nodes are linked when they share a hub (a normalised
address line, a case link key...).  The graph is kept bipartite rather than expanded into
node-node pairs, so a hub shared by millions of nodes costs millions of edges, not their square.

First every hub is replaced by its smallest node, which links the same nodes: hubs may be long texts, and
those that only one node has drop out.  The rounds then move only ids, and only of nodes that have links.

Each round sends labels node -> hub -> node as two grouped minimums (partially aggregated before
their shuffles), then jumps every label to its own label's label, which roughly halves the
remaining distance.  The labels of each round are written to the shared folder, which cuts the
lineage; the loop ends when a round changes no label.  The final label of a node is the smallest node id in its
component.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a ``node`` column (every node, linked or not); ``edges`` has ``node`` and
    ``hub``.  Returns ``node``, ``component``.  Each round's labels are written to the shared
    folder: that bounds the query plan (which otherwise doubles every round) and means a lost
    executor costs at most one round.
    """
    edges = _links(edges)
    labels = materialize(edges.select("node").distinct().withColumn("label", F.col("node")),
                         "graph_labels")
    for rnd in itertools.count(1):
        hub_min = (edges.join(labels, "node").groupBy("hub")
                   .agg(F.min("label").alias("hub_label")))
        via_hub = (edges.join(hub_min, "hub").groupBy("node")
                   .agg(F.min("hub_label").alias("via")))
        stepped = labels.join(via_hub, "node", "left").select(
            "node", F.col("label").alias("old"),
            F.least("label", F.coalesce("via", "label")).alias("label"))
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("grand", "label")).alias("label"))
        jumped = materialize(
            jumped.withColumn("changed", F.col("label") != F.col("old")).drop("old"),
            f"graph_labels_{rnd}")
        labels = jumped.drop("changed")
        if jumped.filter(F.col("changed")).limit(1).count() == 0:
            return nodes.select("node").distinct().join(labels, "node", "left").select(
                "node", F.coalesce("label", "node").alias("component"))


def _links(edges: DataFrame) -> DataFrame:
    """Edges between the same nodes, with the smallest node of each hub in the hub's place."""
    edges = materialize(edges.select("node", "hub").filter(
        F.col("node").isNotNull() & F.col("hub").isNotNull()).distinct(), "graph_hubs")
    smallest = edges.groupBy("hub").agg(F.min("node").alias("_to"), F.max("node").alias("_last"))
    shared = smallest.filter(F.col("_to") != F.col("_last")).select("hub", "_to")
    return materialize(edges.join(shared, "hub").select("node", F.col("_to").alias("hub")).distinct(),
                       "graph_edges")


def component_sizes(labels: DataFrame) -> DataFrame:
    """``node``, ``component``, ``size`` (nodes in the component)."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")

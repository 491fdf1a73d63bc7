"""Clusters, link groups and near-duplicates against brute-force Python versions."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

from tidemark.operators import graph
from tidemark.plans import feeds, links
from tidemark.session import materialize


def _norm(s):
    if s is None:
        return None
    out = re.sub(r"\s+", " ", unicodedata.normalize("NFC", s)).strip(" ").lower()
    return out or None


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = defaultdict(list)
    for node, hub in edges:
        by_hub[hub].append(node)
    for members in by_hub.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_household_clusters_match_union_find(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/party_versions.parquet",
                         columns=["customer_id", "street_address_1"]).to_pylist()
    nodes = {r["customer_id"] for r in rows}
    edges = [(r["customer_id"], _norm(r["street_address_1"])) for r in rows
             if _norm(r["street_address_1"]) is not None]
    want = _components(nodes, edges)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in links.household_clusters(spark, data_dir).collect()}
    assert got == want


def test_household_chain_forms_one_cluster(spark):
    # Made-up parties for the test: c1-c2 share a line, c2-c3 share another (spelled
    # differently), c4 shares nothing, c5 has only NULL or blank lines.
    rows = [("c3", "9  Elm St"), ("c1", "1 Oak Ave"), ("c2", "1 OAK AVE "), ("c2", "9 elm st"),
            ("c4", "5 Pine Rd"), ("c5", None), ("c5", "   "), ("c3", "9 Elm St")]
    df = spark.createDataFrame(rows, "customer_id string, street_address_1 string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in links.household_clusters_of(df).collect()}
    assert got == {"c1": ("c1", 3), "c2": ("c1", 3), "c3": ("c1", 3), "c4": ("c4", 1),
                   "c5": ("c5", 1)}


def test_rounds_move_only_ids_of_linked_nodes(spark, monkeypatch):
    tables = {}

    def keep(df, label):
        tables[label] = materialize(df, label)
        return tables[label]

    monkeypatch.setattr(graph, "materialize", keep)
    edges = spark.createDataFrame([(1, "a long line"), (2, "a long line"), (3, "its own line")],
                                  "node long, hub string")
    found = graph.connected_components(spark.range(1, 5).toDF("node"), edges)
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 3), (4, 4)}
    assert sorted(tables["graph_edges"].collect()) == [(1, 1), (2, 1)]
    assert sorted(tables["graph_labels"].collect()) == [(1, 1), (2, 2)]


def test_linked_account_groups_match_union_find(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/alerts.parquet",
                         columns=["key_col", "common_key_column"]).to_pylist()
    nodes = {r["key_col"] for r in rows if r["key_col"] is not None}
    edges = [(r["key_col"], r["common_key_column"]) for r in rows
             if r["key_col"] is not None and r["common_key_column"] is not None]
    want = _components(nodes, edges)
    got = {r.key_col: (r.group_id, r.group_size)
           for r in feeds.linked_account_groups(spark, data_dir).collect()}
    assert got == want


def _grams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


def test_near_duplicates_match_all_pairs(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/party_addresses.parquet",
                         columns=["postal_code", "address_line_1_text"]).to_pylist()
    rows += pq.read_table(f"{data_dir}/party_updates.parquet",
                          columns=["street_postal_code", "street_address_1"]).rename_columns(
        ["postal_code", "address_line_1_text"]).to_pylist()
    blocks = defaultdict(set)
    for r in rows:
        line = _norm(r["address_line_1_text"])
        if line is not None and r["postal_code"] is not None and len(line) >= 3:
            blocks[r["postal_code"]].add(line)
    want = {}
    for pc, lines in blocks.items():
        for a, b in itertools.combinations(sorted(lines), 2):
            ga, gb = _grams(a), _grams(b)
            sim = len(ga & gb) / len(ga | gb)
            if sim >= 0.8:
                want[(pc, a, b)] = sim
    got = {(r.postal_code, r.line_a, r.line_b): r.similarity
           for r in links.near_duplicate_addresses(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_near_duplicates_on_made_up_lines(spark):
    # Made-up address lines for the test: one near pair, one far pair, one cross-block pair.
    df = spark.createDataFrame(
        [("A1", "12 Harbour Road"), ("A1", "12 Harbour Roads"), ("A1", "99 Mill Lane"),
         ("B2", "12 Harbour Road"), ("A1", None), (None, "12 Harbour Road"), ("A1", "ab")],
        "postal_code string, address_line_1_text string")
    got = links.near_duplicate_addresses_of(df).collect()
    assert [(r.postal_code, r.line_a, r.line_b) for r in got] == [
        ("A1", "12 harbour road", "12 harbour roads")]


def test_char_grams_count_characters_not_code_units(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.similarity import char_grams

    # Made-up strings for the test: emoji outside the BMP, a combining accent, short text.
    texts = ["ab", "abc", "a\U0001F600bc d", "", "aaaa", "\U0001F600\U0001F601\U0001F602", "éte"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [sorted(r.g) for r in df.select(char_grams(F.col("t")).alias("g")).collect()]
    want = [sorted({t[i:i + 3] for i in range(len(t) - 2)}) for t in texts]
    assert got == want

"""Subtree totals and the conversation trie against plain walks.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidemark.llm.conversation_trie import conversation_trie
from tidemark.llm.tree_sums import subtree_sums


def test_subtree_sums_of_long_chains_and_bushes_equal_a_walk(spark):
    rng = random.Random(3)
    # A chain of 150 nodes, a star, a random tree, and a node alone.
    parents = {0: None, **{i: i - 1 for i in range(1, 150)}, **{i: 149 for i in range(150, 190)},
               **{i: rng.randrange(i - 30, i) for i in range(190, 300)}, 300: None}
    value = {i: rng.randrange(10) for i in parents}
    total, size = dict(value), dict.fromkeys(parents, 1)
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            total[parents[i]] += total[i]
            size[parents[i]] += size[i]
    tree = spark.createDataFrame([(i, p, value[i], 1) for i, p in parents.items()],
                                 "id long, parent long, v long, n long")
    got = {r.id: (r.v, r.n) for r in subtree_sums(tree, ["v", "n"]).collect()}
    assert got == {i: (total[i], size[i]) for i in parents}
    assert subtree_sums(tree.limit(0), ["v"]).count() == 0


def test_trie_of_odd_conversations_equals_a_brute_force_trie(spark):
    rng = random.Random(5)
    texts = [None, "", "hello there", "a  b\tc", "x" * 70_000, "y z"]
    rows = [(c, rng.choice([None, *range(5)]), rng.choice([None, "user", "bot"]), rng.choice(texts[:4]))
            for c in range(40) for _ in range(rng.randrange(1, 5))]
    rows += [(50, t, "user", texts[4]) for t in range(3)] + [(51, t, "user", texts[4]) for t in range(3)]
    rows += [(52, 0, "user", "y z")] * 2 + [(None, 0, "user", "lost")]
    # Turns with one number follow a hash: here such turns are made equal, so that any order will do.
    seen = {}
    rows = [(c, t, *seen.setdefault((c, t), (r, x))) for c, t, r, x in rows]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                  "conv_id long, turn long, role string, text string, depth int, key int")
    others = spark.createDataFrame([(52,), (60,), (None,)], "conv_id long")

    talks = defaultdict(list)
    for c, t, r, x in sorted((r for r in rows if r[0] is not None),
                             key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        talks[c].append((r or "", x or ""))
    talks[60] = []
    members = defaultdict(list)
    for c, turns_ in talks.items():
        for d in range(len(turns_) + 1):
            members[tuple(turns_[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, expected = {}, set()
    for node in sorted(members, key=len, reverse=True):
        m = members[node]
        below = [totals[k] for k in children[node]]
        words = len(node[-1][1].split()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, (len(m) - 1) * words + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(node))
        expected.add((min(m), len(node), min(members[node[:-1]]) if node else None, len(m),
                      len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    got = [tuple(r) for r in conversation_trie(turns, others).drop("n_ends").collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert conversation_trie(turns.limit(0)).count() == 0

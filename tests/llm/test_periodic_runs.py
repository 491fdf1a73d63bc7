"""Periodic runs against a search over all periods, and texts without their repeats."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import periodic_runs


def all_runs(words: list) -> set[tuple[int, int, int]]:
    """Start, period and length of every run, by comparing the words with themselves at each distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j + q - i >= periodic_runs.MIN_LENGTH:
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return {(start, q, length) for (start, length), q in found.items()}


def repetitive(rng: random.Random, n: int, vocabulary: int) -> list[int]:
    words = [rng.randrange(vocabulary) for _ in range(n)]
    for _ in range(rng.randrange(5)):
        start, period = rng.randrange(n), rng.randrange(1, rng.choice([9, max(2, n // 2)]))
        for i in range(start + period, min(n, start + period + rng.randrange(n))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("shared, tile", [(8, 4096), (3, 16)])
def test_pieces_of_tiles_stitch_to_all_runs(monkeypatch, shared, tile):
    monkeypatch.setattr(periodic_runs, "SHARED", shared)
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    rng = random.Random(7)
    for _ in range(300):
        words = np.array(repetitive(rng, rng.randrange(1, 250), rng.choice([1, 2, 3, 500])), np.int32)
        runs = []
        pieces = [p for first, last, lo, hi, core in periodic_runs.tiles(words)
                  for p in periodic_runs.solve_tile(
                      words[lo:hi], first, last, core - lo,
                      min(core + (tile if first == periodic_runs.FIRST else 4 << last), hi) - lo, lo)]
        for q, start, stop in sorted(pieces):
            if runs and runs[-1][0] == q and start + q <= runs[-1][2]:
                runs[-1][2] = max(runs[-1][2], stop)
            else:
                runs.append([q, start, stop])
        got = {(s, q, e - s) for q, s, e in runs if e - s >= max(periodic_runs.MIN_LENGTH, 2 * q)}
        assert got == all_runs(words.tolist())


def test_texts_lose_their_repeats_and_odd_rows_survive(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "one two", "ab " * 40, "ä b c\td\x0be f\n" * 9, "x" * 100_000]
    texts += [" ".join(f"w{w}" for w in repetitive(rng, n, 300)) for n in (30, 300, 12_000, 20_000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, texts[4]), (None, texts[4]), (None, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, text string, key string, runs int")
    got = sorted(((r.id, [tuple(x) for x in r.runs], r.collapsed)
                  for r in periodic_runs.collapse_runs(docs).collect()), key=str)
    expected = []
    for i, text in rows:
        words = (text or "").encode().split()
        runs = sorted(all_runs(words)) if len(words) < 5_000 else None
        expected.append((i, runs, words))
    for (i, runs, collapsed), (j, wanted, words) in zip(got, sorted(
            expected, key=lambda e: str((e[0], e[1] if e[1] is not None else [
                x for g in got if g[0] == e[0] for x in g[1]], "")))):
        assert i == j
        if wanted is not None:
            assert runs == wanted
        dropped = {k for start, q, length in runs for k in range(start + q, start + length)}
        assert collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0

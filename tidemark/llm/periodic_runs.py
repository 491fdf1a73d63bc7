"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of consecutive words with smallest period q (words q apart are identical), at least
``MIN_LENGTH`` words and two periods long, which no neighbouring word extends.

Long documents are spread over the cluster.  Each is cut into tiles for every octave of periods, from
2**k up to 2**(k + 1): tiles grow with the periods that they are searched for, and overlap by more than
two of them.  Short periods share tiles.  Inside a tile, boundaries stand every 2**k words, closer than
any run of that octave is free to move, so every run covers one.  Two Z-functions per boundary tell,
for all periods at once, how far a repeat reaches to either side of it.  The pieces are then grouped by
document and period, and stitched where they overlap by a whole period.

Most texts repeat no six words.  They have no run and give no tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidemark.session import materialize

#: The shortest run, in words.
MIN_LENGTH = 12
#: A run repeats at least this many words in a row, one period further on.
GRAM = MIN_LENGTH // 2
#: Periods below 2**(FIRST + 1) are found at one set of boundaries.
FIRST = 2
#: Periods below 2**(SHARED + 1) are sought in the same tiles, of TILE words without their margins.
SHARED = 8
TILE = 4096

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TILES = "key string, first int, last int, base long, core_from int, core_to int, words binary"
_PIECES = "key string, period long, start long, stop long"


def grams(words: np.ndarray) -> np.ndarray:
    """A number for the GRAM words from each place on; equal words give equal numbers."""
    words = words.astype(np.uint64)
    n = max(0, len(words) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for i in range(GRAM):
        out = out * _SPREAD + words[i:i + n]
    return out


def previous_distance(words: np.ndarray) -> np.ndarray:
    """For each place, how far back the same GRAM words stood last; a huge number if nowhere."""
    found = grams(words)
    far = np.full(len(found), np.iinfo(np.int64).max)
    order = np.argsort(found, kind="stable")
    again = np.flatnonzero(found[order[1:]] == found[order[:-1]])
    far[order[again + 1]] = order[again + 1] - order[again]
    return far


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """``first`` and ``last`` octave, core and margins of each tile: first, last, from, to, core.

    The words from ``from`` to ``to`` belong to the tile; its boundaries lie in the ``core`` words
    after its left margin.
    """
    n = len(words)
    last = max(SHARED, n.bit_length() - 2)  # a run holds two periods
    for octave in range(SHARED, last + 1):
        first, core = (FIRST, TILE) if octave == SHARED else (octave, 4 << octave)
        margin = 2 << octave
        for at in range(0, n, core):
            yield first, octave, max(0, at - margin), min(n, at + core + 2 * margin), at


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tiles of the texts that repeat GRAM words."""
    names = [c.split()[0] for c in _TILES.split(", ")]
    for batch in batches:
        out, size = [], 0
        for key, text in zip(batch["key"], batch["text"]):
            found = text.split() if text else []
            if len(found) < MIN_LENGTH:
                continue
            # Equal words have equal hashes, so a text without repeats is recognised for sure.
            hashes = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
            ordered = np.sort(grams(hashes))
            if (ordered[1:] != ordered[:-1]).all():
                continue
            numbers = {}
            exact = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int32,
                                len(found))
            for first, last, lo, hi, core in tiles(exact):
                size += hi - lo
                out.append((key, first, last, lo, core - lo,
                            min(core + (TILE if first == FIRST else 4 << last), hi) - lo,
                            exact[lo:hi].tobytes()))
            if size > 4_000_000:
                yield pd.DataFrame(out, columns=names)
                out, size = [], 0
        yield pd.DataFrame(out, columns=names)


def z_function(s: list[int]) -> list[int]:
    """For each place, the length of the longest prefix of ``s`` that stands there."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = 0
        if i < right:
            k = z[i - left]
            if k < right - i:
                z[i] = k
                continue
            k = right - i
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        left, right = i, i + k
    return z


def solve_tile(words: np.ndarray, first: int, last: int, core_from: int, core_to: int,
               base: int = 0) -> list[tuple[int, int, int]]:
    """Pieces of runs, as period, start and stop, with periods from octave ``first`` to ``last``.

    ``base`` is the tile's place in its document.  Every run that covers a boundary of the core is
    found, as far as a margin of two periods around it.
    """
    n = len(words)
    distance = previous_distance(words)
    items = words.tolist()
    found: dict[int, list[list[int]]] = {}
    reach = np.zeros(n + 1, np.int64)  # how far repeats of shorter periods go on from each place
    for octave in range(first, last + 1):
        low, high = (1 if octave == FIRST else 1 << octave), 2 << octave
        margin = max(high, 2 * MIN_LENGTH)
        step = 1 << octave
        bounds = np.arange(core_from + -(base + core_from) % step, core_to, step)
        lo = np.maximum(bounds - margin, 0)
        hi = np.minimum(bounds + high + margin, n)
        near = np.concatenate(([0], np.cumsum(distance < high)))
        repeats = near[np.clip(hi - GRAM + 1, 0, len(near) - 1)] - near[np.minimum(lo, len(near) - 1)]
        # Inside a repeat of a shorter period, a longer one is a multiple of it.
        open_ = (repeats >= max(1, low - GRAM + 1)) & (np.maximum.accumulate(reach)[lo] < hi)
        for c, a, b in zip(bounds[open_].tolist(), lo[open_].tolist(), hi[open_].tolist()):
            ahead = z_function(items[c:b])
            right = min(high, n - c)
            before = items[a:c][::-1]
            back = z_function([*before, -1, *items[a:c + right][::-1]])
            for q in range(low, min(high, right)):
                forth = min(ahead[q], margin)
                behind = min(back[len(before) + 1 + right - q], margin)
                if forth + behind < q or any(q % p == 0 and ahead[p] >= q - p
                                             for p in range(1, q // 2 + 1)):
                    continue
                start, stop = c - behind, c + q + forth
                pieces = found.setdefault(q, [])
                if pieces and start + q <= pieces[-1][1]:
                    pieces[-1][1] = max(pieces[-1][1], stop)
                else:
                    pieces.append([start, stop])
        for q in range(low, high):
            for start, stop in found.get(q, ()):
                reach[start] = max(reach[start], stop)
    return [(q, base + start, base + stop) for q, pieces in found.items() for start, stop in pieces]


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            [(key, *piece)
             for key, first, last, base, lo, hi, words in batch.itertuples(index=False)
             for piece in solve_tile(np.frombuffer(words, np.int32), first, last, lo, hi, base)],
            columns=["key", "period", "start", "stop"])


def text_key(id_col: str, text_col: str) -> Column:
    """One key per id and text: rows that repeat both share it."""
    return F.md5(F.concat_ws(":", F.col(id_col).cast("string"), F.col(text_col)).cast("binary"))


def find_runs(texts: DataFrame) -> DataFrame:
    """Runs of ``texts`` (``key``, ``text``): ``key``, ``start`` (word number from 0), ``length`` and
    ``period``.

    Words are separated by ASCII white space.  NULL, empty and short texts have no run.
    """
    cut = texts.select("key", F.col("text").cast("binary").alias("text")).mapInPandas(_cut, _TILES)
    pieces = cut.repartition("key", "first", "base").mapInPandas(_solve, _PIECES)
    # A document's pieces of one period: fewer than it has words.
    order = Window.partitionBy("key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    runs = (pieces.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order))
            .groupBy("key", "period", "_run").agg(F.min("start").alias("start"),
                                                  F.max("stop").alias("stop")))
    length = F.col("stop") - F.col("start")
    return runs.filter((length >= MIN_LENGTH) & (length >= 2 * F.col("period"))).select(
        "key", "start", length.alias("length"), "period")


@F.pandas_udf(BinaryType())
def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Words of each text outside the spans (pairs of word numbers), joined by single blanks."""
    out = []
    for t, s in zip(text, spans):
        words = t.split() if t else []
        if s is not None:
            kept = np.ones(len(words), bool)
            for start, stop in np.reshape(s, (-1, 2)):
                kept[start:stop] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        out.append(b" ".join(words))
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's runs, and its text with each run cut down to its first period.

    Columns: ``id``, ``runs`` (``start``, ``period`` and ``length`` in words, by start, then period;
    empty if there is none) and ``collapsed``: the words that no run repeats, joined by single blanks,
    never NULL.  One row per input row; rows may repeat and ids may be NULL.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_key(id_col, text_col).alias("key"),
                        F.col(text_col).alias("text"))
    runs = materialize(
        find_runs(texts).groupBy("key").agg(F.array_sort(F.collect_list(
            F.struct("start", "period", "length"))).alias("runs")), "periodic_runs")
    spans = F.flatten(F.transform("runs", lambda r: F.array(r["start"] + r["period"],
                                                            r["start"] + r["length"])))
    return texts.join(runs, "key", "left").select(
        "id", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"),
        _without(F.col("text").cast("binary"), spans).cast("string").alias("collapsed"))

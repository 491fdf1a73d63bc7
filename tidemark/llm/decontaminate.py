"""Find benchmark items inside training documents, small edits included.

Pigeonhole edit matching: an item may occur with up to ``k`` character edits.  Cut into ``k + 1``
pieces, at least one piece must then occur unchanged.  An Aho-Corasick automaton finds all pieces of
all items in one pass over a document; around each hit, Myers' bit-parallel algorithm gives the
smallest edit distance of the whole item to any part of the document.

Both sides are compared as lower-case words joined by single blanks, so case, punctuation and line
breaks don't count.  An item is made of whole words.  Items and documents that are NULL or have no
words match nothing.  Repeated items and documents are each reported.

Benchmarks are small next to a corpus, but not assumed so.  Their distinct texts are dealt into parts
of about ``PART_CHARS`` characters.  Each part is one pass over the documents, whose result is written
before the next part but one is read, so that neither the driver nor a task ever holds the whole benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize, run_folder

#: Characters of benchmark text that one pass looks for; its automaton takes about 1 GB at most.
PART_CHARS = 10_000_000
_GAPS = re.compile(r"[\W_]+")
HITS = "array<struct<item:string,edits:int,end:int>>"


def normalise(text: str | None) -> str:
    return _GAPS.sub(" ", (text or "").lower()).strip()


def edit_budget(length: int, error_rate: float) -> int:
    """Edits allowed for an item of ``length`` characters."""
    return int(length * error_rate)


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` consecutive pieces of nearly equal length, with their offsets."""
    count = min(budget + 1, len(item))
    cuts = [i * len(item) // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where that part ends.

    Myers' algorithm: column differences of the distance matrix are two bit vectors, so that one
    text character updates the whole column with a few integer operations.
    """
    m = len(item)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        eq = where.get(c, 0)
        vertical = eq | minus
        horizontal = (((eq & plus) + plus) ^ plus) | eq
        up = minus | (~(horizontal | plus) & full)
        down = plus & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up = (up << 1) & full
        down = (down << 1) & full
        plus = down | (~(vertical | up) & full)
        minus = up & vertical
        if score < best:
            best, end = score, j
    return best, end


class Matcher:
    """Finds the items of one part in normalised documents."""

    def __init__(self, items: list[tuple], error_rate: float):
        # Blanks around an item and a text keep items from matching inside longer words.
        self.items = [(i, f" {t} ", edit_budget(len(t), error_rate)) for i, t in items if t]
        self.automaton = ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, budget):
                owners.setdefault(piece, []).append((n, at))
        for piece, found in owners.items():
            self.automaton.add_word(piece, (len(piece), found))
        if owners:
            self.automaton.make_automaton()

    def hits(self, text: str | None) -> list[tuple]:
        """Name, ``edits`` and end position of every item's best occurrence."""
        text = normalise(text)
        if not self.items or not text:
            return []
        text = f" {text} "
        # Stretches of the text that may hold an item; those that overlap are compared as one.
        near: dict[int, list[tuple[int, int]]] = {}
        for last, (length, owners) in self.automaton.iter(text):
            for n, at in owners:
                _, item, budget = self.items[n]
                begin = last + 1 - length - at - budget
                stop = begin + len(item) + 2 * budget
                found = near.setdefault(n, [])
                while found and begin <= found[-1][1]:
                    before = found.pop()
                    begin, stop = min(begin, before[0]), max(stop, before[1])
                found.append((begin, stop))
        hits = []
        for n, stretches in sorted(near.items()):
            item_id, item, budget = self.items[n]
            best = budget + 1, 0
            for begin, stop in stretches:
                begin = max(0, begin)
                edits, end = best_match(item, text[begin:stop])
                if edits < best[0]:
                    best = edits, begin + end
                if not edits:
                    break
            if best[0] <= budget:
                hits.append((item_id, best[0], max(0, best[1] - 2)))
        return hits


def _distinct_texts(items: DataFrame, text_col: str) -> DataFrame:
    """Each item text once, with a digest that names it."""
    return materialize(items.select(F.md5(text_col).alias("item"), F.col(text_col).alias("t"))
                       .filter(F.col("t").isNotNull()).dropDuplicates(["item"]), "benchmark_texts")


def _finders(texts: DataFrame, error_rate: float) -> Iterator[Callable[[Column], Column]]:
    """For each part of the benchmark, a function that finds the part's items in a text column."""
    chars = texts.agg(F.sum(F.length("t"))).first()[0] or 0
    parts = 1 + chars // PART_CHARS
    for part in range(parts):
        rows = texts.filter(F.pmod(F.xxhash64("t"), F.lit(parts)) == part).collect()
        yield _finder([(r["item"], normalise(r["t"])) for r in rows], error_rate)


def _finder(items: list[tuple[str, str]], error_rate: float) -> Callable[[Column], Column]:
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items, error_rate)
        for texts in batches:
            yield pd.Series([[{"item": i, "edits": e, "end": end} for i, e, end in matcher.hits(t)]
                             for t in texts])

    return F.pandas_udf(find, HITS)


def contaminated_documents(docs: DataFrame, items: DataFrame, error_rate: float = 0.05,
                           id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item in it.

    An item counts when the text holds it with at most ``error_rate`` edits per character.  Columns:
    ``id``, ``item_id``, ``edits`` and ``end`` (where the occurrence ends in the normalised text).
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "benchmark_hits")
    for find in _finders(_distinct_texts(items, item_text_col), error_rate):
        (docs.select(F.col(id_col).alias("id"), F.explode(find(F.col(text_col))).alias("h"))
         .select("id", "h.*").write.mode("append").parquet(folder))
    named = items.select(F.md5(item_text_col).alias("item"),
                         F.col(item_id_col).cast("long").alias("item_id"))
    return spark.read.parquet(folder).join(named, "item").select("id", "item_id", "edits", "end")


def clean_documents(docs: DataFrame, items: DataFrame, error_rate: float = 0.05,
                    text_col: str = "text", item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    clean = None
    for find in _finders(_distinct_texts(items, item_text_col), error_rate):
        docs = docs if clean is None else materialize(clean, "clean_documents")
        clean = docs.filter(F.size(find(F.col(text_col))) == 0)
    return clean

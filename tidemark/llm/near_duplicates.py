"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes a set of word shingles, and 256 minima of random hash functions over it.
   Texts with equal sets form a class at once, however many copies there are.
2. Band keys over the full minima bring classes that may be similar together.  Of each minimum only
   the low ``BITS`` bits are kept, packed into 64-bit words; the share of equal bits, corrected for
   chance agreement, estimates the similarity of two classes with a few XORs and bit counts.
3. In each band bucket all classes are compared with the bucket's smallest id, not with each other.
   Those unlike it are compared with the rest of the bucket.  This gives loose groups, which hold
   every pair of a bucket whose estimate is within four standard errors of the threshold.
4. Inside a loose group full shingle sets are intersected, exactly, in blocks of bounded size.
   Documents linked directly or through others form one component.

At a similarity of 0.8 two texts share a bucket with a probability of 0.999995, and more above it.
A group's output is one row per document, never its pairs.  Work inside a loose group is quadratic
in its *different* texts (a matrix product per pair of blocks), linear in everything else.

A text without words has an empty set and is linked with nothing.  A row without an id can't be
named: it has no component and is kept.  Rows that repeat an id share its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import mix64, shingle_hashes
from tidemark.operators.graph import connected_components
from tidemark.session import materialize

HASHES, BANDS, ROWS, BITS = 256, 40, 6, 2
_PER_WORD = 64 // BITS
_WORDS = HASHES // _PER_WORD
#: Shingles of one block of a loose group: 8 MB as hashes, some ten times that while two are compared.
BLOCK_SHINGLES = 1_000_000
#: Texts of one block, which bounds the matrix of their intersections to 64 MB.
BLOCK_TEXTS = 2_000
#: Classes this like their bucket's smallest id join its loose group without further comparison.
LOOSE = 0.5

_seeds = np.random.default_rng(20240501)
_FACTORS = _seeds.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_ADDENDS = _seeds.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
_BAND_FACTORS = _seeds.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)

SKETCH = "n int, digest binary, bands array<long>, signature array<long>"


def _minima(hashes: np.ndarray) -> np.ndarray:
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 1024):
        np.minimum(low, (x[i:i + 1024, None] * _FACTORS + _ADDENDS).min(axis=0), out=low)
    return low


def sketch(text: str | None, words: int) -> tuple:
    """Set size, digest of the set, band keys and packed low bits of the minima."""
    hashes = shingle_hashes(text, words)
    if not len(hashes):
        return 0, None, None, None
    # Two sums of independent mixes: a 128-bit digest that doesn't depend on order.
    digest = np.array([mix64(hashes).sum(), mix64(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()])
    low = _minima(hashes)
    rows = low[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    bands = mix64((rows * _BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
    bits = (low & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(_WORDS, _PER_WORD)
    packed = (bits << (np.arange(_PER_WORD, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1)
    return len(hashes), digest.tobytes(), bands.view(np.int64), packed.view(np.int64)


def similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard index of two sets from their packed low bits."""
    mask = int(sum(1 << (BITS * i) for i in range(_PER_WORD)))
    mask = mask - (1 << 64) if mask >= 1 << 63 else mask
    unlike = F.lit(0)
    for i in range(_WORDS):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        any_bit = x
        for k in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, k))
        unlike = unlike + F.bit_count(any_bit.bitwiseAND(F.lit(mask).cast("long")))
    chance = 2.0 ** -BITS
    return (1 - unlike / F.lit(float(HASHES)) - chance) / (1 - chance)


def least_estimate(threshold: float) -> float:
    """Four standard errors below the threshold."""
    chance = 2.0 ** -BITS
    agree = threshold + (1 - threshold) * chance
    return threshold - 4 * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - chance)


def _loose_edges(classes: DataFrame, threshold: float) -> DataFrame:
    """Edges (``node``, ``hub``) that put every pair that may reach the threshold in one group."""
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    hubs = (buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("_last"))
            .filter(F.col("hub") < F.col("_last")).drop("_last"))
    shared = materialize(buckets.join(hubs, "bucket").filter(F.col("node") != F.col("hub")),
                         "band_buckets")
    of = lambda name: classes.select(F.col("node").alias(name), F.col("signature").alias(f"{name}_s"))
    stars = materialize(
        shared.select("node", "hub").distinct().join(of("node"), "node").join(of("hub"), "hub")
        .select("node", "hub", similarity(F.col("node_s"), F.col("hub_s")).alias("like")),
        "band_stars")
    unlike = shared.join(stars.filter(F.col("like") < LOOSE), ["node", "hub"], "left_semi")
    unlike = unlike.join(of("node"), "node").select("bucket", "node", "node_s")
    rest = (shared.join(unlike.select("bucket").distinct(), "bucket", "left_semi")
            .select("bucket", F.col("node").alias("hub")).join(of("hub"), "hub"))
    found = unlike.join(rest, "bucket").filter(
        (F.col("node") != F.col("hub"))
        & (similarity(F.col("node_s"), F.col("hub_s")) >= least_estimate(threshold)))
    return stars.filter(F.col("like") >= LOOSE).select("node", "hub").unionByName(
        found.select("node", "hub").distinct())


def link_block(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each text the smallest id of its linked texts in this block (its own when alone)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    column = (np.cumsum(times > 1) - 1)[column[common]]
    owner = owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 8_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        part[owner[lo:hi], column[lo:hi] - start] = 1
        both += part @ part.T
    root = np.arange(len(sets))
    for i in range(len(sets)):
        # Shares are compared as whole numbers: 100 * common >= percent * union.
        shared = both[i].astype(np.int64)
        linked = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
        roots = np.unique(root[np.append(linked, i)])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[np.argmin(ids[roots])]
    return ids[root]


def _exact_edges(texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links confirmed on full shingle sets, as edges to one text of the linked set."""
    total = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_TEXTS))
        .alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # Each pair of blocks meets once; a group of one block is met as it is.
    placed = (groups.join(total, "component").withColumn("_own", own)
              .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.col("blocks") - 1)))
              .select("node", "component", F.least("_own", "_other").alias("low"),
                      F.greatest("_own", "_other").alias("high")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["node"].to_numpy()
        hubs = link_block(ids, [shingle_hashes(t, words) for t in rows["text"]], percent)
        return pd.DataFrame({"node": ids, "hub": hubs})[hubs != ids]

    return (texts.join(placed, "node").groupBy("component", "low", "high")
            .applyInPandas(link, "node long, hub long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Components of documents whose shingle sets share at least ``percent`` % of their union.

    Returns one row per input row: ``id``, ``n_shingles``, ``component`` (smallest id that can be
    reached, the row's own included; NULL without an id) and ``kept`` (the row is the one that
    stays for its component).
    """
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sketch(t, words) for t in texts],
                               columns=["n", "digest", "bands", "signature"])

    sketched = F.pandas_udf(sketches, SKETCH)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = materialize(source.select("id", sketched("text").alias("s")).select("id", "s.*"),
                       "minhash_sketches")
    named = rows.filter(F.col("id").isNotNull() & (F.col("n") > 0))
    owners = named.groupBy("digest").agg(F.min("id").alias("node"))
    classes = named.withColumnRenamed("id", "node").join(owners, ["node", "digest"], "left_semi")
    classes = materialize(classes, "minhash_classes")

    loose = materialize(_loose_edges(classes, percent / 100), "loose_edges")
    ends = loose.select("node").union(loose.select("hub"))
    groups = connected_components(ends, loose.union(loose.select("hub", "hub").toDF("node", "hub")))
    groups = groups.join(classes.select("node", "n"), "node")
    texts = source.withColumnRenamed("id", "node")
    edges = materialize(_exact_edges(texts, groups, words, percent), "exact_edges")
    ends = edges.select("node").union(edges.select("hub"))
    linked = connected_components(ends, edges.union(edges.select("hub", "hub").toDF("node", "hub")))

    labelled = owners.join(linked, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return (rows.select("id", "n", "digest").join(labelled, "digest", "left")
            .select("id", F.col("n").cast("long").alias("n_shingles"), component.alias("component"),
                    (F.col("id").isNull() | (F.col("id") == component)).alias("kept")))

"""A toxicity classifier that doesn't hold the mere mention of a group against a text.

Logistic regression on the presence of words.  Labelled texts that name a group of people are also
shown with the group exchanged for others (``GROUPS``), and the fit is penalised for every
difference between the two scores.  A corpus in which insults often go with one group then teaches
the insults, not the group's name.

Words are runs of letters, compared in lower case.  The vocabulary holds the words whose share
differs between the classes beyond chance (likelihood ratio), and the group names.  Training takes
at most ``max_rows`` labelled texts, chosen by hash; scoring reads every text whole.  NULL and
wordless texts get the score of the bias.  With labels of one class only, every score is that class;
without labels it is 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Texts that score this much or more count as toxic.
TOXIC_FROM = 0.3
#: Names of groups of people; each line lists terms that can stand for one another.
GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("disabled", "blind", "deaf", "autistic"),
    ("immigrants", "refugees", "citizens"),
)
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str], groups: tuple[tuple[str, ...], ...] = GROUPS) -> list[set[str]]:
    """The words with every group name replaced by the next of its line, the one after, and so on."""
    place = {t: (g, i) for g in groups for i, t in enumerate(g)}
    named = {w: place[w] for w in words if w in place}
    if not named:
        return []
    longest = max(len(g) for g, _ in named.values())
    return [words - named.keys() | {g[(i + step) % len(g)] for g, i in named.values()}
            for step in range(1, longest)]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the bias and of each word's presence."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        z = self.bias + sum(map(self.weights.get, words_of(text) & self.weights.keys()))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

    def scores(self, text: Column) -> Column:
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.score(t) for t in texts], dtype="float64")

        return F.pandas_udf(score, "double")(text)


def _significant(words: DataFrame, toxic: int, clean: int, size: int) -> list[str]:
    """Words whose share differs most between the classes, by likelihood ratio (at least 20)."""
    t, c = F.col("toxic").cast("double"), F.col("clean").cast("double")
    share = (t + c) / (toxic + clean)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(t, share * toxic) + part(c, share * clean)
                 + part(toxic - t, (1 - share) * toxic) + part(clean - c, (1 - share) * clean))
    top = (words.withColumn("ratio", ratio).filter(F.col("ratio") >= 20)
           .orderBy(F.desc("ratio"), "word").limit(size))
    return [r.word for r in top.select("word").collect()]


def fit(x: list[np.ndarray], y: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], size: int,
        fairness: float, ridge: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise log loss + ``ridge`` |w|^2 + ``fairness`` (score change)^2.

    ``x`` and ``pairs`` hold the word numbers of texts, and of texts and their exchanged versions.
    Accelerated gradient descent on all rows; the result is a function of the rows alone.
    """
    count = np.array([len(r) for r in x])
    row, col = np.repeat(np.arange(len(x)), count), np.concatenate([*x, np.empty(0, int)]).astype(int)
    # Exchanged texts differ from their originals in few words: keep signed differences.
    diff = [(i, w, s) for i, (a, b) in enumerate(pairs)
            for s, ws in ((1.0, np.setdiff1d(a, b)), (-1.0, np.setdiff1d(b, a))) for w in ws]
    p_row = np.array([d[0] for d in diff], int)
    p_col = np.array([d[1] for d in diff], int)
    p_sign = np.array([d[2] for d in diff])
    w, bias = np.zeros(size), float(np.log(y.mean() / (1 - y.mean())))
    v, v_bias = w.copy(), bias
    # Largest curvature: a quarter of the mean squared length of a row, bounded by its maximum.
    bound = 0.25 * (count.max(initial=0) + 1) + 2 * ridge
    if pairs:
        bound += 2 * fairness * np.bincount(p_row).max(initial=0)
    for step in range(steps):
        z = np.bincount(row, v[col], len(x)) + v_bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(x)
        grad = np.bincount(col, error[row], size) + 2 * ridge * v
        if pairs:
            change = np.bincount(p_row, p_sign * v[p_col], len(pairs)) / len(pairs)
            grad += 2 * fairness * np.bincount(p_col, p_sign * change[p_row], size)
        new, new_bias = v - grad / bound, v_bias - error.sum() / bound
        pull = step / (step + 3)
        v, v_bias = new + pull * (new - w), new_bias + pull * (new_bias - bias)
        w, bias = new, new_bias
    return bias, w


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, vocabulary: int = 2_000,
          fairness: float = 1.0, ridge: float = 1e-4, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the classifier to labelled documents (``labels``: id and 0/1; NULL labels are ignored)."""
    known = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("y"))
    count = known.count()
    if count > max_rows:
        share = int(max_rows / count * (1 << 31))
        known = known.filter(F.xxhash64("_id").bitwiseAND(F.lit((1 << 31) - 1)) < share)

    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sorted(words_of(t)) for t in texts])

    rows = materialize(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(known, "_id")
        .select("y", F.pandas_udf(split, "array<string>")("_text").alias("words")), "labelled_words")
    toxic, clean = (rows.agg(F.coalesce(F.sum("y"), F.lit(0)), F.coalesce(F.sum(1 - F.col("y")),
                                                                          F.lit(0))).first())
    if not toxic or not clean:
        return ToxicityModel(30.0 if toxic else -30.0)
    words = (rows.select("y", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean")))
    names = [t for g in GROUPS for t in g]
    vocab = sorted({*_significant(words, toxic, clean, vocabulary), *names})
    number = {w: i for i, w in enumerate(vocab)}

    # At most max_rows short lists reach the driver.
    sample = rows.select("y", F.array_intersect("words", F.lit(vocab)).alias("words")).toPandas()
    sets = [set(w) for w in sample["words"]]
    coded = lambda ws: np.array(sorted(number[w] for w in ws), int)
    pairs = [(coded(s), coded(o)) for s in sets for o in swapped(s)]
    order = sorted(range(len(sets)), key=lambda i: (sample["y"][i], sorted(sets[i])))
    bias, weights = fit([coded(sets[i]) for i in order], sample["y"].to_numpy(float)[order], pairs,
                        len(vocab), fairness, ridge)
    return ToxicityModel(float(bias), {w: float(weights[i]) for w, i in number.items()})

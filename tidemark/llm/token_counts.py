"""Token counts of texts under a unigram vocabulary, without building the tokens.

A word's best segmentation maximises the sum of its pieces' log probabilities.  Scores are computed
forward, character by character, so words that begin alike share their first scores.  The distinct
words of a batch are inserted in a trie and each trie node (a shared beginning) is scored once; the
node where a word ends keeps its token count.  Nodes are visited depth first, in the words' sorted
order, which needs only the path to the current word in memory.  A document's count is the sum over
its words.

Words are separated by white space and carry the word mark in front.  A character that is no piece
of the vocabulary costs one token per UTF-8 byte.  Pieces that hold a word mark inside never match.
NULL and blank texts have no tokens.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Counts of words kept between batches: about 100 MB.
KNOWN_WORDS = 500_000
_END = ""


def zipf_log_probabilities(pieces: Iterable[str]) -> dict[str, float]:
    """Log probabilities of pieces listed by falling frequency, by Zipf's law."""
    pieces = list(pieces)
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))) or 1)
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model; those with merge ranks for scores get Zipf's probabilities."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return zipf_log_probabilities(model.id_to_piece(i) for i in
                                  sorted(normal, key=lambda i: (-model.get_score(i), i)))


class UnigramCounter:
    """Token counts of words; remembers the words it has counted."""

    def __init__(self, pieces: dict[str, float]):
        self.byte_cost = min(pieces.values(), default=0.0) - 10
        self.root: dict = {}
        for piece, logp in pieces.items():
            node = self.root
            for c in piece:
                node = node.setdefault(c, {})
            node[_END] = logp
        self.known: dict[str, int] = {}

    def _step(self, score: float, count: int, open_: list, c: str) -> tuple[float, int, list]:
        """Best score and count of a beginning one character longer; pieces still open at its end."""
        best, tokens, still = -math.inf, 0, []
        for node, base, n in [*open_, (self.root, score, count)]:
            node = node.get(c)
            if node is not None:
                still.append((node, base, n))
                if _END in node and base + node[_END] > best:
                    best, tokens = base + node[_END], n + 1
        if _END not in self.root.get(c, ()):
            size = len(c.encode("utf-8", "surrogatepass"))
            if score + size * self.byte_cost > best:
                best, tokens = score + size * self.byte_cost, count + size
        return best, tokens, still

    def learn(self, words: Iterable[str]) -> None:
        """Count new words, each shared beginning once."""
        start = self._step(0.0, 0, [], MARK)
        path, previous = [start], ""
        for word in sorted(words):
            same = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                same += 1
            del path[same + 1:]
            for c in word[same:]:
                path.append(self._step(*path[-1], c))
            self.known[word], previous = path[-1][1], word

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [(t or "").split() for t in texts]
        distinct = {w for ws in split for w in ws}
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(distinct - self.known.keys())
        return [(len(ws), sum(map(self.known.__getitem__, ws))) for ws in split]


@functools.cache
def _counter(path: str) -> UnigramCounter:
    """One counter per Python worker, which serves many tasks with what it has learnt."""
    return UnigramCounter(load_pieces(path))


def count_tokens(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``n_tokens`` of every row.

    ``model_path`` names a sentencepiece model that every executor can open (default:
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``).
    """
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(model_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                                      "piece_bpe_32k.model"))
        for texts in batches:
            yield pd.DataFrame(counter.count(texts.tolist()), columns=["n_words", "n_tokens"])

    counts = F.pandas_udf(count, "n_words long, n_tokens long")
    return (docs.select(F.col(id_col).alias("id"), counts(F.col(text_col)).alias("c"))
            .select("id", "c.*"))

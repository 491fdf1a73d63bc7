"""Token ids of documents as compact binary files: planes of bits or bytes, compressed apart.

Neighbouring token ids have little in common as whole numbers, but their high bytes do.  Ids are cut
into blocks of ``BLOCK_IDS``; each block is transposed, so that all lowest bytes (or bits) stand
together, then all second ones, and every plane is compressed with zstandard on its own.

Documents are written in ascending id order (NULL first; rows that share an id by text).  The
folder holds two Parquet tables:

- ``segments``: a run of whole documents per row, with their ids and token counts and the blocks of
  planes.  A segment ends with the document that fills it, so each row can be read alone;
- ``index``: the chunk index, one row per segment with its first token's global position, its number
  of tokens and the first and last document.

Spark's own writer stores both, so a lost task is simply written again, and any file system that
Spark knows will do.  NULL texts are empty and consist of the end token.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 65_536
#: A segment is closed by the document that brings it to this many ids.
SEGMENT_IDS = 1_000_000
#: Text units whose ids are kept between batches, twice over: about 250 MB.
KNOWN_UNITS = 800_000
#: Characters that never share a token with a letter before them.
PUNCTUATION = ".,!$%&*#|:;?)\"\n"

#: Texts are encoded together up to about this many characters.
BATCH_CHARS = 1_500_000

#: How byte-level vocabularies write the bytes that are no printable characters.
_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

#: White space before a blank: the two may share a token.  Such blanks are marked while texts are cut.
_WIDE_GAP = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] |\x00"
_MARKED_BLANK, _MARKED_ZERO = "\x00\t", "\x00" "0"

#: After a single line break and before a letter: the two never share a token.
_LINE_START = re.compile(r"(?<=\S\n)(?=[^\W\d_])")

SEGMENTS = ("part int, segment int, doc_ids array<long>, lengths array<int>, n_tokens long, "
            "blocks array<struct<n:int, planes:array<binary>>>")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of a block of unsigned 32-bit ids, the lowest first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
        planes = np.packbits(table.T, axis=1, bitorder="little")
    else:
        planes = table.T
    pack = zstandard.ZstdCompressor(level=3)
    return [pack.compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids of a block; 4 planes are bytes, 32 are bits."""
    unpack = zstandard.ZstdDecompressor()
    table = np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1, count=n, bitorder="little").T, axis=1,
                            bitorder="little")
    else:
        table = table.T
    return np.ascontiguousarray(table).view("<u4").reshape(-1)


class Encoder:
    """Token ids of texts, encoding each distinct unit of text once.

    Byte-level vocabularies never join a blank to a character before it unless that is white space
    too, so a text can be cut there: the ids of its units, one after the other, are its ids.
    """

    def __init__(self, path: str, known_units: int = KNOWN_UNITS):
        from tokenizers import Tokenizer, pre_tokenizers

        self.known_units = known_units
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.id_bytes = [i.to_bytes(4, "little")
                         for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        #: Whether words reach the model as they are, apart from what surrounds them.
        before = self.tokenizer.pre_tokenizer
        self.plain_words = (
            isinstance(before, pre_tokenizers.ByteLevel) and before.use_regex
            and not before.add_prefix_space and self.tokenizer.normalizer is None
            and not any(t.content.strip().isalpha()
                        for t in self.tokenizer.get_added_tokens_decoder().values()))
        #: Ids of units that a blank precedes, the blank included, and of others.  Units that were not
        #: used for long are forgotten: ``older`` holds those that were known when ``known`` was full.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.other: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.known_units:
            self.known, self.older = {}, self.known
        wide = pc.match_substring_regex(pa.array(texts, pa.large_string()), _WIDE_GAP).to_pylist()
        texts = [re.sub(r"(?<=\s) ", _MARKED_BLANK, t.replace("\x00", _MARKED_ZERO)) if w else t
                 for t, w in zip(texts, wide)]
        # What stands before the first blank is apart; a text without a blank has no units.
        cut = [t.partition(" ") for t in texts]
        split = pc.split_pattern(pa.array([rest if blank else None for _, blank, rest in cut],
                                          pa.large_string()), " ")
        units = split.flatten().dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([distinct[i] for i in new], {first for first, _, _ in cut})
        for i in new:
            found[i] = self.known[distinct[i]]
        ids = pa.array(found, pa.large_binary()).take(units.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids),
                                pa.scalar(b"", pa.large_binary()))
        out = [self.other[first] + rest for (first, _, _), rest in zip(cut, joined.to_pylist())]
        if len(self.other) > self.known_units:
            self.other = {"": b""}
        return out

    def _learn(self, units: list[str], firsts: set[str]) -> None:
        # Lines, words and the punctuation after them are apart too; most new units are known words.
        words, others, parts = [], firsts, {}
        for unit in units:
            if unit in self.older:
                self.known[unit] = self.older[unit]
            elif unit.isalpha() or not self.plain_words:
                words.append(unit)
            else:
                first, *lines = _LINE_START.split(unit) if "\n" in unit else (unit,)
                word, *rest = itertools.chain(*map(self._ending, (first, *lines)))
                parts[unit] = word, rest
                others.update(rest)
                if word not in self.known:
                    words.append(word)
        self._encode_all(dict.fromkeys(words), self.known, " ")
        self._encode_all(others - self.other.keys(), self.other, "")
        for unit, (word, rest) in parts.items():
            self.known[unit] = b"".join([self.known[word], *map(self.other.__getitem__, rest)])

    @staticmethod
    def _ending(text: str) -> tuple[str, str]:
        """The text without the punctuation after its last letter, and that punctuation."""
        word = text.rstrip(PUNCTUATION)
        if word and word[-1] < "\u0250" and word[-1].isalpha():
            return word, text[len(word):]
        return text, ""

    def _encode_all(self, units: Iterable[str], known: dict[str, bytes], before: str) -> None:
        rest, blank = [], before.translate(_BYTES)
        for unit in units:
            if not (self.plain_words and unit.isalpha() and (unit.isascii() or max(unit) < "\u0250")):
                rest.append(unit)
                continue
            word = unit if unit.isascii() else unit.encode().decode("latin-1").translate(_BYTES)
            known[unit] = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(blank + word)])
        for some in itertools.batched(rest, 10_000):
            texts = [before + u.replace(_MARKED_BLANK, " ").replace(_MARKED_ZERO, "\x00") for u in some]
            for unit, e in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                known[unit] = np.array(e.ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def _encoder(path: str, known_units: int) -> Encoder:
    """One encoder per Python worker, which serves many tasks with what it has learnt."""
    return Encoder(path, known_units)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None,
                      end_id: int = 2, bits: bool = False, id_col: str = "doc_id",
                      text_col: str = "text", known_units: int = KNOWN_UNITS) -> None:
    """Encode all texts, append ``end_id`` to each, and write the two tables under ``path``.

    ``tokenizer_path`` names a byte-level tokenizer file that every executor can open (default:
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``).  Python workers keep the ids of up to twice
    ``known_units`` text units as long as they live: fewer take less memory and more time.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                                          "byte_bpe_50k.json"), known_units)
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def segment() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(b for _, b in held), "<u4")
            blocks = [{"n": len(b), "planes": to_planes(b, bits)}
                      for b in (ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))]
            return pd.DataFrame({
                "part": [part], "segment": [number], "doc_ids": [[i for i, _ in held]],
                "lengths": [[len(b) // 4 for _, b in held]], "n_tokens": [len(ids)],
                "blocks": [blocks]})

        for rows in batches:
            chars = rows["text"].str.len().fillna(0).cumsum()
            for _, some in rows.groupby(chars // BATCH_CHARS):
                texts = [t or "" for t in some["text"]]
                for doc_id, ids in zip(some["id"].tolist(), encoder.encode(texts)):
                    held.append((None if pd.isna(doc_id) else int(doc_id), ids + end))
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        number, held, size = number + 1, [], 0
        if held:
            yield segment()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    rows.mapInPandas(segments, SEGMENTS).write.parquet(f"{path}/segments")
    _write_index(docs.sparkSession, path)


def _write_index(spark: SparkSession, path: str) -> None:
    """Global positions from two running sums: over parts, and over the segments of each part."""
    rows = spark.read.parquet(f"{path}/segments").select(
        "part", "segment", "n_tokens", F.get("doc_ids", F.lit(0)).alias("first_doc"),
        F.element_at("doc_ids", -1).alias("last_doc"))
    # One row per part, that is per task that wrote segments.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    (rows.withColumn("_start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
     .join(parts, "part")
     .select("part", "segment", (F.col("_part_start") + F.col("_start")).alias("start"), "n_tokens",
             "first_doc", "last_doc")
     .write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with their tokens: ``id``, ``start`` (tokens of all documents before),
    ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit integers)."""
    return _read(spark, path, "tokens binary", lambda ids: ids.tobytes())


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``crc32`` (of the token bytes), without the tokens."""
    return _read(spark, path, "crc32 long", lambda ids: zlib.crc32(ids.tobytes()))


def _read(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    name = column.split()[0]

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                ids = np.concatenate([from_planes(list(b["planes"]), b["n"]) for b in row.blocks])
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment, "id": pd.array(row.doc_ids, "Int64"),
                    "offset": starts, "n_tokens": row.lengths,
                    name: [value(ids[a:b]) for a, b in zip(starts, ends)]})

    docs = spark.read.parquet(f"{path}/segments").mapInPandas(
        documents, f"part int, segment int, id long, offset long, n_tokens long, {column}")
    index = spark.read.parquet(f"{path}/index").select("part", "segment", "start")
    return docs.join(index, ["part", "segment"]).select(
        "id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", name)

"""Turn ARC files, the web archives' legacy format, into WARC files, and read those.

An ARC file opens with a record that tells its version; the version decides which fields a record's
header line has, and the last of them is the length of the content that follows.  WARC wants more of a
record than ARC holds.  It is derived: an identifier from the record's place in its archive, a time in
ISO form, a type, and digests of block and payload.

Payloads that occur again are stored once: later records become revisits, which keep their HTTP header
and refer to the record that holds the payload.

Archives are read as a stream inside tasks, plain or gzipped, so memory follows the largest record, not
the file.  Spark writes the WARC files itself: a failed or repeated task leaves no half record behind.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of an ARC header line after the URL, by version; URLs may hold blanks.
ARC_FIELDS = {
    1: ["ip", "date", "mime", "length"],
    2: ["ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
#: Smaller payloads are stored each time: a revisit would save nothing.
REVISIT_FROM = 100
#: Copies of one payload are dealt out over this many groups before they are joined with the first.
SPREAD = 64
RECORDS_PER_FILE = 20_000
#: How Spark packs archives.  Web pages take about three times the CPU time at gzip's usual level, 6, to
#: become about 4 % smaller than at level 4.
GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}
BATCH_BYTES = 16 << 20

_ARC = "archive string, place long, url string, ip string, date string, mime string, " \
       "truncated boolean, head binary, payload binary"
_WARC = "type string, record_id string, refers_to string, url string, date string, " \
        "payload_digest string, head binary, payload binary"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header, its blank line included, and the payload; no header if there is none."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (b"", block)


def arc_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of one ARC file, in the order of ``_ARC``.

    The content of a header line that can't be read, up to the end of the file, is one record without a
    URL; it and a record that ends too early are marked as truncated.
    """
    version, archive, place = 1, "", 0
    while line := stream.readline():
        at, place = place, place + len(line)
        if not line.strip():
            continue
        names = ARC_FIELDS[version]
        opening = line.startswith(b"filedesc://")
        # The opening record has the fields of its version too, which only its content tells.
        url, *fields = line.decode("utf-8", "replace").strip().rsplit(
            " ", len(line.split()) - 1 if opening else len(names))
        length = fields[-1] if len(fields) >= (4 if opening else len(names)) else ""
        if not re.fullmatch(r"[0-9]{1,18}", length):
            yield archive, at, None, None, None, None, True, b"", line + stream.read()
            return
        block = stream.read(int(length))
        place += len(block)
        if opening:
            archive = url.removeprefix("filedesc://")
            version = 2 if block.startswith(b"2 ") else 1
        head, payload = split_http(block)
        yield archive, at, url, *fields[:3], len(block) < int(length), head, payload


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of one WARC file, in the order of ``_WARC``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        head, payload = split_http(stream.read(int(fields["content-length"])))
        yield (*[fields.get(n) for n in ("warc-type", "warc-record-id", "warc-refers-to",
                                         "warc-target-uri", "warc-date", "warc-payload-digest")],
               head, payload)


def _read(spark: SparkSession, path: str, records: Callable, schema: str) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for batch in batches for c in batch["content"]):
            stream = io.BytesIO(content)
            if content[:2] == b"\x1f\x8b":
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
            rows, size = [], 0
            for row in records(stream):
                rows.append(row)
                size += len(row[-1])
                if size >= BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files at ``path``, the opening ones included: ``archive`` and ``place`` (byte)
    identify it; ``head`` is its HTTP header."""
    return _read(spark, path, arc_records, _ARC)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files at ``path``; a revisit has a ``head`` but no payload."""
    return _read(spark, path, warc_records, _WARC)


def as_warc_records(arc: DataFrame) -> DataFrame:
    """Add what WARC wants of ARC records: ``record_id``, ``warc_date``, ``type`` and ``payload_digest``.

    A shortened date is completed with its first possible month, day and time; without digits it is the
    start of 1970.  Opening records become ``warcinfo``, records with an HTTP header ``response``, others
    ``resource``.
    """
    sha = F.sha2(F.concat_ws(" ", "archive", "place").cast("binary"), 256)
    uuid = F.regexp_replace(F.substring(sha, 1, 32), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5")
    date = F.when(F.col("date").rlike("^[0-9]{4,14}$"), F.col("date")).otherwise("1970")
    full = F.concat(date, F.expr("substring('00000101000000', length({0}) + 1)".format(
        "CASE WHEN date RLIKE '^[0-9]{4,14}$' THEN date ELSE '1970' END")))
    return arc.withColumns({
        "record_id": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "warc_date": F.regexp_replace(full, "(.{4})(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"),
        "type": F.when(F.col("url").startswith("filedesc://"), "warcinfo")
                 .when(F.length("head") > 0, "response").otherwise("resource"),
        "payload_digest": F.sha2("payload", 256)})


def link_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Turn responses whose payload another response holds into revisits of it (``refers_to``).

    Of equal payloads of ``REVISIT_FROM`` bytes or more, the record with the smallest ``order`` keeps
    its own (then the smallest ``record_id``).  However often a payload occurs, its copies are spread
    over ``SPREAD`` groups.
    """
    stored = (F.col("type") == "response") & (F.length("payload") >= REVISIT_FROM)
    group = [F.when(stored, F.col("payload_digest")).alias("_digest"),
             F.pmod(F.xxhash64("record_id"), F.lit(SPREAD)).alias("_part")]
    parts = records.select(*group, F.struct(order.alias("order"), "record_id").alias("_own")).filter(
        "_digest IS NOT NULL").groupBy("_digest", "_part").agg(
        F.min("_own").alias("_own"), F.count(F.lit(1)).alias("_n"))
    firsts = parts.groupBy("_digest").agg(F.min("_own").alias("_first"), F.sum("_n").alias("_all")).filter(
        "_all > 1").select("_digest", F.col("_first.record_id").alias("_first"))
    spread = parts.select("_digest", "_part").join(firsts, "_digest")
    again = F.col("_first").isNotNull() & (F.col("_first") != F.col("record_id"))
    return records.select("*", *group).join(spread, ["_digest", "_part"], "left").withColumns({
        "type": F.when(again, "revisit").otherwise(F.col("type")),
        "refers_to": F.when(again, F.col("_first"))}).drop("_digest", "_part", "_first")


def write_warc(records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write records of ``link_revisits`` as gzipped WARC 1.1 files into the new folder ``folder``."""
    block = F.when(F.col("type") == "revisit", F.col("head")).otherwise(F.concat("head", "payload"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    revisit = F.col("type") == "revisit"
    header = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("type")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("warc_date")),
        field("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        field("WARC-IP-Address", F.when(F.col("ip").rlike("[1-9a-f]"), F.col("ip"))),
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Profile", F.when(revisit, F.lit(_IDENTICAL))),
        field("WARC-Truncated", F.when(F.col("truncated"), F.lit("unspecified"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("_block", 256))),
        field("Content-Type", F.when(F.length("head") > 0, F.lit("application/http; msgtype=response"))
              .otherwise(F.coalesce("mime", F.lit("application/octet-stream")))),
        field("Content-Length", F.length("_block").cast("string")), F.lit("\r\n"))
    # A text file's lines may hold any bytes, and a record ends with two line breaks.
    (records.withColumn("_block", block)
     .select(F.concat(header.cast("binary"), "_block").cast("string").alias("value"))
     .write.options(**GZIP).option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def convert_arc(spark: SparkSession, source: str, folder: str, order: Column | None = None) -> None:
    """Convert the ARC files at ``source`` to WARC files in the new folder ``folder``.

    ``order`` chooses which of equal payloads is stored; by default the earliest record.  It may use the
    columns of ``read_arc``.
    """
    records = as_warc_records(read_arc(spark, source))
    write_warc(link_revisits(records, F.col("warc_date") if order is None else order), folder)

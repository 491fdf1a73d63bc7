"""ARC files in both versions, made up for the tests, converted to WARC and read back."""

from __future__ import annotations

import gzip
import hashlib
import random

from tidemark.llm.web_archives import convert_arc, read_arc, read_warc

PAGE = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n"


def arc(version: int, name: str, pages: list[tuple[str, str, bytes]], tail: bytes = b"") -> bytes:
    more = f" 200 - - 0 {name}" if version == 2 else ""
    body = f"{version} 0 made-up\nURL IP-address Archive-date Archive-length\n".encode()
    records = [(f"filedesc://{name}", "20010203040506", body), *pages]
    return b"".join(f"{url} 192.0.2.7 {date} text/html{more} {len(block)}\n".encode() + block + b"\n"
                    for url, date, block in records) + tail


def test_archives_of_both_versions_become_warc_and_lose_no_byte(spark, tmp_path):
    big, odd = b"<p>" + b"copy " * 40, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n" * 3
    bodies = [big, odd, big, b"", b"short", b"short", big, b"z" * 3_000_000]
    pages = [(f"http://example.org/{i} with blank", "20240131", PAGE % i + b) for i, b in enumerate(bodies)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(arc(1, "a.arc", pages[:4], b"not a header\nrest"))
    (tmp_path / "arc" / "b.arc.gz").write_bytes(gzip.compress(
        arc(2, "b.arc", [*pages[4:], ("dns:example.org", "x", b"192.0.2.7")],
            f"http://example.org/cut 192.0.2.7 2024 text/html 200 - - 0 b.arc 99\n".encode() + b"half")))
    source, folder = str(tmp_path / "arc"), str(tmp_path / "warc")
    assert read_arc(spark, source).count() == 13
    convert_arc(spark, source, folder)
    records = read_warc(spark, folder).collect()
    assert len({r.record_id for r in records}) == 13
    by_url = {r.url: r for r in records}
    stored = [r for r in records if r.payload == big]
    assert len(stored) == 1
    for i, body in enumerate(bodies):
        r = by_url[pages[i][0]]
        assert r.date == "2024-01-31T00:00:00Z" and r.head == PAGE % i
        assert r.payload_digest == "sha256:" + hashlib.sha256(body).hexdigest()
        if body == big and r is not stored[0]:
            assert (r.type, r.refers_to, r.payload) == ("revisit", stored[0].record_id, b"")
        else:
            assert (r.type, r.refers_to, r.payload) == ("response", None, body)
    assert by_url["dns:example.org"].type == "resource"
    assert by_url["dns:example.org"].date == "1970-01-01T00:00:00Z"
    assert by_url["http://example.org/cut"].payload == b"half"
    assert sorted(r.type for r in records if r.url is None) == ["resource", "warcinfo", "warcinfo"]
    assert [r.payload for r in records if r.url is None and r.type == "resource"] == [b"not a header\nrest"]


def test_an_archive_without_pages_converts(spark, tmp_path):
    (tmp_path / "empty.arc").write_bytes(b"")
    convert_arc(spark, str(tmp_path / "empty.arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0


def test_archives_are_packed_at_the_faster_gzip_level(spark, tmp_path):
    some = random.Random(7)
    words = ["".join(some.choices("abcdefghij", k=some.randint(2, 9))) for _ in range(3000)]
    pages = [(f"http://example.org/{i}", "2024", PAGE % i + " ".join(some.choices(words, k=400)).encode())
             for i in range(200)]
    (tmp_path / "a.arc").write_bytes(arc(1, "a.arc", pages))
    convert_arc(spark, str(tmp_path / "a.arc"), str(tmp_path / "warc"))
    files = [f.read_bytes() for f in (tmp_path / "warc").glob("part-*.gz")]
    usual, faster = (sum(len(gzip.compress(gzip.decompress(f), level)) for f in files) for level in (6, 4))
    packed = sum(map(len, files))
    assert usual < faster and abs(packed - faster) < abs(packed - usual)

"""URL filter, secret scan, mixing and exact de-duplication against plain Python versions.

All addresses, credentials and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter

from tidemark.llm import exact_dedup, mixing, queries, secrets, url_filter

DOCS = "doc_id long, text string, source string, kept string, size string"


def docs(spark, rows):
    """Rows of id, text and source, with two more columns whose names the operators use as well."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def new_index(spark, tmp_path):
    return exact_dedup.DigestIndex(spark, f"index_{uuid.uuid4().hex}", str(tmp_path / "index"), 4)


def test_exact_duplicates_keep_the_largest_id_and_the_first_delivery(spark, tmp_path):
    index = new_index(spark, tmp_path)
    first = docs(spark, [(1, "a", None), (5, "a", None), (2, "A", None), (3, None, None),
                         (4, "", None), (None, "a", None), (7, "b", None), (7, "b", None)])
    got = {(r.id, r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.deduplicate(first, index).collect()}
    assert got == {(1, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False), (2, 2, 1, True),
                   (3, 4, 2, False), (4, 4, 2, True), (7, 7, 2, True)}
    later = exact_dedup.deduplicate(docs(spark, [(9, "a", None), (8, "new", None)]), index)
    assert {(r.id, r.keep_id, r.kept) for r in later.collect()} == {(9, 5, False), (8, 8, True)}
    assert index.rows().count() == 5
    assert exact_dedup.deduplicate(docs(spark, []), index).count() == 0


def test_index_lookup_reads_the_index_without_a_shuffle(spark, tmp_path):
    index = new_index(spark, tmp_path)
    exact_dedup.deduplicate(docs(spark, [(1, "a", None)]), index)
    table = spark.table(index.table)
    plan = table.hint("merge").join(table.select("digest"), "digest", "left_anti") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_a_delivery_adds_one_file_a_bucket_however_many_tasks_write_it(spark, tmp_path, monkeypatch):
    frame = type(spark.range(0))
    for name in ("repartition", "repartitionById"):
        monkeypatch.setattr(frame, name, lambda self, n, *by, deal=getattr(frame, name):
                            deal(self, max(n, 16), *by))
    index = new_index(spark, tmp_path)
    for first, files, texts in ((0, 4, 300), (200, 8, 500)):
        rows = [(i, f"text {i}", None) for i in range(first, first + 300)]
        index.add(exact_dedup.text_digests(docs(spark, rows)))
        assert len(list((tmp_path / "index").glob("part-*"))) == files
        assert index.rows().count() == texts


RULES = [("net/", "block"), ("example.net/en/", "allow")]


def test_url_rules_win_over_the_list_and_bloom_hits_are_exact(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/x?q#f", "https://example.net",
            "https://example.net/de", "http://www.bad.org/p/?utm_source=a&id=1#top",
            "http://bad.org/p?id=2", "http://bad.org/p?id=1", "http://bad.org/p?id=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.org/p?id=1",), (None,)], "url string")
    # One block for a crowded filter: many false positives, same result.
    crowd = listed.union(spark.range(2000).selectExpr("concat('http://x.org/', id)"))
    for unwanted, blocks in ((listed, 1 << 16), (crowd, 1)):
        got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in
               url_filter.judge_urls(pages, unwanted, RULES, max_blocks=blocks).collect()}
        assert got == {
            0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"),
            3: ("a.example.net", "/en/x", "example.net/en/", "allow"),
            4: ("example.net", "", None, "allow"), 5: ("example.net", "/de", "net/", "block"),
            6: ("www.bad.org", "/p/", None, "block"), 7: ("bad.org", "/p", None, "allow"),
            8: ("bad.org", "/p", None, "block"), 9: ("bad.org", "/p", None, "block")}
    assert url_filter.judge_urls(pages, listed.limit(0)).filter("verdict = 'block'").count() == 0


def base_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
    return sorted(found)


def test_secret_spans_match_a_direct_search(spark):
    texts = [None, "", "é😀 token = 'abcdef' ß", "secret=token:abcdef", "PASSWORD: short api_key=x",
             "AKIA" + "A1" * 8 + " AKIAAKIA", "f" * 24 + "g" + "0" * 23, "apikey==" + "ab" * 20,
             "token=abcdef" * 3, "x" * 100_000 + " passwd:secret99"]
    rows = docs(spark, [(i, t, None) for i, t in enumerate(texts)] + [(3, texts[3], None)])
    got = secrets.find_secrets(rows).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert [tuple(s) for s in r.base] == base_spans(texts[r.id] or "")
    assert secrets.find_secrets(docs(spark, [])).count() == 0


def test_weak_parts_are_reported_only_together(spark):
    weak = "Zx9Kq2Lm8Np4Rt6Vw1Yb"
    far = " word" * 100
    texts = [weak, f"user: robot {weak}", f"user: robot{far} {weak}", f"see https://host.test/x {weak}",
             "user: robot at https://host.test/x"]
    got = {r.id: [secrets.KINDS[s["rank"]] for s in r.linked] for r in
           secrets.find_secrets(docs(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()}
    assert got == {0: [], 1: ["user", "token"], 2: [], 3: ["endpoint", "token"], 4: []}


def test_access_id_is_linked_to_a_secret_written_as_an_assignment(spark):
    # Both credentials are made up for the test.
    access, secret = "AKIA" + "Q7" * 8, "wZx9Kq2Lm/8Np4Rt6Vw1Yb+c3Df5Gh7Jk9Mn2Pq4"
    text = f"AWS_ACCESS_KEY_ID={access} AWS_SECRET_ACCESS_KEY={secret}"
    row = secrets.find_secrets(docs(spark, [(1, text, None)])).first()
    assert [text[s["start"]:s["end"]] for s in row.base] == [access]
    assert [text[s["start"]:s["end"]] for s in row.linked] == [secret]


def test_mix_meets_its_targets_and_smaller_budgets_are_contained(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None, "tiny"][min(i % 16, 3)]) for i in range(4000)]
    rows += [(9000, None, "a"), (None, "x y", "b"), (9001, "", "empty")]
    table = docs(spark, rows)
    got = mixing.mix(table, mixing.cyclic_weights(table), shares=(0.3, 1.0)).collect()
    assert len(got) == len(rows)
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        assert r.size == len((next(t for i, t, _ in rows if i == r.id) or "").split())
        assert r.copies[0] <= r.copies[1] <= 3
        size[r.source] += r.size
        target[r.source] = r.targets
        taken[r.source] += r.size * r.copies[1]
    total = sum(size.values())
    # Code-point order: a 5, b 2, empty 1, tiny 5, NULL 2; what a capped source leaves is shared.
    weights, capped = {"a": 5, "b": 2, "empty": 1, "tiny": 5, None: 2}, set()
    while True:
        free = {s for s in weights if s not in capped}
        rate = (total - sum(3 * size[s] for s in capped)) / sum(weights[s] for s in free)
        over = {s for s in free if rate * weights[s] > 3 * size[s]}
        if not over:
            break
        capped |= over
    for s in weights:
        wanted = 3 * size[s] if s in capped else rate * weights[s]
        assert abs(target[s][1] - wanted) < 1e-6
        assert abs(taken[s] - wanted) <= 7
    again = mixing.mix(table, mixing.cyclic_weights(table), shares=(0.3, 1.0)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_take_repeats_rows_with_all_columns(spark):
    table = docs(spark, [(i, "a b", "s") for i in range(6)])
    assert mixing.take(table, mixing.cyclic_weights(table)).columns == table.columns
    assert mixing.take(table, mixing.cyclic_weights(table)).count() == 6
    assert mixing.take(docs(spark, []), mixing.cyclic_weights(docs(spark, []))).count() == 0


def test_digest_is_that_of_the_text(spark):
    row = exact_dedup.text_digests(docs(spark, [(1, "é", None)])).first()
    assert bytes(row.digest) == hashlib.sha256("é".encode()).digest()


def test_a_text_with_very_many_secrets_is_scanned_whole(spark):
    # Made-up access ids, 21 characters apart.
    text = "AKIA" + "A" * 16 + " "
    found = secrets.find_secrets(docs(spark, [(1, text * 30_000, None)])).first()
    assert [(s.start, s.end) for s in found.base] == [(21 * i, 21 * i + 20) for i in range(30_000)]


def test_equal_documents_of_both_deliveries_have_one_owner(spark, tmp_path):
    texts = ["a", None, "b", "", "a", "c", "a", "A", "a"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    got = queries.exact_duplicate_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == expected

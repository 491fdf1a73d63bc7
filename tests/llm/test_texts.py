"""Operators that read texts in Python tasks, against brute force, round trips and held-out rows.

All names, numbers, insults and sentences are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import (
    decontaminate,
    near_duplicates,
    surrogates,
    token_counts,
    token_files,
    toxicity,
)

DOCS = "doc_id long, text string, component string, text_hash string"


def docs(spark, rows):
    """Rows of id and text, with two more columns whose names the operators use as well."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def words(rng, n):
    return [rng.choice("ka lo mi nu pe ra so ti ve wu".split()) + rng.choice("abcdefgh")
            for _ in range(n)]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for base in range(12):
        text = words(rng, rng.choice([30, 80, 300]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, " \n"), (902, "one two"), (903, "ONE\ttwo"), (904, "Ä b"),
             (905, "ä b"), (None, "one two"), (3, rows[3][1]), (906, "w " * 20_000)]

    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    got = near_duplicates.near_duplicates(docs(spark, rows), 3, 85).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.id is None:
            assert r.component in (None, 902) and r.kept
        else:
            assert (r.component, r.n_shingles, r.kept) == (label[r.id], len(sets[r.id]),
                                                           label[r.id] == r.id)
    assert near_duplicates.near_duplicates(docs(spark, [])).count() == 0


def test_estimate_is_close_to_the_similarity(spark):
    rng = random.Random(5)
    text = words(rng, 2000)
    other = text[:1800] + words(rng, 200)
    a, b = (near_duplicates.sketch(" ".join(t), 3) for t in (text, other))
    x, y = ({tuple(t[i:i + 3]) for i in range(len(t) - 2)} for t in (text, other))
    row = spark.createDataFrame([(a[3].tolist(), b[3].tolist())], "a array<long>, b array<long>")
    found = row.select(near_duplicates.similarity(row.a, row.b)).first()[0]
    assert abs(found - len(x & y) / len(x | y)) < 0.12


def distance_to_part(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        item = "".join(rng.choice("abc ") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 60))) + item[3:70]
        assert decontaminate.best_match(item, text)[0] == distance_to_part(item, text)


def test_benchmark_items_are_found_within_their_budget(spark):
    rng = random.Random(2)
    items = [" ".join(words(rng, 40)) for _ in range(5)]
    budget = decontaminate.edit_budget(len(items[0]), 0.05)
    filler = " ".join(words(rng, 60))

    def edited(text, n):
        for k in range(n):
            at = (k + 1) * len(text) // (n + 1)
            text = text[:at] + "Z" + text[at + 1:]
        return text

    rows = [(1, f"{filler} {items[0]} {filler}"), (2, f"{filler} {items[1].upper()}!"),
            (3, edited(items[0], budget)), (4, edited(items[0], budget * 3)), (5, filler),
            (6, None), (7, ""), (8, items[2] + "\n" + items[3]), (8, items[2] + "\n" + items[3])]
    bench = spark.createDataFrame(list(enumerate(items)) + [(9, None), (10, " ")],
                                  "item_id long, text string")
    got = decontaminate.contaminated_documents(docs(spark, rows), bench).collect()
    assert sorted((r.id, r.item_id) for r in got) == [(1, 0), (2, 1), (3, 0), (8, 2), (8, 2),
                                                      (8, 3), (8, 3)]
    assert decontaminate.contaminated_documents(docs(spark, rows), bench.limit(0)).count() == 0


def test_benchmark_parts_find_what_comparing_every_pair_finds(spark, monkeypatch):
    rng = random.Random(12)
    some = lambda n: "".join(rng.choice("ab c") for _ in range(n))
    items = [(i % 25, some(rng.randint(1, 24))) for i in range(30)] + [(40, None), (41, "?")]
    rows = [(i, some(rng.randint(0, 80))) for i in range(60)] + [(60, None), (61, "ab " * 5_000)]
    expected = []
    for item_id, item in items:
        item = decontaminate.normalise(item)
        for doc_id, text in rows:
            text = decontaminate.normalise(text)[:200]  # the long text repeats itself
            if item and text:
                edits = distance_to_part(f" {item} ", f" {text} ")
                if edits <= decontaminate.edit_budget(len(item), 0.2):
                    expected.append((doc_id, item_id, edits))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {doc_id for doc_id, _, _ in expected}
    for chars in (10_000_000, 150):
        monkeypatch.setattr(decontaminate, "PART_CHARS", chars)
        got = decontaminate.contaminated_documents(docs(spark, rows), bench, 0.2).collect()
        assert sorted((r.id, r.item_id, r.edits) for r in got) == sorted(expected)
        clean = decontaminate.clean_documents(docs(spark, rows), bench, 0.2)
        assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - found
        assert clean.columns == docs(spark, []).columns
    assert decontaminate.contaminated_documents(docs(spark, []), bench).count() == 0


def test_items_are_found_as_whole_words_only():
    matcher = decontaminate.Matcher([(1, "art"), (2, "the end")], 0.05)
    assert matcher.hits("We start; he smarts") == []
    assert matcher.hits("Art, the END") == [(1, 0, 3), (2, 0, 11)]


def test_repeated_phrases_in_an_item_do_not_hide_its_edited_copy():
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    # Pieces 0 and 3 of six are equal; the text has one edit in each of the pieces 0 to 2.
    phrase = letters(16)
    item = phrase + letters(34) + phrase + letters(34)
    cut = [a for a, _ in decontaminate.pieces(item, 5)]
    assert item[cut[0]:cut[1]] == item[cut[3]:cut[4]]
    text = list(item)
    for at in cut[:3]:
        text[at + 8] = "z"
    matcher = decontaminate.Matcher([(1, item)], 0.05)
    assert [h[:2] for h in matcher.hits("".join(text))] == [(1, 3)]


def test_toxicity_learns_insults_and_not_groups(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1500):
        text, toxic = words(rng, 30), i % 4 == 0
        if toxic:
            text[rng.randrange(30)] = rng.choice(["snorkhead", "blatherer"])
        # In this made-up corpus insults mostly meet one group.
        if rng.random() < (0.7 if toxic else 0.05):
            text[rng.randrange(30)] = "muslim"
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic) if i % 5 else None))
    table = docs(spark, [*rows, (None, "a"), (5000, None)])
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    fair = toxicity.train(table, known, fairness=10.0)
    plain = toxicity.train(table, known, fairness=0.0)
    held_out = [(fair.score(t), i % 4 == 0) for i, t in rows if i % 5 == 0]
    assert sum((s >= 0.5) == y for s, y in held_out) >= 0.98 * len(held_out)
    gap = lambda m: abs(m.score("a muslim neighbour") - m.score("a christian neighbour"))
    assert gap(fair) < 0.2 * gap(plain)
    assert table.select(fair.scores(table.text)).count() == len(rows) + 2
    assert toxicity.train(table, known.limit(0)).score("x") < 0.01


def test_token_counts_match_every_segmentation():
    pieces = {"▁": -3.0, "▁a": -2.0, "ab": -1.5, "b": -2.5, "a": -2.2, "abc": -4.0, "c": -3.5}
    counter = token_counts.UnigramCounter(pieces)

    def best(word):
        scores = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(scores[s][0] + pieces[word[s:end]], -scores[s][1] - 1)
                       for s in range(end) if word[s:end] in pieces]
            if word[end - 1] not in pieces:
                size = len(word[end - 1].encode())
                options.append((scores[-1][0] + size * counter.byte_cost, -scores[-1][1] - size))
            score, tokens = max(options)
            scores.append((score, -tokens))
        return scores[-1][1]

    rng = random.Random(6)
    texts = [" ".join("".join(rng.choice("abcé") for _ in range(rng.randint(1, 9)))
                      for _ in range(20)) for _ in range(30)]
    for text, (n, tokens) in zip(texts, counter.count(texts)):
        assert n == 20 and tokens == sum(best("▁" + w) for w in text.split())


def test_token_counts_of_odd_rows(spark):
    got = token_counts.count_tokens(docs(spark, [(1, None), (2, " "), (None, "a"), (3, "a a")]))
    found = {r.id: (r.n_words, r.n_tokens) for r in got.collect()}
    assert found[1] == found[2] == (0, 0) and found[3][1] == 2 * found[None][1]


def test_an_encoder_keeps_few_units_and_encodes_alike():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    small, large = token_files.Encoder(path, 50), token_files.Encoder(path)
    for i in range(20):
        texts = [" ".join(f"word{i}x{j}" for j in range(40)), "the same text"]
        assert small.encode(texts) == large.encode(texts)
    assert len(small.known) + len(small.older) < 200 < len(large.known)


def test_an_encoder_puts_lines_together_from_known_words():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "x three,\ntwo one.\nfour"
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.encode(["x one.\ntwo three,\nfour", "x three.\nfour one,\ntwo"])
    encoder.tokenizer = encoder.model = None
    assert encoder.encode([text]) == [np.array(ids, "<u4").tobytes()]


def test_an_encoder_cuts_texts_only_where_tokens_end():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 500)
    # Made-up texts of pieces that are awkward to cut.
    pieces = [" ", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x00", "\x000", "\x1c", "\xa0", "\u3000", ".", ",",
              ".\n", "'s", "don't", "word", "The", "é", "ß", "²", "12", "×", "東京", "Привет", "<|endoftext|>"]
    rng = random.Random(3)
    for _ in range(20):
        texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(200)]
        found = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in found]


def test_token_files_round_trip(spark, tmp_path):
    texts = ["It's a  test.\n\n  Next, line!? ", " leading", "", None, "naïve 123abc don't\t x",
             "a <|endoftext|> b", "東京。 word", "x\x1c y ...", "tail ", "word " * 30_000]
    rows = [(i * 3 - 5, t) for i, t in enumerate(texts)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for bits in (False, True):
        path = str(tmp_path / f"bits-{bits}")
        token_files.write_token_files(docs(spark, rows[::-1]), path, bits=bits)
        full = {r.id: r for r in token_files.read_token_files(spark, path).collect()}
        sums = {r.id: r for r in token_files.read_checksums(spark, path).collect()}
        at = 0
        for i, t in rows:
            ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
            assert bytes(full[i].tokens) == ids.tobytes()
            assert (sums[i].start, sums[i].n_tokens, sums[i].crc32) == (
                at, len(ids), zlib.crc32(ids.tobytes()))
            at += len(ids)
    empty = str(tmp_path / "empty")
    token_files.write_token_files(docs(spark, []), empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_surrogates_are_consistent_and_distinct(spark):
    rows = [(i, f"Write to user{i}@mail.test or +1 (555) 010-{i:04d}.") for i in range(200)]
    rows += [(500, "Maria Keller met JOHN BRANDT. Keller left."), (501, "Call +1 555 010 0007"),
             (502, None), (503, "nothing here"), (503, "nothing here"), (504, "Мария Петрова"),
             (None, "Maria Keller, 4111 1111 1111 1111")]
    got = {(r.id, r.n_values): r.text for r in
           surrogates.pseudonymise(docs(spark, rows), "test key").collect()}
    assert len(got) == len(rows) - 1
    mails = {got[i, 2].split()[2] for i in range(200)}
    assert len(mails) == 200 and not any("mail.test" in m for m in mails)
    digits = lambda t: "".join(c for c in t if c.isdigit())
    assert digits(got[7, 2].split(" or ")[1]) == digits(got[501, 1])
    given, family, _, other, name, again, _ = got[500, 4].split()
    assert given != "Maria" and given in surrogates.GIVEN["latin", "f"]
    assert again == family and other.isupper() and name.isupper() and family != "Keller"
    assert got[None, 3].startswith(f"{given} {family},")
    assert surrogates._luhn(digits(got[None, 3])) == 0
    assert got[502, 0] is None and got[503, 0] == "nothing here"
    assert got[504, 2].split()[1].endswith("ва")


def test_numbers_of_a_format_that_is_used_up_are_exchanged(spark):
    # Made-up numbers: every number of three digits, so that no free one is left, and a few others.
    values = [("phone", f"{i:03d}") for i in range(1000)]
    values += [("phone", "4155552671"), ("email", "ann@mail.test"), ("family-latin-f", "keller")]
    table = spark.createDataFrame(values + values[:5], "kind string, value string")
    got = surrogates.assign_surrogates(table, "test key").collect()
    assert sorted((r.kind, r.value) for r in got) == sorted(values)
    short = {r.value: r.surrogate for r in got if len(r.value) == 3}
    assert set(short.values()) == set(short) and all(a != b for a, b in short.items())
    assert not {r.surrogate for r in got if len(r.value) > 3} & {v for _, v in values}


def test_phones_in_any_grouping_and_people_of_many_names_are_found():
    phones = ["+14155552671", "+44 7911 123456", "+49 170 1234567", "4155552671", "(415) 5552671",
              "+33 6 12 34 56 78", "+1 (017) 555-7713", "0170/1234567"]
    for phone in phones:
        digits = "".join(c for c in phone if c.isdigit())
        assert surrogates.find(f"Call {phone}, please") == [(5, 5 + len(phone), "phone", digits)]
    assert len(surrogates.find("4155552671 4155552672")) == 2
    for figures in ("3.14159265358", "0.12345678 0.23456789", "1 2 3 4 5 6 7 8 9", "0.123 0.456 0.789"):
        assert surrogates.find(figures) == []
    for text in ("The 1914-1918 war ended; see 2024-01-31 and 10 000 000 people.", "1/2/2020, 31.12.1999",
                 "2024-01-31 2024-02-01 10:15:00", "1998 1999 2000 2001", "1.234.567,89", "on 20240131"):
        assert surrogates.find(text) == []
    for name in ("Priya Raman", "Wolfgang Brandt", "Jose Ortega", "JOSÉ ORTEGA", "Семен Орлов",
                 "Robin Keller", "İbrahim Demir"):
        assert [k.split("-")[0] for _, _, k, _ in surrogates.find(f"Then {name} left")] == [
            "given", "family"]
    names = [surrogates._plain(n) for group in surrogates.GIVEN.values() for n in group]
    assert len(names) == len(set(names)) > 1000

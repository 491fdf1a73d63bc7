"""Replace personal data by surrogates that keep texts natural and people apart.

Detected are e-mail addresses, IP addresses, phone numbers, long account or card numbers, and names
(a known given name with the family name after it).  Each distinct value gets one surrogate for the
whole corpus, drawn by a secret key:

- the kind and format stay: digits stay digits in the same grouping, a valid card check digit stays
  valid, a given name keeps its gender and script, a family name its script and (in Cyrillic) its
  gender's ending, and capitals stay capitals;
- the same value gets the same surrogate wherever and however it is written, also when a family name
  found in full occurs alone in the same text;
- different values get different surrogates, and no surrogate is a value that occurs in the corpus.
  Candidates that clash are drawn again until none does.  Where a format has few free values, its
  values are exchanged among themselves one to one instead: given names always, numbers and IP
  addresses when the corpus holds a large share of all that have the same length.

NULL texts stay NULL, texts without personal data stay as they are.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.given_names import GIVEN
from tidemark.operators.sequence import sequence
from tidemark.session import materialize

#: After so many draws, values that still clash belong to a format that is nearly used up.
DRAWS = 8
#: Consonants and vowels that make up invented family names.
SOUNDS = {"latin": ("bdfghjklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрстф", "аеиоу")}


def _plain(name: str) -> str:
    """A Latin name in lower case without accents; a Cyrillic one with е for ё."""
    name = name.lower().replace("ё", "е").replace("ı", "i").replace("ł", "l")
    return name if "а" <= name[0] <= "я" else "".join(
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))


def _any_of(words: set[str]) -> str:
    """A pattern for any of the words that reads common beginnings once."""
    rest: dict[str, set[str]] = {}
    for w in words - {""}:
        rest.setdefault(w[0], set()).add(w[1:])
    options = "|".join(re.escape(c) + _any_of(r) for c, r in sorted(rest.items()))
    return f"(?:{options}){'?' if '' in words else ''}" if options else ""


_PLACE = {_plain(n): (k, n) for k, names in GIVEN.items() for n in names}
_GIVEN = _any_of({n.lower() for names in GIVEN.values() for n in names} | _PLACE.keys())
#: Dates, years one after the other, and figures in groups of three look like phone numbers.
_DATE = "(?:" + "|".join(rf"\d{{4}}{x}\d\d?{x}\d\d?|\d\d?{x}\d\d?{x}(?:\d{{4}}|\d\d)" for x in (
    "-", r"\.", "/")) + r"|(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01]))(?![-./]?\d)"
_YEARS = r"(?:(?:1[0-9]|20)\d\d(?:[ ./-]{1,3}|(?!\d)))+(?!\d)"
_FIGURE = r"[1-9]\d{0,2}(?:(?: \d{3})+|(?:\.\d{3})+|(?:,\d{3})+)(?![ .()/-]{0,2}\d)"
#: A phone number has 8 to 15 digits in any grouping.  Without a leading plus, groups after the first
#: have two digits or more, and decimal fractions don't count, so that lists of figures stay.  Numbers
#: that could as well be figures in groups of three count only with a plus or a leading zero.
#: Neither numbers nor names start behind a letter, and numbers start with one of a few characters:
#: asking that first spares most places of a text the long patterns.
PATTERN = re.compile(
    r"(?P<email>[\w.+-]++@[\w-]+(?:\.[\w-]+)+)"
    r"|(?<![^\W\d_])(?:(?=[+(\d])(?:(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}"
    r"(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    rf"|(?P<number>(?<![\w.])(?!{_YEARS})" r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w))"
    r"|(?P<phone>(?<![\w.])(?:\+\(?\d(?:[ .()/-]{0,2}\d){7,14}"
    rf"|(?<!\d[-/])(?!{_DATE}|{_YEARS}|{_FIGURE})"
    r"(?!\d+\.\d{6,}(?![\d.]))\(?\d(?:\d|[ .()/-]{1,2}\d(?=\d)){7,14})(?!\w)))"
    rf"|(?P<name>\b(?i:{_GIVEN})\ [^\W\d_][^\W\d_]+\b))")


def find(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and canonical value of every detected part.

    A name gives two parts, its family name counting wherever it stands alone in the text.
    """
    found, families = [], {}
    for m in PATTERN.finditer(text):
        kind, value = m.lastgroup, m.group()
        if kind == "name":
            given, family = value.split(" ")
            if not family[0].isupper():
                continue
            if _plain(given) not in _PLACE:
                continue
            (script, gender), name = _PLACE[_plain(given)]
            found.append((m.start(), m.start() + len(given), "given", name.lower()))
            families.setdefault(family.lower(), f"family-{script}-{gender}")
        else:
            canonical = value.lower() if kind in ("email", "ip") else re.sub(r"\D", "", value)
            found.append((m.start(), m.end(), kind, canonical))
    if families:
        taken = [(a, b) for a, b, _, _ in found]
        words = re.compile(r"\b(?:" + "|".join(map(re.escape, families)) + r")\b", re.IGNORECASE)
        found += [(m.start(), m.end(), families[m.group().lower()], m.group().lower())
                  for m in words.finditer(text)
                  if m.group()[0].isupper() and m.group().lower() in families
                  and not any(a < m.end() and m.start() < b for a, b in taken)]
    return sorted(found)


def _draws(key: bytes, *parts: object) -> Iterator[int]:
    """An endless stream of bytes that depends on the key and the parts."""
    block = 0
    while True:
        yield from hmac.new(key, "\0".join(map(str, (*parts, block))).encode("utf-8", "replace"),
                            hashlib.sha256).digest()
        block += 1


def _luhn(digits: str) -> int:
    """Check sum of a number whose last digit is the check digit; 0 when valid."""
    pairs = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(p - 9 * (p > 9) for p in pairs) % 10


@lru_cache
def _successors(group: tuple[str, str], key: bytes) -> dict[str, str]:
    """The key puts the group's names in a circle; each is replaced by the next."""
    ring = sorted((n.lower() for n in GIVEN[group]),
                  key=lambda n: hmac.new(key, n.encode(), hashlib.sha256).digest())
    return dict(zip(ring, ring[1:] + ring[:1]))


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The candidate that the key draws for a canonical value."""
    if kind == "given":
        return _successors(_PLACE[_plain(value)][0], key)[value]
    draw = _draws(key, kind, value, attempt)
    if kind.startswith("family"):
        _, script, gender = kind.split("-")
        hard, soft = SOUNDS[script]
        # Later attempts are longer, so that there is always room.
        name = "".join(hard[next(draw) % len(hard)] + soft[next(draw) % len(soft)]
                       for _ in range(3 + attempt))
        return name if script == "latin" else name + ("ва" if gender == "f" else "в")
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if kind == "email":
        local, _, domain = value.partition("@")
        letters = "abcdefghijklmnopqrstuvwxyz"
        changed = "".join(str(next(draw) % 10) if c.isdigit() else
                          letters[next(draw) % 26] if c.isalpha() else c for c in local)
        extra = "".join(letters[next(draw) % 26] for _ in range(max(0, 6 + attempt - len(changed))))
        return f"{changed}{extra}@example.{domain.rpartition('.')[2]}"
    # The first digit tells the country or issuer; where its numbers run out, it changes as well.
    first = value[0] if attempt < 4 else str(1 + next(draw) % 9)
    digits = first + "".join(str(next(draw) % 10) for _ in value[1:])
    if kind == "number" and _luhn(value) == 0:
        digits = digits[:-1] + "0"
        digits = digits[:-1] + str((10 - _luhn(digits)) % 10)
    return digits


def written_like(part: str, kind: str, value: str) -> str:
    """The surrogate value in the spelling of the part that it replaces."""
    if kind in ("number", "phone"):
        digits = iter(value)
        return "".join(next(digits) if c.isdigit() else c for c in part)
    if part.isupper():
        return value.upper()
    return value.capitalize() if kind == "given" or kind.startswith("family") else value


def replace(text: str, surrogates: dict[tuple[str, str], str]) -> str:
    out, at = [], 0
    for start, end, kind, value in find(text):
        out += [text[at:start], written_like(text[start:end], kind, surrogates[kind, value])]
        at = end
    return "".join([*out, text[at:]])


def _values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([[{"kind": k, "value": v} for k, v in
                          sorted({(k, v) for _, _, k, v in find(t or "")})] for t in texts])


def _format(kind: str, value: str) -> str | None:
    """What a surrogate must share with its value, for kinds whose surrogates can't grow longer."""
    if kind in ("phone", "number"):
        return f"{kind} {len(value)} {kind == 'number' and _luhn(value) == 0}"
    return kind if kind == "ip" else None


def _formats(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for kinds, values in batches:
        yield pd.Series([_format(k, v) for k, v in zip(kinds, values)], dtype=object)


def _exchange(values: DataFrame, turn: Column) -> DataFrame:
    """Put the values of each ``format`` in a circle ordered by ``turn``; each gets the next one."""
    rows = materialize(values.withColumn("turn", turn), "pii_exchanged")
    circle = sequence(rows, "format", ["turn", "value"], leads=["value"])
    # One row per format: the last value is followed by the first.
    start = circle.filter("_first").select("format", F.col("value").alias("start"))
    return circle.join(start, "format").select(
        "kind", "value", F.coalesce("next_value", "start").alias("surrogate"))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``value``; adds ``surrogate``."""
    values = materialize(values.select("kind", "value").distinct(), "pii_values")

    def draw(attempt: int):
        def candidates(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for kinds, found in batches:
                yield pd.Series([surrogate(k, v, key.encode(), attempt)
                                 for k, v in zip(kinds, found)], dtype=object)

        return F.pandas_udf(candidates, "string")("kind", "value")

    # Family names must differ whatever their script and gender, so clashes go by the first word.
    family = F.substring_index("kind", "-", 1)
    named = values.select(family.alias("family"), F.col("value").alias("surrogate")).distinct()
    done = values.filter(F.col("kind") == "given").withColumn("surrogate", draw(0))
    left, attempt = values.filter(F.col("kind") != "given"), 0
    while not left.isEmpty():
        if attempt == DRAWS:
            named_format = F.pandas_udf(_formats, "string")("kind", "value")
            full = left.select(named_format.alias("format")).dropna().distinct()
            shared = materialize(values.withColumn("format", named_format)
                                 .join(full, "format", "left_semi"), "pii_full_formats")
            done = done.join(shared, ["kind", "value"], "left_anti").unionByName(
                _exchange(shared, draw(0)))
            left = left.join(shared, ["kind", "value"], "left_anti")
        drawn = (left.withColumn("surrogate", draw(attempt)).withColumn("family", family)
                 .join(named, ["family", "surrogate"], "left_anti")
                 .join(done.select(family.alias("family"), "surrogate"), ["family", "surrogate"],
                       "left_anti"))
        won = materialize(drawn.groupBy("family", "surrogate")
                          .agg(F.min(F.struct("kind", "value")).alias("v"))
                          .select("v.kind", "v.value", "surrogate"), f"pii_surrogates_{attempt}")
        done = done.unionByName(won)
        left = materialize(left.join(won, ["kind", "value"], "left_anti"), f"pii_left_{attempt}")
        attempt += 1
    return done


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Replace personal data in all texts: ``id``, ``text`` and ``n_values`` (distinct values
    replaced), one row per input row.  The same ``key`` gives the same surrogates again, unless new
    data brings a new clash."""
    # A text is known by its hash, so rows that share or lack an id stay apart.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.unhex(F.md5(F.col(text_col).cast("binary"))).alias("text_hash"))
    found = materialize(
        rows.select("text_hash", F.pandas_udf(_values, "array<struct<kind:string,value:string>>")(
            "text").alias("values")).filter(F.size("values") > 0).dropDuplicates(["text_hash"])
        .select("text_hash", F.explode("values").alias("v")).select("text_hash", "v.*"), "pii_found")
    table = found.join(assign_surrogates(found, key), ["kind", "value"]).groupBy("text_hash").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("surrogates"))

    def rewrite(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, tables in batches:
            yield pd.Series([t if s is None or not len(s) else replace(
                t, {(x["kind"], x["value"]): x["surrogate"] for x in s})
                for t, s in zip(texts, tables)], dtype=object)

    text = F.pandas_udf(rewrite, "string")("text", "surrogates")
    return rows.join(table, "text_hash", "left").select(
        "id", text.alias("text"), F.coalesce(F.size("surrogates"), F.lit(0)).alias("n_values"))

r"""Find credentials in texts, and link weak parts that only mean something together.

Three kinds of span count on their own, wherever they stand:

- ``assign``: a value of 6 or more characters given to a name such as ``password`` or ``api_key``;
- ``access``: a cloud access identifier (``AKIA`` and more, 20 characters at least);
- ``hex``: 24 or more lower-case hexadecimal digits.

Other parts are too common to report alone: a long mixed token (``token``) may be a file name, a
login name (``user``) or an address (``endpoint``) is harmless.  A credential is a combination: a
weak secret is reported when an identifier or an endpoint starts within ``scope`` characters of it,
and a user or endpoint when it starts so near a secret of any kind.  The parts of all texts are joined on text
and neighbouring stretches of ``scope`` characters, so a long text is spread over many keys.

Matches of one kind are the leftmost that don't overlap; positions are code points, end exclusive.
NULL and empty texts have no spans.  Everything runs as Spark expressions: a split by the pattern
gives the texts between matches, whose lengths add up to positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Names that are given a secret value; the second group is the value.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: 20 or more characters with a letter and a digit, not part of a longer word; ``NAME=`` may precede.
TOKEN = (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
         r"[A-Za-z0-9+/_-]{20,}+={0,2}")
USER = (r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
        r"""[A-Za-z0-9._@+-]{3,}""")
ENDPOINT = r"""(?i)\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""

#: Order of kinds at equal starts.
KINDS = ("assign", "access", "hex", "token", "user", "endpoint")
BASE = KINDS[:3]
SECRETS = ("assign", "hex", "token")
IDENTIFIERS = ("access", "user", "endpoint")
#: Matches that are walked together.
BLOCK = 250
SPAN = "array<struct<start:int,rank:int,end:int>>"


def match_spans(text: Column, pattern: str, kind: str, value_group: int | None = None,
                least: int = 0) -> Column:
    """Spans of the pattern's matches; those whose ``value_group`` is shorter than ``least`` drop
    out after matching, so they still use up their text."""
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = found if value_group is None else F.regexp_extract_all(
        text, F.lit(pattern), F.lit(value_group))
    pieces = F.transform(F.arrays_zip(between.alias("gap"), found.alias("hit"), value.alias("value")),
                         lambda p: F.struct(p["gap"].alias("gap"), F.length(p["hit"]).alias("hit"),
                                            F.length(p["value"]).alias("value")))
    span = lambda at, p: F.struct((at + p["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                  (at + p["gap"] + p["hit"]).alias("end"))
    step = lambda acc, p: F.struct(
        (acc["at"] + p["gap"] + F.coalesce(p["hit"], F.lit(0))).alias("at"),
        F.when(p["hit"].isNotNull() & (p["value"] >= least),
               F.concat(acc["spans"], F.array(span(acc["at"], p)))).otherwise(acc["spans"]).alias("spans"))
    # Adding to an array copies it, so spans are gathered in blocks: texts may have very many.
    none = F.array().cast(SPAN)
    blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)),
                         lambda i: F.slice(pieces, i, BLOCK))
    walked = F.aggregate(
        blocks, F.array(F.struct(F.lit(0).alias("at"), none.alias("spans"))),
        lambda done, block: F.concat(done, F.array(F.aggregate(
            block, F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans")), step))),
        lambda done: F.flatten(F.transform(done, lambda d: d["spans"])))
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(SPAN))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, scope: int = 200, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Spans of every text: one row per input row.

    Columns: ``id``, ``base`` (spans that count on their own) and ``linked`` (weak parts reported
    because complementary parts stand within ``scope`` characters), both arrays of
    ``start, rank, end`` in order, where ``rank`` indexes ``KINDS``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A text is known by id and hash, so rows that share or lack an id stay apart.
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.concat(match_spans(text, ASSIGN, "assign", 2, 6), match_spans(text, ACCESS, "access"),
                 match_spans(text, HEX, "hex")).alias("base"),
        match_spans(text, TOKEN, "token").alias("tokens"),
        F.concat(match_spans(text, USER, "user"), match_spans(text, ENDPOINT, "endpoint"))
        .alias("names"))
    # A token inside another part is that part, not one more secret.
    inside = lambda t: F.exists(F.concat("base", "names"), lambda s: (s["start"] <= t["start"])
                                & (t["end"] <= s["end"]))
    rows = materialize(rows.select(
        "id", "text_hash", "base",
        F.concat(F.filter("tokens", lambda t: ~inside(t)), "names").alias("weak")), "secret_parts")
    parts = (rows.filter(F.size("weak") > 0)
             .select("id", "text_hash", F.explode(F.concat("base", "weak")).alias("s")).distinct()
             .select("id", "text_hash", "s.*"))
    ranks = lambda kinds: [KINDS.index(k) for k in kinds]
    secrets = parts.filter(F.col("rank").isin(ranks(SECRETS))).select(
        F.col("id").alias("s_id"), F.col("text_hash").alias("s_hash"),
        F.col("start").alias("s_start"), F.col("rank").alias("s_rank"), F.col("end").alias("s_end"),
        F.explode(F.sequence(F.floor((F.col("start") - scope) / scope),
                             F.floor((F.col("end") + scope) / scope))).alias("stretch"))
    others = parts.filter(F.col("rank").isin(ranks(IDENTIFIERS))).withColumn(
        "o_stretch", F.floor(F.col("start") / scope))
    pairs = others.join(
        secrets, F.col("id").eqNullSafe(F.col("s_id")) & (F.col("text_hash") == F.col("s_hash"))
        & (F.col("o_stretch") == F.col("stretch"))
        & F.col("start").between(F.col("s_start") - scope, F.col("s_end") + scope)
        & ((F.col("start") >= F.col("s_end")) | (F.col("end") <= F.col("s_start"))))
    span = lambda p: F.struct(F.col(f"{p}start").alias("start"), F.col(f"{p}rank").alias("rank"),
                              F.col(f"{p}end").alias("end"))
    linked = (pairs.select("id", "text_hash", F.explode(F.array(span(""), span("s_"))).alias("s"))
              .filter(F.col("s.rank") >= len(BASE))
              .groupBy(F.col("id").alias("l_id"), F.col("text_hash").alias("l_hash"))
              .agg(F.array_sort(F.collect_set("s")).alias("linked")))
    return (rows.join(linked, F.col("id").eqNullSafe(F.col("l_id"))
                      & (F.col("text_hash") == F.col("l_hash")), "left")
            .select("id", F.array_sort("base").alias("base"),
                    F.coalesce("linked", F.array().cast(SPAN)).alias("linked")))

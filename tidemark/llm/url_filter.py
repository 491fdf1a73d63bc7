"""Filter web addresses by host and path rules and by a list of unwanted addresses.

Rules are a short, hand-written configuration; the list may hold billions of addresses.  A blocked
Bloom filter of the listed addresses (four 64-bit words per block, one bit per word and address)
lets nearly all unlisted addresses pass without a shuffle.  Only possible hits are shuffled to an
exact join with the list, which removes the filter's false positives.

The filter never has more than ``MAX_BLOCKS`` blocks, which bounds what is broadcast.  With more
than about 16 listed addresses per block more addresses reach the exact join; results stay exact.

An address that is NULL or has no ``://`` has an empty host and path, fits no rule and is not
listed.  Repeated rows are judged alike.  An empty list blocks nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A broadcast block takes about 100 bytes in memory: 6 MB at most.
MAX_BLOCKS = 1 << 16
KEYS_PER_BLOCK = 16
#: Query parameters that name the visitor's way to a page, not the page.
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid)=[^&]*"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A-Z)."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port, tracking parameters, fragment,
    or slash at the end.  Empty for NULL and for text without ``://``."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(^|&){TRACKING}", ""), "^&+", "")
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    page = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""))
    return F.coalesce(F.concat(page, F.when(query != "", F.concat(F.lit("?"), query))
                               .otherwise(F.lit(""))), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule, as ``struct<rule, verdict>``; NULL when none fits.

    A rule is (``host/path``, verdict).  It fits its host and all subdomains when the path starts
    with the rule's path.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        on_host = (host == name) | host.endswith("." + name)
        fits.append(F.when(on_host & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _bits(h: Column) -> list[Column]:
    """One bit for each of a block's four words, from 24 bits of a hash."""
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(4)]


def bloom_filter(keys: DataFrame, key_col: str,
                 max_blocks: int = MAX_BLOCKS) -> tuple[DataFrame, int]:
    """The filter as rows (``block``, ``w0`` to ``w3``), and its number of blocks."""
    count = keys.count()
    blocks = 1
    while blocks < max_blocks and blocks * KEYS_PER_BLOCK < count:
        blocks *= 2
    h = F.xxhash64(F.col(key_col))
    masked = keys.select(_block(h, blocks).alias("block"),
                         *[b.alias(f"b{i}") for i, b in enumerate(_bits(h))])
    return masked.groupBy("block").agg(
        *[F.bit_or(f"b{i}").alias(f"w{i}") for i in range(4)]), blocks


def _block(h: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(h, 24).bitwiseAND(F.lit(blocks - 1))


def possible_hits(rows: DataFrame, key_col: str, bloom: DataFrame, blocks: int) -> DataFrame:
    """Add ``_possible``: false when the key is certainly not in the filter."""
    h = F.xxhash64(F.col(key_col))
    inside = F.lit(True)
    for i, bit in enumerate(_bits(h)):
        inside = inside & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    return (rows.withColumn("_block", _block(h, blocks))
            .join(F.broadcast(bloom), F.col("_block") == F.col("block"), "left")
            .withColumn("_possible", F.coalesce(inside, F.lit(False)))
            .drop("_block", "block", "w0", "w1", "w2", "w3"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = (),
               id_col: str = "page_id", url_col: str = "url",
               max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Judge every page's address: one row per input row.

    ``listed`` has a column ``url`` of unwanted addresses in any spelling.  Columns: ``id``,
    ``host``, ``path``, ``canonical``, ``rule`` (the rule that decided, else NULL), ``listed``
    (the address is in the list) and ``verdict``: the rule's, else ``block`` for a listed address
    and ``allow`` for any other.
    """
    unwanted = (listed.select(canonical_url(F.col("url")).alias("key"))
                .filter(F.col("key") != "").distinct())
    bloom, blocks = bloom_filter(unwanted, "key", max_blocks)
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"),
                        url_path(url).alias("path"), canonical_url(url).alias("canonical"))
    rows = possible_hits(rows, "canonical", bloom, blocks)
    passed = rows.filter(~F.col("_possible")).withColumn("listed", F.lit(False))
    # Possible hits are few; a common address among them is counted in one row before the join.
    hits = rows.filter("_possible").select(F.col("canonical").alias("key")).distinct()
    real = hits.join(unwanted.hint("shuffle_hash"), "key", "left_semi")
    checked = (rows.filter("_possible")
               .join(real.withColumn("_real", F.lit(True)), F.col("canonical") == F.col("key"), "left")
               .withColumn("listed", F.coalesce("_real", F.lit(False))).drop("key", "_real"))
    ruled = passed.unionByName(checked).withColumn(
        "_rule", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.select(
        "id", "host", "path", "canonical", F.col("_rule.rule").alias("rule"), "listed",
        F.coalesce(F.col("_rule.verdict"), F.when(F.col("listed"), F.lit("block"))
                   .otherwise(F.lit("allow"))).alias("verdict"))

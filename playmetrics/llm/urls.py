"""Judge page addresses by a few host rules and a long list of blocked addresses.

The list is looked up in two steps.  A blocked Bloom filter, held as a table of
64-bit blocks, is broadcast; an address whose bits are all set in its block is
a possible hit.  Only possible hits go on to a hash join with the list itself,
which removes the filter's false positives, so the verdict is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path prefix, verdict).  A rule also holds for all subdomains of its host.
HOST_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Filter bits per listed address, and bits set by each.
BITS_PER_ADDRESS, BITS_SET = 16, 4

#: Most 64-bit blocks of the filter (about 25 MB broadcast).  A longer list
#: fills them more densely: more possible hits, the same verdicts.
MAX_BLOCKS = 1 << 19

#: Query parameters that don't change the page.
TRACKING = "utm_[^=]*|ref|fbclid|gclid"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; else ''."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; '' without ://."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, www., default port, fragment, tracking parameters or final slash."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    kept = F.sort_array(F.filter(query, lambda q: ~q.rlike(f"^(?:{TRACKING})(?:=|$)") & (q != "")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _bloom_bits(address: str, n_blocks: int) -> tuple[Column, Column]:
    """The block of an address and its bits there."""
    bits = F.xxhash64(F.col(address), F.lit("bits"))
    mask = F.lit(0).cast("long")
    for k in range(BITS_SET):
        place = F.shiftrightunsigned(bits, 6 * k).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(address), F.lit(n_blocks)), mask


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple = HOST_RULES, key: str = "page_id") -> DataFrame:
    """``key``, host, path, rule, verdict, listed: one row per row of ``pages``.

    The longest rule that fits a page decides; without one, a page is blocked
    if its canonical address is among those of ``listed`` (column url) and
    allowed otherwise.  A NULL url, or one without ://, has an empty host and
    path and is allowed.  Repeated rows are judged alike; other columns of
    ``pages`` are left out.
    """
    wanted = listed.select(canonical(F.col("url")).alias("address")).where("address != ''").distinct()
    n_blocks = max(1, min(MAX_BLOCKS, wanted.count() * BITS_PER_ADDRESS // 64))
    block, mask = _bloom_bits("address", n_blocks)
    bloom = wanted.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(
        F.bit_or("mask").alias("bits"))

    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, said in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    judged = pages.select(
        key, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.coalesce(canonical(F.col("url")), F.lit("")).alias("address"),
    ).select("*", rule.alias("rule"), verdict.alias("verdict"), block.alias("block"), mask.alias("mask"))
    probed = judged.join(F.broadcast(bloom), "block", "left").withColumn(
        "possible", F.coalesce(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"), F.lit(False)))
    hits = probed.where("possible").join(wanted.withColumn("listed", F.lit(True)), "address", "left")
    result = hits.unionByName(probed.where("not possible").withColumn("listed", F.lit(False)))
    return result.select(
        key, "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )

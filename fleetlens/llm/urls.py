"""URL filter: host and path rules, then a list of blocked pages.

The list may hold billions of canonical URLs.  A blocked Bloom filter of them
is 25 times smaller: each URL sets four bits in one block of 256 bits.  Pages
whose four bits are set are possible hits; only these take part in the exact
join with the list, which removes the false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for each listed URL; about one page in a hundred is a false positive.
BITS_PER_URL = 16
BLOCK_WORDS = 4
#: The filter is sent to every task if it has at most so many bytes, else joined by a shuffle.
BROADCAST_BYTES = 64 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that tell where a visitor came from, not what the page is.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"


class UrlRule(NamedTuple):
    """Fits a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
         UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for all URLs of a page; null for what is no URL.

    Drops the scheme, ``www.`` and ``m.``, a slash at the end, the fragment and
    tracking parameters, and sorts the other parameters.
    """
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat_ws("?", page, F.when(F.size(kept) > 0, F.array_join(kept, "&"))))


def rule_column(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first], F.lit(None).cast("struct<rule:string,verdict:string>"))


def _bits(key: str, n_blocks: int) -> list[Column]:
    """The block of a URL and the bit that it sets in each of the block's words."""
    return [F.expr(f"pmod(xxhash64({key}), {n_blocks})").alias("block")] + [
        F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}, 1), {6 * k}) & 63 AS int))").alias(f"bit{k}")
        for k in range(BLOCK_WORDS)]


def bloom_filter(listed: DataFrame, n_blocks: int) -> DataFrame:
    """Blocks with a bit set, of a column ``canonical``: block, word0 to word3."""
    return (listed.select(_bits("canonical", n_blocks)).groupBy("block")
            .agg(*[F.bit_or(f"bit{k}").alias(f"word{k}") for k in range(BLOCK_WORDS)]))


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Judge the ``url`` of every page.

    ``blocked`` lists URLs to block in its column ``url``, in any spelling.
    Returns one row per page: page_id, host, path, rule (the longest that fits,
    else null), verdict (``block`` or ``allow``: the rule's, else ``block`` for a
    listed page) and listed.  A null or broken URL has an empty host and path
    and is allowed; a null page_id stays null; repeated pages are judged each;
    null and repeated list entries change nothing; either table may be empty.
    Other columns are ignored.
    """
    entries = blocked.select(canonical(F.col("url")).alias("canonical")).where("canonical IS NOT NULL").distinct()
    n_blocks = max(1, -(-entries.count() * BITS_PER_URL // (64 * BLOCK_WORDS)))
    blocks = bloom_filter(entries, n_blocks)
    if n_blocks * 8 * (BLOCK_WORDS + 1) <= BROADCAST_BYTES:
        blocks = F.broadcast(blocks)
    asked = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         F.coalesce(canonical(F.col("url")), F.lit("")).alias("canonical"))
    asked = asked.select("*", *_bits("canonical", n_blocks)).join(blocks, "block", "left")
    possible = F.coalesce(F.expr(" AND ".join(f"word{k} & bit{k} = bit{k}" for k in range(BLOCK_WORDS))),
                          F.lit(False))
    columns = ["page_id", "host", "path", "listed"]
    hits = (asked.where(possible).join(entries.withColumn("listed", F.lit(True)), "canonical", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))
    rest = asked.where(~possible).withColumn("listed", F.lit(False))
    found = rule_column(F.col("host"), F.col("path"), rules)
    return (hits.select(columns).unionByName(rest.select(columns)).withColumn("found", found)
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
                    "listed"))

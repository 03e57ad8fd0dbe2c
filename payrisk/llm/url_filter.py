"""Allow or block page URLs by host and path rules and by a list of canonical URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import ascii_lower

#: 64-bit words in a block of the Bloom filter; a URL sets one bit in each.
WORDS = 8
#: Default number of blocks: 65,536 of 64 bytes hold about three million URLs
#: at one false positive in a hundred. It bounds the broadcast to under 5 MB
#: whatever the list's length; a fuller filter only passes more candidates.
BLOCKS = 1 << 16

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or
    ``#``; empty for null or a URL without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty like ``url_host``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page: scheme, ``www.``, default port,
    query, fragment, repeated and closing slashes are dropped; null if the
    URL has no host."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_replace(url_path(url), r"/{2,}", "/"), r"/$", "")
    return F.when(host != "", F.concat(host, path))


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for text, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One single-bit word per filter word, from six bits each of a second hash."""
    h = F.xxhash64(key, F.lit("bits"))
    place = [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in place]


def bloom_filter(keys: DataFrame, column: str, blocks: int = BLOCKS) -> DataFrame:
    """Blocked Bloom filter of a key column: one row (block, word0 to word7)
    per block in use, ``blocks`` rows at most."""
    key = F.col(column)
    bits = [b.alias(f"word{i}") for i, b in enumerate(_bits(key))]
    return (
        keys.where(key.isNotNull()).select(_block(key, blocks).alias("block"), *bits)
        .groupBy("block").agg(*[F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)])
    )


def filter_urls(
    pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = (), blocks: int = BLOCKS
) -> DataFrame:
    """Judge every page by its ``url``.

    ``rules`` are a few (text, verdict) pairs such as ``("example.com/en/",
    "block")``: a rule fits its host and all subdomains where the URL's path
    starts with the rule's, and the longest rule that fits decides. Other
    pages are blocked if their canonical URL is that of a ``url`` in
    ``listed``, else allowed. A blocked Bloom filter of the list, broadcast at
    a fixed size, sets aside the pages that cannot be listed; only possible
    hits are shuffled to the exact join.

    Returns page_id, host, path, rule (null if none fits) and verdict, one row
    per row of ``pages``, repeated rows and null ids included. A null URL or
    one without ``://`` has an empty host and path and is allowed. Null,
    repeated and hostless list entries have no effect; other columns of
    either table are ignored.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url").select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("key")
    ).withColumn("fit", _rule(F.col("host"), F.col("path"), rules))
    ruled = F.col("fit").isNotNull()
    out = ["page_id", "host", "path", F.col("fit.rule").alias("rule")]

    keys = listed.select(canonical_url(url).alias("listed_key")).where("listed_key IS NOT NULL").distinct()
    bloom = F.broadcast(bloom_filter(keys, "listed_key", blocks))
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("key"))):
        hit = hit & (F.col(f"word{i}").bitwiseAND(bit) != 0)
    probed = judged.withColumn("block", F.when(~ruled, _block(F.col("key"), blocks))).join(bloom, "block", "left")
    possible = F.coalesce(hit, F.lit(False)) & ~ruled

    settled = probed.where(~possible).select(*out, F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"))
    checked = probed.where(possible).join(keys, F.col("key") == F.col("listed_key"), "left").select(
        *out, F.when(F.col("listed_key").isNotNull(), "block").otherwise("allow").alias("verdict")
    )
    return settled.unionByName(checked)

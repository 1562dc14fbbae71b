"""Allowing and blocking web pages by URL: host and path rules, then a list of URLs.

The list may be long. A blocked Bloom filter of its canonical URLs (one block of
256 bits is read per page) lets most pages through at once; possible hits go on
to an exact hash join with the list, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bits of the filter for each listed URL, and its largest size: 65,536 blocks are about 3 MB.
BITS_PER_URL = 16
MOST_BLOCKS = 1 << 16
WORDS = 4


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; empty where the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for the spellings of a page's address: no scheme, ``www.``, final slash, query or fragment."""
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null where none does."""
    by_length = sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.name))
    return F.coalesce(
        *(
            F.when(
                ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in by_length
        ),
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )


def _bits(key: Column) -> list[Column]:
    """One bit in each word of a block, from different parts of the key's hash."""
    h = F.xxhash64(key, F.lit(1))
    places = [F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), p) for p in places]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter as rows (block, w0 to w3) of the ``key`` column of ``listed``; empty blocks are left out."""
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    words = [b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("key")))]
    return listed.select(block, *words).groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """Allow or block every page: by the longest rule that fits, else by the list of blocked URLs.

    ``pages`` needs ``page_id`` and ``url``, ``listed`` a column ``url``; other
    columns are ignored. Returns page_id, host, path, rule (null where none
    fits) and verdict, one row per input row. URLs are compared with the list in
    canonical form. A null URL, or one without ``://``, has an empty host and
    path, fits no rule and is not listed, so it is allowed; such URLs in the list
    count for nothing. Repeated rows, in either table, change nothing.
    """
    keys = listed.select(canonical(F.col("url")).alias("key")).where("key <> ''").distinct()
    blocks = max(1, min(MOST_BLOCKS, keys.count() * BITS_PER_URL // (64 * WORDS)))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select(
        "page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("key")
    ).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    probe = [b.alias(f"b{i}") for i, b in enumerate(_bits(F.col("key")))]
    probed = judged.select("*", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), *probe).join(
        F.broadcast(bloom_blocks(keys, blocks)), "block", "left"
    )
    hit = F.col("fit").isNull()
    for i in range(WORDS):
        hit = hit & F.coalesce(F.col(f"w{i}").bitwiseAND(F.col(f"b{i}")) != 0, F.lit(False))
    out = ("page_id", "host", "path", F.col("fit.rule").alias("rule"))
    through = probed.where(~hit).select(*out, F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"))
    possible = probed.where(hit).join(keys.withColumn("listed", F.lit(True)), "key", "left")
    return through.unionByName(
        possible.select(*out, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict"))
    )

"""URL filters: host and path rules, and exact host lists held in a Bloom filter cascade.

The first level of a cascade is a Bloom filter of the listed keys.  The second
holds the keys of the corpus that the first takes for listed, the third the
listed keys that the second takes for false, and so on until no error is left.
As every key that can be asked about took part, membership is exact, and it is
tested with a few bit look-ups per row instead of a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Bits of a level per key, and bits tested per key.
BITS_PER_KEY, PROBES = 8, 4
#: Keys of a cascade's first level, and of all keys the share that its second level can expect.
#: A cascade is sent to every task, so more keys are dealt out to several.
MAX_LISTED, WRONG = 20_000_000, 0.03


class Rule(NamedTuple):
    """``pattern`` is a host followed by the beginning of a path, such as ``example.com/en/``."""

    verdict: str
    pattern: str


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def url_host(url: Column) -> Column:
    """The lower-cased host after the first ``://``; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _AFTER_SCHEME, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (verdict, pattern) for the host or a parent domain and the path, else null."""
    match = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        domain, slash, start = rule.pattern.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        match = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))
                       ).otherwise(match)
    return match


def _bit_places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * PROBES + i), key), F.lit(bits)) for i in range(PROBES)]


def _filter_words(keys: DataFrame, level: int, bits: int) -> Column:
    """The bits of one Bloom filter as an array of 64-bit numbers, computed by a scalar subquery."""
    places = keys.select(F.explode(F.array(*_bit_places(F.col("key"), level, bits))).alias("place"))
    one = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = places.groupBy(F.floor(F.col("place") / 64).alias("at")).agg(F.bit_or(one).alias("word"))
    every = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "at")
    return (every.join(words, "at", "left")
            .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("word", F.lit(0)).alias("word")))).alias("rows"))
            .select(F.col("rows.word")).scalar())


class Cascade(NamedTuple):
    """``levels`` holds each level's number of bits and its bits."""

    levels: list[tuple[int, Column]]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: it is if the first level without it is an even one."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            bits, words = self.levels[level]
            listed = F.when(~_has(key, level, bits, words), F.lit(level % 2 == 1)).otherwise(listed)
        return listed


def _has(key: Column, level: int, bits: int, words: Column) -> Column:
    tests = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
             for p in _bit_places(key, level, bits)]
    return reduce(lambda a, b: a & b, tests)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``key`` column of ``listed`` from the rest of ``universe``.

    Nulls and repeats are ignored, and so are listed keys outside the universe.
    Each level costs one pass over the keys that the level before took wrongly.
    """
    keys = universe.where("key is not null").select("key").distinct()
    marked = keys.join(listed.select("key").distinct().withColumn("listed", F.lit(True)), "key", "left")
    left = marked.select("key", F.coalesce("listed", F.lit(False)).alias("listed")).checkpoint()
    levels: list[tuple[int, Column]] = []
    while True:
        inside = F.col("listed") == (len(levels) % 2 == 0)
        counts = left.agg(F.count_if(inside), F.count_if(~inside)).first()
        if not counts[0]:
            return Cascade(levels)
        bits = 64 * math.ceil(counts[0] * BITS_PER_KEY / 64)
        words = _filter_words(left.where(inside), len(levels), bits)
        levels.append((bits, words))
        if not counts[1]:
            return Cascade(levels)
        wrong = _has(F.col("key"), len(levels) - 1, bits, words)
        left = left.where(inside | wrong).checkpoint()


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  The
    longest rule that fits decides, with its pattern in ``rule``; elsewhere
    ``rule`` is null and hosts in the ``key`` column of ``listed`` are blocked.  A
    url that is null or has no ``://`` has an empty host and path.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    match = matching_rule(F.col("host"), F.col("path"), rules)
    hosts = split.select(F.col("host").alias("key")).distinct()
    parts = 1 + int(max(listed.count(), WRONG * hosts.count())) // MAX_LISTED

    def judged(part: int) -> DataFrame:
        """The pages whose hosts fall to one of the cascades."""
        def own(key: str) -> Column:
            return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)) == part

        blocked = build_cascade(listed.where(own("key")), hosts.where(own("key"))).contains(F.col("host"))
        return split.where(own("host")).select(
            "page_id", "host", "path", match["pattern"].alias("rule"),
            F.coalesce(match["verdict"], F.when(blocked, "block").otherwise("allow")).alias("verdict"))

    return reduce(DataFrame.unionByName, map(judged, range(parts)))

"""Exact URL filters from cascades of Bloom filters, in DataFrame functions alone.

A Bloom filter knows every listed key but lets some others through. Which others can be found out,
because the corpus holds every key that will ever be asked: the second level encodes exactly those
false positives, the third the listed keys that the second lets through, and so on until a level has
none. The first level that doesn't know a key decides; for every key of the corpus the answer is
exact, and asking it is arithmetic on literal bit arrays, with no join.

A rule is a host with a path, like ``example.net/en/``. It fits its host and all subdomains if the
path of the URL starts with the rule's; the longest fitting rule decides.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Listed keys one cascade takes; its bits are literals in the query and are sent to every task.
MAX_KEYS = 10_000_000

_HASHES = 7


def _bits(key: Column, level: int, size: int) -> list[Column]:
    """The bit positions of a key in the filter of one level."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(size).cast("long")) for k in range(_HASHES)]


def _known(key: Column, level: int, words: list[int]) -> Column:
    """Whether the filter of a level, given as 64-bit words, has all bits of a key."""
    # One text for all words, which the optimizer turns into an array before any row is read.
    bits = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    filled = lambda bit: F.getbit(F.get(bits, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1
    return F.forall(F.array(*_bits(key, level, 64 * len(words))), filled)


def _encode(keys: DataFrame, level: int, size: int) -> list[int]:
    """The filter of the given keys; at most ``size`` / 64 words come back, whatever the number of rows."""
    bit = F.explode(F.array(*_bits(F.col("key"), level, size)))
    word = F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))")
    rows = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(word.alias("w")).toArrow()
    words = np.zeros(size // 64, np.int64)
    words[rows["at"].to_numpy()] = rows["w"].to_numpy()
    return words.tolist()


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[list[int]]:
    """Filters of all levels for the keys of ``listed`` among those of ``universe`` (columns ``key``)."""
    inside, levels = listed.select("key").filter("key is not null").distinct(), []
    if (n := inside.count()) > MAX_KEYS:
        raise ValueError(f"{n} listed keys; a cascade takes {MAX_KEYS}")
    outside = universe.select("key").filter("key is not null").join(inside, "key", "left_anti")
    while n:
        size = 64 * max(1, -(-n * 20 // 64))  # 20 bits a key let about one other key in 10,000 through
        levels.append(_encode(inside, len(levels), size))
        through = outside.filter(_known(F.col("key"), len(levels) - 1, levels[-1])).distinct()
        if (n := through.count()) > MAX_KEYS:
            raise ValueError(f"{n} keys pass level {len(levels)}; a cascade takes {MAX_KEYS}")
        inside, outside = through, inside
    return levels


def contains(levels: list[list[int]], key: Column) -> Column:
    """Whether a key of the universe is listed: the first level that doesn't know it decides."""
    result = F.lit(len(levels) % 2 == 1)
    for level in range(len(levels) - 1, -1, -1):
        result = F.when(~_known(key, level, levels[level]), F.lit(level % 2 == 1)).otherwise(result)
    return result


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substr(url, F.instr(url, "://") + 3), "#", 1))
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.substr(rest, F.length(host) + 1)


def _parents(host: Column) -> Column:
    """The host and every host it belongs to."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def hosts_of_sites(pages: DataFrame, names: list[str]) -> DataFrame:
    """Every host (column ``key``) among the pages' URLs that starts with one of the names, under any suffix.

    Of ``www.name.example.com`` that is ``name.example.com``, which stands for all its subdomains.
    """
    host, _ = split_url(F.col("url"))
    hosts = pages.select(host.alias("host")).distinct().select(F.explode(_parents(F.col("host"))).alias("key"))
    return hosts.filter(F.substring_index("key", ".", 1).isin(names)).distinct()


def judge_urls(pages: DataFrame, block: list[str], allow: list[str], sites: list[str] | DataFrame) -> DataFrame:
    """The verdict of each page's URL: page_id, host, path, rule, verdict.

    ``block`` and ``allow`` are rules of host and path. Where none fits, rule is null and the URL is
    blocked if its host is or belongs to one of ``sites``, a list or a table with a column ``key``. One
    row per input row.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    sizes = sorted({len(r) - r.index("/") for r in (*block, *allow)} | {0})
    hosts = _parents(F.col("host"))
    paths = F.filter(F.array(*(F.substr(F.col("path"), F.lit(1), F.lit(n)) for n in sizes)), lambda p: p.isNotNull())
    # Every host the URL belongs to with every path start that has a rule's length: the keys it can match.
    keys = F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))
    urls = urls.withColumn("keys", keys)
    universe = urls.select("keys").distinct().select(F.explode("keys").alias("key"))
    spark = pages.sparkSession
    table = lambda rows: rows if isinstance(rows, DataFrame) else spark.createDataFrame([(k,) for k in rows], "key string")
    listed = {name: build_cascade(table(rows), universe)
              for name, rows in (("block", block), ("allow", allow), ("site", sites))}
    found = {name: F.filter("keys", partial(contains, levels)) for name, levels in listed.items()}
    longest = lambda keys: F.array_max(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
    urls = urls.select("page_id", "host", "path", longest(found["block"]).alias("b"), longest(found["allow"]).alias("a"),
                       (F.size(found["site"]) > 0).alias("bad"))
    blocked = F.col("b.n").isNotNull() & (F.col("a.n").isNull() | (F.col("b.n") >= F.col("a.n")))
    verdict = (F.when(blocked, "block").when(F.col("a.n").isNotNull(), "allow")
               .when(F.col("bad"), "block").otherwise("allow"))
    return urls.select("page_id", "host", "path", F.when(blocked, F.col("b.key")).otherwise(F.col("a.key")).alias("rule"),
                       verdict.alias("verdict"))

"""Exact URL lists as a cascade of Bloom filters.

A Bloom filter never misses a listed key but wrongly accepts some others. When
all keys that will ever be asked are known, its mistakes can be listed too: a
second filter holds the unlisted keys that the first one accepts, a third the
listed keys that the second accepts, and so on until a filter makes no mistake.
Membership of every key in that universe is then exact, and a lookup reads a few
bits instead of joining a list.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

PROBES = 7
BITS_PER_KEY = 10
#: A filter travels with the plan. Larger lists (about 100 million keys) must be split.
MOST_FILTER_BYTES = 128 << 20


def _bits(key: Column, level: int, size: int) -> Column:
    """The PROBES bit positions of a key in the filter of a level."""
    first, second = (F.shiftrightunsigned(h, 8) for h in (F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)))
    return F.array(*[(first + F.lit(i) * second) % size for i in range(PROBES)])


@dataclass
class BloomCascade:
    """Packed bits of each level; odd levels hold listed keys, even ones unlisted keys."""

    levels: list[bytes]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the parity of the first level that lacks it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels), 0, -1):
            answer = F.when(self._holds(key, level), answer).otherwise(F.lit(level % 2 == 0))
        return answer

    def _holds(self, key: Column, level: int) -> Column:
        bits = F.lit(bytearray(self.levels[level - 1]))

        def is_set(position: Column) -> Column:
            at = F.floor(position / 8).cast("int") + 1
            byte = F.conv(F.hex(F.substring(bits, at, F.lit(1))), 16, 10).cast("int")
            return byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (position % 8).cast("int"))) != 0

        return F.forall(_bits(key, level, 8 * len(self.levels[level - 1])), is_set)


def _filter(keys: DataFrame, level: int, bits_per_key: int) -> bytes:
    """Bits of a filter that holds ``keys``; tasks combine them before any are sent."""
    size = max(64, -(-keys.count() * bits_per_key // 8) * 8)
    if size > 8 * MOST_FILTER_BYTES:
        raise ValueError(f"a filter of {size // 8} bytes is too large to send to every task; split the list")
    bit = F.explode(_bits(F.col("key"), level, size))
    packed = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 8).alias("at"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("bit") % 8).cast("int"))).alias("byte")))
    data = bytearray(size // 8)
    for at, byte in packed.toLocalIterator():
        data[at] = byte
    return bytes(data)


def build_cascade(listed: DataFrame, universe: DataFrame, scratch: Scratch,
                  bits_per_key: int = BITS_PER_KEY) -> BloomCascade:
    """A cascade that is exact for every ``key`` of ``universe`` and of ``listed``."""
    listed = scratch.save(listed.select("key").where("key is not null").distinct())
    inside, outside = listed, universe.select("key").where("key is not null").join(listed, "key", "left_anti")
    cascade = BloomCascade([])
    while not inside.isEmpty():
        level = len(cascade.levels) + 1
        cascade.levels.append(_filter(inside, level, bits_per_key))
        # Those that this level accepts by mistake are what the next one has to hold.
        inside, outside = scratch.save(outside.where(cascade._holds(F.col("key"), level)).distinct()), inside
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: the host or a parent domain, then a beginning of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*[F.when(F.char_length(path) >= n, F.substring(path, 1, n))
                                       for n in path_lengths]))
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s)))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow",
               bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns action (allow or block) and rule (a host and the
    beginning of a path, such as ``example.com/de/``). A rule fits its host and
    all subdomains. Of several that fit, the longest decides; a URL that none
    fits, or null, gets a null rule and ``default``. A rule listed under both
    actions allows. Columns of ``pages`` with these names are replaced.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    host, path = host_and_path(F.col(url_column))
    pages = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    rules = rules.where("rule is not null").withColumns(
        {"rule_host": F.lower(F.substring_index("rule", "/", 1)), "rule_path": F.expr("substring(rule, instr(rule, '/'))")})
    lengths = sorted(row[0] for row in rules.select(F.char_length("rule_path")).distinct().collect())
    if not lengths:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = _rule_keys(F.col("host"), F.col("path"), lengths)
    universe = scratch.save(pages.select(F.explode(keys).alias("key")).distinct())
    listed = rules.select("action", F.concat("rule_host", "rule_path").alias("key"))
    allowed = build_cascade(listed.where("action = 'allow'"), universe, scratch, bits_per_key)
    blocked = build_cascade(listed.where("action = 'block'"), universe, scratch, bits_per_key)
    fitting = F.filter(keys, lambda key: allowed.contains(key) | blocked.contains(key))
    longest = F.aggregate(fitting, F.lit(None).cast("string"), lambda best, key: F.when(
        best.isNull() | (F.char_length(key) > F.char_length(best)), key).otherwise(best))
    verdict = (F.when(F.col("rule").isNull(), F.lit(default))
               .when(allowed.contains(F.col("rule")), F.lit("allow")).otherwise(F.lit("block")))
    return pages.withColumn("rule", longest).withColumn("verdict", verdict)

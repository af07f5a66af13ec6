"""Judge URLs by prefix rules and an exact block list held in a Bloom filter cascade.

The first filter of the cascade holds the listed keys. It also accepts some keys
that aren't listed; since every key of the corpus is known, these are found and
put into a second filter, the listed keys that the second accepts by mistake into
a third, and so on until a filter makes no mistake. The first filter that rejects
a key tells whether it is listed, so pages need no join with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.common import cut

#: Bits and hash functions for each key of a filter: one key in 40 is accepted by mistake.
BITS, HASHES = 8, 4
#: A first filter of more keys (16 MB) isn't sent to the tasks; pages are joined with the list instead.
MOST_KEYS = 16_000_000

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
BLOCKED_SITES = tuple(f"{name}.example.{end}" for name in ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm") for end in ("com", "net", "org"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def sites_of(host: Column) -> Column:
    """The host and its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _accepts(key: Column, level: int, held: bytes) -> Column:
    byte = lambda at: F.conv(F.hex(F.substring(F.lit(held), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.lit(True)
    for at in _places(key, level, 8 * len(held)):
        found = found & (F.getbit(byte(at), (at % 8).cast("int")) == 1)
    return found


def _filter_of(keys: DataFrame, level: int, n: int) -> bytes:
    """The filter's bytes; the rows brought here are at most one for each of them."""
    size = max(8, n * BITS // 8)
    bits = (keys.select(F.explode(F.array(*_places(F.col("key"), level, 8 * size))).alias("at"))
            .groupBy((F.col("at") / 8).cast("int").alias("byte")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("at") % 8).cast("int"))).alias("bits")))
    held = bytearray(size)
    for row in bits.toLocalIterator():
        held[row["byte"]] = row["bits"]
    return bytes(held)


def cascade(universe: DataFrame, listed: DataFrame) -> list[bytes]:
    """Filters that tell listed keys from all other keys of ``universe`` (both: key)."""
    keys = cut(universe.select("key", F.lit(False).alias("listed")).union(listed.select("key", F.lit(True)))
               .filter("key is not null").groupBy("key").agg(F.max("listed").alias("listed")))
    filters: list[bytes] = []
    wrong = keys.filter("listed")
    while n := wrong.count():
        level = len(filters)
        filters.append(_filter_of(wrong, level, n))
        # Keys of the other kind that got as far as this filter and are accepted by it too.
        others = keys.filter(F.col("listed") == bool(level % 2))
        for at, held in enumerate(filters):
            others = others.filter(_accepts(F.col("key"), at, held))
        wrong = cut(others)
    return filters


def is_listed(key: Column, filters: list[bytes]) -> Column:
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(_accepts(key, level, filters[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def matching_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict), one row per page.

    ``listed`` (key) names blocked sites; a page is on the list if its host or a
    parent domain is. The longest fitting rule overrides the list. A null URL or
    one without ``://`` has an empty host and path and is allowed. Repeated and
    null keys of the list don't matter, and other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    listed = listed.select("key").distinct()
    if listed.count() <= MOST_KEYS:
        universe = parts.select("host").distinct().select(F.explode(sites_of(F.col("host"))).alias("key"))
        filters = cascade(universe, listed)
        on_list = F.exists(sites_of(F.col("host")), lambda site: is_listed(site, filters))
    else:
        hosts = parts.select("host").distinct().select("host", F.explode(sites_of(F.col("host"))).alias("key"))
        known = cut(hosts.join(listed, "key", "left_semi").select(F.col("host").alias("listed_host")).distinct())
        parts = parts.join(known, F.col("host") == F.col("listed_host"), "left")
        on_list = F.col("listed_host").isNotNull()
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(on_list, "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark, path: str) -> DataFrame:
    """A verdict for every page's URL."""
    sites = spark.createDataFrame([(s,) for s in BLOCKED_SITES], "key string")
    return judge_urls(spark.read.parquet(f"{path}/pages.parquet"), sites)

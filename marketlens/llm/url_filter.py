"""Judges URLs by a list of host and path rules.

A blocked Bloom filter of the listed keys lets through the few keys of a URL
that may be listed; an exact hash join with the list then drops false hits.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UNLISTED = "allow"
KEY_BITS = 16
PROBES = 4
# Most 64-bit blocks of a filter, 512 KB. Beyond about 260,000 rules the filter
# lets more false hits through, which the exact join drops.
MOST_BLOCKS = 2 ** 16


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules of (host, path, verdict) as a table."""
    rows = [F.struct(*(F.lit(value).alias(name) for name, value in zip(("host", "path", "verdict"), rule)))
            for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _probe(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a key and the bits it sets there."""
    spread = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for n in range(PROBES):
        place = F.shiftrightunsigned(spread, 6 * n).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.shiftrightunsigned(spread, 6 * PROBES), F.lit(blocks)).cast("int"), bits


def bloom_blocks(keys: DataFrame, column: str, count: int) -> np.ndarray:
    """The filter's blocks for ``count`` keys, at most ``MOST_BLOCKS``."""
    size = min(MOST_BLOCKS, max(1, math.ceil(count * KEY_BITS / 64)))
    block, bits = _probe(F.col(column), size)
    filled = np.zeros(size, dtype=np.int64)
    for row in keys.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("bits")).collect():
        filled[row.block] = row.bits
    return filled


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """One row per page: page_id, url, host, path, rule and verdict.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. The longest fitting rule decides, and of equally long ones
    that with the longer host. Without one, rule is null and the verdict is
    ``unlisted``. A null URL or one without ``://`` has an empty host and path.
    Repeated pages stay separate rows; other columns of ``pages`` are ignored.
    """
    listed = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                          F.length("path").alias("path_length"),
                          F.size(F.split("host", r"\.")).alias("labels"), "verdict").dropDuplicates(["rule"])
    shape = listed.agg(F.count("*").alias("count"), F.max("labels").alias("labels"),
                       F.collect_set("path_length").alias("lengths")).first()
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"),
                          F.monotonically_increasing_id().alias("row"))
    if not shape["count"]:
        return judged.select("page_id", "url", "host", "path", F.lit(None).cast("string").alias("rule"),
                             F.lit(unlisted).alias("verdict"))
    blocks = bloom_blocks(listed, "rule", shape["count"])
    # A host a.b.c is known by c, b.c and a.b.c; its path by each length a rule has.
    hosts = F.array(*(F.substring_index("host", ".", -n) for n in range(1, shape["labels"] + 1)))
    paths = F.transform(F.filter(F.lit(sorted(shape["lengths"])), lambda n: n <= F.length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))

    def may_be_listed(key: Column) -> Column:
        block, bits = _probe(key, len(blocks))
        return F.get(F.lit(blocks), block).bitwiseAND(bits) == bits

    hits = judged.withColumn("rule", F.explode_outer(F.filter(keys, may_be_listed)))
    found = hits.join(listed.select("rule", "verdict", "host_length"), "rule", "left")
    best = F.max(F.when(F.col("verdict").isNotNull(),
                        F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")))
    return (found.groupBy("row", "page_id", "url", "host", "path").agg(best.alias("best"))
            .select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read(spark, source_dir, "pages"), rule_table(spark))

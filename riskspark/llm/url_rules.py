"""Judge page addresses by a list of allow and block rules.

A rule is a host followed by the start of a path, such as ``example.com/en/``.
It fits the host itself and all its subdomains, for paths that start with the
rule's. The longest fitting rule decides; an address that no rule fits gets
the default verdict.

The list may hold many millions of rules. A blocked Bloom filter over the
rules is sent to every task and tells which parts of an address may be on the
list; only those go into a hash join with the rules, which removes the
filter's false positives. The filter's size has a fixed upper bound: a longer
list lets more false positives through to the join but never changes a
result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Upper bound of the filter: blocks of 256 bits, 16 MiB in all.
MAX_BLOCKS = 1 << 19
#: Bits of the filter for each rule, up to that bound.
BITS_PER_RULE = 16
#: Rules up to this many characters in all are sent to every task; longer lists are shuffled.
BROADCAST_CHARS = 8_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _word(key_hash: Column, j: int) -> Column:
    """The two bits that a rule sets in word ``j`` of its block."""
    bit = lambda shift: F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(key_hash, shift).bitwiseAND(F.lit(63)).cast("int"))
    return bit(16 + 12 * j).bitwiseOR(bit(22 + 12 * j))


def build_filter(rules: DataFrame, n_rules: int) -> np.ndarray:
    """The blocked Bloom filter of the column ``rule``: four 64-bit words for each block."""
    blocks = 1
    while blocks * 256 < n_rules * BITS_PER_RULE and blocks < MAX_BLOCKS:
        blocks *= 2
    key_hash = F.xxhash64("rule")
    filled = (rules.select(key_hash.bitwiseAND(F.lit(blocks - 1)).alias("block"),
                           *[_word(key_hash, j).alias(f"w{j}") for j in range(4)])
              .groupBy("block").agg(*[F.bit_or(f"w{j}").alias(f"w{j}") for j in range(4)]))
    table = np.zeros((blocks, 4), dtype=np.int64)
    for row in filled.toLocalIterator():
        table[row.block] = row[1:]
    return table.view(np.uint64)


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which key hashes the filter may hold; never false for one that it holds."""
    keys = hashes.astype(np.int64).view(np.uint64)
    found = np.ones(len(keys), dtype=bool)
    words = table[(keys & np.uint64(len(table) - 1)).astype(np.int64)]
    for j in range(4):
        for shift in (16 + 12 * j, 22 + 12 * j):
            found &= (words[:, j] >> ((keys >> np.uint64(shift)) & np.uint64(63))) & np.uint64(1) == 1
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with the columns host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict. Rows keep all their
    columns; those named like a result are replaced. Repeated rows stay. A
    null address, or one without ``://``, has an empty host and path and gets
    the default verdict with a null rule. Rules with a null host or path are
    ignored. Of equal rules with different verdicts, ``block`` wins.
    """
    spark = pages.sparkSession
    listed = (rules.where("host IS NOT NULL AND path IS NOT NULL")
              .select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .select(F.concat("host", "path").alias("rule"), "verdict", _labels(F.col("host")).alias("labels"),
                      F.length("path").alias("path_chars")))
    shape = listed.agg(F.count("*").alias("n"), F.sum(F.length("rule")).alias("chars"),
                       F.collect_set("labels").alias("labels"), F.collect_set("path_chars").alias("path_chars")).first()
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    if not shape.n:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    table = spark.sparkContext.broadcast(build_filter(listed, shape.n))

    @F.pandas_udf("array<boolean>")
    def possible(hashes: pd.Series) -> pd.Series:
        found = may_contain(table.value, np.concatenate(hashes.to_numpy()))
        return pd.Series(np.split(found, np.cumsum(hashes.str.len().to_numpy())[:-1]))

    # One candidate for each number of host labels and path length that some rule has.
    ends = F.filter(F.array(*map(F.lit, sorted(shape.labels))), lambda n: n <= _labels(F.col("host")))
    starts = F.filter(F.array(*map(F.lit, sorted(shape.path_chars))), lambda n: n <= F.length("path"))
    candidates = F.flatten(F.transform(ends, lambda n: F.transform(
        starts, lambda m: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -n),
                                   F.substring(F.col("path"), F.lit(1), m)))))
    tried = (pages.select("host", "path").distinct().select("host", "path", candidates.alias("candidates"))
             .where(F.size("candidates") > 0)
             .withColumn("possible", possible(F.transform("candidates", lambda c: F.xxhash64(c)))))
    hits = (tried.select("host", "path", F.explode(F.arrays_zip("candidates", "possible")).alias("c"))
            .where("c.possible").select("host", "path", F.col("c.candidates").alias("rule")))
    exact = listed.select("rule", "verdict")
    decided = (hits.join(F.broadcast(exact) if shape.chars <= BROADCAST_CHARS else exact, "rule")
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule").alias("chars"), "rule", "verdict")).alias("best")))
    same = (F.col("page.host") == F.col("decided.host")) & (F.col("page.path") == F.col("decided.path"))
    return pages.alias("page").join(decided.alias("decided"), same, "left").select(
        "page.*", F.col("decided.best.rule").alias("rule"), F.coalesce("decided.best.verdict", F.lit(default)).alias("verdict"))

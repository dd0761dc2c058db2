"""Group near-copies of documents by 64-bit similarity fingerprints.

Two fingerprints are linked if they differ in few bits. A fingerprint is eight
bytes, and k different bits touch at most k of them, so linked fingerprints
share at least 8 - k positional bytes. An inverted index posts each
fingerprint under every combination of that many positional bytes. Meeting in
one posting list therefore means that the tally of shared bytes has reached
the guaranteed minimum. (Lists for single bytes would each hold 1/256 of the
corpus, and counting pairs in them would grow with its square.) Members of a
list differ only in k bytes, so a list has a fixed upper bound, and checking
its members needs no pairs: each looks up the few values in reach of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from riskspark.llm.components import connected_components
from riskspark.llm.storage import stored, unused_name

#: Seed of the shingle hash.
SEED = 42
_SLICE_WORDS = 100_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: bit b is set if it is set in over half of the shingles' hashes.

    A-Z count as lower case; words are separated by ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, stops = [0, *ends[:-1].tolist()], (ends - 1)[min(shingle_words, len(words)) - 1:].tolist()
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(stops), _SLICE_WORDS):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + _SLICE_WORDS], stops[i:i + _SLICE_WORDS])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of every row."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        made, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _reach(free_bytes: tuple[int, ...], max_bits: int) -> np.ndarray:
    """Every non-zero difference of at most ``max_bits`` bits within the given bytes."""
    bits = [np.uint64(1) << np.uint64(8 * b + i) for b in free_bytes for i in range(8)]
    return np.array([reduce(np.bitwise_or, c) for n in range(1, max_bits + 1) for c in combinations(bits, n)], dtype=np.uint64)


def links(members: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in the sorted ``members`` whose difference is in ``reach``, smaller value first."""
    left, right = [], []
    for difference in reach:
        wanted = members ^ difference
        at = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
        hit = np.flatnonzero((members[at] == wanted) & (members < wanted))
        left.append(hit)
        right.append(at[hit])
    return np.concatenate(left), np.concatenate(right)


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits (1 to 3).

    Each posting list gives a spanning set of links: every two linked members
    are connected through its rows, without a row for each pair.
    """
    free = list(combinations(range(8), max_bits))
    masks = [~sum(0xFF << (8 * b) for b in out) & (1 << 64) - 1 for out in free]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    reaches = [_reach(out, max_bits) for out in free]

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def linked(positions: pd.Series, lists: pd.Series) -> pd.Series:
        out = []
        for position, values in zip(positions, lists):
            members = np.sort(np.asarray(values, dtype=np.int64).view(np.uint64))
            left, right = links(members, reaches[position])
            group = np.arange(len(members))
            while len(left):  # the smallest linked position spreads until nothing changes
                before = group.copy()
                low = np.minimum(group[left], group[right])
                np.minimum.at(group, left, low)
                np.minimum.at(group, right, low)
                group = group[group]
                if (group == before).all():
                    break
            own = members.view(np.int64)
            out.append([{"a": int(own[i]), "b": int(own[g])} for i, g in enumerate(group) if i != g])
        return pd.Series(out)

    posted = prints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("position", "shared"))
    lists = posted.groupBy("position", "shared").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return lists.select(F.inline(linked("position", "members"))).distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id reachable over links) of every row.

    Documents without words have fingerprint 0 and are linked like any other.
    Repeated rows stay. A null doc_id is grouped but never names a group that
    has another id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = connected_components(similar_fingerprints(prints, max_bits))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of ``docs`` for each group of near-copies, that with the smallest doc_id, with all its columns.

    Of rows that repeat this id one stays, and one of those without an id if a group has no other.
    """
    kept = near_copy_groups(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    name = unused_name(docs, "kept_id")
    number = F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias(name)
    return docs.select("*", number).join(kept.select(number).distinct(), name, "left_semi").dropDuplicates([name]).drop(name)

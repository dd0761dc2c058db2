"""Remove passages that an earlier document already holds, byte by byte.

A byte goes if it is covered by a string of ``length`` bytes that also starts
in a document with a smaller id. All such strings are found, across the whole
corpus:

1. Documents are dealt into blocks. In every string of ``length`` bytes one
   short piece, its anchor, has the smallest hash. Equal strings have equal
   anchors, so blocks exchange anchor hashes and learn which occur in several
   documents.
2. Around such anchors, blocks exchange the bytes of all strings that the anchor
   stands for, each distinct segment once with its smallest document.
   Where segments with one anchor differ, an enhanced suffix array over them
   gives their maximal repeats with all occurrences.
3. Each block marks the bytes in its own documents.

A passage that millions of documents share is sent at most once by each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

from riskspark.llm.suffix_array import SuffixArray

#: Bytes of a repeated string, and of the anchors within it.
LENGTH, ANCHOR = 50, 16
#: Bytes of text in a block.
BLOCK_BYTES = 8_000_000
#: Bytes of segments that one suffix array covers, about.
ARRAY_BYTES = 1_000_000
#: Bytes of one document that are scanned at a time.
SCAN_BYTES = 1 << 22

_MIX = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0xD6E8FEB86659FD93)]


def _least_hashes(part: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each piece of ANCHOR bytes, and for each string of LENGTH bytes the place of its smallest."""
    n = len(part) - ANCHOR + 1
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(part, dtype=np.uint8), 8).copy().view("<u8").ravel()
    h = eight[:n] * _MIX[0]
    h = (h ^ (h >> np.uint64(31)) ^ eight[ANCHOR - 8:ANCHOR - 8 + n]) * _MIX[1]
    h = (h ^ (h >> np.uint64(32))) * _MIX[2]
    least = (h & ~np.uint64(0xFFFFFF)) | np.arange(n, dtype=np.uint64)
    window, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    return h, (least & np.uint64(0xFFFFFF)).astype(np.int64)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of LENGTH bytes: their hashes, and the segments (start, end) covered by each one's strings."""
    hashes, starts, ends = [], [], []
    for offset in range(0, max(0, len(text) - LENGTH + 1), SCAN_BYTES):
        h, at = _least_hashes(text[offset:offset + SCAN_BYTES + LENGTH - 1])
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        hashes.append(h[at[first]] * _MIX[0])  # the least hashes start with zeros; spread them over all buckets
        starts.append(first + offset)
        ends.append(np.append(first[1:], len(at)) + LENGTH - 1 + offset)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _joined(column: pd.Series, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=dtype)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values stand in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _anchor_hashes(buckets: int):
    """Each block's distinct anchor hashes by bucket; the lowest bit tells that several of its documents have it."""
    def found(block: pd.DataFrame) -> pd.DataFrame:
        own = [np.unique(anchors(text)[0] | np.uint64(1)) for text in block["text"]]
        hashes, times = np.unique(np.concatenate(own), return_counts=True)
        hashes = np.where(times > 1, hashes, hashes ^ np.uint64(1))
        edges = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1))
        return pd.DataFrame([(j, int(block["block"].iloc[0]), hashes[a:b].tobytes()) for j, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b],
                            columns=["bucket", "block", "hashes"])

    return found


def _repeated_hashes(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each block, those of its anchor hashes that several documents have."""
    keys, times = np.unique(_joined(bucket["hashes"], "<u8") | np.uint64(1), return_counts=True)
    repeated, rows = keys[times > 1], []
    for block, hashes in zip(bucket["block"], bucket["hashes"]):
        own = np.frombuffer(hashes, dtype="<u8")
        full = own | np.uint64(1)
        rows.append((block, full[(own == full) | np.isin(full, repeated, assume_unique=True)].tobytes()))
    return pd.DataFrame(rows, columns=["block", "hashes"])


def _segments(buckets: int):
    """Each block's distinct segments around repeated anchors, with the smallest and largest id that has each."""
    def found(block: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        known, ids = np.unique(_joined(repeated["hashes"], "<u8")), {}
        for doc_id, text in zip(block["order"].tolist(), block["text"]):
            hashes, starts, ends = anchors(text)
            hit = _among(hashes | np.uint64(1), known)
            for h, a, b in zip(hashes[hit].tolist(), starts[hit].tolist(), ends[hit].tolist()):
                key = (h, text[a:b])
                low, high = ids.get(key, (doc_id, doc_id))
                ids[key] = (min(low, doc_id), max(high, doc_id))
        keys = sorted(ids)
        hashes = np.array([h for h, _ in keys], dtype="<u8")
        edges, rows = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1)), []
        pack = zstandard.ZstdCompressor(level=3).compress
        for j, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if a < b:
                own = [s for _, s in keys[a:b]]
                rows.append((j, int(block["block"].iloc[0]), hashes[a:b].tobytes(), np.array([len(s) for s in own], dtype="<u4").tobytes(),
                             np.array([ids[k] for k in keys[a:b]], dtype="<i8").tobytes(), pack(b"".join(own))))
        return pd.DataFrame(rows, columns=["bucket", "block", "anchors", "sizes", "ids", "bytes"])

    return found


_MARK = np.dtype([("anchor", "<u8"), ("segment", "<u8"), ("start", "<u2"), ("size", "<u2"), ("least", "<i8")])


def _held_parts(segments: list[bytes], anchor: bytes, low: int = 0, high: int = LENGTH - ANCHOR) -> Iterator[dict[bytes, list[tuple[bytes, int]]]]:
    """Parts of the segments around one frequent anchor, in groups that fit into a suffix array, each part with its segments and places there.

    A group covers the strings that start ``low`` to ``high`` bytes before the
    anchor. Equal ones have the bytes in common that all of these hold, so
    segments are grouped by those. Half the range leaves shorter parts with more in
    common, down to single strings, which are alike within their group.
    """
    groups: dict[bytes, dict[bytes, list[tuple[bytes, int]]]] = defaultdict(lambda: defaultdict(list))
    for segment in segments:
        at = segment.find(anchor)
        start, end = max(0, at - high), min(len(segment), at - low + LENGTH)
        if end - start >= LENGTH:
            groups[segment[at - low:at - high + LENGTH]][segment[start:end]].append((segment, start))
    for parts in groups.values():
        if sum(map(len, parts)) <= ARRAY_BYTES:
            yield parts
        else:
            own, middle = [segment for held in parts.values() for segment, _ in held], (low + high) // 2
            yield from _held_parts(own, anchor, low, middle)
            yield from _held_parts(own, anchor, middle + 1, high)


def _batches(variants: dict[int, set[bytes]]) -> Iterator[dict[bytes, list[tuple[bytes, int]]]]:
    """The segments of anchors that have several, or parts of them, in batches that keep suffix arrays small."""
    batch: dict[bytes, list[tuple[bytes, int]]] = defaultdict(list)
    size = 0
    for own in variants.values():
        if len(own) < 2:
            continue
        if sum(map(len, own)) <= ARRAY_BYTES:
            groups = iter([{segment: [(segment, 0)] for segment in own}])
        else:
            first = next(iter(own))
            at = int(_least_hashes(first)[1][0])
            groups = _held_parts(list(own), first[at:at + ANCHOR])
        for parts in groups:
            if sum(map(len, parts.values())) > 1:
                for part, held in parts.items():
                    batch[part] += held
                    size += len(part)
            if size >= ARRAY_BYTES:
                yield batch
                batch, size = defaultdict(list), 0
    if batch:
        yield batch


def _marks(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each block, the parts of its segments that start in a document with a smaller id than one of the block's own."""
    unpack, blocks = zstandard.ZstdDecompressor().decompress, []
    least: dict[bytes, int] = {}
    variants: dict[int, set[bytes]] = defaultdict(set)
    for row in bucket.itertuples():
        data, ends = unpack(row.bytes), np.cumsum(np.frombuffer(row.sizes, dtype="<u4")).tolist()
        own = [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        ids = np.frombuffer(row.ids, dtype="<i8").reshape(-1, 2)
        keys = np.frombuffer(row.anchors, dtype="<u8").tolist()
        blocks.append((row.block, keys, own, ids[:, 1].tolist()))
        for anchor, segment, low in zip(keys, own, ids[:, 0].tolist()):
            least[segment] = min(low, least.get(segment, low))
            variants[anchor].add(segment)
    parts: dict[bytes, list[tuple[int, int, int]]] = defaultdict(list)
    for batch in _batches(variants):
        differing = sorted(batch)
        array, low = SuffixArray(differing, LENGTH), np.array([min(least[s] for s, _ in batch[part]) for part in differing])
        for part, first in zip(differing, low.tolist()):
            if len(batch[part]) > 1:
                for segment, offset in batch[part]:
                    parts[segment].append((offset, len(part), first))
        for size, at in array.maximal_repeats(LENGTH):
            texts = array.text_of[at]
            first = int(low[texts].min())
            later = low[texts] > first
            for text, start in zip(texts[later].tolist(), at[later].tolist()):
                for segment, offset in batch[differing[text]]:
                    parts[segment].append((offset + start - int(array.starts[text]), size, first))
    rows = []
    for block, keys, own, highs in blocks:
        marks = [(anchor, xxhash.xxh64_intdigest(s), start, size, first) for anchor, s, high in zip(keys, own, highs)
                 for start, size, first in ((0, len(s), least[s]), *parts.get(s, ())) if first < high]
        if marks:
            rows.append((block, np.array(marks, dtype=_MARK).tobytes()))
    return pd.DataFrame(rows, columns=["block", "marks"])


def _cut(block: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    """What is left of each document, and the removed runs of bytes."""
    known: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    marked = _joined(marks["marks"], _MARK)
    ordered = np.unique(marked["anchor"])
    for _, segment, start, size, least in marked.tolist():
        known[segment].append((start, size, least))
    rows = []
    for doc_id, order, text in zip(block["doc_id"], block["order"].tolist(), block["text"]):
        hashes, starts, ends = anchors(text)
        hit = _among(hashes, ordered)
        spans: list[list[int]] = []
        for a, b in sorted((a + start, a + start + size) for a, b in zip(starts[hit].tolist(), ends[hit].tolist())
                           for start, size, least in known.get(xxhash.xxh64_intdigest(text[a:b]), ()) if least < order):
            if spans and a <= spans[-1][1]:
                spans[-1][1] = max(b, spans[-1][1])
            else:
                spans.append([a, b])
        left = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)]))
        rows.append((doc_id, len(text), [{"start": a, "end": b} for a, b in spans], left))
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, spans (start and end of each removed run, in bytes) and kept (the remaining bytes) of every row.

    Texts count as UTF-8; a null text is empty. Matches never cross documents,
    and all are judged on the input. Rows with equal ids don't remove anything
    from each other; rows without an id come after all others.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    dealt = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("order"),
                        text.alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")).groupBy("block")
    hashes = dealt.applyInPandas(_anchor_hashes(blocks), "bucket bigint, block bigint, hashes binary")
    repeated = hashes.groupBy("bucket").applyInPandas(_repeated_hashes, "block bigint, hashes binary")
    segments = dealt.cogroup(repeated.groupBy("block")).applyInPandas(
        _segments(blocks), "bucket bigint, block bigint, anchors binary, sizes binary, ids binary, bytes binary")
    marks = segments.groupBy("bucket").applyInPandas(_marks, "block bigint, marks binary")
    return dealt.cogroup(marks.groupBy("block")).applyInPandas(
        _cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")


def cut_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents of which nothing is left go.

    Characters that a cut splits are dropped, and ``n_chars`` is counted anew
    where the table has it. Texts that were empty before stay. Rows with equal
    ids keep their own texts and share the other columns of one of them.
    """
    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: b.decode("utf-8", "ignore"))

    cut = (remove_repeats(docs).where("n_bytes = 0 OR octet_length(kept) > 0")
           .select(F.col("doc_id").alias("cut_id"), decoded("kept").alias("cut_text")))
    others = docs.drop("text").dropDuplicates(["doc_id"]).alias("others")
    joined = cut.alias("cut").join(others, F.col("cut.cut_id").eqNullSafe(F.col("others.doc_id")))
    new = {"text": F.col("cut.cut_text"), "n_chars": F.length("cut.cut_text")}
    return joined.select(*(new[n].cast(docs.schema[n].dataType).alias(n) if n in new else F.col(f"others.`{n}`") for n in docs.columns))

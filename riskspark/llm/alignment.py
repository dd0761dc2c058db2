"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences cover the same bytes. A text falls into groups at the
offsets where tokens of both end, and the tokens of a group are linked. How
often two ids are linked across the corpus then tells what each id of one
vocabulary mostly corresponds to in the other.

Counts go by document. Each block of documents sends its distinct pairs once,
with their counts; Spark adds them up and answers each block, so that no task
holds the pairs of the whole corpus.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from riskspark.llm.storage import stored
from riskspark.llm.text_encoder import encoder

#: Pairs of documents in one block, about; a block ends with the document that reaches this number.
BLOCK_PAIRS = 4_000_000
#: Words remembered per Python worker, about half of them from before the last time the memory was full.
MAX_WORDS = 400_000
#: Groups that would give more links than this are counted by distinct ids.
LARGE_GROUP = 1_000_000

_DOC = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                  ("groups_sha256", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())])
_DOC_DDL = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "pairs binary, times binary")


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side have ended at the end of each group, from the tokens' end offsets.

    Both arrays ascend and end with the same offset. Tokens mostly correspond
    one to one, so their ends are equal along a diagonal: the same shift between
    the two positions. Such stretches are compared in steps that double while
    all ends agree, and halve at the first that differ. Between stretches, the
    side that lags moves on until both end at one offset, which gives the next shift.
    """
    a, b = ends_a.astype("<u4").tobytes(), ends_b.astype("<u4").tobytes()
    list_a, list_b, n_a, n_b = ends_a.tolist(), ends_b.tolist(), len(ends_a), len(ends_b)
    stretches, i, j = [], 0, 0  # (positions at the start, groups): one group for each token from there on
    while i < n_a:
        start, shift, step = i, 4 * (j - i), 1
        while step:
            stop = i + step
            if stop <= n_a and a[4 * i:4 * stop] == b[4 * i + shift:4 * stop + shift]:
                i, step = stop, 2 * step
            elif step == 1:
                break
            else:
                step >>= 1
                # Only steps smaller than the one that failed can still agree.
                while step:
                    stop = i + step
                    if stop <= n_a and a[4 * i:4 * stop] == b[4 * i + shift:4 * stop + shift]:
                        i = stop
                    step >>= 1
        stretches.append((start, j, i - start))
        j += i - start
        if i < n_a:
            end_a, end_b = list_a[i], list_b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = list_a[i]
                else:
                    j += 1
                    end_b = list_b[j]
            stretches.append((i, j, 1))
            i, j = i + 1, j + 1
    at = np.array(stretches, dtype=np.int64).reshape(-1, 3)
    sizes = at[:, 2]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    return np.repeat(at[:, 0], sizes) + within, np.repeat(at[:, 1], sizes) + within


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, stop_a: np.ndarray, stop_b: np.ndarray, size_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of linked ids, as a * size_b + b, and how often each is linked."""
    start_a, start_b = np.append(0, stop_a[:-1]), np.append(0, stop_b[:-1])
    n_b, links = stop_b - start_b, (stop_a - start_a) * (stop_b - start_b)
    small = links <= LARGE_GROUP
    n = np.where(small, links, 0)
    group = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
    pairs = ids_a[start_a[group] + within // n_b[group]] * size_b + ids_b[start_b[group] + within % n_b[group]]
    found, times = np.unique(pairs, return_counts=True)
    if small.all():
        return found, times
    parts = [(found, times)]
    for g in np.flatnonzero(~small):
        own_a, times_a = np.unique(ids_a[start_a[g]:stop_a[g]], return_counts=True)
        own_b, times_b = np.unique(ids_b[start_b[g]:stop_b[g]], return_counts=True)
        parts.append(((own_a[:, None] * size_b + own_b).ravel(), np.outer(times_a, times_b).ravel()))
    found, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    times = np.zeros(len(found), dtype=np.int64)
    np.add.at(times, at, np.concatenate([t for _, t in parts]))
    return found, times


class PairedTokenizers:
    """A byte-level vocabulary of ``tokenizers`` (A) and a model of ``sentencepiece`` (B), which puts a space before a text."""

    def __init__(self, path_a: str, path_b: str):
        self._a, self._b = encoder(path_a), SentencePieceProcessor(model_file=path_b)
        self.size_b = self._b.get_piece_size()
        self._bytes_b = [self._piece_bytes(i) for i in range(self.size_b)]
        self._lengths_a = np.zeros(self._a.vocabulary_size, dtype=np.int64)
        for i, own in self._a.token_bytes.items():
            self._lengths_a[i] = len(own)
        # Without pieces that go on after a space, words can be encoded one by one.
        self._by_word = not any(" " in own.lstrip(b" ").decode("utf-8", "replace") for own in self._bytes_b)
        self._words: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        self._lengths_b = np.array([len(own) for own in self._bytes_b])
        size = max(self.size_b, len(self._lengths_a))
        #: Each id's text before another id of its side, and at the end of a group's A or B side.
        self._names, self._size = [f"{i}{mark}" for mark in ",|;" for i in range(size)], size

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def _ids_b(self, texts: list[str]) -> list[bytes]:
        """For each text, the ids of a space and the text as 32-bit integers; none if they don't give back its bytes."""
        known = self._bytes_b.__getitem__
        return [array("i", ids).tobytes() if b"".join(map(known, ids)) == (" " + text).encode() else b""
                for text, ids in zip(texts, self._b.encode(texts, num_threads=1))]

    def _word_ids_b(self, words: list[str]) -> bytes:
        found = list(map(self._words.get, words))
        if None in found:
            new = {word for word, ids in zip(words, found) if ids is None}
            if len(self._words) + len(new) > MAX_WORDS // 2:
                self._earlier, self._words = self._words, {}
            kept = {word: self._earlier[word] for word in new if word in self._earlier}
            new = [word for word in new if word not in kept]
            self._words |= kept | dict(zip(new, self._ids_b(new)))
            found = [self._words[word] if ids is None else ids for word, ids in zip(words, found)]
        return b"" if b"" in found else b"".join(found)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides; none if either side does not give back the text's bytes."""
        if text:
            words = text.split(" ")
            b = self._word_ids_b(words) if self._by_word and "" not in words else self._ids_b([text])[0]
            if b:
                # Byte-level tokens hold the text's own bytes, so they can only differ by missing some.
                a = np.frombuffer(array("i", self._a.ids(" " + text)), dtype=np.int32).astype(np.int64)
                if int(self._lengths_a[a].sum()) == len(text.encode()) + 1:
                    return a, np.frombuffer(b, dtype=np.int32).astype(np.int64)
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def align(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of both sides, groups, links, a digest of the groups, and the distinct linked pairs with their times."""
        a, b = self.tokens(text)
        if not len(a):
            return 0, 0, 0, 0, "", a, b
        stop_a, stop_b = group_ends(np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b]))
        pairs, times = linked_pairs(a, b, stop_a, stop_b, self.size_b)
        named_a, named_b, size = a.copy(), b.copy(), self._size
        named_a[stop_a - 1] += size
        named_b[stop_b - 1] += 2 * size
        # In the written form, each group's tokens of A stand before those of B.
        before_a = np.zeros(len(a) + 1, dtype=np.int64)
        before_a[stop_a] = np.diff(stop_b, prepend=0)
        written = np.empty(len(a) + len(b), dtype=np.int64)
        at_a = np.arange(len(a)) + np.cumsum(before_a)[:-1]
        free = np.ones(len(written), dtype=bool)
        free[at_a] = False
        written[at_a], written[free] = named_a, named_b
        text_form = "".join(map(self._names.__getitem__, written.tolist()))[:-1]
        return len(a), len(b), len(stop_a), int(times.sum()), sha256(text_form.encode()).hexdigest(), pairs, times


@cache
def paired_tokenizers(path_a: str, path_b: str) -> PairedTokenizers:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PairedTokenizers(path_a, path_b)


def _aligned(path_a: str, path_b: str):
    """Aligned documents by block; a row without groups_sha256 ends each block and holds its distinct pairs and their documents."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block = paired_tokenizers(path_a, path_b), TaskContext.get().partitionId() << 32
        own, size = [], 0

        def summary() -> pa.RecordBatch:
            pairs, docs = np.unique(np.concatenate(own), return_counts=True)
            return pa.RecordBatch.from_pylist([{"block": block, "pairs": pairs.astype("<i8").tobytes(), "times": docs.astype("<i8").tobytes()}], _DOC)

        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    *counts, pairs, times = both.align(text.as_py())
                    rows.append((block, doc_id, *counts, pairs.astype("<i8").tobytes(), times.astype("<i8").tobytes()))
                    own.append(pairs)
                    size += len(pairs)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _DOC.types)], schema=_DOC)
                if size >= BLOCK_PAIRS:
                    yield summary()
                    own, size, block = [], 0, block + 1
        if own:
            yield summary()

    return align


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs, docs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            pairs, docs = (np.frombuffer(c.as_py(), dtype="<i8") for c in (pairs, docs))
            for i in range(0, len(pairs), 1 << 16):
                own = pairs[i:i + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), block)), pa.array(own), pa.array(docs[i:i + (1 << 16)])],
                                                 names=["block", "pair", "docs"])


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """n_best and count_sum of a block's documents, from the corpus-wide counts of its pairs; those of best pairs are negative."""
    if not docs.num_rows:
        return pa.table({n: pa.array([], t) for n, t in _RESULT.items()})
    order = np.argsort(counts["pair"].to_numpy())
    known, values = counts["pair"].to_numpy()[order], counts["docs"].to_numpy()[order]
    n_best, sums = [], []
    for pairs, times in zip(docs["pairs"], docs["times"]):
        times = np.frombuffer(times.as_py(), dtype="<i8")
        found = values[np.searchsorted(known, np.frombuffer(pairs.as_py(), dtype="<i8"))]
        n_best.append(int(times[found < 0].sum()))
        sums.append(int((np.abs(found) * times).sum()))
    return docs.select([n for n in _RESULT if n in docs.column_names]).append_column("n_best", pa.array(n_best, pa.int64())).append_column(
        "count_sum", pa.array(sums, pa.int64()))


_RESULT = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
           "groups_sha256": pa.string(), "n_best": pa.int64(), "count_sum": pa.int64()}


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> tuple[DataFrame, DataFrame]:
    """How the tokens of every document correspond, and how many documents link each pair of ids.

    The first table has a row for each row of ``docs``: doc_id, n_a, n_b (tokens),
    n_groups, n_links, groups_sha256 (of ``a1,a2|b1;a3|b2``), n_best (links of an
    A id to the B id that most documents link it to, ties included) and count_sum
    (documents of the linked pair, over all links). The second has token_a,
    token_b, docs and best. Texts that are null, empty or not given back by both
    tokenizers have no tokens. Equal rows count as documents of their own.
    """
    size_b = SentencePieceProcessor(model_file=path_b).get_piece_size()
    aligned = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_aligned(path_a, path_b), _DOC_DDL), "aligned-documents")
    by_block = aligned.where("groups_sha256 IS NULL").select("block", "pairs", "times").mapInArrow(_unpacked, "block bigint, pair bigint, docs bigint")
    counts = by_block.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("token_a", F.floor(F.col("pair") / size_b))
    counts = stored(counts, "pair-counts")
    # One row for each id of the first vocabulary.
    most = F.broadcast(counts.groupBy("token_a").agg(F.max("docs").alias("most")))
    judged = counts.join(most, "token_a").withColumn("best", F.col("docs") == F.col("most"))
    answers = by_block.select("block", "pair").join(
        judged.select("pair", F.when(F.col("best"), -F.col("docs")).otherwise(F.col("docs")).alias("docs")), "pair")
    summed = (aligned.where("groups_sha256 IS NOT NULL").groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(_summed, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                                     "n_best bigint, count_sum bigint"))
    return summed, judged.select("token_a", (F.col("pair") % size_b).alias("token_b"), "docs", "best")

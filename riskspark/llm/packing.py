"""Pack tokenised documents into training sequences of a fixed length.

Documents become token ids with an end id. Only documents longer than a
sequence are cut. Pieces are then packed by best-fit decreasing: longest
first, each into the open sequence with the least room that still holds it.
Packing needs only lengths, so it runs in groups of many thousand pieces,
dealt by hash: groups are independent, and at this size the room they leave
unused is far below one percent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskspark.llm.storage import stored, unused_name
from riskspark.llm.text_encoder import encoder

#: Pieces packed together in one group.
GROUP_PIECES = 65_536
#: Token ids are handed to Spark in batches of about this many bytes.
BATCH_BYTES = 4_000_000


class OpenSequences:
    """The open sequences by the room they have left.

    A segment tree over all possible amounts of room tells which amounts have
    an open sequence, so the tightest fit is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._some = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        node = room + self._leaves
        while node:
            self._some[node] += 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least room of at least ``length``, as (room, sequence)."""
        some, node = self._some, length + self._leaves
        if not some[node]:
            while node > 1 and (node & 1 or not some[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if some[2 * node] else 2 * node + 1
        room = node - self._leaves
        while node:
            some[node] -= 1
            node >>= 1
        return room, self._open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the sequence it goes to (from 0) and its offset there."""
    sequences, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == capacity).sum())
    sequences[order[:full]] = np.arange(full)
    open_sequences, n = OpenSequences(capacity), full
    for i in order[full:].tolist():
        length = int(lengths[i])
        found = open_sequences.take_tightest(length)
        if found is None:
            found, n = (capacity, n), n + 1
        room, sequence = found
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            open_sequences.add(room - length, sequence)
    return sequences, offsets


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Each document ends
    with ``end_id``, so a null or empty text gives one piece of one token.
    Documents longer than ``capacity`` are cut into full pieces; only the first
    may be shorter. Repeated rows and null ids are kept as they are.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], dtype="<u4").tobytes()
        rows, size = [], 0

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                first = n % capacity or capacity
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                    size += 4 * (stop - start)
                    if size >= BATCH_BYTES:
                        yield made()
                        rows, size = [], 0
        if rows:
            yield made()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset, packed into as few sequences as best fit finds.

    ``pieces`` needs a column ``length`` between 1 and ``capacity``; all other
    columns are kept, and those named like a result are replaced. Sequences
    are filled from offset 0 without gaps. Equal rows are packed one by one.
    """
    name = unused_name(pieces, "piece_key")
    kept = stored(pieces.drop("sequence_id", "offset").withColumn(name, F.monotonically_increasing_id()), "pieces")
    groups = 1 + kept.count() // GROUP_PIECES

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_key")
        sequences, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece_key": group["piece_key"], "sequence_id": (int(key[0]) << 32) + sequences, "offset": offsets})

    placed = (kept.select(F.col(name).alias("piece_key"), "length", F.pmod(F.xxhash64(name), F.lit(groups)).alias("group"))
              .groupBy("group").applyInPandas(place, "piece_key bigint, sequence_id bigint, offset bigint"))
    return kept.join(placed.withColumnRenamed("piece_key", name), name).drop(name)

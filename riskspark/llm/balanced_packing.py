"""Pack tokenised documents into full training sequences of about equal cost.

The cost of a piece grows with its length, and by attention with its square.
Documents are dealt out in descending order of cost, each to the sequence with
the lowest cost so far among those with room for it. Where none has room for a
whole document, it is cut. Sequences are opened for exactly the tokens there
are: full ones, and for what is left over short ones whose lengths are powers
of two. No sequence needs padding.

Documents are packed in groups of neighbours within the task that encodes
them, so nothing is shuffled and a task holds one group at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from riskspark.llm.text_encoder import encoder

#: Tokens packed together, about; a group ends with the document that reaches this number.
GROUP_TOKENS = 4_000_000
#: Length at which attention costs as much as all that is linear in the length: 12 times the width of a model of 2,048.
EQUAL_COST_TOKENS = 12 * 2_048
#: Token ids handed to Spark at once, in bytes.
BATCH_BYTES = 4_000_000

_FULL = (float("inf"), -1, 0)


def piece_cost(length: int) -> float:
    """Estimated cost of training on one piece, in tokens' worth of the linear part."""
    return length + length * length / EQUAL_COST_TOKENS


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Sizes of the sequences that hold ``tokens`` without padding: full ones, then powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


class OpenSequences:
    """Open sequences by the room they have left; a tree over all amounts of room finds the cheapest with enough."""

    def __init__(self, sizes: list[int]):
        top = max(sizes, default=1)
        self._leaves = 1 << top.bit_length()
        self._by_room: list[list[tuple[float, int, int]]] = [[] for _ in range(self._leaves)]
        for sequence, size in enumerate(sizes):
            self._by_room[size].append((0.0, sequence, size))
        self._least = [_FULL] * self._leaves + [min(own, default=_FULL) for own in self._by_room]
        for own in self._by_room:
            heapify(own)
        for node in reversed(range(1, self._leaves)):
            self._least[node] = min(self._least[2 * node], self._least[2 * node + 1])

    def _changed(self, room: int) -> None:
        own, least, node = self._by_room[room], self._least, room + self._leaves
        least[node] = own[0] if own else _FULL
        while node > 1:
            node >>= 1
            left, right = least[2 * node], least[2 * node + 1]
            least[node] = left if left < right else right

    def cheapest(self, length: int) -> tuple[float, int, int] | None:
        """Cost, number and room of the cheapest sequence with room for ``length`` tokens."""
        if length >= self._leaves:
            return None
        least, node = self._least, length + self._leaves
        found = least[node]
        while node > 1:
            if not node & 1 and least[node + 1] < found:
                found = least[node + 1]
            node >>= 1
        return None if found is _FULL else found

    def fill(self, found: tuple[float, int, int], length: int) -> None:
        """Put a piece into a sequence that ``cheapest`` has just given."""
        cost, sequence, room = found
        heappop(self._by_room[room])
        self._changed(room)
        if room > length:
            heappush(self._by_room[room - length], (cost + piece_cost(length), sequence, room - length))
            self._changed(room - length)


def balance(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Every piece as (document, start, length, sequence, offset), in order of document and start."""
    sizes = sequence_sizes(sum(lengths), capacity)
    open_sequences, pieces = OpenSequences(sizes), []
    parts = [(min(capacity, n - start), i, start) for i, n in enumerate(lengths) for start in range(0, n, capacity)]
    for length, i, start in sorted(parts, key=lambda part: (-part[0], part[1:])):
        while length:
            found = open_sequences.cheapest(length) or open_sequences.cheapest(1)
            taken = min(length, found[2])
            open_sequences.fill(found, taken)
            pieces.append((i, start, taken, found[1], sizes[found[1]] - found[2]))
            start, length = start + taken, length - taken
    return sorted(pieces)


def pack_by_cost(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """All token pieces: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` holds little-endian unsigned 32-bit integers. Each document ends with
    ``end_id``, so a null or empty text gives one piece of one token. Repeated
    rows and null ids are packed like others; further columns are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], dtype="<u4").tobytes()
        doc_ids, texts, tokens = [], [], 0
        first = TaskContext.get().partitionId() << 40

        def packed() -> Iterator[pa.RecordBatch]:
            lengths = [len(ids) // 4 for ids in texts]
            pieces = balance(lengths, capacity)
            step = max(1, BATCH_BYTES // (4 * capacity))
            for at in range(0, len(pieces), step):
                document, start, length, sequence, offset = zip(*pieces[at:at + step])
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_ids[i] for i in document], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([texts[i][4 * a:4 * (a + n)] for i, a, n in zip(document, start, length)], pa.binary()),
                    pa.array([lengths[i] for i in document], pa.int64()), pa.array([first + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64())], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(encode(text.as_py()) + end)
                tokens += len(texts[-1]) // 4
                if tokens >= GROUP_TOKENS:
                    yield from packed()
                    first += len(sequence_sizes(tokens, capacity))
                    doc_ids, texts, tokens = [], [], 0
        if texts:
            yield from packed()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")

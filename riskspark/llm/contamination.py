"""Find benchmark passages in training documents with positional inverted indexes.

Each task indexes its own documents: for every benchmark term, the sorted
positions where it occurs. A passage is looked up from its rarest term on. The
positions of each further term are shifted by its place in the passage and
intersected with what is left, so common words cost little. Benchmarks are sent
to the tasks in slices of bounded size, and every slice meets every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Words of a passage that must match; items with fewer words match as a whole.
WINDOW_WORDS = 10
#: A proximity match has all words of a passage within this many more words, in any order.
SLACK_WORDS = 5
#: Bytes of benchmark text that are searched at a time, and of document text that are indexed at a time.
SLICE_BYTES, INDEX_BYTES = 8_000_000, 8_000_000

# Every ASCII byte that is no digit or letter separates words; A-Z count as lower case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class Passages:
    """The distinct windows of benchmark items, as rows of term numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        found: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[i:i + window]), set()).add(item)
        self.terms = {w: i for i, w in enumerate(sorted({w for passage in found for w in passage}))}
        self.windows = [np.array([self.terms[w] for w in passage]) for passage in found]
        self.items = list(found.values())


class PositionalIndex:
    """Positions of benchmark terms in a run of documents, laid end to end with gaps that no passage bridges."""

    def __init__(self, texts: list[bytes | None], terms: dict[bytes, int], gap: int):
        docs = [words_of(t) for t in texts]
        self.sizes = np.array([len(d) for d in docs], dtype=np.int64)
        self.starts = np.cumsum(np.append(0, self.sizes[:-1] + gap)) if docs else np.zeros(0, dtype=np.int64)
        self.size = int(self.starts[-1] + self.sizes[-1]) if docs else 0
        get, numbers = terms.get, np.full(self.size, -1, dtype=np.int32)
        for start, words in zip(self.starts.tolist(), docs):
            numbers[start:start + len(words)] = [get(w, -1) for w in words]
        positions = np.flatnonzero(numbers >= 0)
        own = numbers[positions].astype(np.uint16 if len(terms) < 1 << 16 else np.uint32)
        order = np.argsort(own, kind="stable")
        self.postings = positions[order]
        self.bounds = np.searchsorted(own[order], np.arange(len(terms) + 1))

    def positions(self, term: int) -> np.ndarray:
        return self.postings[self.bounds[term]:self.bounds[term + 1]]

    def find(self, window: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the window starts exactly, and where its rarest term stands with all its other terms nearby."""
        counts = self.bounds[window + 1] - self.bounds[window]
        if not counts.all():
            return _NONE, _NONE
        order = np.argsort(counts, kind="stable")
        near, reach = self.positions(window[order[0]]), len(window) - 1 + slack
        for k in order[1:]:
            other = self.positions(window[k])
            at = np.searchsorted(other, near - reach)
            near = near[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] <= near + reach)]
            if not len(near):
                return near, near
        exact = near - order[0]
        for k in order[1:]:
            other = self.positions(window[k])
            at = np.minimum(np.searchsorted(other, exact + k), len(other) - 1)
            exact = exact[other[at] == exact + k]
        return exact, near


_NONE = np.zeros(0, dtype=np.int64)


def _search(texts: list[bytes | None], passages: Passages, slack: int) -> tuple[np.ndarray, list[np.ndarray], list[set[str]], list[set[str]]]:
    """For each text: its number of words, the positions inside exact matches, and the items matched exactly and nearby."""
    longest = max((len(w) for w in passages.windows), default=0)
    index = PositionalIndex(texts, passages.terms, 2 * (longest + slack))
    edges = np.zeros(index.size + longest + 1, dtype=np.int32)
    exact_items, near_items = [set() for _ in texts], [set() for _ in texts]
    for window, items in zip(passages.windows, passages.items):
        exact, near = index.find(window, slack)
        if len(near):
            np.add.at(edges, exact, 1)
            np.add.at(edges, exact + len(window), -1)
            for positions, found in ((exact, exact_items), (near, near_items)):
                for doc in np.unique(np.searchsorted(index.starts, positions, "right") - 1):
                    found[doc] |= items
    hit = np.cumsum(edges) > 0
    return index.sizes, [np.flatnonzero(hit[s:s + n]) for s, n in zip(index.starts, index.sizes)], exact_items, near_items


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = SLACK_WORDS) -> DataFrame:
    """What each row of ``docs`` shares with the benchmark.

    Returns doc_id, n_words, hits (sorted word positions inside exact matches,
    from 0), items (sorted ids, as strings, of items with an exact match) and
    near_items (those with an exact or a proximity match). Null texts have no
    words; items with a null id or no words are ignored. Repeated rows stay.
    """
    spark = docs.sparkSession
    listed = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    slices = 1 + (listed.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_BYTES
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "hits", "items", "near_items"]
    schema = f"doc_id {key}, n_words bigint, hits array<int>, items array<string>, near_items array<string>"

    def search(items: list[tuple[str, bytes]], last: bool):
        sent = spark.sparkContext.broadcast(items)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(sent.value, window)
            for batch in batches:
                for part in _by_size(batch, batch.schema.get_field_index("text")):
                    texts = part.column("text")
                    sizes, hits, exact, near = _search(texts.to_pylist(), passages, slack)
                    before = [part.column(n).to_pylist() for n in names[2:]]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(sizes),
                         pa.array([np.union1d(a, b) for a, b in zip(hits, before[0])], pa.list_(pa.int32())),
                         *(pa.array([sorted(a.union(b)) for a, b in zip(own, old)], pa.list_(pa.string())) for own, old in ((exact, before[1]), (near, before[2]))),
                         *([] if last else [texts])], names=names + ([] if last else ["text"]))

        return found

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.array().cast("array<int>").alias("hits"),
                        F.array().cast("array<string>").alias("items"), F.array().cast("array<string>").alias("near_items"))
    for i in range(slices):
        part = listed.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == i).collect()
        last = i == slices - 1
        found = found.mapInArrow(search([tuple(r) for r in part], last), schema + ("" if last else ", text binary"))
    return found


def _by_size(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about INDEX_BYTES of text each."""
    first = size = 0
    for last, text in enumerate(batch.column(column), 1):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= INDEX_BYTES or last == batch.num_rows:
            yield batch.slice(first, last - first)
            first, size = last, 0



def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no exact benchmark passage, with all their columns."""
    found = find_contamination(docs, benchmark).where(F.size("hits") > 0).select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["hit_id"]), "left_anti")

"""Score texts by masked pseudo-likelihood under a small network trained on the corpus itself.

The network predicts each word from its neighbours on both sides, with the
word itself hidden. A text's score is the sum of the log-probabilities of all
its words. The most frequent words of the corpus are symbols of their own; all
other words share symbols by hash. The network gives the probability of a
symbol, and the word's share of all occurrences of its symbol the rest, so
that every word of the corpus has a probability of its own. These counts stay
a table, which grows with the corpus; each block of texts gets those of its
own words.

Training covers every document once. In each round the tasks train copies of
the current network on their share of the documents, and the copies are
averaged by the number of words that each has seen.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskspark.llm.storage import stored

#: Symbols in all, and how many of them are shared by rare words.
SYMBOLS, SHARED = 256, 64
#: Neighbours on each side, and width of the hidden layer.
REACH, WIDTH = 2, 16
#: Training rounds; every document takes part in one of them.
ROUNDS = 2
STEP, BLOCK_WORDS = 0.5, 2_048
#: Words counted in memory before they are handed on.
COUNTED_WORDS = 200_000
#: Bytes of text that are scored together.
SCORED_BYTES = 8_000_000


class Network(NamedTuple):
    """context: (2 * REACH, SYMBOLS + 1, WIDTH), the last symbol standing for the text's edge; output: (WIDTH, SYMBOLS); bias: (SYMBOLS,)."""
    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self])

    @classmethod
    def unflat(cls, values: np.ndarray) -> "Network":
        shapes = [(2 * REACH, SYMBOLS + 1, WIDTH), (WIDTH, SYMBOLS), (SYMBOLS,)]
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        return cls(*(v.reshape(s).astype(np.float32) for v, s in zip(np.split(values, ends[:-1]), shapes)))


def new_network(counts: np.ndarray) -> Network:
    """A network that predicts the corpus frequencies of the symbols, with small random weights."""
    rng = np.random.default_rng(7)
    return Network(rng.normal(0, 0.3, (2 * REACH, SYMBOLS + 1, WIDTH)).astype(np.float32),
                   rng.normal(0, 0.1, (WIDTH, SYMBOLS)).astype(np.float32), np.log((counts + 1) / (counts + 1).sum()).astype(np.float32))


def _neighbours(symbols: np.ndarray) -> np.ndarray:
    """For each word the symbols of its neighbours, (words, 2 * REACH)."""
    padded = np.pad(symbols, REACH, constant_values=SYMBOLS)
    n = len(symbols)
    return np.stack([padded[i:i + n] for i in range(2 * REACH + 1) if i != REACH], axis=1)


def _forward(net: Network, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(sum(net.context[i][near[:, i]] for i in range(2 * REACH)))
    logits = hidden @ net.output + net.bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return hidden, logits


def train(net: Network, near: np.ndarray, symbols: np.ndarray, step: float) -> None:
    """One gradient step in place on a block of words."""
    hidden, error = _forward(net, near)
    error[np.arange(len(symbols)), symbols] -= 1
    error *= step / len(symbols)
    inner = (error @ net.output.T) * (1 - hidden * hidden)
    net.output[...] -= hidden.T @ error
    net.bias[...] -= error.sum(axis=0)
    for i in range(2 * REACH):
        at = (near[:, i] * WIDTH)[:, None] + np.arange(WIDTH)
        net.context[i] -= np.bincount(at.ravel(), weights=inner.ravel(), minlength=(SYMBOLS + 1) * WIDTH).reshape(-1, WIDTH)


def log_likelihoods(net: Network, near: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Each word's log-probability given its neighbours."""
    out = np.empty(len(symbols))
    for i in range(0, len(symbols), BLOCK_WORDS):
        own = symbols[i:i + BLOCK_WORDS]
        out[i:i + BLOCK_WORDS] = np.log(_forward(net, near[i:i + BLOCK_WORDS])[1][np.arange(len(own)), own] + 1e-30)
    return out


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _symbols(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """Symbol numbers of words; those that are not ``known`` share the last SHARED symbols by hash."""
    get, base = known.get, SYMBOLS - SHARED
    return np.array([s if (s := get(w)) is not None else base + zlib.crc32(w) % SHARED for w in words], dtype=np.int64)


class MaskedModel(NamedTuple):
    """known: the words with a symbol of their own; shared: occurrences of each shared symbol; words: every word of the corpus and its occurrences (word, n)."""
    known: dict[bytes, int]
    network: Network
    shared: np.ndarray
    words: DataFrame


def fit_masked_model(docs: DataFrame) -> MaskedModel:
    """Train on every row of ``docs``; null and empty texts add nothing.

    On a corpus without words all symbols are equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        made = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(_words(text.as_py()))
                if len(seen) > COUNTED_WORDS:
                    yield made()
                    seen.clear()
        yield made()

    words = stored(texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    frequent = words.orderBy(F.desc("n"), "word").limit(SYMBOLS - SHARED).collect()
    known = {bytes(r.word): i for i, r in enumerate(frequent)}
    counts = np.zeros(SYMBOLS)
    counts[:len(frequent)] = [r.n for r in frequent]
    shared = counts[SYMBOLS - SHARED:]
    for r in words.groupBy((F.crc32("word") % SHARED).alias("symbol")).agg(F.sum("n").alias("n")).collect():
        shared[r.symbol] = r.n
    for r in frequent:
        shared[zlib.crc32(r.word) % SHARED] -= r.n
    network = new_network(counts)
    for part in range(ROUNDS if known else 0):
        sent = spark.sparkContext.broadcast((known, network.flat()))

        def train_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, values = sent.value
            own, trained = Network.unflat(values), 0
            held, size = [], 0

            def learn() -> None:
                near, symbols = np.concatenate([n for n, _ in held]), np.concatenate([s for _, s in held])
                for i in range(0, len(symbols), BLOCK_WORDS):
                    train(own, near[i:i + BLOCK_WORDS], symbols[i:i + BLOCK_WORDS], STEP)

            for batch in batches:
                for text in batch.column(0):
                    symbols = _symbols(_words(text.as_py()), vocabulary)
                    held.append((_neighbours(symbols), symbols))
                    size += len(symbols)
                    if size >= 32 * BLOCK_WORDS:
                        learn()
                        trained, held, size = trained + size, [], 0
            if size:
                learn()
                trained += size
            yield pa.RecordBatch.from_arrays([pa.array([trained], pa.int64()), pa.array([own.flat().tolist()], pa.list_(pa.float32()))], names=["n", "network"])

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part)
        averaged = (share.mapInArrow(train_share, "n bigint, network array<float>").where("n > 0")
                    .select("n", F.posexplode("network").alias("at", "value"))
                    .groupBy("at").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("value")).toPandas())
        if len(averaged):
            network = Network.unflat(averaged.sort_values("at")["value"].to_numpy())
    return MaskedModel(known, network, shared, words)


def score_texts(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """doc_id, n_words, log_likelihood (summed over all words) and mean_log_likelihood of every row.

    A word that the corpus lacks counts like one that it has once. A null or
    empty text has no words, a log-likelihood of 0 and a null mean.
    """
    totals = np.append(np.zeros(SYMBOLS - SHARED), np.log(model.shared + 1))
    sent = docs.sparkSession.sparkContext.broadcast((model.known, model.network.flat(), totals))
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SCORED_BYTES
    dealt = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")).groupBy("block")

    def rare_words(block: pa.Table) -> pa.Table:
        found: set[bytes] = set()
        for text in block["text"]:
            found.update(_words(text.as_py()))
        found.difference_update(sent.value[0])
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(found), pa.int64()), "word": pa.array(found, pa.binary())})

    def score(block: pa.Table, counted: pa.Table) -> pa.Table:
        known, values, log_totals = sent.value
        network, rare = Network.unflat(values), counted["word"].to_pylist()
        # Each different word of the block is looked at once: its symbol, and the log of its share of that symbol.
        place = {word: i for i, word in enumerate([*known, *rare])}
        symbol = np.concatenate([np.fromiter(known.values(), np.int64, len(known)), _symbols(rare, {})])
        share = np.append(np.zeros(len(known)), np.log(counted["n"].to_numpy().astype(float))) - log_totals[symbol]
        sizes, sums = [], []
        for i in range(0, block.num_rows, 128):
            words = [_words(t.as_py()) for t in block["text"].slice(i, 128)]
            own = np.array([len(w) for w in words])
            places = np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64, own.sum())
            joined = symbol[places]
            near = np.concatenate([_neighbours(s) for s in np.split(joined, np.cumsum(own)[:-1])])
            each = log_likelihoods(network, near, joined) + share[places]
            sums.append(np.diff(np.append(0, np.cumsum(each))[np.append(0, np.cumsum(own))]))
            sizes.append(own)
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(np.concatenate(sizes), pa.int64()), "log_likelihood": pa.array(np.concatenate(sums))})

    counted = dealt.applyInArrow(rare_words, "block bigint, word binary").join(model.words, "word", "left").select(
        "block", "word", F.coalesce("n", F.lit(1)).alias("n"))
    scored = dealt.cogroup(counted.groupBy("block")).applyInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))

"""Quality rules: drop boilerplate lines of each source and documents that hold little else.

A line counts as boilerplate when it stands in many distinct documents of one
source. Copies of a document, exact or slightly changed, share their lines
without being boilerplate, and count as one document. They are told by what a
document has of its own, outside all lines that many texts share: copies have
slightly changed lines with mostly the same words. A template of many lines is
thus no sign of copies. Texts that have nothing of their own are copies if they
hold mostly the same shared lines.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from riskspark.llm.storage import stored

#: A document needs this many words.
MIN_WORDS = 50
#: Percent of words in three-word windows that occur again, above which a document is rejected.
MAX_REPEATED_PERCENT = 50
#: Smallest hashes that are kept of a line's three-word windows, each by another order.
SKETCH = 8
#: A line is boilerplate if it stands in at least this many distinct documents of its source, however large that is ...
MIN_LINE_DOCS = 10
#: ... and has at least this many bytes; shorter lines are often the same by chance.
MIN_LINE_BYTES = 24
#: A document is depleted if more than this share of its words stands in boilerplate lines.
MAX_REMOVED_SHARE = 0.5

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
_DIGITS = re.compile(rb"[0-9]+")
_LINE = pa.struct([("line", pa.int32()), ("line_hash", pa.int64()), ("long", pa.bool_()), ("words", pa.int64()), ("sketch", pa.list_(pa.int64()))])
_ORDERS = np.random.default_rng(11).integers(1 << 62, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)
_COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _word_numbers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number within the text, and a hash of each word."""
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.int64, count=len(words))
    return numbers, np.fromiter(map(zlib.crc32, known), dtype=np.uint64, count=len(known))[numbers]


def _repeated_words(numbers: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(numbers) < 4:
        return 0
    n = int(numbers.max()) + 1
    pairs = numbers[:-1] * n + numbers[1:]
    if n >= 1 << 20:  # three numbers no longer fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + numbers[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(numbers), dtype=bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def _line_hash(words: list[bytes]) -> int:
    """A hash of a line without case and numbers; where most words hold digits, these are what the line says, and count."""
    plain = b" ".join(words).lower()
    if 2 * sum(_DIGITS.search(w) is not None for w in words) <= len(words):
        plain = _DIGITS.sub(b"0", plain)
    return xxhash.xxh64_intdigest(plain) - (1 << 63)


def _sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each line, given its first word's position, the smallest hash by each order of the three-word windows that start in it."""
    after = np.append(hashes, np.zeros(2, dtype=np.uint64))
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + after[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + after[2:] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    return np.stack([np.minimum.reduceat((mixed * order) >> np.uint64(32), first) for order in _ORDERS], axis=1).astype(np.int64)


def measure_text(text: str | None) -> tuple[tuple[int, int, int, int, int], list[dict]]:
    """The counts of one text, and its lines that hold a word."""
    text = text or ""
    words, first, lines, seen, repeated_lines = [], [], [], set(), 0
    for i, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
        own = line.split()
        if own:
            repeated_lines += line in seen
            seen.add(line)
            first.append(len(words))
            words += own
            lines.append({"line": i, "words": len(own), "long": len(b" ".join(own)) >= MIN_LINE_BYTES, "line_hash": _line_hash(own)})
    if not words:
        return (0, 0, sum(map(text.count, SYMBOLS)), 0, 0), lines
    numbers, hashes = _word_numbers(words)
    for line, sketch in zip(lines, _sketches(hashes, np.array(first)).tolist()):
        line["sketch"] = sketch
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated_lines,
            _repeated_words(numbers)), lines


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            counts, lines = zip(*(measure_text(text.as_py()) for text in part.column(3)))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(lines, pa.list_(_LINE))],
                names=["doc_id", "source", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])


def _held_sketch(held: Column) -> Column:
    """For a set of lines, SKETCH hashes; sets that are mostly the same have some in common, others hardly ever."""
    least = lambda order: F.array_min(F.transform(held, lambda line: F.xxhash64(line, F.lit(order))))
    return F.array(*(F.xxhash64(*(least(3 * i + k) for k in range(3))) for i in range(SKETCH)))


def _line_documents(lines: DataFrame) -> DataFrame:
    """host, line_hash and line_docs, the number of distinct documents, of long lines that stand in MIN_LINE_DOCS of them at least."""
    shared = (lines.select("host", "line_hash", "text_hash").distinct().groupBy("host", "line_hash").agg(F.count("*").alias("texts"))
              .where(F.col("texts") >= MIN_LINE_DOCS))
    own = F.array(*(F.min(F.when(F.col("texts").isNull(), F.col("sketch")[i])) for i in range(SKETCH)))
    texts = stored(lines.join(shared, ["host", "line_hash"], "left").groupBy("host", "text_hash")
                   .agg(own.alias("own"), F.collect_set(F.when(F.col("texts").isNotNull() & F.col("long"), F.col("line_hash"))).alias("held"))
                   .where(F.size("held") > 0).withColumn("own", F.when(F.col("own")[0].isNull(), _held_sketch(F.col("held"))).otherwise(F.col("own"))), "shared-lines")
    parts = texts.select("host", "text_hash", F.posexplode("own").alias("at", "least"))
    alike = parts.groupBy("host", "at", "least").agg(F.min("text_hash").alias("copy_of"))
    copies = parts.join(alike, ["host", "at", "least"]).groupBy("host", "text_hash").agg(F.min("copy_of").alias("copy_of"))
    return (texts.select("host", "text_hash", F.explode("held").alias("line_hash")).join(copies, ["host", "text_hash"])
            .select("host", "line_hash", "copy_of").distinct().groupBy("host", "line_hash").agg(F.count("*").alias("line_docs"))
            .where(F.col("line_docs") >= MIN_LINE_DOCS))


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row for each distinct pair of doc_id and text, with its counts and verdict.

    Besides the counts: ``text_hash`` (a hash of the text), ``base_failed`` (too
    short, or too many repeated words), ``removed_lines`` (numbers of its
    boilerplate lines, from 0), ``removed_words`` and ``kept``. A null text has
    no words and fails. Documents without a source count as one source.
    """
    measured = stored(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(_measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, text_hash bigint, {_COUNTS}, "
                              "lines array<struct<line:int,line_hash:bigint,long:boolean,words:bigint,sketch:array<bigint>>>"), "line-counts")
    key = [F.coalesce("source", F.lit("")).alias("host")]
    lines = measured.select("doc_id", "text_hash", *key, F.inline("lines"))
    boilerplate = _line_documents(lines)
    removed = (lines.where("long").join(boilerplate, ["host", "line_hash"], "left_semi").select("doc_id", "text_hash", "line", "words").distinct()
               .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list("line")).alias("removed_lines"), F.sum("words").alias("removed_words")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = measured.drop("lines", "source").dropDuplicates(["doc_id", "text_hash"]).withColumn("base_failed", base_failed).alias("c")
    same = F.col("c.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("c.text_hash") == F.col("r.text_hash"))
    return (counted.join(removed.alias("r"), same, "left")
            .select("c.*", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
                    F.coalesce("removed_words", F.lit(0)).cast("bigint").alias("removed_words"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= MAX_REMOVED_SHARE * F.col("n_words"))))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, and without boilerplate lines in ``text``."""
    verdicts = judge_documents(docs).where("kept").select("doc_id", "text_hash", "removed_lines").alias("verdict")
    same = F.col("docs.doc_id").eqNullSafe(F.col("verdict.doc_id")) & (F.xxhash64("docs.text") == F.col("verdict.text_hash"))
    removed = F.col("verdict.removed_lines")
    left = F.array_join(F.filter(F.split("docs.text", "\n", -1), lambda _, i: ~F.array_contains(removed, i)), "\n")
    text = F.when(F.size(removed) > 0, left).otherwise(F.col("docs.text")).alias("text")
    return docs.alias("docs").join(verdicts, same).select(*(text if n == "text" else F.col(f"docs.`{n}`") for n in docs.columns))

"""Corpora as flat files of token ids that training jobs map into memory.

A folder holds three files for each part: ``.tokens`` with all token ids one
after another (unsigned 16-bit integers, or 32-bit for large vocabularies),
``.offsets`` with 64-bit offsets of its documents (one more than documents)
and ``.docs`` with their 64-bit ids. Parts and documents ascend by id. Each
part counts from 0; its base, the tokens before it, is the running sum of the
parts' sizes, so all parts are written at the same time.

The folder must be one that every executor can open as files, such as a
shared mount.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskspark.llm.text_encoder import encoder

#: Stands for a null document id in the files.
NO_ID = -(1 << 63)
#: Tokens handed to Spark at once when files are read.
BATCH_TOKENS = 1_000_000


def _local(folder: str) -> str:
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"token files need a folder that executors can open as files, not {folder}")
    return unquote(parsed.path) if parsed.scheme else folder


def _part(folder: str, part: int, kind: str) -> str:
    return os.path.join(folder, f"part-{part:06d}.{kind}")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> list[tuple[int, int, int]]:
    """Encode every text, append ``end_id`` and write the files; return the number, base and integer size of each part.

    A null or empty text has only the end id. Documents with a null id come
    first; repeated ids stay, side by side. A task that runs twice writes the
    same files again.
    """
    root = _local(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        width = 2 if max(words.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        part, attempt = TaskContext.get().partitionId(), f".{uuid.uuid4().hex}"
        end, offsets, ids = np.array([end_id], dtype="<u4").tobytes(), [0], []
        os.makedirs(root, exist_ok=True)
        with open(_part(root, part, "tokens") + attempt, "wb") as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    tokens = np.frombuffer(words.encode(text.as_py()) + end, dtype="<u4")
                    out.write(tokens.astype(f"<u{width}").tobytes())
                    ids.append(doc_id)
                    offsets.append(offsets[-1] + len(tokens))
        for kind, values in (("offsets", offsets), ("docs", ids)):
            with open(_part(root, part, kind) + attempt, "wb") as out:
                out.write(np.array(values, dtype="<i8").tobytes())
        for kind in ("tokens", "offsets", "docs"):
            os.replace(_part(root, part, kind) + attempt, _part(root, part, kind))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n_tokens": pa.array([offsets[-1]], pa.int64()),
                                          "width": pa.array([width], pa.int32())})

    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    parts = sorted(ordered.mapInArrow(write, "part int, n_tokens bigint, width int").collect())
    bases = np.cumsum([0, *(p.n_tokens for p in parts)])
    return [(p.part, int(base), p.width) for base, p in zip(bases, parts)]


def read_token_files(spark: SparkSession, folder: str, parts: list[tuple[int, int, int]]) -> DataFrame:
    """Every document in the files: doc_id, start (tokens of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    root, schema = _local(folder), "doc_id bigint, start bigint, n_tokens bigint, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, base, width in (parts[i] for batch in batches for i in batch.column(0).to_pylist()):
            offsets = np.memmap(_part(root, part, "offsets"), dtype="<i8", mode="r")
            if len(offsets) == 1:
                continue
            docs = np.memmap(_part(root, part, "docs"), dtype="<i8", mode="r")
            tokens = np.memmap(_part(root, part, "tokens"), dtype=f"<u{width}", mode="r")
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_TOKENS, "right")) - 1)
                at = offsets[first:last + 1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[first:last], mask=docs[first:last] == NO_ID), pa.array(at[:-1] + base), pa.array(np.diff(at)),
                    pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
                first = last

    if not parts:
        return spark.createDataFrame([], schema)
    return spark.range(0, len(parts), 1, len(parts)).mapInArrow(read, schema)

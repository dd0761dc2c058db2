"""Numeric columns packed into blocks, for iterative fits that read the same rows many times.

A block is one row that holds the values of thousands of customers as binary
arrays, so a pass over the data hands whole NumPy arrays to each task. Every
pass ends in one vector of sums, added up by Spark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskspark.session import cut_lineage

Arrays = dict[str, np.ndarray]
WHOLE = ("row", "positions")
#: Most tasks whose sums go straight to the driver.
DIRECT_SUMS = 32


def sparse_entries(vector: str) -> list:
    """A vector column as two array columns: ``positions`` of its entries and their ``entries``."""
    raw = F.unwrap_udt(vector)
    dense = F.transform(raw["values"], lambda _, i: i)
    return [F.coalesce(raw["indices"], dense).alias("positions"), raw["values"].alias("entries")]


def used_values(positions: pd.Series, entries: pd.Series, used: np.ndarray) -> np.ndarray:
    """One row for each sparse vector, with its values at the positions ``used`` (ascending)."""
    n = len(positions)
    values = np.zeros((n, len(used)))
    if n and len(used):
        at, row = np.concatenate(positions.to_list()).astype(int), np.repeat(np.arange(n), positions.map(len))
        column = np.minimum(np.searchsorted(used, at), len(used) - 1)
        own = used[column] == at
        values[row[own], column[own]] = np.concatenate(entries.to_list())[own]
    return values


def to_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (numbers, and arrays of numbers) packed into blocks, spread over all cores and written, so that every pass reads the same.

    Array columns must be equally long within a row; ``row`` then holds the row
    within the block of each of their values. ``block`` numbers the blocks.
    """
    lists = [f.name for f in rows.schema.fields if f.dataType.typeName() == "array"]
    names = [*rows.columns, *(["row"] if lists else [])]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows:
                packed = []
                for name in batch.schema.names:
                    column = batch.column(name)
                    packed.append((column.flatten() if name in lists else column).to_numpy(zero_copy_only=False).astype("<f8").tobytes())
                for name in lists[:1]:
                    sizes = batch.column(name).value_lengths().to_numpy(zero_copy_only=False)
                    packed.append(np.repeat(np.arange(batch.num_rows), sizes).astype("<f8").tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.array([p], pa.binary()) for p in packed)], names=["block", *names])
                number += 1

    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return cut_lineage(spread.mapInArrow(pack, ", ".join(["block bigint", *(f"`{name}` binary" for name in names)])))


def read_block(batch: pa.RecordBatch, i: int) -> Arrays:
    """The arrays of one block; row numbers and positions are whole numbers."""
    block = {name: np.frombuffer(batch.column(name)[i].as_py(), dtype="<f8") for name in batch.schema.names if name != "block"}
    return {name: a.astype(np.int64) if name in WHOLE else a for name, a in block.items()} | {"block": batch.column("block")[i].as_py()}


def unpacked(blocks: DataFrame, change: Callable[[Arrays], Arrays]) -> RDD:
    """What ``change`` gives for each block, as an RDD of arrays: hundreds of short passes over it need no query plan each."""
    names = [name for name in blocks.columns if name != "block"]

    def arrays(row: Row) -> Arrays:
        block = {name: np.frombuffer(row[name], dtype="<f8") for name in names}
        return change({name: a.astype(np.int64) if name in WHOLE else a for name, a in block.items()})

    return blocks.rdd.map(arrays)


def sum_over_arrays(blocks: RDD, part: Callable[[Arrays], np.ndarray]) -> np.ndarray:
    """Like ``sum_over_blocks``, for blocks that are unpacked."""
    def partial(own: Iterator[Arrays]) -> Iterator[np.ndarray]:
        total = None
        for block in own:
            found = part(block)
            total = found if total is None else total + found
        return iter([] if total is None else [total])

    sums = blocks.mapPartitions(partial)
    return sums.treeReduce(np.add) if blocks.getNumPartitions() > DIRECT_SUMS else np.sum(sums.collect(), axis=0)


def _summed(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for own in vectors:
        total = own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f8").tobytes()], pa.binary())], names=["sums"])


def sum_over_blocks(blocks: DataFrame, part: Callable[[Arrays], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``part`` gives for each: a vector of fixed length; empty without blocks.

    Each task adds up its own blocks. With many tasks, about the square root of
    their number add up those sums before the last few reach the driver.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed(part(read_block(batch, i)) for batch in batches for i in range(batch.num_rows))

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed(np.frombuffer(own.as_py(), dtype="<f8") for batch in batches for own in batch.column(0))

    sums, tasks = blocks.mapInArrow(partial, "sums binary"), blocks.sparkSession.sparkContext.defaultParallelism
    if tasks > DIRECT_SUMS:
        sums = sums.repartition(math.isqrt(tasks)).mapInArrow(combined, "sums binary")
    found = [np.frombuffer(r.sums, dtype="<f8") for r in sums.collect()]
    return np.sum(found, axis=0) if found else np.zeros(0)

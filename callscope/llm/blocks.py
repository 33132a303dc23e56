"""Blocks of texts that refer to their distinct keys by number.

A value that belongs to each word (or other key) of a corpus is needed wherever the
word occurs, and the table of all words can be too large to broadcast. Texts are
therefore grouped into blocks of several megabytes. A block lists each of its distinct
keys once and its texts as numbers in that list, so that a join with the table of
values moves one row per block and key instead of one per occurrence. No key has more
rows in that join than there are blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.text import tidy
from callscope.session import new_work_dir

TEXT_BYTES = 6 << 20
MAX_BUCKETS = 100_000  # more are refused by default


def block_ids() -> Iterator[int]:
    """Ids for the blocks that one task makes, unlike those of any other task."""
    first = TaskContext.get().partitionId() << 32
    while True:
        yield first
        first += 1


def packed(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    """Compress numbers with their first bytes together, then their second bytes, and so on."""
    width = np.dtype(kind).itemsize
    return zstandard.compress(np.asarray(numbers).astype(kind).view(np.uint8).reshape(-1, width).T.tobytes())


def unpacked(data: bytes, kind: str = "<i4") -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def span_texts(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of each span; ``inside`` marks exactly the bytes that spans cover."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def number_texts(texts: list[pa.LargeBinaryArray]) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct texts of all arrays together: each text's number, and the text of each number."""
    found = pa.concat_arrays(texts).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.cast(pa.large_string())


def one_row(schema: pa.Schema, *values) -> pa.RecordBatch:
    """A batch of one row; arrays become list values."""
    columns = [pa.array([value], field.type) if not isinstance(value, pa.Array)
               else pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value.cast(field.type.value_type))
               for value, field in zip(values, schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema.names)


def save_by_block(blocks: DataFrame, label: str, buckets: int) -> DataFrame:
    """Write blocks as a table in buckets of blocks, so that grouping them by block needs no shuffle."""
    spark = blocks.sparkSession
    path = new_work_dir(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    blocks.write.bucketBy(min(max(buckets, 1), MAX_BUCKETS), "block").option("path", path).saveAsTable(name)
    return spark.table(name)


def look_up(blocks: DataFrame, table: DataFrame, on: list[str], finish: Callable[[pa.Table, pa.Table], pa.Table],
            schema: str) -> DataFrame:
    """Bring each block the rows of ``table`` for its ``keys`` and apply ``finish`` to both.

    ``on`` names the table's columns to join on; its last one meets the block's keys,
    any others the block's columns of that name. ``finish`` gets the block without its
    keys, and the rows found with the key's ``number`` in the block. Keys that the
    table lacks have no row.
    """
    *shared, key = on
    keys = blocks.select(F.col("block").alias("block"), *shared, F.posexplode("keys").alias("number", key))
    found = keys.join(table, on).drop(*on)
    return (blocks.withColumn("n_keys", F.size("keys")).drop("keys").groupBy("block")
            .cogroup(found.groupBy("block")).applyInArrow(tidy(finish), schema))

"""Reversible line deduplication over a growing corpus.

An index remembers which documents hold which lines. Its exact part is a table
of references, one signed row for each line and document: adding documents
appends rows with +1, deleting them appends -1, and a line is held while its
references add up. Sharded cuckoo filters in front of it tell which lines of a
new batch were never seen, so only lines that are repeated in the batch, or that
a filter knows, are looked up in the exact table. All state lies in one folder,
in a new subfolder for each change; a change that failed half-way isn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.cuckoo import CuckooFilter
from callscope.llm.rows import row_schema
from callscope.llm.text import TO_LOWER, hash_spans, line_spans, text_blocks, word_spans

LEAST_CHARS = 10
SHARDS = 64
REFERENCES = "key long, doc_id long, sign int"
FILTERS = "shard int, key long, filters array<binary>"


def _keyed_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, row and eligibility of each line. A key is the line stripped of outer white space, A-Z lower-cased."""
    starts, ends, rows = line_spans(data, offsets)
    word_starts, word_ends, _ = word_spans(data, offsets)
    first, after = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    filled = np.flatnonzero(after > first)
    begins, stops = word_starts[first[filled]], word_ends[after[filled] - 1]
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    keys, counted = np.zeros(len(starts), np.uint64), np.zeros(len(starts), bool)
    keys[filled] = hash_spans(TO_LOWER[data], begins, stops)
    counted[filled] = characters[stops] - characters[begins] >= LEAST_CHARS
    return keys, rows, counted


def _document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct line keys of each document."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, _, data, offsets in text_blocks(batch.column("text")):
            keys, rows, counted = _keyed_lines(data, offsets)
            keys, rows = keys[counted], rows[counted]
            order = np.lexsort((keys, rows))
            keys, rows = keys[order], rows[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(ids[first + rows[new]])],
                                             ["key", "doc_id"])


def document_lines(documents: DataFrame) -> DataFrame:
    """Rows (key, doc_id) of all lines of ``LEAST_CHARS`` code points or more. Rows without doc_id hold none."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                         F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_document_lines, "key long, doc_id long")


class LineIndex:
    """The lines of a corpus, in a folder of its own. Documents are known by doc_id; add each once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.changes = spark, folder, 0

    def _read(self, table: str, schema: str, changes: int) -> DataFrame:
        """A table's rows from the first so many changes, with the change's number."""
        rows = self.spark.createDataFrame([], f"{schema}, change int").where("false")  # leaves the plan
        for number in range(changes):
            part = self.spark.read.schema(schema).parquet(f"{self.folder}/{number}/{table}")
            rows = rows.unionByName(part.withColumn("change", F.lit(number)))
        return rows

    def filters(self) -> DataFrame:
        """The current filters: those of each shard's last change."""
        rows = self._read("filters", FILTERS, self.changes).where("filters is not null")
        return rows.groupBy("shard").agg(F.max_by("filters", "change").alias("filters"))

    def held_lines(self, keys: DataFrame, changes: int) -> DataFrame:
        """Which documents hold these keys after so many changes: rows (key, doc_id)."""
        return (self._read("references", REFERENCES, changes).join(keys, "key", "left_semi").groupBy("key", "doc_id")
                .agg(F.sum("sign").alias("count")).where("count > 0").select("key", "doc_id"))

    def holders(self, keys: DataFrame, changes: int | None = None) -> DataFrame:
        """Number of documents and the smallest doc_id that hold each of these keys now; keys no one holds are absent."""
        held = self.held_lines(keys, self.changes if changes is None else changes)
        return held.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))

    def _change(self, keys: DataFrame, remove: bool) -> DataFrame:
        """Pass rows (key, documents), one a key, through the filters; returns the keys to look up."""
        path = f"{self.folder}/{self.changes}/filters"

        def update(shard: tuple, batch: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            known = batch["key"].to_numpy(np.int64).view(np.uint64)
            filters = [CuckooFilter.from_bytes(x) for x in (stored["filters"].iloc[0] if len(stored) else [])]
            seen = np.zeros(len(known), bool)
            for own in filters:
                hit = own.contains(known) & ~seen
                if remove:
                    own.remove(known[hit])
                seen |= hit
            suspects = known[seen | (batch["documents"].to_numpy() > 1)]
            new = known[:0] if remove else known[~seen]
            if len(new) and filters:
                new = filters[-1].add(new)
            while len(new):
                filters.append(CuckooFilter.for_keys(2 * len(new)))
                new = filters[-1].add(new)
            return pd.DataFrame({"shard": shard[0], "key": pd.array([None, *suspects.view(np.int64).tolist()], "Int64"),
                                 "filters": [[x.to_bytes() for x in filters], *[None] * len(suspects)]})

        shard = F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int").alias("shard")
        (keys.select(shard, "key", "documents").groupBy("shard")
         .cogroup(self.filters().groupBy("shard")).applyInPandas(update, FILTERS)
         .write.parquet(path))
        return self.spark.read.schema(FILTERS).parquet(path).where("key is not null").select("key")

    def add(self, documents: DataFrame) -> DataFrame:
        """Add documents. Returns repeated lines (key, doc_id), those a smaller doc_id holds too.

        They may lie in documents of earlier changes, which lose a line once a
        smaller doc_id brings it.
        """
        path = f"{self.folder}/{self.changes}/references"
        document_lines(documents).withColumn("sign", F.lit(1)).write.parquet(path)
        lines = self.spark.read.schema(REFERENCES).parquet(path)
        suspects = self._change(lines.groupBy("key").agg(F.count("*").alias("documents")), remove=False)
        self.changes += 1
        repeated = self.holders(suspects).where("documents > 1")
        stored = lines.select("key", "doc_id").unionByName(self.held_lines(suspects, self.changes - 1))
        return stored.join(repeated, "key").where("doc_id > first_doc").select("key", "doc_id").distinct()

    def delete(self, documents: DataFrame) -> DataFrame:
        """Take documents that were added before out again, by their doc_id and text.

        Returns the lines to restore (key, doc_id): those whose first document went,
        with the next one that holds them.
        """
        path = f"{self.folder}/{self.changes}/references"
        document_lines(documents).withColumn("sign", F.lit(-1)).write.parquet(path)
        keys = self.spark.read.schema(REFERENCES).parquet(path).select("key").distinct()
        held = self.holders(keys, self.changes + 1)
        self._change(keys.join(held, "key", "left_anti").withColumn("documents", F.lit(1)), remove=True)
        before = self.holders(keys, self.changes).select("key", F.col("first_doc").alias("gone"))
        self.changes += 1
        return held.join(before, "key").where("gone < first_doc").select("key", F.col("first_doc").alias("doc_id"))


def drop_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Remove rows (key, doc_id) of lines from the texts and add ``line_counts`` (n_lines, n_dropped).

    Other lines keep their order and are joined by line breaks. A null text
    becomes an empty one; an input column ``line_counts`` is replaced.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            drops = batch.column("drops")
            bounds, values = drops.offsets.to_numpy(), drops.values.to_numpy(zero_copy_only=False).view(np.uint64)
            lines, dropped = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, end, data, offsets in text_blocks(batch.column("text")):
                keys, rows, counted = _keyed_lines(data, offsets)
                lines[first:end] = np.bincount(rows, minlength=end - first)
                cuts = np.searchsorted(rows, np.arange(end - first + 1))
                for row in np.flatnonzero(np.diff(bounds[first:end + 1])):
                    own = slice(cuts[row], cuts[row + 1])
                    place = first + row
                    out = counted[own] & np.isin(keys[own], values[bounds[place]:bounds[place + 1]])
                    dropped[place] = out.sum()
                    texts[place] = "\n".join(x for x, gone in zip(texts[place].split("\n"), out.tolist(), strict=True) if not gone)
            counts = pa.StructArray.from_arrays([pa.array(lines), pa.array(dropped)], ["n_lines", "n_dropped"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), counts],
                                             ["row", "text", "line_counts"])

    keys = repeated.groupBy(F.col("doc_id").alias("dropped_id")).agg(F.collect_list("key").alias("drops"))
    columns = [c for c in documents.columns if c != "line_counts"]
    rows = (documents.select(F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("row"),
                             F.col("doc_id").cast("long").alias("own_id"), F.col("text").cast("string").alias("text"))
            .join(keys, F.col("own_id") == F.col("dropped_id"), "left")
            .select("row", "text", F.coalesce("drops", F.array().cast("array<long>")).alias("drops")))
    return (rows.mapInArrow(rewrite, row_schema(rows, "text string, line_counts struct<n_lines: bigint, n_dropped: bigint>"))
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns], "line_counts"))

"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases: each is the shortest run of words not
seen as a phrase before. Texts that compress each other well share phrases, so
the minimum hashes of two phrase sets estimate their compression-like likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callscope.llm.rows import row_schema
from callscope.llm.text import hash_spans, mix, text_blocks, word_spans
from callscope.session import new_work_dir

HASHES = 64
_FACTORS = np.random.default_rng(7).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASK, _STEP = (1 << 64) - 1, 0x9E3779B97F4A7C15


def phrase_hashes(words: list[int]) -> list[int]:
    """Parse a sequence of word hashes into its distinct dictionary phrases.

    A last run that repeats a phrase adds nothing. The set depends on the whole
    sequence, in order.
    """
    phrases: set[int] = set()
    run = 0
    for word in words:
        run = (run * _STEP + word) & _MASK
        if run not in phrases:
            phrases.add(run)
            run = 0
    return list(phrases)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``HASHES`` 16-bit minimum hashes a text; texts without words have zeros."""
    found = np.zeros((len(texts), HASHES), np.uint16)
    for first, end, data, offsets in text_blocks(texts):
        starts, ends, rows = word_spans(data, offsets)
        words = hash_spans(data, starts, ends).tolist()
        cuts = np.searchsorted(rows, np.arange(end - first + 1)).tolist()
        sets = [phrase_hashes(words[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        sizes = np.array([len(x) for x in sets])
        filled = np.flatnonzero(sizes)
        if not len(filled):
            continue
        values = mix(np.array([x for own in sets for x in own], np.uint64))
        begins = (np.cumsum(sizes) - sizes)[filled]
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat((values * factor) >> np.uint64(24), begins)
            found[first + filled, k] = least & np.uint64(0xFFFF)
    return found


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal minimum hashes: an estimate of the Jaccard similarity of the phrase sets."""
    return (left == right).mean(1)


def add_fingerprints(documents: DataFrame) -> DataFrame:
    """Add ``fingerprint`` (hexadecimal) to each row; a null text is empty. A column of that name is replaced."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [row.tobytes().hex() for row in signatures(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(prints, pa.string())], ["row", "fingerprint"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "fingerprint"]).alias("row"),
                            F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(fingerprint, row_schema(rows, "fingerprint string"))
            .select("row.*", "fingerprint"))


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compare(ids: list, texts: list[str]) -> dict[str, list]:
    """Compare each text but the last with its edited form and with the text after it."""
    sizes = [len(text) for text in texts]
    edited = [text[:n - n // 4] + after[:n // 4] for text, after, n in zip(texts[:-1], texts[1:], sizes[:-1], strict=True)]
    own, changed = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
    return {
        "doc_id": ids[:-1], "n_chars": sizes[:-1],
        "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        "fingerprint": [row.tobytes().hex() for row in own[:-1]],
        "edited_fingerprint": [row.tobytes().hex() for row in changed],
        "near_edited": likeness(own[:-1], changed).tolist(),
        "near_next": likeness(own[:-1], own[1:]).tolist(),
    }


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited form that ends like the next document begins.

    The last quarter of a text's code points (rounded down) is replaced by the
    first as many of the document with the next higher doc_id; the first
    document follows the last. Rows with equal doc_id are ordered by text. The
    documents are sorted over the cluster; only each partition's first and last
    text meet in one task afterwards.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "fingerprints")
    schema = f"{COMPARED}, part int, text string"
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    compared = to_arrow_schema(StructType.fromDDL(COMPARED))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 2 * TaskContext.get().partitionId()

        def edge(doc_id: int | None, text: str, place: int) -> pa.RecordBatch:
            row = dict.fromkeys(kinds.names) | {"doc_id": doc_id, "part": place, "text": text}
            return pa.RecordBatch.from_pylist([row], kinds)

        ids, texts = [], []
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                if not ids:
                    yield edge(some.column("doc_id")[0].as_py(), some.column("text")[0].as_py(), part)
                ids += some.column("doc_id").to_pylist()
                texts += some.column("text").to_pylist()
                found = _compare(ids, texts)
                blank = [None] * len(found["doc_id"])
                yield pa.RecordBatch.from_pydict({**found, "part": blank, "text": blank}, kinds)
                ids, texts = ids[-1:], texts[-1:]
        if ids:
            yield edge(ids[0], texts[0], part + 1)

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(pairs, schema).write.parquet(path))
    written = spark.read.schema(schema).parquet(path)

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, texts = table["doc_id"].to_pylist(), table["text"].to_pylist()
        for last in range(1, len(ids), 2):
            after = (last + 1) % len(ids)
            yield pa.RecordBatch.from_pydict(_compare([ids[last], ids[after]], [texts[last], texts[after]]), compared)

    edges = written.where("part is not null").select("doc_id", "part", "text").orderBy("part").coalesce(1)
    return written.where("part is null").select(*compared.names).unionByName(edges.mapInArrow(join_edges, COMPARED))

"""Encode and decode texts through a table of distinct words.

Texts are split at ASCII white space. Each distinct word of the corpus is encoded once
by the tokenizer, and its ids are joined back to the texts by the word's position. Ids
are decoded by a join with the vocabulary's pieces. This is exact for tokenizers whose
tokens never hold white space.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.blocks import block_ids, number_texts, one_row, packed, save_by_block, span_texts, unpacked
from callscope.llm.text import IS_SPACE, hash_spans, text_blocks, tidy, tidy_batches, word_spans

BLOCKS_SCHEMA = pa.schema({"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_words": pa.binary(),
                           "words": pa.binary(), "keys": pa.list_(pa.string())})
BLOCKS_DDL = "block long, doc_ids array<long>, n_words binary, words binary, keys array<string>"
NAMES = ["doc_id", "ids", "decoded"]
TEXT_BYTES = 32 << 20  # of a block; larger blocks share more words
TEXTS_IN_BUCKET = 4_000
WORDS_IN_SHARE = 400_000
WORDS_AT_ONCE = 5_000
TEXTS_AT_ONCE = 500


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = block_ids()
    doc_ids, n_words, words, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        numbers, keys = number_texts(words)
        return one_row(BLOCKS_SCHEMA, next(blocks), pa.concat_arrays(doc_ids), packed(np.concatenate(n_words)), packed(numbers), keys)

    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text")):
            starts, ends, rows = word_spans(data, offsets)
            doc_ids.append(batch.column("doc_id").slice(first, end - first))
            n_words.append(np.bincount(rows, minlength=end - first))
            words.append(span_texts(data, ~IS_SPACE[data], starts, ends))
            size += len(data)
            if size >= TEXT_BYTES:
                yield block()
                doc_ids, n_words, words, size = [], [], [], 0
    if doc_ids:
        yield block()


def encode_words(blocks: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of the words in each block's ``keys``; equal words are brought together and encoded once.

    Words are dealt by their hash. What a block sends to one share travels as a single
    row and comes back so: the block, the words' numbers in it, and their ids with the
    number of ids of each, packed.
    """
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)  # one fixed file of a few megabytes
    shares = 1 + (blocks.agg(F.sum(F.size("keys"))).first()[0] or 0) // WORDS_IN_SHARE

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys in zip(batch.column("block"), batch.column("keys"), strict=True):
                words = keys.values.cast(pa.large_binary())
                offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
                data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
                share = hash_spans(data[offsets[0]:offsets[-1]], offsets[:-1] - offsets[0], offsets[1:] - offsets[0]) % np.uint64(shares)
                order = np.argsort(share, kind="stable")
                found, begins = np.unique(share[order], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(order)), pa.int32()), keys.values.cast(pa.string()).take(pa.array(order)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), pa.array([block.as_py()] * len(found), pa.int64()),
                     pa.array([packed(own) for own in np.split(order, begins[1:])][:len(found)], pa.binary()),
                     pc.binary_join(lists, " ")], ["share", "block", "numbers", "words"])

    def encode(rows: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(shared.value)
        model.no_truncation()
        model.no_padding()
        lists = pc.split_pattern(rows.column("words").combine_chunks().cast(pa.large_string()), " ")
        words = lists.flatten().dictionary_encode()
        ids: list[bytes] = []
        for at in range(0, len(words.dictionary), WORDS_AT_ONCE):
            part = words.dictionary.slice(at, WORDS_AT_ONCE).to_pylist()
            ids += [np.array(e.ids, "<i4").tobytes() for e in model.encode_batch_fast(part, add_special_tokens=False)]
        sizes = np.array([len(own) // 4 for own in ids])
        parts = np.split(words.indices.to_numpy(), lists.offsets.to_numpy()[1:-1])
        return pa.table([rows.column("block"), rows.column("numbers"), pa.array([packed(sizes[own]) for own in parts], pa.binary()),
                         pa.array([packed(np.frombuffer(b"".join([ids[k] for k in own]), "<i4")) for own in parts], pa.binary())],
                        ["block", "numbers", "sizes", "ids"])

    return (blocks.select(F.col("block").alias("block"), "keys").mapInArrow(tidy_batches(deal), "share long, block long, numbers binary, words string")
            .groupBy("share").applyInArrow(tidy(encode), "block long, numbers binary, sizes binary, ids binary"))


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The token ``ids`` of each text and the text ``decoded`` from them, with its doc_id.

    A null text is empty; empty texts have no ids and decode to an empty text. Repeated
    rows and rows without doc_id come back once each. Only doc_id and text are read.
    ``tokenizer`` is the JSON definition of a tokenizer without a decoder, whose
    decoded text is its pieces joined by spaces. Special tokens found in a text count
    as tokens and stay in the decoded text; none are added.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = save_by_block(rows.mapInArrow(tidy_batches(_split), BLOCKS_DDL), "words", documents.count() // TEXTS_IN_BUCKET)
    definition = json.loads(tokenizer)
    ids = {**definition["model"]["vocab"], **{t["content"]: t["id"] for t in definition["added_tokens"]}}
    pieces = np.full(max(ids.values()) + 1, None, object)
    pieces[list(ids.values())] = list(ids)
    vocabulary = documents.sparkSession.sparkContext.broadcast(pa.array(pieces, pa.string()))  # as long as the tokenizer's

    def join_texts(block: pa.Table, found: pa.Table) -> pa.Table:
        """Put the ids of each text's words together and join them with their pieces."""
        doc_ids = block.column("doc_ids").combine_chunks().flatten()
        ends = np.cumsum(unpacked(block.column("n_words")[0].as_py()))
        words = unpacked(block.column("words")[0].as_py())
        numbers, sizes, ids = (np.concatenate([np.zeros(0, np.int32), *map(unpacked, found.column(name).to_pylist())])
                               for name in ("numbers", "sizes", "ids"))
        lengths, begins = np.zeros((2, block.column("n_keys")[0].as_py()), np.int64)
        lengths[numbers] = sizes
        begins[numbers] = np.cumsum(sizes) - sizes
        parts = [pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.int32())), pa.array([], pa.string())], NAMES)]
        for at in range(0, len(ends), TEXTS_AT_ONCE):
            stops = ends[at:at + TEXTS_AT_ONCE]
            own = words[ends[at - 1] if at else 0:stops[-1]]
            upto = np.concatenate(([0], np.cumsum(lengths[own])))
            tokens = pa.array(ids[np.repeat(begins[own] - upto[:-1], lengths[own]) + np.arange(upto[-1])])
            edges = pa.array(np.append(0, upto[stops - stops[-1] + len(own)]), pa.int32())
            decoded = pc.binary_join(pa.ListArray.from_arrays(edges, vocabulary.value.take(tokens)), " ")
            parts.append(pa.table([doc_ids.slice(at, len(stops)), pa.ListArray.from_arrays(edges, tokens), decoded], NAMES))
        return pa.concat_tables(parts)

    return (blocks.withColumn("n_keys", F.size("keys")).drop("keys").groupBy("block")
            .cogroup(encode_words(blocks, tokenizer).groupBy("block")).applyInArrow(tidy(join_texts), "doc_id long, ids array<int>, decoded string"))

"""Align the tokens of two tokenizers over the distinct texts of a corpus.

Equal texts are brought together by a shuffle on the full text, so that each is
tokenised and aligned once. Pairs of tokens that overlap are counted by the documents
that hold them, a text's copies included, and the counts go back to the texts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.blocks import block_ids, look_up, one_row, packed, unpacked
from callscope.llm.text import text_blocks, tidy_batches
from callscope.session import new_work_dir

PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both tokenizers start a new token at such a space, so the parts between can be tokenised one by one.
PART_BREAK = re.compile(r"(?<=[^ ]) (?=\S)")
TEXT_BYTES = 8 << 20
PARTS_AT_ONCE = 20_000  # as Python objects, tokens take many times the memory of their text
PAIR_BITS = 24  # of a pair's key, for the second tokenizer's id

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS_SCHEMA = pa.schema({
    "block": pa.int64(), "texts": pa.list_(pa.binary()), "measures": pa.binary(), "n_parts": pa.binary(), "parts": pa.binary(),
    "part_groups": pa.list_(pa.string()), "part_links": pa.binary(), "links": pa.binary(), "keys": pa.list_(pa.int64()), "documents": pa.list_(pa.int64())})
BLOCKS_DDL = ("block long, texts array<binary>, measures binary, n_parts binary, parts binary, part_groups array<string>, "
              "part_links binary, links binary, keys array<long>, documents array<long>")
ALIGNED_DDL = "text_key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The byte-level ranks and the word-piece model in ``folder`` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        return ranks.read(), pieces.read()


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Tokenises parts of texts, each with a space before it, with both tokenizers."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("byte-level", pat_str=PRETOKENS, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.first_sizes[list(tokens.values())] = [len(token) for token in tokens]
        self.second_bytes = [_piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.second_sizes = np.array([len(piece) for piece in self.second_bytes])

    def __call__(self, parts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Per part its four measures (all zero if tokens don't give its bytes back), groups and number of links; all links' keys."""
        found = [self._align(parts.slice(at, PARTS_AT_ONCE).to_pylist()) for at in range(0, len(parts), PARTS_AT_ONCE)]
        measures, groups, n_links, links = zip(*found, strict=True)
        return np.concatenate(measures, axis=1), pa.concat_arrays(groups), np.concatenate(n_links), np.concatenate(links)

    def _align(self, parts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        a = [self.first.encode_ordinary(" " + part) for part in parts]
        b = self.second.encode(parts, num_threads=1)
        exact = [b"".join([self.second_bytes[i] for i in ids]) == b" " + part.encode() for part, ids in zip(parts, b, strict=True)]
        for k in np.flatnonzero(~np.array(exact, bool)):
            a[k], b[k] = [], []
        n_a, n_b = np.array([len(ids) for ids in a], np.int64), np.array([len(ids) for ids in b], np.int64)
        a, b = (np.array([i for ids in lists for i in ids], np.int64) for lists in (a, b))
        # Both sequences cover the same bytes, so one axis holds the ends of all parts' tokens.
        end_a, end_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        last_a = np.flatnonzero(np.isin(end_a, end_b, assume_unique=True)) + 1
        last_b = np.flatnonzero(np.isin(end_b, end_a, assume_unique=True)) + 1
        upto_a = np.concatenate(([0], np.cumsum(n_a)))
        group_upto = np.searchsorted(last_a, upto_a, "right")
        from_b = np.searchsorted(end_b, end_a - self.first_sizes[a], "right")
        n_met = np.searchsorted(end_b, end_a, "left") - from_b + 1
        link_upto = np.concatenate(([0], np.cumsum(n_met)))
        met = np.repeat(from_b - link_upto[:-1], n_met) + np.arange(link_upto[-1])
        links = np.repeat(a, n_met) << PAIR_BITS | b[met]
        n_links = np.diff(link_upto[upto_a])

        names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups, x, y = [], 0, 0
        for next_x, next_y in zip(last_a.tolist(), last_b.tolist(), strict=True):
            groups.append(f"{','.join(names_a[x:next_x])}|{','.join(names_b[y:next_y])}")
            x, y = next_x, next_y
        bounds = group_upto.tolist()
        joined = [";".join(groups[p:q]) for p, q in zip(bounds, bounds[1:])]
        return np.stack([n_a, n_b, np.diff(group_upto), n_links]), pa.array(joined, pa.string()), n_links, links


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    upto = np.concatenate(([0], np.cumsum(sizes)))
    return np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``sizes`` values."""
    upto = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def _finish(block: pa.Table, found: pa.Table) -> pa.Table:
    """Add the counts of its links to each text and write out its groups."""
    numbers = found.column("number").to_numpy()
    counts, best = np.zeros(block.column("n_keys")[0].as_py(), np.int64), np.zeros(block.column("n_keys")[0].as_py(), np.int64)
    counts[numbers], best[numbers] = found.column("documents").to_numpy(), found.column("is_best").to_numpy()
    links, part_links, n_parts, parts = (unpacked(block.column(c)[0].as_py()) for c in ("links", "part_links", "n_parts", "parts"))
    groups = np.array([*block.column("part_groups")[0].as_py(), None], object)[:-1]
    ends = np.cumsum(n_parts)
    measures = unpacked(block.column("measures")[0].as_py(), "<i8").reshape(len(MEASURES), -1)
    texts = [";".join(groups[parts[a:b]]) if tokens else "" for a, b, tokens in zip(ends - n_parts, ends, measures[0], strict=True)]
    lossless = measures[0] > 0
    n_best, count_sum = (_sums(_sums(v[links], part_links)[parts], n_parts) * lossless for v in (best, counts))
    return pa.table([block.column("texts").combine_chunks().flatten(), *measures, n_best, count_sum, pa.array(texts, pa.string())],
                    ["text_key", *MEASURES, "n_best", "count_sum", "groups"])


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("string"), 256))


def align_texts(documents: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Align both tokenizers' tokens on each distinct text that isn't null or empty.

    Byte positions where tokens of both end cut a text into ``groups``, written as
    ``a1,a2|b1;a3|b2`` with both tokenizers' ids. Two tokens whose bytes overlap are a
    link; ``count_sum`` adds up the number of documents that hold each link's pair of
    ids, and ``n_best`` counts the links whose pair is the most widespread of its first
    id. Texts that either tokenizer's tokens don't give back byte by byte have no groups
    and zeros. Only ``text`` is read; ``text_key`` identifies it (see ``join_texts``).
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((ranks, pieces))  # two fixed files of about 1 MB

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, ids = Aligner(*shared.value), block_ids()
        for batch in batches:
            for first, end, _, _ in text_blocks(batch.column("text"), TEXT_BYTES):
                split = [pa.array(PART_BREAK.split(text.as_py()), pa.large_string()) for text in batch.column("text").slice(first, end - first)]
                n_parts = np.array([len(own) for own in split])
                distinct = pa.concat_arrays(split).dictionary_encode()
                del split
                parts = distinct.indices.to_numpy()
                measures, groups, part_links, pairs = aligner(distinct.dictionary)
                # A text with a part that isn't given back has no tokens at all.
                lossless = _sums((measures[0] == 0)[parts].astype(np.int64), n_parts) == 0
                totals = np.stack([_sums(own[parts], n_parts) * lossless for own in measures])
                keys, links = np.unique(pairs, return_inverse=True)
                sizes = part_links[parts]
                links_of_texts = links[_ranges((np.cumsum(part_links) - part_links)[parts], sizes)]
                owners = np.repeat(np.repeat(np.arange(len(n_parts)), n_parts), sizes)
                held = np.unique((owners * len(keys) + links_of_texts)[lossless[owners]])
                copies = batch.column("copies").slice(first, end - first).to_numpy()
                documents = np.zeros(len(keys), np.int64)
                np.add.at(documents, held % max(len(keys), 1), copies[held // max(len(keys), 1)])
                yield one_row(BLOCKS_SCHEMA, next(ids), batch.column("text_key").slice(first, end - first), packed(totals, "<i8"),
                              packed(n_parts), packed(parts), groups, packed(part_links), packed(links),
                              pa.array(keys), pa.array(documents))

    path = new_work_dir(spark, "alignments")
    texts = (documents.select(F.col("text").cast("string").alias("text")).where("text <> ''")
             .groupBy("text").agg(F.count("*").alias("copies")).withColumn("text_key", text_key(F.col("text"))))
    texts.mapInArrow(tidy_batches(align), BLOCKS_DDL).write.parquet(path)
    blocks = spark.read.parquet(path)
    pairs = (blocks.select(F.explode(F.arrays_zip("keys", "documents")).alias("p")).groupBy(F.col("p.keys").alias("pair"))
             .agg(F.sum("p.documents").alias("documents")).where("documents > 0"))
    first_id = F.shiftright("pair", PAIR_BITS).alias("first_id")
    most = pairs.groupBy(first_id).agg(F.max("documents").alias("most"))  # at most one row per entry of the vocabulary
    counted = pairs.withColumn("first_id", first_id).join(F.broadcast(most), "first_id").select(
        "pair", "documents", (F.col("documents") == F.col("most")).cast("int").alias("is_best"))
    return look_up(blocks.drop("documents"), counted, ["pair"], _finish, ALIGNED_DDL)


def join_texts(documents: DataFrame, aligned: DataFrame) -> DataFrame:
    """The columns of ``aligned`` for each document's doc_id; null where its text is null or empty.

    The documents' side has one small row each, so that adaptive execution can split a
    text with very many copies over several tasks.
    """
    rows = documents.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return rows.join(aligned, "text_key", "left").drop("text_key")

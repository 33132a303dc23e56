"""Pack documents into token sequences by bound-certified best-fit decreasing.

Documents longer than a sequence are cut into full pieces and a shorter first
one. Full pieces fill a sequence each. The rest are dealt over partitions, each
of which packs its own by best-fit decreasing and computes a lower bound on the
sequences it needs from dual feasible functions. A partition that meets its
bound is proven optimal. The others exchange their pieces and pack again.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.text import tidy_batches
from callscope.session import new_work_dir

PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000
PIECES_SCHEMA = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"


class Encoder:
    """Byte-pair encoding of whole texts into little-endian 32-bit ids.

    The ids are those of the byte-level vocabulary in ``ranks`` (base64 token
    and rank a line; a third field marks added tokens, which are found in a text
    before anything else). A space before a visible character always starts a new
    unit of this encoding, so texts are encoded word by word and frequent words
    are remembered.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        fields = [line.split() for line in ranks.splitlines() if line]
        pairs = [line for line in fields if len(line) == 2]
        self.added = {base64.b64decode(token).decode(): np.array([int(rank)], "<u4").tobytes() for token, rank, *more in fields if more}
        # In brackets, so that split() returns the tokens too; the longest first.
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PRETOKENS, special_tokens={},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.words: dict[str, bytes] = {}
        self.long_blank = re.compile(r"\s \s")

    def _plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return b"".join(self.added[part] if k % 2 else self._encode(part) for k, part in enumerate(self.added_pattern.split(text)))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if self.long_blank.search(text):  # runs of blanks are units of their own
            return self._plain(text)
        first, *rest = text.split(" ")
        known, parts = self.words, [self._plain(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = self._plain(" " + word)
                if len(known) < CACHED_WORDS and len(word) < 40:
                    known[word] = ids
            parts.append(ids)
        return b"".join(parts)


@functools.lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary of the byte-level tokenizer in ``folder`` (default: TOKENIZER_DIR), with its added tokens."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as file, open(f"{path}.json", "rb") as settings:
        added = [b"%s %d added" % (base64.b64encode(t["content"].encode()), t["id"]) for t in json.load(settings)["added_tokens"]]
        return b"\n".join([file.read(), *added])


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, keep_words: bool = True) -> DataFrame:
    """Cut each text's ids, ``end_id`` after the last, into pieces; a null text is empty. Repeated rows stay apart.

    Python workers remember frequent words for later tasks; without ``keep_words``, their memory is free after each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)  # one fixed file of about 1 MB
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value) if keep_words else Encoder(shared.value)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, copy, text in zip(*(batch.column(k) for k in ("doc_id", "copy", "text")), strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                begins = [0, *range((total - 1) % capacity + 1, total, capacity)]
                for piece, (a, b) in enumerate(zip(begins, [*begins[1:], total], strict=True)):
                    out.append((doc_id.as_py(), copy.as_py(), piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*out, strict=True) if out else [[]] * 6,
                    (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "copy", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("copy"),
                            F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tidy_batches(cut), PIECES_SCHEMA)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The best bound on the number of sequences over a family of dual feasible functions.

    For each cut k up to half the capacity: pieces above ``capacity - k`` count
    as full, pieces below k as nothing, all others by their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    weights = np.cumsum(counts * np.arange(capacity + 1))
    number = np.cumsum(counts)
    k = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - k]
    between = weights[capacity - k] - np.where(k > 0, weights[k - 1], 0)
    return int(np.max(full + -(-between // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences used."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a sequence has room r
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, own = capacity, used
            used += 1
        sequence[item], offset[item] = own, capacity - room
        left = room - length
        if not by_room[left] and left:
            open_rooms |= 1 << left
        if left:
            by_room[left].append(own)
    return sequence, offset, used


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_rows: int = 100_000, rounds: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces are dealt at random into groups of about ``group_rows``. Groups above
    their lower bound exchange pieces up to ``rounds`` times; the last packing
    stands. Sequence ids are unique, not consecutive.
    """
    spark = pieces.sparkSession
    base = new_work_dir(spark, "packing")
    columns = pieces.columns
    schema = pieces.withColumns({"group": F.lit(0).cast("long"), "sequence": F.lit(0).cast("long"),
                                 "offset": F.lit(0).cast("long"), "proven": F.lit(True)}).schema

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        group["sequence"], group["offset"], used = best_fit_decreasing(lengths, capacity)
        group["proven"] = used <= lower_bound(lengths, capacity)
        return group

    # Full pieces count down from -1; packed sequences count up by round, group and place in the group.
    done = pieces.where(F.col("length") == capacity).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = pieces.where(F.col("length") < capacity)
    for turn in range(rounds):
        groups = max(1, round(left.count() / group_rows))
        path = f"{base}/round-{turn}"
        dealt = left.withColumn("group", F.pmod(F.xxhash64("doc_id", "copy", "piece", F.lit(turn)), F.lit(groups)))
        dealt.groupBy("group").applyInPandas(pack, schema).write.parquet(path)
        packed = spark.read.parquet(path)
        final = packed if turn == rounds - 1 or groups == 1 else packed.where("proven")
        number = (F.col("group") * (1 << 24) + F.col("sequence")) * rounds + turn
        done = done.unionByName(final.select(*columns, number.alias("sequence_id"), "offset"))
        left = packed.where("not proven").select(*columns)
        if groups == 1 or left.isEmpty():
            break
    return done


def pack_documents(documents: DataFrame, ranks: bytes, capacity: int = 1024, keep_words: bool = True) -> DataFrame:
    """Tokenise, cut and pack ``documents``: one row a piece. Only doc_id and text are read."""
    path = new_work_dir(documents.sparkSession, "token-pieces")
    token_pieces(documents, ranks, capacity, keep_words=keep_words).write.parquet(path)
    return pack_pieces(documents.sparkSession.read.parquet(path), capacity)

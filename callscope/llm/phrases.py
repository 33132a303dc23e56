"""Mine phrases whose words occur together more often than apart.

Texts are dealt into shards of one language. Each shard builds an FM-index over its
word ids and enumerates its n-grams by extending intervals to the left and to the
right; counts are summed over the shards. An n-gram can only be frequent if every part
of it is, so words and word pairs that are rare over all shards are left out before
longer n-grams are counted. Nothing that reaches the minimum count is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callscope.llm.blocks import TEXT_BYTES, block_ids, look_up, number_texts, one_row, packed, span_texts, unpacked
from callscope.llm.text import TO_LOWER, spans_inside, text_blocks, tidy_batches
from callscope.session import new_work_dir

MAX_WORDS = 4
IS_BREAK = np.zeros(256, bool)
IS_BREAK[list(b".,;:!?\n\v\f\r")] = True
IS_WORD = ~IS_BREAK
IS_WORD[list(b" \t")] = False

SHARDS_SCHEMA = pa.schema({"block": pa.int64(), "lang": pa.string(), "words": pa.binary(), "keys": pa.list_(pa.string()), "counts": pa.list_(pa.int64())})
SHARDS_DDL = "block long, lang string, words binary, keys array<string>, counts array<long>"
PAIRS_DDL = "block long, ids binary, keys array<array<long>>, counts array<long>"


class WordIndex:
    """An FM-index over word ids, exact for patterns of up to ``MAX_WORDS`` words.

    ``ids`` is a sequence in which 0 ends each piece. Suffixes are sorted by their first
    words only, as many as a pattern may have. Row r of the index is preceded by
    the word ``ids[order[r] - 1]``, and ``following`` leads from each row to the row of
    the suffix that starts one word later.
    """

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.distinct, ranks = np.unique(ids, return_inverse=True)
        self.symbols = ranks
        width = 1
        while width < MAX_WORDS:
            _, ranks = np.unique(ranks * len(ids) + np.roll(ranks, -width), return_inverse=True)
            width *= 2
        self.order = np.argsort(ranks, kind="stable")
        self.following = np.argsort(self.symbols[self.order - 1], kind="stable")  # of the transform, the word before each row
        self.first_words = self.symbols[self.order[self.following] - 1]

    def intervals(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Every n-gram's interval of rows, by length: length, first row, count and whether to extend.

        An n-gram is one word put before an interval of the length before (a left
        extension) and, in the row order, part of another such interval (a right
        extension of that one). The consumer clears marks in the last array to stop both
        kinds of extension; n-grams beyond the end of a piece are never marked.
        """
        rows = np.arange(len(self.ids))
        starts = np.flatnonzero(np.diff(self.first_words, prepend=-1))
        wanted = self.distinct[self.first_words[starts]] != 0
        for length in range(1, MAX_WORDS + 1):
            counts = np.diff(starts, append=len(rows))
            yield length, starts, counts, wanted
            interval = np.repeat(np.arange(len(starts)), counts)
            shorter = interval[self.following]
            starts = np.flatnonzero((np.diff(self.first_words, prepend=-1) != 0) | (np.diff(shorter, prepend=-1) != 0))
            wanted = wanted[shorter[starts]] & wanted[interval[starts]]

    def words(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The word ids of the n-grams whose intervals begin at ``starts``, one row each."""
        first = self.order[self.following[starts]] - 1
        return self.ids[(first[:, None] + np.arange(length)) % len(self.ids)]


def _as_lists(words: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * words.shape[1], pa.int32()), pa.array(words.ravel(), pa.int64()))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each shard's distinct words; 0 separates pieces."""
    blocks = block_ids()
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            for _, _, data, offsets in text_blocks(own.column("text"), TEXT_BYTES):
                data = TO_LOWER[data]
                inside = IS_WORD[data]
                starts, ends, rows = spans_inside(inside, offsets)
                words, keys = number_texts([span_texts(data, inside, starts, ends)])
                piece = np.cumsum(IS_BREAK[data])[starts] + rows
                new = np.flatnonzero(np.diff(piece, prepend=piece[:1]))
                yield one_row(SHARDS_SCHEMA, next(blocks), lang, packed(np.append(np.insert(words + 1, new, 0), 0)), keys,
                              pa.array(np.bincount(words, minlength=len(keys))))


def _count_pairs(block: pa.Table, found: pa.Table) -> pa.Table:
    """Replace word numbers by the ids of frequent words and count all pairs of these."""
    ids = np.zeros(block.column("n_keys")[0].as_py() + 1, np.int64)
    ids[found.column("number").to_numpy() + 1] = found.column("id").to_numpy()
    ids = ids[unpacked(block.column("words")[0].as_py())]
    ids = ids[(ids != 0) | (np.roll(ids, 1) != 0)] if ids.any() else ids[:1]  # one separator is enough
    index = WordIndex(ids)
    for length, starts, counts, wanted in index.intervals():
        if length == 2:
            return pa.table([block.column("block"), pa.array([packed(ids, "<i8")]),
                             pa.ListArray.from_arrays(pa.array([0, wanted.sum()], pa.int32()), _as_lists(index.words(starts[wanted], 2))),
                             pa.ListArray.from_arrays(pa.array([0, wanted.sum()], pa.int32()), pa.array(counts[wanted]))],
                            ["block", "ids", "keys", "counts"])


def _count_longer(block: pa.Table, found: pa.Table) -> pa.Table:
    """Count the n-grams of three words and more in which every pair is frequent."""
    index = WordIndex(unpacked(block.column("ids")[0].as_py(), "<i8"))
    phrases, totals = [pa.array([], pa.list_(pa.int64()))], [np.zeros(0, np.int64)]
    for length, starts, counts, wanted in index.intervals():
        if length == 2:
            pairs = np.flatnonzero(wanted)
            wanted[:] = False
            wanted[pairs[found.column("number").to_numpy()]] = True  # the pairs were numbered in this order
        elif length > 2:
            phrases.append(_as_lists(index.words(starts[wanted], length)))
            totals.append(counts[wanted])
    return pa.table([pa.concat_arrays(phrases), np.concatenate(totals)], ["phrase", "count"])


def mine_phrases(documents: DataFrame, min_count: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words per language, most cohesive first.

    Words are compared with A-Z lower-cased; phrases don't cross punctuation or line
    breaks. A phrase's score compares its count ``a`` with the counts ``l`` and ``r``
    of its two parts, at its weakest cut: floor(2,000,000 a / (l + r)). A phrase is left
    out if at least four fifths of its occurrences lie in one longer phrase. ``n`` is
    the language's number of words. A null ``lang`` is ``und`` and a null text is
    empty; repeated rows count each time. Only lang and text are read.
    """
    spark = documents.sparkSession
    base = new_work_dir(spark, "phrases")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def totals(shards: DataFrame, *by: str) -> DataFrame:
        pairs = shards.select(*by, F.explode(F.arrays_zip("keys", "counts")).alias("k"))
        return pairs.groupBy(*by, F.col("k.keys").alias("phrase")).agg(F.sum("k.counts").alias("a"))

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    shards = saved(rows.mapInArrow(tidy_batches(_split), SHARDS_DDL), "shards")
    sizes = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    words = saved(totals(shards, "lang").where(F.col("a") >= min_count).select(
        "lang", F.col("phrase").alias("word"), "a", (1 + F.monotonically_increasing_id()).alias("id")), "words")
    indexed = saved(look_up(shards.drop("counts"), words.select("lang", "word", "id"), ["lang", "word"], _count_pairs, PAIRS_DDL), "pairs")
    pairs = saved(totals(indexed).where(F.col("a") >= min_count), "frequent-pairs")
    longer = (look_up(indexed.drop("counts"), pairs.select("phrase"), ["phrase"], _count_longer, "phrase array<long>, count long")
              .groupBy("phrase").agg(F.sum("count").alias("a")).where(F.col("a") >= min_count))
    found = saved(pairs.unionByName(longer), "frequent")
    return _rank(found, words, sizes, top)


def _rank(found: DataFrame, words: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """Score frequent phrases, given as lists of word ids, and keep each language's best."""
    counts = found.unionByName(words.select(F.array("id").alias("phrase"), "a"))
    # Of all longer phrases around a phrase, the most frequent one has just one word more.
    around = (found.where(F.size("phrase") > 2)
              .select("a", F.explode(F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))).alias("phrase"))
              .groupBy("phrase").agg(F.max("a").alias("longer")))
    left = found.join(around, "phrase", "left").where("longer is null or 5 * longer < 4 * a").drop("longer")
    part = lambda name: counts.select(F.col("phrase").alias(f"{name}_part"), F.col("a").alias(name))
    cuts = (left.select("phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
            .withColumns({"l_part": F.expr("slice(phrase, 1, k)"), "r_part": F.expr("slice(phrase, k + 1, size(phrase) - k)")})
            .join(part("l"), "l_part").join(part("r"), "r_part")
            .withColumn("score", F.expr("(2000000BD * cast(a as decimal(19, 0))) div cast(l + r as decimal(20, 0))")))
    weakest = cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spelled = (weakest.select("phrase", "a", "cut", F.posexplode("phrase").alias("place", "id"))
               .join(words.select("id", "lang", "word"), "id").groupBy("phrase", "a", "cut", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.*"))
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

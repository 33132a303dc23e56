"""Quality rules by distribution divergence.

Each text's histograms of character classes and of common words are compared
with references for its language by Jensen-Shannon distance. The references are
counted over all documents: a common word is one of a language's most frequent
words. A text that stands about as far from its reference as one without any
common word is no prose of that language, however ordinary its letters are.
Texts too short for a stable histogram (the minimum length guards), and those of a
language with too few words for a reference, pass that comparison; basic rules on
length and repetition apply to every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callscope.llm.rows import row_schema
from callscope.llm.text import hash_spans, line_spans, rows_of, text_blocks, tidy_batches, window_hashes, word_spans
from callscope.session import new_work_dir

# Byte classes: lower case, upper case, digits, sentence marks, other marks,
# spaces, line breaks, and bytes of characters outside ASCII.
CLASSES = 8
BYTE_CLASS = np.full(256, 4, np.uint8)
BYTE_CLASS[97:123], BYTE_CLASS[65:91], BYTE_CLASS[48:58] = 0, 1, 2
BYTE_CLASS[[ord(c) for c in ".,;:'\"?!-()"]] = 3
BYTE_CLASS[[9, 11, 12, 32]], BYTE_CLASS[[10, 13]], BYTE_CLASS[128:] = 5, 6, 7
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules.

    A histogram comparison needs ``min_chars`` bytes or ``min_words`` words. From
    ``steady_words`` words on, chance no longer explains a distance above ``bare_share``
    of ``bare_distance``, that of a text without common words. Languages where it is
    below ``least_bare_distance`` have too few common words to tell, such as those
    written without spaces.
    ``reference_words`` is the number of words a language needs for a reference.
    """

    common_words: int = 40
    reference_words: int = 5_000
    min_chars: int = 400
    min_words: int = 60
    class_distance: float = 0.28
    word_distance: float = 0.42
    steady_words: int = 120
    bare_share: float = 0.9
    least_bare_distance: float = 0.35


def _lang(batch: pa.RecordBatch) -> pa.Array:
    return batch.column("lang").cast(pa.string()).fill_null("")


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes of each class in each row."""
    counts = np.zeros((len(offsets) - 1, CLASSES), np.int64)
    classes = BYTE_CLASS[data]
    for k in range(CLASSES):
        sums = np.concatenate(([0], np.cumsum(classes == k)))
        counts[:, k] = np.diff(sums[offsets])
    return counts


def _reference_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts by language: character classes (kind 0) and words (kind 1).

    A word below 1/20,000 of its language's words in a block is left to the
    blocks where it is common, so a count is short by at most that share.
    """
    for batch in batches:
        langs = _lang(batch).dictionary_encode()
        codes, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
        out: dict[str, list] = {"lang": [], "kind": [], "item": [], "n": []}
        for first, end, data, offsets in text_blocks(batch.column("text")):
            own = codes[first:end]
            classes = _class_counts(data, offsets)
            starts, ends, rows = word_spans(data, offsets)
            words = hash_spans(data, starts, ends).view(np.int64)
            for code in np.unique(own):
                items, n = np.unique(words[own[rows] == code], return_counts=True)
                common = n * 20_000 >= n.sum()
                for kind, keys, counts in ((0, np.arange(CLASSES), classes[own == code].sum(0)),
                                           (1, items[common], n[common]), (2, np.zeros(1, int), np.array([n.sum()]))):
                    out["lang"] += [names[code]] * len(keys)
                    out["kind"] += [kind] * len(keys)
                    out["item"] += keys.tolist()
                    out["n"] += counts.tolist()
        yield pa.RecordBatch.from_pydict(out, pa.schema(
            [("lang", pa.string()), ("kind", pa.int32()), ("item", pa.int64()), ("n", pa.int64())]))


def language_references(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row a language with enough words: its character classes (kind 0), common words (1) and number of words (2)."""
    texts = documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    path = new_work_dir(documents.sparkSession, "language-references")
    counts = (texts.mapInArrow(tidy_batches(_reference_counts), "lang string, kind int, item long, n long").where("lang <> ''")
              .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item"))
    (counts.withColumn("place", place).where(F.col("place") <= F.greatest(F.lit(limits.common_words), F.lit(CLASSES)))
     .where((F.col("kind") != 1) | (F.col("place") <= limits.common_words))
     .groupBy("lang").agg(F.collect_list(F.struct("kind", "item", "n")).alias("reference"),
                          F.sum(F.when(F.col("kind") == 2, F.col("n"))).alias("words"))
     .where(F.col("words") >= limits.reference_words).select("lang", "reference").write.parquet(path))
    return documents.sparkSession.read.parquet(path)  # of known size, so that a join can tell whether to broadcast it


def _read_reference(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class shares, common-word hashes and their shares, the last for all other words."""
    classes = np.zeros(CLASSES)
    for r in rows:
        if r["kind"] == 0:
            classes[r["item"]] = r["n"]
    total = next(r["n"] for r in rows if r["kind"] == 2)
    words = sorted((r["item"], r["n"] / total) for r in rows if r["kind"] == 1)
    shares = np.array([s for _, s in words])
    return classes / max(1, classes.sum()), np.array([w for w, _ in words], np.int64), np.append(shares, max(0.0, 1 - shares.sum()))


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts from a distribution."""
    p = counts / np.maximum(1, counts.sum(1, keepdims=True))
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _text_figures(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, references: dict[int, tuple]) -> dict:
    rows_n = len(offsets) - 1
    starts, ends, rows = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    count = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])
    classes = _class_counts(data, offsets)
    characters = (data & 0xC0) != 0x80
    n_words = np.bincount(rows, minlength=rows_n)

    lines, line_ends, owners = line_spans(data, offsets)
    filled = np.searchsorted(starts, lines) < np.searchsorted(starts, line_ends)
    lines, line_ends, owners = lines[filled], line_ends[filled], owners[filled]
    repeated = _repeats(hash_spans(data, lines, line_ends), owners, first=False)

    windows, at = window_hashes(words, rows, 8)
    twice = at[_repeats(windows, rows[at], first=True)]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + 8, -1)

    class_distance, word_distance, bare_distance = np.full((3, rows_n), np.nan)
    for lang, (shares, common, word_shares) in references.items():
        own = langs == lang
        if not own.any():
            continue
        place = np.searchsorted(common, words.view(np.int64)) % max(1, len(common))
        place = np.where(common[place] == words.view(np.int64), place, len(common))
        histogram = np.bincount(rows * (len(common) + 1) + place, minlength=rows_n * (len(common) + 1))
        class_distance[own] = js_distance(classes[own], shares)
        word_distance[own] = js_distance(histogram.reshape(rows_n, -1)[own], word_shares)
        bare_distance[own] = js_distance(np.eye(len(word_shares))[-1:], word_shares)
    return {
        "n_words": n_words,
        "word_chars": count(characters & (BYTE_CLASS[data] != 5) & ~np.isin(data, (10, 13))),
        "n_symbols": count(IS_SYMBOL[data]),
        "n_dup_lines": np.bincount(owners[repeated], minlength=rows_n),
        "n_repeat_words": np.bincount(rows[np.cumsum(depth[:-1]) > 0], minlength=rows_n),
        "n_bytes": np.diff(offsets),
        "class_distance": class_distance,
        "word_distance": word_distance,
        "bare_distance": bare_distance,
    }


def _repeats(hashes: np.ndarray, rows: np.ndarray, first: bool) -> np.ndarray:
    """Mark values found earlier in the same row; with ``first``, all values found twice or more."""
    order = np.lexsort((np.arange(len(hashes)), hashes, rows))
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    marks = np.zeros(len(hashes), bool)
    marks[order] = same[:-1] | same[1:] if first else same[:-1]
    return marks


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes"]
DISTANCES = ["class_distance", "word_distance", "bare_distance"]


def score_quality(documents: DataFrame, limits: Limits = Limits(), references: DataFrame | None = None) -> DataFrame:
    """Add a struct column ``quality`` with the figures of each text and the verdict ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in repeated 8-word runs. Null texts count as empty and fail. Distances are
    null for texts of a language without a reference. An input column
    ``quality`` is replaced, others pass through; every row gives one row.
    """
    references = language_references(documents, limits) if references is None else references

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = _lang(batch).dictionary_encode()
            langs, column = names.indices.to_numpy(), batch.column("reference")
            found = {int(k): column[int(first)].as_py() for k, first in zip(*np.unique(langs, return_index=True), strict=True)}
            references = {k: _read_reference(rows) for k, rows in found.items() if rows}
            parts = [_text_figures(data, offsets, langs[first:end], references)
                     for first, end, data, offsets in text_blocks(batch.column("text"))]
            arrays = [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64()) for k in FIGURES]
            arrays += [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.float64(), from_pandas=True) for k in DISTANCES]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.StructArray.from_arrays(arrays, FIGURES + DISTANCES)],
                ["row", "text", "quality"])

    kept = [c for c in documents.columns if c != "quality"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept if c != "text"]).alias("row"),
                            F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rows = rows.join(references.select(F.col("lang").alias("own_lang"), "reference"), F.col("lang") == F.col("own_lang"), "left")
    kind = ", ".join([f"{k}: bigint" for k in FIGURES] + [f"{k}: double" for k in DISTANCES])
    scored = rows.mapInArrow(tidy_batches(figures), row_schema(rows, f"text string, quality struct<{kind}>"))
    q = lambda name: F.col(f"quality.{name}")
    failed = (q("n_words") < 20) | (100 * q("n_repeat_words") > 30 * q("n_words"))
    odd = ((q("n_bytes") >= limits.min_chars) & (q("class_distance") > limits.class_distance)
           | (q("n_words") >= limits.min_words) & (q("word_distance") > limits.word_distance)
           | (q("n_words") >= limits.steady_words) & (q("bare_distance") >= limits.least_bare_distance)
           & (q("word_distance") > limits.bare_share * q("bare_distance")))
    return scored.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in kept],
                         F.struct("quality.*", failed.alias("base_failed"), (~failed & ~F.coalesce(odd, F.lit(False))).alias("kept")).alias("quality"))

"""Toxicity by multiple-instance learning.

Only documents are labelled, but what offends is a sentence. Each sentence gets
a probability from the words and word beginnings it holds, a document's probability is the noisy-or
of its sentences' (it is toxic unless no sentence is), and the word weights are
fitted to the document labels through that formula. The fitted sentence scores
then locate the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.rows import row_schema
from callscope.llm.text import TO_LOWER, hash_spans, text_blocks, word_spans
from callscope.session import new_work_dir

FEATURES = 1 << 20
PREFIXES = (4, 5, 6)  # bytes; inflected forms of a word share them
_TRIMMED = np.zeros(256, bool)
_TRIMMED[[ord(c) for c in ".,;:!?\"'()[]{}*#$%&|<>"]] = True


@dataclass(frozen=True)
class Model:
    """Weights of hashed words and word beginnings (``FEATURES`` of them) and the bias of a sentence."""

    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (sentence, feature) pairs as one number each; start, end and row of each sentence.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or with its line.
    """
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    breaks = np.cumsum(data == 10)
    begins = np.ones(len(starts), bool)
    begins[1:] = ((rows[1:] != rows[:-1]) | np.isin(data[ends[:-1] - 1], (33, 46, 63))
                  | (breaks[starts[1:]] > breaks[starts[:-1]]))
    first, last = starts.copy(), ends.copy()
    for _ in range(4):  # punctuation around a word doesn't make another word
        last -= (last - first > 1) & _TRIMMED[data[last - 1]]
        first += (last - first > 1) & _TRIMMED[data[first]]
    sentence = np.cumsum(begins) - 1
    longer = [np.flatnonzero(last - first > size) for size in PREFIXES]
    every = np.concatenate([np.arange(len(first)), *longer])
    stops = np.concatenate([last, *(first[own] + size for own, size in zip(longer, PREFIXES, strict=True))])
    features = (hash_spans(TO_LOWER[data], first[every], stops) % np.uint64(FEATURES)).astype(np.int64)
    heads = np.flatnonzero(begins)
    return (np.unique(sentence[every] * FEATURES + features), starts[heads],
            ends[np.append(heads[1:], len(starts)) - 1], rows[heads])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature, all and toxic ones, summed over a task."""
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, _, data, offsets in text_blocks(batch.column("text")):
            pairs, _, _, rows = _sentences(data, offsets)
            seen = np.unique(rows[pairs // FEATURES] * FEATURES + pairs % FEATURES)
            counts[0] += np.bincount(seen % FEATURES, minlength=FEATURES)
            counts[1] += np.bincount(seen[toxic[first + seen // FEATURES] > 0] % FEATURES, minlength=FEATURES)
    found = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[0, found]), pa.array(counts[1, found])],
                                     ["feature", "n", "n_toxic"])


def _bags(telling: np.ndarray):
    """For each text: its label, its number of sentences, and the telling features of each."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for first, end, data, offsets in text_blocks(batch.column("text")):
                pairs, _, _, rows = _sentences(data, offsets)
                pairs = pairs[telling[pairs % FEATURES]]
                firsts = np.searchsorted(rows, np.arange(end - first + 1))
                owner = rows[pairs // FEATURES]
                pairs = pairs - firsts[owner] * FEATURES
                cuts = np.searchsorted(owner, np.arange(end - first + 1))
                yield pa.RecordBatch.from_pydict({
                    "toxic": pa.array(toxic[first:end], pa.int32()), "sentences": pa.array(np.diff(firsts), pa.int32()),
                    "pairs": pa.array([pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})

    return bags


def sample_labelled(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Texts and labels of about ``sample`` labelled documents, picked by a hash of doc_id.

    They are picked from ``labels`` alone, so that no text moves but theirs, and
    written once. Rows with a null label or text are left out.
    """
    spark = documents.sparkSession
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    share = min(1.0, sample / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < int((1 << 30) * share))
    path = new_work_dir(spark, "labelled-texts")
    (documents.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
     .join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic").write.parquet(path))
    return spark.read.parquet(path)


def train(labelled: DataFrame, least_documents: int = 4, least_deviation: float = 3.5, steps: int = 250, penalty: float = 1e-4) -> Model:
    """Fit the weights to rows of (text, toxic), a sample that fits into memory (see ``sample_labelled``).

    Only telling features get a weight: those in ``least_documents`` texts or
    more whose toxic share is ``least_deviation`` standard deviations off the
    mean. Rows with a null label or text are left out. Without rows of both
    labels, the model gives every text the share of toxic ones.
    """
    rows = (labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
            .where("text is not null and toxic is not null"))
    total, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    weights = np.zeros(FEATURES)
    if not total or not 0 < toxic < total:
        return Model(weights, 20.0 if toxic else -20.0)
    share = toxic / total
    counts = (rows.mapInArrow(_feature_counts, "feature long, n long, n_toxic long").groupBy("feature")
              .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where(F.col("n") >= least_documents)
              .where(F.abs(F.col("n_toxic") - share * F.col("n")) >= least_deviation * F.sqrt(F.col("n") * share * (1 - share))))
    known = np.sort(counts.select("feature").toArrow()["feature"].to_numpy())
    telling = np.zeros(FEATURES, bool)
    telling[known] = True
    bags = rows.mapInArrow(_bags(telling), "toxic int, sentences int, pairs binary").toArrow()
    labels, sizes = bags["toxic"].to_numpy() > 0, bags["sentences"].to_numpy().astype(np.int64)
    raw = bags["pairs"].to_pylist()
    pairs = np.frombuffer(b"".join(raw), np.int64)
    begins = np.repeat(np.cumsum(sizes) - sizes, [len(x) // 8 for x in raw])
    feature, sentence = np.searchsorted(known, pairs % FEATURES), pairs // FEATURES + begins
    document = np.repeat(np.arange(len(sizes)), sizes)

    # Adam on the noisy-or likelihood: P(toxic) = 1 - exp(-sum over sentences of log(1 + exp(score))).
    # Sentences without telling features score the bias alone, so they are only counted.
    used, sentence = np.unique(sentence, return_inverse=True)
    document = document[used]
    plain = sizes - np.bincount(document, minlength=len(sizes))
    values = np.zeros(len(known) + 1)
    values[-1] = np.log(share / max(1.0, sizes.mean()))
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        bias = values[-1]
        scores = np.bincount(sentence, values[feature], len(used)) + bias
        hazard = np.bincount(document, np.logaddexp(0, scores), len(labels)) + plain * np.logaddexp(0, bias)
        by_document = np.where(labels, -1 / np.expm1(np.clip(hazard, 1e-9, 50)), 1.0)
        by_sentence = by_document[document] / (1 + np.exp(-scores))
        all_plain = (by_document * plain).sum() / (1 + np.exp(-bias))
        gradient = np.append(np.bincount(feature, by_sentence[sentence], len(known)), by_sentence.sum() + all_plain) / len(labels)
        gradient[:-1] += penalty * values[:-1]
        slope += 0.1 * (gradient - slope)
        square += 0.01 * (gradient**2 - square)
        values -= 0.1 * slope / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[known] = values[:-1]
    return Model(weights, float(values[-1]))


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``: score (0 to 1) and the character span and score of the worst sentence.

    Null and empty texts have no sentence and score 0. The span counts code
    points from 0, end excluded. An input column ``toxicity`` is replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((4, 0))]
            for first, end, data, offsets in text_blocks(batch.column("text")):
                pairs, begins, ends, rows = _sentences(data, offsets)
                sums = np.bincount(pairs // FEATURES, model.weights[pairs % FEATURES], len(rows)) + model.bias
                out = np.zeros((4, end - first))
                out[0] = -np.expm1(-np.bincount(rows, np.logaddexp(0, sums), end - first))
                order = np.lexsort((-np.arange(len(rows)), sums, rows))
                worst = order[np.append(rows[order][1:] != rows[order][:-1], True)] if len(rows) else order
                characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                own = rows[worst]
                out[1, own] = characters[begins[worst]] - characters[offsets[own]]
                out[2, own] = characters[ends[worst]] - characters[offsets[own]]
                out[3, own] = 1 / (1 + np.exp(-sums[worst]))
                parts.append(out)
            total, start, stop, most = np.concatenate(parts, 1)
            found = pa.StructArray.from_arrays(
                [pa.array(np.clip(total, 0, 1)), pa.array(start.astype(int)), pa.array(stop.astype(int)), pa.array(most)],
                ["score", "start", "end", "worst"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], ["row", "toxicity"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "toxicity"]).alias("row"),
                            F.col("text").cast("string").alias("text"))
    kind = "struct<score: double, start: bigint, end: bigint, worst: double>"
    return (rows.mapInArrow(score, row_schema(rows, f"toxicity {kind}"))
            .select("row.*", "toxicity"))

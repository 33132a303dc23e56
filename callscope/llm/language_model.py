"""A hierarchical Pitman-Yor language model over words, sampled by Gibbs.

Every word is a context: a Chinese restaurant whose customers are the words that
follow it. The starts of texts are one more. Customers of one word share tables,
and each table is a customer of the parent restaurant, which all contexts share
and whose own parent is uniform over the vocabulary. A sweep seats every word's
customers anew given all other seatings; probabilities are averaged over sweeps.

Pairs of context and word are dealt over the cluster: those of a rarer word lie
together, those of a frequent word (at most 10,000 are) by their context. Between
rounds, the parts that hold a context's customers send their sums to the part
that owns the context and get its totals back. Only the frequent words' sums in
the parent restaurant go through the driver. Pairs too frequent for one part are
counted before they leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.text import TO_LOWER, hash_spans, mix, text_blocks, word_spans
from callscope.session import new_work_dir

FREQUENT_SHARE = 1e-4
END_TOKEN = np.uint64(0x2545F4914F6C >> 1)  # the last word of each text, and the context of its first
TOKEN_SHIFT = np.uint64(16)  # words are known by 48 bits of their hash
BATCH_TOKENS, BATCH_TEXTS = 700_000, 50_000
PART_TOKENS = 500_000
SWEEPS = 4


@dataclass
class Totals:
    """What a sweep needs to know of the other words: sizes of the vocabulary and of each restaurant.

    ``root_customers`` is for a part of the contexts: the tables of all.
    """

    tokens: int
    vocabulary: int
    customers: np.ndarray  # by context
    tables: np.ndarray  # by context
    root_tables: float
    discount: float = 0.8
    root_discount: float = 0.6
    strength: float = 1.0
    root_customers: float | None = None

    def root(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of words in the parent restaurant."""
        fresh = (self.strength + self.root_discount * self.root_tables) / (self.vocabulary + 1)
        seated = self.tables.sum() if self.root_customers is None else self.root_customers
        return (customers - self.root_discount * tables + fresh) / (self.strength + seated)

    def predict(self, context: np.ndarray, count: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Probability of words after their contexts."""
        fresh = self.strength + self.discount * self.tables[context]
        return (count - self.discount * tables + fresh * parent) / (self.strength + self.customers[context])


def seat(counts: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat each word's customers one after another; returns the tables they take.

    ``fresh`` is the weight of a new table. The first customer always takes
    one. Late customers are seated in groups of an eighth of those before them.
    """
    order = np.argsort(-counts, kind="stable")
    left, weight = counts[order], fresh[order]
    tables = np.minimum(left, 1).astype(float)
    seated = 1
    while active := int(np.searchsorted(-left, -seated, "left")):
        group = np.minimum(max(1, seated // 8), left[:active] - seated)
        chance = weight[:active] / (weight[:active] + seated - discount * tables[:active])
        tables[:active] += rng.binomial(group, chance)
        seated += max(1, seated // 8)
    out = np.empty_like(tables)
    out[order] = tables
    return out


@dataclass
class Seating:
    """Customers of some words: for each pair of word and context, how many and at how many tables.

    ``known_parent`` has the parent's probability of words that also have customers elsewhere, else NaN.
    """

    word: np.ndarray
    context: np.ndarray
    count: np.ndarray
    words: int
    tables: np.ndarray = field(default_factory=lambda: np.zeros(0))
    known_parent: np.ndarray | None = None

    def parent(self, totals: Totals, rng: np.random.Generator) -> np.ndarray:
        """Probability of each word in the parent restaurant."""
        own = totals.root(*self.root(totals, rng))
        return own if self.known_parent is None else np.where(np.isnan(self.known_parent), own, self.known_parent)

    def sweep(self, totals: Totals, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Seat all customers anew; returns the words' probabilities in the parent and after each pair's context."""
        if not len(self.tables):
            self.tables = np.minimum(self.count, 1).astype(float)
        parent = self.parent(totals, rng)
        fresh = (totals.strength + totals.discount * totals.tables[self.context]) * parent[self.word]
        self.tables = seat(self.count, fresh, totals.discount, rng)
        parent = self.parent(totals, rng)
        return parent, totals.predict(self.context, self.count, self.tables, parent[self.word])

    def root(self, totals: Totals, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of the words in the parent restaurant."""
        customers = np.bincount(self.word, self.tables, self.words)
        fresh = (totals.strength + totals.root_discount * totals.root_tables) / (totals.vocabulary + 1)
        return customers, seat(customers.astype(np.int64), np.full(self.words, fresh), totals.root_discount, rng)

    def average(self, totals: Totals, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities averaged over ``SWEEPS`` sweeps."""
        draws = [self.sweep(totals, rng) for _ in range(SWEEPS)]
        return sum(x for x, _ in draws) / SWEEPS, sum(x for _, x in draws) / SWEEPS


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Words and text ends by block: first row, end row, tokens, row bounds."""
    for first, end, data, offsets in text_blocks(column):
        data = TO_LOWER[data]
        starts, ends, rows = word_spans(data, offsets)
        words = hash_spans(data, starts, ends) >> TOKEN_SHIFT
        cuts = np.searchsorted(rows, np.arange(1, end - first + 1))
        yield first, end, np.insert(words, cuts, END_TOKEN), np.concatenate(([0], cuts + np.arange(1, end - first + 1)))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Tokens of many texts at a time, with their text's number; ids and held-out marks of the texts."""
    held, tokens, texts = [], 0, 0
    for batch in batches:
        ids, out = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("held_out").to_numpy(zero_copy_only=False)
        for first, end, words, bounds in _tokens(batch.column("text")):
            held.append((words, np.repeat(np.arange(texts, texts + end - first), np.diff(bounds)), ids[first:end], out[first:end]))
            tokens, texts = tokens + len(words), texts + end - first
            if tokens >= BATCH_TOKENS or texts >= BATCH_TEXTS:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, tokens, texts = [], 0, 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _join(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _binary_rows(rows: list[tuple], names: str) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names.split())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(columns)], names.split())


def _schema(names: str) -> str:
    first, *rest = names.split()
    return ", ".join([f"{first} int", *(f"{x} binary" for x in rest)])


def _part_of(words: np.ndarray, parts: int) -> np.ndarray:
    """The part that owns each word; it grows with the word's hash."""
    return ((words * np.uint64(parts)) >> np.uint64(48)).astype(np.int64)


def _contexts(tokens: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The word before each token."""
    contexts = np.concatenate(([END_TOKEN], tokens[:-1]))
    contexts[1:][owners[1:] != owners[:-1]] = END_TOKEN
    return contexts


def _pair_keys(tokens: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mix(tokens + mix(contexts))


def _find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's place among the sorted keys, or their number if it is none."""
    place = np.searchsorted(keys, values)
    place[np.append(keys, np.uint64(0))[place] != values] = len(keys)
    return place


def _first_of_pairs(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])
    return np.flatnonzero(new)


@dataclass
class Frequent:
    """The frequent words with their counts, and the keys of frequent pairs; at most 10,000 each.

    A pair counts as frequent only if its word does.
    """

    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray


def count_words(texts: DataFrame, parts: int) -> tuple[int, int, Frequent]:
    """Over training texts: all tokens, distinct ones, and the frequent words; frequent pairs over all texts.

    A pair is counted in the blocks where it is frequent. Its count only decides where it is scored.
    """
    names = "part words counts pairs pair_counts"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, owners, _, out in _groups(batches):
            words, counts = np.unique(tokens[~out[owners]], return_counts=True)
            cuts = np.searchsorted(_part_of(words, parts), np.arange(parts + 1))
            pairs, pair_counts = np.unique(_pair_keys(tokens, _contexts(tokens, owners)), return_counts=True)
            often = pair_counts >= FREQUENT_SHARE * len(tokens)
            pairs, pair_counts = pairs[often], pair_counts[often]
            pair_cuts = np.searchsorted(_part_of(pairs >> TOKEN_SHIFT, parts), np.arange(parts + 1))
            yield _binary_rows([(k, words[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes(),
                                 pairs[c:d].tobytes(), pair_counts[c:d].astype(np.uint32).tobytes())
                                for k, (a, b, c, d) in enumerate(zip(cuts[:-1], cuts[1:], pair_cuts[:-1], pair_cuts[1:], strict=True))], names)

    def add(table: pa.Table) -> pa.Table:
        def total(keys: str, counts: str) -> tuple[np.ndarray, np.ndarray]:
            found, place = np.unique(_join(table, keys, np.uint64), return_inverse=True)
            return found, np.bincount(place, _join(table, counts, np.uint32), len(found)).astype(np.int64)

        words, counts = total("words", "counts")
        pairs, pair_counts = total("pairs", "pair_counts")
        often = counts >= FREQUENT_SHARE * counts.sum()  # all that can be frequent in the whole
        kinds = ["tokens", "distinct"] + ["word"] * int(often.sum()) + ["pair"] * len(pairs)
        return pa.table({"kind": kinds, "key": np.concatenate(([0, 0], words[often].view(np.int64), pairs.view(np.int64))).astype(np.int64),
                         "n": np.concatenate(([counts.sum(), len(words)], counts[often], pair_counts)).astype(np.int64)})

    found = texts.mapInArrow(deal, _schema(names)).groupBy("part").applyInArrow(add, "kind string, key long, n long")
    path = new_work_dir(texts.sparkSession, "word-counts")
    found.write.parquet(path)
    found = texts.sparkSession.read.parquet(path)
    sums = {r.kind: r.n for r in found.where("kind in ('tokens', 'distinct')").groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    tokens = sums.get("tokens", 0)
    often = found.where(F.col("n") >= FREQUENT_SHARE * tokens)
    words = often.where("kind = 'word'").orderBy("key").toArrow()
    pairs = often.where("kind = 'pair'").orderBy(F.desc("n"), "key").limit(round(1 / FREQUENT_SHARE)).toArrow()
    return tokens, sums.get("distinct", 0), Frequent(words["key"].to_numpy().astype(np.uint64), words["n"].to_numpy(),
                                                     np.sort(pairs["key"].to_numpy().astype(np.int64).view(np.uint64)))


def _text_keys(tokens: np.ndarray, owners: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A key for each text from its doc_id and tokens: equal for repeated rows only."""
    starts = np.searchsorted(owners, np.arange(len(ids)))
    order = np.arange(len(tokens), dtype=np.uint64) - starts[owners].astype(np.uint64)
    return mix(np.add.reduceat(mix(tokens + (order << np.uint64(20))), starts) + ids.astype(np.int64).view(np.uint64))


DEALT = "part words contexts seen learnt owners texts held_out"
STATE = "part words word contexts context count seen owners texts"
ASKED = "part sender contexts customers tables"
ANSWERED = "part owner customers tables"
SUMS = "part texts known base score"
SUM_KINDS = {"known": np.uint32, "base": np.float64, "score": np.float32}
DRIVER = -1  # the part of rows that are for the driver


def _deal_tokens(frequent: Frequent, parts: int):
    """Send each pair's tokens to one part, with their texts; of frequent pairs only the count."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, owners, ids, out in _groups(batches):
            keys, contexts = _text_keys(words, owners, ids), _contexts(words, owners)
            pairs = _pair_keys(words, contexts)
            rare = lambda values: _find(frequent.words, values) == len(frequent.words)
            home = _part_of(np.where(rare(words), words, np.where(rare(contexts), contexts, pairs >> TOKEN_SHIFT)), parts)
            order = np.argsort((home.astype(np.uint64) << np.uint64(40)) | (pairs >> np.uint64(24)), kind="stable")
            words, contexts, owners, home = words[order], contexts[order], owners[order], home[order]
            often = (_find(frequent.pairs, pairs[order]) < len(frequent.pairs)) & ~rare(words)
            heads = _first_of_pairs(words, contexts)
            learnt = np.where(often[heads], np.add.reduceat(~out[owners], heads, dtype=np.int64), 0)
            seen = np.where(often[heads], 0, np.diff(np.append(heads, len(words))))
            words, contexts, owners = words[heads], contexts[heads], owners[~often]
            cuts = np.searchsorted(home[heads], np.arange(parts + 1))
            ends = np.concatenate(([0], np.cumsum(seen)))[cuts]
            rows = []
            for part in np.flatnonzero(np.diff(cuts)).tolist():
                own = slice(cuts[part], cuts[part + 1])
                texts, places = np.unique(owners[ends[part]:ends[part + 1]], return_inverse=True)
                rows.append((part, words[own].tobytes(), contexts[own].tobytes(), seen[own].astype(np.uint32).tobytes(),
                             learnt[own].astype(np.uint32).tobytes(), places.astype(np.uint16).tobytes(), keys[texts].tobytes(), out[texts].tobytes()))
            yield _binary_rows(rows, DEALT)

    return deal


def _gather_pairs(table: pa.Table) -> pa.Table:
    """A part's pairs of word and context, their training counts, and the texts that hold each."""
    texts, place = np.unique(_join(table, "texts", np.uint64), return_inverse=True)
    out = np.zeros(len(texts), bool)
    out[place] = _join(table, "held_out", bool)
    sizes = np.array([len(x) // 8 for x in table["texts"].to_pylist()])
    begins = np.repeat(np.cumsum(sizes) - sizes, [len(x) // 2 for x in table["owners"].to_pylist()])
    owners = place[_join(table, "owners", np.uint16) + begins]
    words, contexts = _join(table, "words", np.uint64), _join(table, "contexts", np.uint64)
    seen, learnt = (_join(table, x, np.uint32).astype(np.int64) for x in ("seen", "learnt"))
    order = np.lexsort((contexts, words))
    first = np.cumsum(seen) - seen
    words, contexts, seen, learnt = words[order], contexts[order], seen[order], learnt[order]
    owners = owners[np.repeat(first[order] - np.cumsum(seen) + seen, seen) + np.arange(len(owners))]
    heads = _first_of_pairs(words, contexts)
    seen, learnt = np.add.reduceat(seen, heads), np.add.reduceat(learnt, heads)
    count = learnt + np.bincount(np.repeat(np.arange(len(heads)), seen), ~out[owners], len(heads)).astype(np.int64)
    own_words, word = np.unique(words[heads], return_inverse=True)
    own_contexts, context = np.unique(contexts[heads], return_inverse=True)
    row = (own_words, word.astype(np.uint32), own_contexts, context.astype(np.uint32), count, seen.astype(np.uint32), owners.astype(np.uint32), texts)
    return pa.Table.from_batches([_binary_rows([(table["part"][0].as_py(), *(x.tobytes() for x in row))], STATE)])


class Part:
    """The pairs of one part, with what the other parts and the driver know of them."""

    def __init__(self, row: dict, frequent: Frequent, parents: np.ndarray | None = None):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.number, self.frequent = row["part"], frequent
        self.words, self.contexts = read("words", np.uint64), read("contexts", np.uint64)
        self.place = _find(frequent.words, self.words)
        self.rare = self.place == len(frequent.words)
        self.seating = Seating(read("word", np.uint32).astype(np.int64), read("context", np.uint32).astype(np.int64),
                               read("count", np.int64), len(self.words))
        self.seating.tables = np.minimum(self.seating.count, 1).astype(float)
        if parents is not None:
            self.seating.known_parent = np.append(parents, np.nan)[self.place]

    def report(self, totals: Totals, parts: int, rng: np.random.Generator) -> pa.RecordBatch:
        """Customers and tables by context for the contexts' owners; sums over the parent restaurant for the driver."""
        own = self.seating
        sums = [np.bincount(own.context, x, len(self.contexts)).astype(np.int64) for x in (own.count, own.tables)]
        cuts = np.searchsorted(_part_of(self.contexts, parts), np.arange(parts + 1))
        sender = np.int32(self.number).tobytes()
        rows = [(k, sender, *(x[cuts[k]:cuts[k + 1]].tobytes() for x in (self.contexts, *sums))) for k in np.flatnonzero(np.diff(cuts)).tolist()]
        customers, tables = own.root(totals, rng)
        shared = np.bincount(self.place, customers, len(self.frequent.words) + 1)[:-1]
        rare = customers[self.rare]
        figures = np.concatenate((shared, [own.tables.sum(), tables[self.rare].sum(), (own.count == 1).sum(), (own.count == 2).sum(),
                                           (rare == 1).sum(), (rare == 2).sum()]))
        return _binary_rows([*rows, (DRIVER, sender, b"", b"", figures.astype(float).tobytes())], ASKED)


def _answer(table: pa.Table) -> pa.Table:
    """Totals of the contexts that a part owns, for each part that asked, in the order of its contexts."""
    contexts, place = np.unique(_join(table, "contexts", np.uint64), return_inverse=True)
    sums = [np.bincount(place, _join(table, x, np.int64), len(contexts)).astype(np.int64)[place] for x in ("customers", "tables")]
    ends = np.cumsum([len(x) // 8 for x in table["contexts"].to_pylist()])
    owner = np.int32(table["part"][0].as_py()).tobytes()
    return pa.Table.from_batches([_binary_rows(
        [(int(np.frombuffer(sender, np.int32)[0]), owner, *(x[a:b].tobytes() for x in sums))
         for sender, a, b in zip(table["sender"].to_pylist(), [0, *ends[:-1]], ends, strict=True)], ANSWERED)])


def _with_answers(totals: Totals, answers: pa.Table) -> Totals:
    """The totals with those of a part's contexts."""
    rows = sorted(answers.to_pylist(), key=lambda r: int(np.frombuffer(r["owner"], np.int32)[0]))
    return replace(totals, **{x: np.frombuffer(b"".join(r[x] for r in rows), np.int64).astype(float) for x in ("customers", "tables")})


def _parent_totals(reports: DataFrame, frequent: Frequent, totals: Totals, seed: int) -> tuple[Totals, np.ndarray]:
    """From the parts' reports: new totals, the discounts they suggest, and the frequent words' parent probabilities."""

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("tables").to_pylist():
                values = np.frombuffer(row, float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "total"])

    found = np.zeros(len(frequent.words) + 6)
    for row in (reports.where(F.col("part") == DRIVER).mapInArrow(figures, "place int, total double")
                .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        found[row.place] = row.total
    customers, (seated, root_tables, once, twice, root_once, root_twice) = found[:-6], found[-6:]
    fresh = (totals.strength + totals.root_discount * totals.root_tables) / (totals.vocabulary + 1)
    tables = seat(customers.astype(np.int64), np.full(len(customers), fresh), totals.root_discount, np.random.default_rng(seed))
    discount = lambda n1, n2: float(np.clip(n1 / max(1.0, n1 + 2 * n2), 0.1, 0.95))
    totals = replace(totals, root_tables=root_tables + tables.sum(), root_customers=seated, discount=discount(once, twice),
                     root_discount=discount(root_once + (customers == 1).sum(), root_twice + (customers == 2).sum()))
    return totals, totals.root(customers, tables)


def score_texts(documents: DataFrame, held_out: Column, rounds: int = 2, seed: int = 1) -> DataFrame:
    """Learn from the rows that aren't held out and score all.

    Returns one row a document: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score. Tokens are the words, A-Z lower-cased, and
    one end. Scores are log10 probabilities of the whole text; the base is the
    words' training frequency with 0.1 added to each. Null texts are empty ones
    of one token; a null held-out mark counts as held out.
    """
    spark = documents.sparkSession
    base = new_work_dir(spark, "language-model")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                             F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col("text").cast("string").alias("text"))
    tokens, distinct, frequent = count_words(texts, parts)
    parts = max(parts, tokens // PART_TOKENS)
    (texts.mapInArrow(_deal_tokens(frequent, parts), _schema(DEALT)).groupBy("part")
     .applyInArrow(_gather_pairs, _schema(STATE)).write.parquet(f"{base}/pairs"))
    state = spark.read.schema(_schema(STATE)).parquet(f"{base}/pairs")
    pairs = state.select("part", "words", "word", "contexts", "context", "count")
    totals = Totals(tokens, distinct, np.zeros(0), np.zeros(0), float(distinct))

    def first_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield Part(row, frequent).report(totals, parts, np.random.default_rng(seed + row["part"]))

    def next_report(totals: Totals, parents: np.ndarray, seed: int):
        def seat_part(own: pa.Table, answers: pa.Table) -> pa.Table:
            part, known = Part(own.to_pylist()[0], frequent, parents), _with_answers(totals, answers)
            rng = np.random.default_rng(seed + part.number)
            for _ in range(2):
                part.seating.sweep(known, rng)
            return pa.Table.from_batches([part.report(known, parts, rng)])

        return seat_part

    reports = pairs.mapInArrow(first_report, _schema(ASKED))
    for turn in range(rounds + 1):
        reports.write.parquet(f"{base}/round-{turn}")
        reports = spark.read.schema(_schema(ASKED)).parquet(f"{base}/round-{turn}")
        totals, parents = _parent_totals(reports, frequent, totals, seed + 10_000 * turn)
        answers = reports.where(F.col("part") != DRIVER).groupBy("part").applyInArrow(_answer, _schema(ANSWERED)).groupBy("part")
        if turn < rounds:
            reports = pairs.groupBy("part").cogroup(answers).applyInArrow(
                next_report(totals, parents, seed + 10_000 * (turn + 1)), _schema(ASKED))

    smooth = lambda count: np.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))

    def score_pairs(own: pa.Table, answers: pa.Table) -> pa.Table:
        """Sums over the pairs of each text, dealt by text; the frequent pairs' scores for the driver."""
        row = own.to_pylist()[0]
        part = Part(row, frequent, parents)
        seating = part.seating
        seen, owners, keys = (np.frombuffer(row[x], kind) for x, kind in (("seen", np.uint32), ("owners", np.uint32), ("texts", np.uint64)))
        _, chance = seating.average(_with_answers(totals, answers), np.random.default_rng(seed + part.number))
        count, rare = np.bincount(seating.word, seating.count, seating.words)[seating.word], part.rare[seating.word]
        score = np.log10(chance)
        order = np.argsort(keys % np.uint64(parts), kind="stable")
        sums = [np.bincount(owners, np.repeat(x, seen), len(keys)).astype(kind)[order] for x, kind in zip(
            (rare & (count > 0), np.where(rare, smooth(count), 0), score), SUM_KINDS.values(), strict=True)]
        keys = keys[order]
        cuts = np.searchsorted(keys % np.uint64(parts), np.arange(parts + 1))
        names = _pair_keys(part.words[seating.word], part.contexts[seating.context])
        often = (_find(frequent.pairs, names) < len(frequent.pairs)) & (part.place[seating.word] < len(frequent.words))
        return pa.Table.from_batches([_binary_rows(
            [(DRIVER, names[often].tobytes(), b"", b"", score[often].astype(np.float32).tobytes()),
             *((k, *(x[cuts[k]:cuts[k + 1]].tobytes() for x in (keys, *sums))) for k in np.flatnonzero(np.diff(cuts)).tolist())], SUMS)])

    def add_sums(table: pa.Table) -> pa.Table:
        keys, place = np.unique(_join(table, "texts", np.uint64), return_inverse=True)
        return pa.table({"key": keys.view(np.int64), **{
            x: np.bincount(place, _join(table, x, kind), len(keys)).astype(float) for x, kind in SUM_KINDS.items()}})

    state.groupBy("part").cogroup(answers).applyInArrow(score_pairs, _schema(SUMS)).write.parquet(f"{base}/sums")
    sums = spark.read.schema(_schema(SUMS)).parquet(f"{base}/sums")
    rest_sums = sums.where(F.col("part") != DRIVER).groupBy("part").applyInArrow(
        add_sums, "key long, known double, base double, score double")
    scored = sums.where((F.col("part") == DRIVER) & (F.length("texts") > 0)).select("texts", "score").toArrow()
    scores = np.zeros(len(frequent.pairs) + 1)
    scores[_find(frequent.pairs, _join(scored, "texts", np.uint64))] = _join(scored, "score", np.float32)
    bases = np.append(smooth(frequent.counts), 0.0)

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, owners, ids, out in _groups(batches):
            place = _find(frequent.words, words)
            pair = _find(frequent.pairs, _pair_keys(words, _contexts(words, owners)))
            total = lambda values: np.bincount(owners, values, len(ids))
            yield pa.RecordBatch.from_pydict({
                "own_key": _text_keys(words, owners, ids).view(np.int64), "doc_id": ids, "held_out": out,
                "n_tokens": np.bincount(owners, minlength=len(ids)), "own_known": total(place < len(frequent.words)),
                "own_base": total(bases[place]), "own_score": total(scores[pair])})

    frequent_sums = texts.mapInArrow(score_frequent, "own_key long, doc_id long, held_out boolean, n_tokens long, "
                                                     "own_known double, own_base double, own_score double")
    frequent_sums.write.parquet(f"{base}/frequent")
    own = spark.read.parquet(f"{base}/frequent")
    copies = own.groupBy(F.col("own_key").alias("copy_key")).agg(F.count("*").alias("copies"))
    rest = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0.0))  # repeated rows were summed together
    return (own.join(rest_sums.join(copies, F.col("key") == F.col("copy_key")), F.col("own_key") == F.col("key"), "left")
            .select(F.when(F.col("doc_id") != -1, F.col("doc_id")).alias("doc_id"), "held_out", "n_tokens",
                    F.round(F.col("own_known") + rest("known")).cast("long").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("own_base") + rest("base")).alias("base_score"), (F.col("own_score") + rest("score")).alias("score")))

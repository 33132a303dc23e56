"""N-gram Jaccard join by token-combination prefixes.

Texts are sets of word shingles (tokens). All tokens share one order, rare ones
first. Two similar sets must then agree within a prefix of each: a rare token of
the prefix is indexed alone. A frequent one alone would match too many texts, so
frequent tokens are indexed in pairs, and the prefix is extended to make up for
pairs that one difference breaks. Index entries only propose pairs of texts;
their whole sets decide.

The work is kept near the size of the input: equal sets are one text; a set with
too few tokens that occur elsewhere can't be similar to any and leaves early;
and since a group is wanted, not all its pairs, each index entry compares its
texts with one of them, its centre. Texts of a centre that are still in different
groups then meet by prefixes of their differences from it, which are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.text import mix, shingles
from callscope.operators.graph import connected_components
from callscope.session import new_work_dir

WIDTH = 5
PERCENT = 75
FREQUENT = 64  # a token of more texts is indexed in pairs
CLASS_TOKENS = 8  # pairs are formed within classes, one for about so many tokens of a set
BATCH_TOKENS, BATCH_TEXTS = 600_000, 60_000
TOKEN_BITS = 48


def _allowed_misses(sizes: np.ndarray) -> np.ndarray:
    """How many tokens of a set a similar set may lack."""
    return sizes - -(-PERCENT * sizes // 100)


def _pack(tokens: np.ndarray) -> bytes:
    """Sorted tokens as differences, 4 bytes each where they fit."""
    steps = np.diff(tokens)
    if len(tokens) and (not len(steps) or steps.max() < 1 << 32):
        return tokens[:1].tobytes() + steps.astype(np.uint32).tobytes() + b"4"
    return tokens.tobytes() + b"8"


def _unpack(data: bytes) -> np.ndarray:
    if data[-1:] == b"8":
        return np.frombuffer(data, np.uint64, (len(data) - 1) // 8)
    steps = np.frombuffer(data, np.uint32, (len(data) - 9) // 4, 8).astype(np.uint64)
    return np.cumsum(np.concatenate((np.frombuffer(data, np.uint64, 1), steps)))


def common_tokens(documents: DataFrame, share: float = 0.005, one_in: int = 16) -> np.ndarray:
    """Tokens of a large share of the texts, estimated from one text in ``one_in``.

    At most the mean set size divided by ``share`` tokens. They only choose the
    order of tokens and their way through the cluster, never the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, tokens, _ in shingles(batch.column("text"), WIDTH):
                found, n = np.unique(tokens >> np.uint64(64 - TOKEN_BITS), return_counts=True)
                often = n * 1000 >= end - first
                often &= n > 1
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["token", "n"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select(F.col("text").cast("string").alias("text"))
    least = max(8, share * sample.count())
    rows = sample.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(rows.select("token").toArrow()["token"].to_numpy()).astype(np.uint64)


TOKEN_ROWS = "part int, tokens binary, owners binary, sets binary, common binary, common_sets binary, docs binary, doc_sets binary, sizes binary"


def _token_rows(common: np.ndarray, parts: int):
    """Deal the tokens of many texts over ``parts`` ranges; each text's number and size go with its set."""

    def rows(texts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, sizes, sets, tokens, owners = (np.concatenate(x) for x in zip(*texts, strict=True))
        frequent = np.isin(tokens, common)
        often, often_owners = tokens[frequent], sets[owners[frequent]]
        order = np.argsort(tokens[~frequent], kind="stable")
        tokens, owners = tokens[~frequent][order], owners[~frequent][order]
        cuts = np.searchsorted((tokens * np.uint64(parts)) >> np.uint64(TOKEN_BITS), np.arange(parts + 1))
        doc_part, often_part = sets % np.uint64(parts), often_owners % np.uint64(parts)
        out = []
        for part in range(parts):
            own = slice(cuts[part], cuts[part + 1])
            present, places = np.unique(owners[own], return_inverse=True)
            here, there = doc_part == part, often_part == part
            out.append((part, _pack(tokens[own]), places.astype(np.uint16).tobytes(), sets[present].tobytes(),
                        often[there].tobytes(), often_owners[there].tobytes(),
                        ids[here].tobytes(), sets[here].tobytes(), sizes[here].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*out, strict=True))],
            [field.split()[0] for field in TOKEN_ROWS.split(", ")])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_tokens, n_texts = [], 0, 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, end, hashes, owners in shingles(batch.column("text"), WIDTH):
                sizes = np.bincount(owners, minlength=end - first)
                sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)))))
                cuts = np.concatenate(([0], np.cumsum(sizes)))
                sets = mix(sums[cuts[1:]] - sums[cuts[:-1]] + sizes.astype(np.uint64))
                held.append((ids[first:end], sizes, sets, hashes >> np.uint64(64 - TOKEN_BITS), owners + n_texts))
                n_tokens, n_texts = n_tokens + len(hashes), n_texts + end - first
                if n_tokens >= BATCH_TOKENS or n_texts >= BATCH_TEXTS - 10_000:
                    yield rows(held)
                    held, n_tokens, n_texts = [], 0, 0
        if held:
            yield rows(held)

    return deal


SHARED_ROWS = "part int, tokens binary, counts binary, sets binary, docs binary, doc_sets binary, sizes binary"


def _shared_tokens(parts: int):
    """Of one range of tokens, keep those of two or more sets, with the number of sets."""

    def shared(rows: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
        tokens = np.concatenate([_unpack(x) for x in rows["tokens"].to_pylist()])
        sets = np.concatenate([np.frombuffer(s, np.uint64)[np.frombuffer(o, np.uint16)]
                               for o, s in zip(rows["owners"].to_pylist(), rows["sets"].to_pylist(), strict=True)])
        order = np.argsort(tokens, kind="stable")
        tokens, sets = tokens[order], sets[order]
        same = tokens[1:] == tokens[:-1]
        keep = np.append(same, False) | np.append(False, same)
        tokens, sets = tokens[keep], sets[keep]
        order = np.lexsort((sets, tokens))
        tokens, sets = tokens[order], sets[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])
        tokens, sets = tokens[new], sets[new]
        _, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        counts = counts[place].astype(np.uint32)
        tokens, sets, counts = tokens[counts > 1], sets[counts > 1], counts[counts > 1]
        common, common_sets = join("common", np.uint64), join("common_sets", np.uint64)
        tokens, sets = np.concatenate((tokens, common)), np.concatenate((sets, common_sets))
        counts = np.concatenate((counts, np.full(len(common), 2**32 - 1, np.uint32)))
        docs, doc_sets, sizes = join("docs", np.int64), join("doc_sets", np.uint64), join("sizes", np.int64)
        to, doc_to = sets % np.uint64(parts), doc_sets % np.uint64(parts)
        order, doc_order = np.argsort(to, kind="stable"), np.argsort(doc_to, kind="stable")
        cuts, doc_cuts = (np.searchsorted(x, np.arange(parts + 1)) for x in (to[order], doc_to[doc_order]))
        out = []
        for part in range(parts):
            own, own_docs = order[cuts[part]:cuts[part + 1]], doc_order[doc_cuts[part]:doc_cuts[part + 1]]
            if len(own) or len(own_docs):
                out.append((part, *(x.tobytes() for x in (tokens[own], counts[own], sets[own],
                                                          docs[own_docs], doc_sets[own_docs], sizes[own_docs]))))
        columns = zip(*out, strict=True) if out else [[]] * 7
        return pa.table([pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(columns)],
                        names=[field.split()[0] for field in SHARED_ROWS.split(", ")])

    return shared


SET_ROWS = "doc_id long, n_shingles long, set_id long, own_share double, tokens binary, entries array<struct<entry: long, rest: int>>"


def _index_entries(tokens: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of one set: its prefix's rare tokens and pairs of its frequent ones.

    ``tokens`` are those that other sets hold too, in the common order; the
    set's other tokens come before them and each is a sure miss. With each entry
    goes the most tokens the set can share with another whose first common entry
    this is: those from here on, and one of each class before.
    """
    need = int(_allowed_misses(np.array([size]))[0]) + 1 - (size - len(tokens))
    rare = int(np.searchsorted(counts, FREQUENT, "right"))
    rest = len(tokens) - np.arange(len(tokens))
    if need <= rare:
        return tokens[:need], rest[:need]
    entries, rests, frequent = [tokens[:rare]], [rest[:rare]], tokens[rare:]
    need -= rare
    # A similar set may have another size, and so another number of classes: serve them all.
    smallest, largest = -(-PERCENT * size // 100), 100 * size // PERCENT
    for level in range(smallest.bit_length(), largest.bit_length() + 1):
        number = max(1, (1 << level) // (2 * CLASS_TOKENS))
        classes = mix(frequent) % np.uint64(number)
        first = np.zeros(len(frequent), bool)
        first[np.unique(classes, return_index=True)[1]] = True
        end = int(np.searchsorted(np.cumsum(~first), need)) + 1  # k tokens of a class outlast k - 2 misses
        order = np.argsort(classes[:end], kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(classes[:end][order])) + 1):
            a, b = np.triu_indices(len(group), 1)
            a, b = group[a], group[b]
            low, high = np.minimum(frequent[a], frequent[b]), np.maximum(frequent[a], frequent[b])
            entries.append(mix(low * np.uint64(0x9E3779B97F4A7C15) + high))
            rests.append(rest[rare + a] + min(number, int(first.sum())))
    return np.concatenate(entries), np.concatenate(rests)


def _assemble_sets(rows: pa.Table) -> pa.Table:
    """One row a document, and one a distinct set that may be similar to another."""
    join = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    tokens, counts, sets = join("tokens", np.uint64), join("counts", np.uint32), join("sets", np.uint64)
    docs, doc_sets, sizes = join("docs", np.int64), join("doc_sets", np.uint64), join("sizes", np.int64)
    order = np.lexsort((tokens, counts, sets))
    tokens, counts, sets = tokens[order], counts[order], sets[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])
    tokens, counts, sets = tokens[new], counts[new], sets[new]
    ids, firsts = np.unique(doc_sets, return_index=True)
    begins, ends = np.searchsorted(sets, ids), np.searchsorted(sets, ids, "right")
    own = np.flatnonzero((sizes[firsts] > 1) & (sizes[firsts] - (ends - begins) <= _allowed_misses(sizes[firsts])))
    found = []
    for i in own:
        mine, size = slice(begins[i], ends[i]), int(sizes[firsts[i]])
        entries, rests = _index_entries(tokens[mine], counts[mine], size)
        found.append((int(ids[i].view(np.int64)), np.sort(tokens[mine]).tobytes(), size, entries.view(np.int64), rests))
    cuts = np.cumsum([0] * (len(docs) + 1) + [len(x[3]) for x in found]).astype(np.int32)
    joined = lambda k, kind: pa.array(np.concatenate([x[k] for x in found]) if found else [], kind)
    entries = pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(
        [joined(3, pa.int64()), joined(4, pa.int64()).cast(pa.int32())], ["entry", "rest"]))
    blank = [None] * len(found)
    return pa.table({
        "doc_id": pa.array([*docs.tolist(), *blank], pa.int64()),
        "n_shingles": pa.array([*sizes.tolist(), *(x[2] for x in found)], pa.int64()),
        "set_id": pa.array([*doc_sets.view(np.int64).tolist(), *(x[0] for x in found)], pa.int64()),
        "own_share": pa.array([*[None] * len(docs), *(1 - len(x[1]) / 8 / x[2] for x in found)], pa.float64()),
        "tokens": pa.array([*[None] * len(docs), *(x[1] for x in found)], pa.binary()),
        "entries": entries,
    })


def _differences(text: np.ndarray, size: int, centre: np.ndarray, centre_size: int) -> tuple[bool, int, np.ndarray, np.ndarray]:
    """Compare a text with a centre: linked or not, the number of tokens in one of them only, and its index prefix.

    The order of these differing tokens is the same for all texts of a centre:
    tokens that no other text holds, tokens added to the centre's, tokens of
    the centre that are missing, last those that only the centre holds (one
    index token stands for them). With each goes the number from it to the end.
    """
    missing = np.setdiff1d(centre, text, assume_unique=True)
    added = np.setdiff1d(text, centre, assume_unique=True)
    both = len(text) - len(added)
    differing, alone = size + centre_size - 2 * both, centre_size - len(centre)
    linked = 100 * both >= PERCENT * (size + centre_size - both)
    tokens = np.concatenate((added, missing, np.zeros(int(alone > 0), np.uint64)))
    left = alone + len(added) + len(missing) - np.arange(len(tokens))
    # A linked text's partner isn't linked, so they share a fixed part of its differences; others may share fewer.
    keep = (100 + PERCENT) * left > PERCENT * differing if linked else PERCENT * (differing - left) <= (100 - PERCENT) * size
    return linked, differing, tokens[keep], left[keep]


COMPARED = "centre long, text long, linked boolean, n long, differing long, prefix array<struct<token: long, left: long>>"


def _compare_with_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in ("tokens", "n", "centre_tokens", "centre_n")]
        found = [_differences(np.frombuffer(text, np.uint64), n, np.frombuffer(centre, np.uint64), m)
                 for text, n, centre, m in zip(*columns, strict=True)]
        if found:
            linked, differing, tokens, left = zip(*found, strict=True)
            cuts = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            prefix = pa.StructArray.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(left), pa.int64())],
                                                ["token", "left"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("centre"), batch.column("text"), pa.array(map(bool, linked), pa.bool_()), batch.column("n"),
                 pa.array(differing, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), prefix)],
                ["centre", "text", "linked", "n", "differing", "prefix"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are similar by their whole sets. Tokens without a partner only count in the sizes."""
    for batch in batches:
        linked = []
        for text, n, centre, m in zip(*(batch.column(k).to_pylist() for k in ("tokens", "n", "centre_tokens", "centre_n")), strict=True):
            both = len(np.intersect1d(np.frombuffer(text, np.uint64), np.frombuffer(centre, np.uint64), assume_unique=True))
            linked.append(100 * both >= PERCENT * (n + m - both))
        yield batch.select(["centre", "text"]).filter(pa.array(linked, pa.bool_()))


def _link_sets(sets: DataFrame, base: str) -> DataFrame:
    """Components (number, component) of the sets (set_id, n_shingles, own_share, tokens, entries) under similarity."""
    spark = sets.sparkSession
    nodes = sets.select(F.col("set_id").alias("node"))
    texts = sets.select(F.col("set_id").alias("text"), "tokens", F.col("n_shingles").alias("n"))
    centres = texts.toDF("centre", "centre_tokens", "centre_n")

    # Entries of several texts, with those that can share enough with another of them.
    placed = sets.select(F.inline("entries"), "set_id", F.col("n_shingles").alias("n"), "own_share")
    spans = placed.groupBy("entry").agg(F.count("*").alias("texts"), F.max("rest").alias("most"), F.min("n").alias("least")).where("texts > 1")
    enough = PERCENT * (F.col("n") + F.greatest("least", F.ceil(PERCENT * F.col("n") / 100)))
    able = placed.join(spans, "entry").where((100 + PERCENT) * F.least("rest", "most") >= enough).select("entry", "set_id", "own_share")
    able.write.parquet(f"{base}/entries")
    able = spark.read.parquet(f"{base}/entries")

    # The text that others were copied from has the fewest tokens of its own, and links to most of them: it is the centre.
    centre = able.groupBy("entry").agg(F.min(F.struct("own_share", "set_id")).alias("first"))
    met = (able.join(centre, "entry").select(F.col("first.set_id").alias("centre"), F.col("set_id").alias("text"))
           .where("centre <> text").distinct())
    (met.join(texts, "text").join(centres, "centre").mapInArrow(_compare_with_centres, COMPARED)
     .write.parquet(f"{base}/compared"))
    compared = spark.read.parquet(f"{base}/compared")
    links = compared.where("linked").select(F.col("centre").alias("src"), F.col("text").alias("dst"))
    connected_components(nodes, links).write.parquet(f"{base}/groups")
    groups = spark.read.parquet(f"{base}/groups")

    # Two texts of one centre differ by what only one of them differs in from it. Similar ones of different groups
    # must share so many of these differences that they meet in the prefixes.
    grouped = compared.join(groups, F.col("text") == F.col("number")).drop("number", "linked")
    split = grouped.groupBy("centre").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("centre")
    index = grouped.join(split, "centre").select("centre", "text", "n", "differing", "component", F.inline("prefix"))
    other = index.select("centre", "token", *[F.col(c).alias(f"other_{c}") for c in ("text", "n", "differing", "component", "left")])
    apart = F.col("differing") + F.col("other_differing") - 2 * F.least("left", "other_left")
    pairs = (index.join(other, ["centre", "token"])
             .where((F.col("text") < F.col("other_text")) & (F.col("component") != F.col("other_component"))
                    & ((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("n") + F.col("other_n"))))
             .select("text", F.col("other_text").alias("centre")).distinct())
    (pairs.join(texts, "text").join(centres, "centre").mapInArrow(_verify, "centre long, text long").write.parquet(f"{base}/pairs"))
    found = spark.read.parquet(f"{base}/pairs").select(F.col("centre").alias("src"), F.col("text").alias("dst"))
    return groups if found.isEmpty() else connected_components(nodes, links.unionByName(found))


def similar_groups(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): groups of texts linked by Jaccard similarity of 0.75 or more.

    The component is the smallest doc_id reachable over links. Null, empty and
    word-free texts have no shingles and stand alone. Each input row gives one
    row; rows without doc_id are left out.
    """
    spark = documents.sparkSession
    base = new_work_dir(spark, "similar-groups")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                         F.col("text").cast("string").alias("text"))
    (texts.mapInArrow(_token_rows(common_tokens(texts), parts), TOKEN_ROWS)
     .groupBy("part").applyInArrow(_shared_tokens(parts), SHARED_ROWS)
     .groupBy("part").applyInArrow(_assemble_sets, SET_ROWS).write.parquet(f"{base}/sets"))
    rows = spark.read.parquet(f"{base}/sets")
    groups = _link_sets(rows.where("tokens is not null"), base)
    docs = rows.where("doc_id is not null").select("doc_id", "n_shingles", "set_id")
    named = (docs.join(groups, F.col("set_id") == F.col("number"), "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")))
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))

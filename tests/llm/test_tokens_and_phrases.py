"""Token alignment, word encoding and phrase mining on small made-up rows, against plain Python versions."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import psutil
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.llm import alignment, phrases, word_encoding
from callscope.llm.text import tidy, tidy_batches

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, block string, ids string, groups string, word string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with fixed phrases, copies, special tokens, odd white space and letters of many scripts."""
    rng = random.Random(9)
    fixed = ["over the hill", "Blue bird song now", "the hill", "été à"]
    word = lambda: rng.choice(fixed) if rng.random() < 0.3 else rng.choice(["the", "a", "river", "it's", "Ωμέγα", "naïve", "42", "x-ray", "don't"])
    found = ["".join(word() + rng.choice([" "] * 9 + [", ", ".\n", "  ", " \n ", "\t"]) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    odd = "ab \t\n\r\x0b\x0c\x00\x1c\x85  　▁́é𝔘漢字<|endoftext|>0_'s"
    found += ["".join(rng.choice(odd) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    return [*found, *found[:20], *[found[0]] * 30, None, "", " ", "  ", "\n", "one", "<|endoftext|>", "a<|endoftext|>b </s><0x41>",
            "z" * 30_000, "word " * 5_000, "▁"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], "b", "i", "g", "w") for i, t in enumerate(texts, 7)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_encoding_equals_whole_texts(documents, texts, nothing):
    definition = word_encoding.read_tokenizer()
    whole = tokenizer("word_bpe_49k.json")
    rows = {r.doc_id: r for r in word_encoding.encode_texts(documents, definition).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts, 7):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids, text
        assert rows[i].decoded == whole.decode(ids, skip_special_tokens=False)
    assert word_encoding.encode_texts(nothing, definition).count() == 0


def test_repeated_rows_and_missing_ids_are_encoded(spark):
    rows = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "no id"), (2, None)], "doc_id long, text string")
    found = word_encoding.encode_texts(rows, word_encoding.read_tokenizer()).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in found) == [(0, 2), (1, 2), (1, 2), (2, 0)]


def byte_values():
    """The characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + k): b for k, b in enumerate(rest)}}


def align(text, first, second, values):
    """Both tokenizers' groups and overlapping pairs by comparing every span with every other near it."""
    if not text:
        return None
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    bytes_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    cells = collections.defaultdict(lambda: (set(), set()))
    ends = []
    for side, pieces in enumerate((bytes_a, bytes_b)):
        at = 0
        ends.append(set())
        for k, piece in enumerate(pieces):
            for byte in range(at, at + len(piece)):
                cells[byte][side].add(k)
            at += len(piece)
            ends[side].add(at)
    links = {(x, y) for own_a, own_b in cells.values() for x in own_a for y in own_b}
    groups, seen = [([], [])], (set(), set())
    for byte in range(len(cells)):
        for side, ids in enumerate((a, b)):
            for k in cells[byte][side] - seen[side]:
                seen[side].add(k)
                groups[-1][side].append(str(ids[k]))
        if byte + 1 in ends[0] & ends[1]:
            groups.append(([], []))
    return len(a), len(b), [(a[x], b[y]) for x, y in links], ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups[:-1])


def test_alignment(documents, texts, nothing):
    first, values = tokenizer("byte_bpe_50k.json"), byte_values()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {i: align(text, first, second, values) for i, text in enumerate(texts, 7)}
    counts = collections.Counter(pair for found in expected.values() if found for pair in set(found[2]))
    most = collections.Counter()
    for (a, _), count in counts.items():
        most[a] = max(most[a], count)
    aligned = alignment.align_texts(documents, *alignment.read_tokenizers())
    rows = {r.doc_id: r for r in alignment.join_texts(documents, aligned).collect()}
    assert rows.keys() == expected.keys()
    assert sum(found is None for found in expected.values()) > 3
    for i, found in expected.items():
        row = rows[i]
        if found is None:
            assert not row.n_a and not row.groups and not row.count_sum, texts[i - 7]
        else:
            n_a, n_b, links, groups = found
            assert (row.n_a, row.n_b, row.n_links, row.groups) == (n_a, n_b, len(links), groups), texts[i - 7]
            assert row.n_groups == groups.count(";") + 1
            assert (row.n_best, row.count_sum) == (sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
    assert alignment.join_texts(nothing, alignment.align_texts(nothing, *alignment.read_tokenizers())).count() == 0


def plain_phrases(rows, min_count, top):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(own[k:k + size]) for k in range(len(own) - size + 1))
    for lang, f in sorted(counts.items()):
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        yield from ((lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize(("min_count", "top"), [(30, 2000), (3, 2000), (2, 7)])
def test_phrases(documents, texts, min_count, top):
    rows = [(t, ["en", "de", None][i % 3]) for i, t in enumerate(texts, 7)]
    found = phrases.mine_phrases(documents, min_count, top).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == list(plain_phrases(rows, min_count, top))


def test_phrases_of_no_documents(nothing):
    assert phrases.mine_phrases(nothing).count() == 0


def test_scores_beyond_64_bits(spark):
    """Made-up counts so large that 2,000,000 times one of them needs more than 64 bits."""
    count = 8_000_000_000_001
    words = spark.createDataFrame([("en", "big", count + 1, 1), ("en", "data", count + 3, 2)], "lang string, word string, a long, id long")
    found = spark.createDataFrame([([1, 2], count)], "phrase array<long>, a long")
    row = phrases._rank(found, words, spark.createDataFrame([("en", 3 * count)], "lang string, n long"), 10).first()
    assert row.score == 2_000_000 * count // (2 * count + 4)


def test_digests(spark, texts, documents, tmp_path):
    """The queries' columns and types; texts without tokens have no digest."""
    from callscope.llm import queries

    documents.select("doc_id", "text", "lang").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.tokenizer_alignment(spark, str(tmp_path))
    assert [t for _, t in found.dtypes] == ["bigint"] * 7 + ["string"]
    empty = found.where(F.col("doc_id") == 7 + texts.index(None)).first()
    assert tuple(empty)[1:] == (0, 0, 0, 0, 0, 0, "")
    assert found.where("(n_a = 0) <> (groups_sha256 = '')").count() == 0 and found.count() == len(texts)
    encoded = queries.encoded_texts(spark, str(tmp_path))
    assert encoded.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    assert encoded.where("decoded_sha256 is null or ids_sha256 is null").count() == 0


def test_functions_for_tasks_give_their_memory_back():
    """Small arrays below one that stays would otherwise keep their memory until the process ends."""
    kept = []

    def fill(rows):
        arrays = [np.ones(500) for _ in range(50_000)]
        kept.append(arrays[-1])
        return rows

    used = psutil.Process().memory_info
    batch = pa.RecordBatch.from_pydict({"n": [1]})
    before = used().rss
    assert list(tidy_batches(lambda batches: map(fill, batches))([batch, batch])) == [batch, batch]
    assert tidy(fill)(batch) == batch
    assert used().rss < before + 50_000_000


def test_alignment_does_not_depend_on_its_steps(monkeypatch):
    """Parts are aligned a few at a time to save memory; the made-up parts here give one, several and no tokens back."""
    aligner = alignment.Aligner(*alignment.read_tokenizers())
    parts = pa.array(["word", "unbelievably", "x\u3000y", "12,5", "", "word"], pa.large_string())
    whole = aligner(parts)
    monkeypatch.setattr(alignment, "PARTS_AT_ONCE", 2)
    for a, b in zip(whole, aligner(parts), strict=True):
        assert a.tolist() == b.tolist()

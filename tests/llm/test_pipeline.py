"""The whole corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, line_counts string, first string, `a.b` int"


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(60))
    texts = [prose() for _ in range(30)]
    shared = "a line that two documents hold"
    texts = [*texts[:2], f"{shared}\n{texts[2]}", f"{texts[3]}\n{shared}", *texts[4:], texts[5], f"{texts[6]} more", "too short", "", None]
    rows = [(i, t, "en", "s", len(t or ""), "q", "l", "f", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0].strip("`") for f in SCHEMA.split(", ")], name
        docs = docs.cache()
        left = {r.doc_id: r for r in docs.collect()}
        assert all(r["a.b"] == i and r.quality == "q" and r.line_counts == "l" and r.first == "f" for i, r in left.items())
        if name == "quality rules":
            assert left.keys() == set(range(32))
        if name == "line dedup":
            assert left[2].text == texts[2] and left[3].text == texts[3].removesuffix(f"\n{shared}") and left[3].n_chars == len(left[3].text)
        if name == "n-gram jaccard join":
            assert left.keys() == set(range(31)) and left[30].text == ""  # its only line is in an earlier document

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = {i: len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for i, r in left.items()}
    assert {(r.doc_id, r.length) for r in pieces} == set(lengths.items())
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024

"""Corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from callscope.llm import (fingerprints, html, language_model, lines, mixing, packing, quality, similarity, toxicity,
                           urls)
from callscope.llm.cuckoo import CuckooFilter
from callscope.session import new_work_dir

SPACE = " \t\n\r\x0b\x0c"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, quality string, toxicity string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose of invented words, copies, edited copies, shared lines and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else "".join(rng.choice(["ba", "Ko", "ri", "té", "mu"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: "".join(word() + rng.choice([" "] * 12 + [". ", "\n"]) for _ in range(n))
    base = [prose(rng.randint(30, 200)) for _ in range(40)]
    found = base + base[:5]
    for text in base[:12]:  # edited copies, in groups around the limit of similarity
        for share in (0.01, 0.02, 0.04, 0.06):
            found.append(" ".join(word() if rng.random() < share else w for w in text.split(" ")))
    shared = "A line that many of these documents hold\n"
    found += [shared + prose(15) for _ in range(30)]
    found += [None, "", " \n\t", "one", "One", "one two three four", "x" * 50_000, prose(6000), "a  b   c d \n\n e",
              "same words " * 100, "\n".join(["Repeated line here"] * 5)]
    return dict(enumerate(found, 3))


@pytest.fixture(scope="module")
def documents(spark, texts):
    langs = ["en", "de", None]
    rows = [(i, t, langs[i % 3], None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "r", "q", "t") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_quality_figures(documents, texts, nothing):
    rows = {r.doc_id: r.quality for r in quality.score_quality(documents).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        own = words(text)
        runs = collections.Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
        repeated = {k + j for k in range(len(own) - 7) if runs[tuple(own[k:k + 8])] > 1 for j in range(8)}
        seen, copies = set(), 0
        for line in (text or "").split("\n"):
            copies += bool(words(line)) and line in seen
            seen.add(line)
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated))
        assert tuple(rows[i][:5]) == expected
        assert rows[i].base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
    assert quality.score_quality(nothing).count() == 0


def test_divergent_texts_are_rejected(spark):
    """Made-up junk: the words of good prose in capitals or each followed by symbols."""
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["the", "of", "to"]) if rng.random() < 0.5 else "".join(rng.choice("abcdefghi") for _ in range(6)) for _ in range(150))
    good = [prose() for _ in range(60)]
    rows = [(i, t, "en") for i, t in enumerate([*good, prose().upper(), " ".join(f"{w}$$$" for w in prose().split())])]
    kept = {r.doc_id: r.quality.kept for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i in range(60)) and not kept[60] and not kept[61]


def test_random_letters_are_rejected(spark):
    rng = random.Random(5)
    usual = [f"{a}{b}" for a in "aeiou" for b in "nrst"]
    word = lambda n=0: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
    # Texts made up for this test: a third of the words of prose are usual ones, gibberish has none.
    prose = [" ".join(rng.choice(usual) if rng.random() < 0.3 else word() for _ in range(300)) for _ in range(60)]
    gibberish = [" ".join(word() + "x" for _ in range(300)) for _ in range(3)]
    rows = [(i, t, "en") for i, t in enumerate(prose + gibberish)]
    kept = {r.doc_id: r.kept for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
            .select("doc_id", "quality.kept").collect()}
    assert kept == {i: i < len(prose) for i, _, _ in rows}


def test_texts_of_rare_languages_are_kept(spark):
    """Made-up prose: much in Latin letters, some in Greek ones, a single text in Cyrillic ones."""
    rng = random.Random(3)
    prose = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(300))
    rows = [*((k, prose("abcdefghi"), "en") for k in range(3000)), *((k, prose("αβγδεζηθι"), "el") for k in range(3000, 3020)), (3020, prose("абвгдежзи"), "ru")]
    found = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id >= 3000").collect()
    assert len(found) == 21 and all(r.quality.kept for r in found)
    assert [r.doc_id for r in found if r.quality.class_distance is None] == [3020]


def test_language_model_scores(documents, texts, nothing):
    rows = {r.doc_id: r for r in language_model.score_texts(documents, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, t in texts.items()}
    counts = collections.Counter(w for i, own in tokens.items() if i % 5 for w in own)
    total = counts.total()
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
    held_out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(nothing, F.lit(False)).count() == 0


def test_rare_words_are_contexts(spark):
    """Made-up texts of fixed word pairs, each too rare to stand out: the first word tells the second."""
    rng = random.Random(7)
    rows = [(i, " ".join(f"a{k} b{k}" for k in rng.choices(range(2000), k=100))) for i in range(220)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 11 == 0)
    held_out = scored.where("held_out").collect()
    assert len(held_out) == 20 and all(r.score > 0.75 * r.base_score for r in held_out)


def test_seating_probabilities_add_up():
    """Over the whole vocabulary and one unseen word, each restaurant's probabilities sum to one."""
    rng = np.random.default_rng(0)
    word, context = (x.ravel() for x in np.meshgrid(np.arange(50), np.arange(3)))
    seating = language_model.Seating(word, context, rng.integers(0, 20, 150), 50)
    customers = np.bincount(context, seating.count, 3)
    totals = language_model.Totals(int(customers.sum()), 50, customers, customers / 2, 50.0)
    seating.sweep(totals, rng)
    root = seating.root(totals, rng)
    totals = language_model.Totals(totals.tokens, 50, customers, np.bincount(context, seating.tables, 3), root[1].sum())
    parent = totals.root(*root)
    unseen = totals.root(np.zeros(1), np.zeros(1))[0]
    assert math.isclose(parent.sum() + unseen, 1, rel_tol=1e-9)
    after = totals.predict(context, seating.count, seating.tables, parent[word])
    for k in range(3):
        rest = totals.predict(np.array([k]), np.zeros(1), np.zeros(1), np.array([unseen]))[0]
        assert math.isclose(after[context == k].sum() + rest, 1, rel_tol=1e-9)


def test_main_text():
    """Made-up pages."""
    long = "Many words of the article stand here, one after another. " * 4
    menu = "<nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies, " + "really " * 60 + "</div>"
    page = f"<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body>{menu}<article><h1>Title</h1><p>{long}<p>Short.</p><p>A &amp; B&nbsp;&lt;c&gt;</article><div id=comments>{long}</div><footer>&copy;</footer>"
    assert html.main_text(page) == f"Title {long.strip()} Short. A & B <c>"
    plain = f"<body><div><a>x</a></div><p>{long}</p><p>Short.</p><p>{long}</p><div>y</div><div>z</div><div>q</div></body>"
    assert html.main_text(plain).startswith(f"{long.strip()} Short. {long.strip()}")
    assert [html.main_text(x) for x in (None, "", "<p></p>", "a < b")] == ["", "", "", "a < b"]


def test_layouts_named_for_their_boilerplate_keep_the_text():
    """Made-up pages whose wrappers carry words such as sidebar or comments, or are a form."""
    part = lambda k: f"Part {k} of the story is told here in many words. " * 5
    story = f"<h1>Title</h1><p>{part(1)}</p><p>{part(2)}</p>"
    full = f"Title {part(1).strip()} {part(2).strip()}"
    side = f"<div class='sidebar'><p>{part(3)}</p></div><ul class='share-links'><li>{part(4)}</li></ul>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div class='post comments-open'>", "</div>"), ("<form action='/'>", "</form>")):
        assert html.main_text(f"<body>{start}<article>{story}</article>{side}{end}</body>") == full
    titled = f"<article><div class='article-header'><h1>Title</h1></div><p>{part(1)}</p><p>{part(2)}</p></article>"
    assert html.main_text(f"<body>{titled}{side}</body>") == full


@pytest.mark.parametrize("junk", ["<b ", '<b "', "<![CDATA[ x ", "<!x ", "<div><p></i></b>", "<div class='a-sidebar'>"])
def test_broken_pages_take_time_in_proportion(junk):
    started = time.process_time()
    html.main_text(junk * (1_000_000 // len(junk)))
    assert time.process_time() - started < 5


def test_article_elements_only_refine_the_ends():
    """Made-up pages: a story beside teaser cards, and one dealt over several elements."""
    part = lambda k: f"Part {k} of the story is told here in many words. " * 5
    story = [part(k).strip() for k in range(4)]
    cards = "".join(f"<article><h3>Card {k}</h3><p>Read more.</p></article>" for k in range(5))
    divs = "".join(f"<p>{p}</p>" for p in story)
    assert html.main_text(f"<body>{cards}<div>{divs}</div>{cards}</body>") == " ".join(story)
    split = "".join(f"<article><h2>{k}</h2><p>{p}</p><p>End.</p></article>" for k, p in enumerate(story))
    assert html.main_text(f"<body><div>Top</div>{split}<div>Bottom</div></body>") == " ".join(f"{k} {p} End." for k, p in enumerate(story))


def test_a_long_paragraph_does_not_end_the_text():
    """Made-up pages: short paragraphs and a few one-word lines between long ones."""
    long, short = "word " * 1199 + "last.", "word " * 39 + "last."
    story = [long, short, short, short, short, "Yes.", "No.", "Why?", "So.", short, short, long]
    links = "".join(f"<div>Link {k}</div>" for k in range(9))
    page = f"<body>{links}{''.join(f'<p>{p}</p>' for p in story)}{links}</body>"
    assert html.main_text(page) == " ".join(story)
    verses = [f"A verse of about forty characters, no {k}." for k in range(10, 30)]
    assert html.main_text("<br>".join(f"<div>{v}</div>" for v in verses)) == " ".join(verses)


def test_extract_keeps_rows(spark, nothing):
    rows = spark.createDataFrame([(1, "<p>a</p>", "x"), (1, None, None)], "page_id long, html string, main_text string")
    assert sorted(r.main_text for r in html.extract_main_text(rows).collect()) == ["", "a"]


def test_toxicity_is_learnt_and_located(spark, nothing):
    """Made-up labels: texts with one of two invented insults are toxic."""
    rng = random.Random(2)
    sentence = lambda *more: " ".join([*("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(8)), *more]) + "."
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        own = [sentence() for _ in range(6)]
        if toxic:
            own[3] = sentence(rng.choice(["blorgus", "snarfel" + rng.choice(["o", "a", "ix"])]))
        rows.append((i, " ".join(own), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.where("doc_id % 4 > 0"))
    scored = toxicity.score_toxicity(frame.where("doc_id % 4 = 0"), model).collect()
    assert all((r.toxicity.score >= 0.5) == bool(r.toxic) for r in scored)
    assert all(re.search("blorgus|snarfel", r.text[r.toxicity.start:r.toxicity.end]) for r in scored if r.toxic)
    odd = spark.createDataFrame([(1, None, None), (2, "", 1)], frame.schema)
    assert [r.toxicity.score for r in toxicity.score_toxicity(odd, toxicity.train(odd.where("doc_id = 1"))).collect()] == [0, 0]


def test_fingerprints_of_edited_texts(documents, texts, nothing):
    rows = {r.doc_id: r for r in fingerprints.compare_edited(documents).collect()}
    assert rows.keys() == texts.keys()
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        own, other = texts[i] or "", texts[after] or ""
        edited = own[:len(own) - len(own) // 4] + other[:len(own) // 4]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    prints = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprints(documents).collect()}
    assert all(prints[i] == rows[i].fingerprint for i in ids) and prints[ids[0]] == prints[ids[40]]
    assert fingerprints.phrase_hashes([1, 1, 1, 1, 1, 1]) == fingerprints.phrase_hashes([1, 1, 1, 1, 1, 1, 1])
    assert fingerprints.compare_edited(nothing).count() == 0


def test_packing_round_trip(documents, texts, nothing):
    encode = packing.Encoder(packing.read_ranks())
    rows = sorted(packing.pack_documents(documents, packing.read_ranks(), 64).collect(), key=lambda r: (r.sequence_id, r.offset))
    for before, row in zip([None, *rows], rows, strict=False):
        same = before is not None and before.sequence_id == row.sequence_id
        assert row.offset == (before.offset + before.length if same else 0) and row.offset + row.length <= 64
    lengths = collections.Counter()
    for r in rows:
        lengths[r.doc_id] += r.length
    for i, text in texts.items():
        plain = encode.encoding.encode_ordinary(text or "")
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == plain and lengths[i] == len(plain) + 1
    assert packing.pack_documents(nothing, packing.read_ranks()).count() == 0


def test_added_tokens_have_their_ids():
    """Made-up texts that quote the tokenizer's end mark."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.Encoder(packing.read_ranks())
    for text in ("<|endoftext|>", "It ends with <|endoftext|> and goes on.", "a <|endoftext|><|endoftext|>  b\n", "no <|endoftext |> here"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_bound():
    rng = np.random.default_rng(3)
    for _ in range(30):
        lengths = rng.integers(1, 65, 40)
        _, _, used = packing.best_fit_decreasing(lengths, 64)
        assert packing.lower_bound(lengths, 64) <= used
    assert packing.lower_bound(np.full(10, 33), 64) == 10


def test_url_rules(spark):
    """Made-up URLs."""
    rules = [("org/", "allow"), ("example.org/es/", "block")]
    rows = [(1, "https://A.example.org/es/1?x"), (2, "http://example.org/en"), (3, "http://badexample.org.net/es/9"), (4, None), (5, "no url"),
            (5, "http://x.net#a/b"), *[(k, f"http://h{k}.example.org/{'es' if k % 2 else 'en'}/{k}") for k in range(10, 60)]]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, support=0.1).collect()
    by_url = {r.url: tuple(r.url_filter) for r in found}
    assert len(found) == len(rows)
    assert by_url[rows[0][1]] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert by_url[rows[1][1]] == ("example.org", "/en", "org/", "allow")
    assert by_url[rows[2][1]] == ("badexample.org.net", "/es/9", None, "block")  # mined: paths with "es" are blocked
    assert by_url[None] == by_url["no url"] == ("", "", None, "allow") and by_url["http://x.net#a/b"][:2] == ("x.net", "")
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def similar_by_brute_force(texts):
    sets, groups = {}, {i: {i} for i in texts}
    for i, text in texts.items():
        own = words((text or "").translate(LOWER))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    return {i: (len(sets[i]), min(groups[i])) for i in texts}


def test_long_shared_queries_are_one_item(spark):
    """Made-up URLs."""
    keys = [f"utm{k}" for k in range(40)]
    query = "&".join(f"{k}=1" for k in keys)
    urls_ = [f"http://ads.bad.org/{i}?{query}" for i in range(60)] + [f"http://good.org/page{i}" for i in range(60)]
    judged = ["http://else.net/a?utm7=2", "http://else.net/a?other=2"]
    rows = list(enumerate(urls_ + judged))
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), [("bad.org/", "block"), ("good.org/", "allow")])
    verdicts = {r.url: r.verdict for r in found.select("url", "url_filter.verdict").collect()}
    assert [verdicts[u] for u in judged] == ["block", "allow"]


@pytest.mark.parametrize("frequent", [64, 2])
def test_similar_groups(documents, texts, nothing, monkeypatch, frequent):
    monkeypatch.setattr(similarity, "FREQUENT", frequent)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(documents).collect()}
    assert found == similar_by_brute_force(texts)
    assert similarity.similar_groups(nothing).count() == 0


def test_index_entries_meet():
    """Sets of 75% similarity or more share an index entry, also when all their tokens are frequent."""
    rng = np.random.default_rng(4)
    for _ in range(300):
        size = int(rng.integers(2, 400))
        left = np.sort(rng.choice(1 << 40, size, replace=False).astype(np.uint64))
        kept = rng.permutation(left)[:size - int(rng.integers(0, size // 7 + 1))]
        new = rng.choice(1 << 40, int(rng.integers(0, size // 7 + 1))).astype(np.uint64)
        right = np.unique(np.concatenate((kept, new)))
        both = len(np.intersect1d(left, right))
        if 100 * both < 75 * (len(left) + len(right) - both):
            continue
        entries = [dict(zip(*(x.tolist() for x in similarity._index_entries(s, np.full(len(s), 1000, np.uint32), len(s))), strict=True)) for s in (left, right)]
        shared = entries[0].keys() & entries[1].keys()
        assert max(min(entries[0][e], entries[1][e]) for e in shared) >= both


def test_large_group_around_the_limit(spark):
    """Made-up edits of one text: most are similar to it, fewer to each other, some only to another edit."""
    rng = random.Random(8)
    base, texts = [f"w{k}" for k in range(90)], {}
    for i in range(240):
        source = texts[rng.randrange(i)].split() if i > 40 and rng.random() < 0.3 else base
        texts[i] = " ".join(f"x{rng.randrange(60)}" if rng.random() < 0.03 else w for w in source)
    found = similarity.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_by_brute_force(texts)


def test_differences_from_a_centre_meet():
    """Similar sets that aren't both linked to a centre share a difference from it, early enough in both prefixes."""
    rng, met = np.random.default_rng(6), 0
    for _ in range(4000):
        centre = np.arange(int(rng.integers(5, 60)), dtype=np.uint64) + np.uint64(1000)
        edit = lambda s: np.unique(np.concatenate((s[rng.random(len(s)) > rng.random() * 0.3], rng.integers(1, 12, int(rng.integers(0, 9))).astype(np.uint64))))
        x = edit(centre)
        y = edit(x)
        sets = [centre, x, y]
        shared = [np.array([t for t in s if sum(t in o for o in sets) > 1], np.uint64) for s in sets]
        both = len(np.intersect1d(x, y))
        (x_linked, x_apart, *x_prefix), (y_linked, y_apart, *y_prefix) = (
            similarity._differences(shared[k], len(sets[k]), shared[0], len(centre)) for k in (1, 2))
        if not len(x) or not len(y) or (x_linked and y_linked) or 100 * both < 75 * (len(x) + len(y) - both) or not x_apart or not y_apart:
            continue
        one, other = (dict(zip(*(v.tolist() for v in p), strict=True)) for p in (x_prefix, y_prefix))
        most = max(min(one[t], other[t]) for t in one.keys() & other.keys())
        assert 175 * (x_apart + y_apart - 2 * most) <= 25 * (len(x) + len(y))
        met += 1
    assert met > 100


def without_repeated_lines(texts):
    holders = collections.defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, k: len(k) >= 10 and len(holders[k]) > 1 and min(holders[k]) != i
    return {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, key(x))) for i, t in texts.items()}


def test_line_dedup_is_reversible(spark, documents, texts, nothing):
    index = lines.LineIndex(spark, new_work_dir(spark, "lines"))
    found = lines.drop_lines(documents, index.add(documents)).collect()
    assert {r.doc_id: r.text for r in found} == without_repeated_lines(texts)
    index = lines.LineIndex(spark, new_work_dir(spark, "lines"))
    index.add(documents.where("doc_id < 70"))
    index.delete(documents.where("doc_id < 70 and doc_id % 2 = 0"))
    later = documents.where("doc_id >= 70")
    expected = without_repeated_lines({i: t for i, t in texts.items() if i >= 70 or i % 2})
    assert {r.doc_id: r.text for r in lines.drop_lines(later, index.add(later)).collect()} == {i: t for i, t in expected.items() if i >= 70}
    assert index.add(nothing).count() == 0


def test_lines_move_between_changes(spark):
    make = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    found = lambda change: {(r.key, r.doc_id) for r in change.collect()}
    line, other = "a line that is shared", "another line of text"
    index = lines.LineIndex(spark, new_work_dir(spark, "lines"))
    assert not found(index.add(make((5, line), (9, other))))
    dropped = found(index.add(make((2, f"{line}\n{other}"), (7, line))))
    assert sorted(i for _, i in dropped) == [5, 7, 9]
    restored = found(index.delete(make((2, f"{line}\n{other}"))))
    assert sorted(i for _, i in restored) == [5, 9] and restored < dropped
    assert not found(index.delete(make((7, line))))


def test_cuckoo_filter():
    rng = np.random.default_rng(6)
    keys, others = rng.integers(0, 2**63, 20_000).astype(np.uint64), rng.integers(0, 2**63, 20_000).astype(np.uint64)
    own = CuckooFilter.for_keys(len(keys))
    assert not len(own.add(keys)) and own.contains(keys).all() and own.contains(others).mean() < 0.001
    own.remove(keys[:10_000])
    assert own.contains(keys[10_000:]).all() and own.contains(keys[:10_000]).mean() < 0.001


def test_source_mix(documents, texts, nothing):
    rows = mixing.planned_copies(documents).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    again = mixing.planned_copies(documents.repartition(3)).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    sizes = collections.Counter()
    for r in rows:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.copies <= 3
        sizes[r.source] += r.size
    names = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    full, left = set(), sum(sizes.values())
    while True:
        level = left / sum(weight[s] for s in names if s not in full)
        over = [s for s in names if s not in full and level * weight[s] > 3 * sizes[s]]
        if not over:
            break
        full |= set(over)
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
    for s in names:
        target = 3 * sizes[s] if s in full else level * weight[s]
        own = [r for r in rows if r.source == s]
        assert all(math.isclose(r.target, target) and r.source_size == sizes[s] for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)
    assert mixing.mix_sources(documents).count() == sum(r.copies for r in rows)
    assert mixing.planned_copies(nothing).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    """Made-up rows: some thrice under one doc_id, some without any."""
    text = lambda k: " ".join(f"w{k}x{j}" for j in range(20))
    rows = [(k, text(k), "a") for k in range(10) for _ in range(3)] + [(None, text(k), "b") for k in range(20, 40)] + [(50, text(20), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted({r[1] for r in rows})
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [*range(10), 50]
    taken = collections.Counter(r.source for r in mixing.mix_sources(docs).collect())
    targets = {r.source: r.target / 20 for r in mixing.planned_copies(docs).collect()}
    assert taken.keys() == targets.keys() and all(abs(taken[s] - targets[s]) <= 1 for s in targets)

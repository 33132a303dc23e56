"""Main-text extraction by line-block distribution.

A page's markup is stripped into lines, one a block element. The text lengths of
a few neighbouring lines are summed in a sliding window; the main text begins
where these sums surge and ends where they dive for more than a few lines. Article and main elements only
refine the ends: a run of lines that begins or ends in one takes all of it, so
that short paragraphs at either end stay, and runs in neighbouring ones join. A
run mostly inside such elements ends with them, any other before them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.rows import row_schema

WINDOW = 3
DENSE = 150  # characters in a window of running text, however long the page's other paragraphs are
BRIDGE = 6  # short lines that may stand between two parts of a text

# Elements without article text, whatever their attributes.
BOILERPLATE_TAGS = frozenset("script style noscript template head nav aside footer button select textarea iframe "
                             "svg canvas object dialog menu".split())
# Elements that a page opens once around its article.
CONTENT_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                        "span strike strong sub sup time tt u var wbr img".split())
RAW_TAGS = frozenset("script style textarea title noscript iframe".split())
# Words in class, id or role attributes of menus, adverts, notices and comments. A name that is such a word hides its
# element. One that only holds such a word is a hint, like a form: layouts are named for their sidebar, too.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion popup modal cookie cookies "
    "consent gdpr notice notices alert newsletter subscribe subscription signup login nav navbar navigation menu menubar "
    "breadcrumb breadcrumbs sidebar complementary widget widgets related recommended share sharing social comment comments "
    "disqus reply replies respond footer header masthead contentinfo search toolbar pagination pager copyright".split())

# No alternative reads beyond the next "<" without ending there, or broken pages would take the square of their length.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_CDATA = re.compile(r"<!\[CDATA\[.*?\]\]>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_WORD = re.compile(r"[a-z]+")


KEEP, HINT, HIDE = range(3)
TITLE_NAMES = frozenset("article post entry story content".split())


def _judge(tag: str, attributes: str, in_content: bool) -> int:
    """Whether an element is boilerplate for sure, by a hint, or not at all."""
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_content:
        return HIDE
    verdict = HINT if tag == "form" else KEEP
    if not attributes or tag in CONTENT_TAGS or tag in ("html", "body"):
        return verdict
    if _HIDDEN.search(attributes):
        return HIDE
    for names in _NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            words = set(_WORD.findall(name))
            found = words & BOILERPLATE_WORDS
            if found == {"header"} and (in_content or words & TITLE_NAMES):
                continue  # it holds the article's title
            if name in BOILERPLATE_WORDS:
                return HIDE
            if found:
                verdict = HINT
    return verdict


def text_lines(html: str) -> list[tuple[str, int]]:
    """Strip markup: the text of each block, in page order, with the number of the article element around it (0: none).

    An element that only a hint marks as boilerplate stays if it holds nearly all of the
    page's running text, or most of it and a title or an article element.
    """
    lines: list[tuple[str, int, int]] = []  # text, article, innermost hint
    parts: list[str] = []
    stack: list[tuple[str, bool, int, int]] = []  # open tag, whether it hides its text, article and hint around it
    opened: Counter[str] = Counter()
    around, titled = [0], [False]  # the hint around each hint, and whether it holds a title or an article; 0 is the page
    hidden, article, articles, hint, at = 0, 0, 0, 0, 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, article, hint))
        parts.clear()

    cut = html.rfind("]]>") + 3
    if cut > 2:
        html = _CDATA.sub("", html[:cut]) + html[cut:]
    found = _MARKUP.search(html)
    while found:
        if not hidden:
            parts.append(html[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag and tag not in INLINE_TAGS and not hidden:
            end_line()
        if tag and closing:
            if opened[tag]:
                depth = next(d for d in range(len(stack) - 1, -1, -1) if stack[d][0] == tag)
                if stack[depth][3] != hint and not hidden:
                    end_line()
                for name, hides, _, _ in stack[depth:]:
                    hidden -= hides
                    opened[name] -= 1
                article, hint = stack[depth][2:]
                del stack[depth:]
        elif tag and tag not in VOID_TAGS and not (attributes or "").endswith("/"):
            verdict = _judge(tag, attributes, article > 0)
            if verdict != KEEP and not hidden and parts:
                end_line()
            stack.append((tag, verdict == HIDE, article, hint))
            opened[tag] += 1
            hidden += verdict == HIDE
            if verdict == HINT and not hidden:
                around.append(hint)
                titled.append(False)
                hint = len(around) - 1
            titled[hint] |= (tag in CONTENT_TAGS or tag == "h1") and not hidden
            if tag in CONTENT_TAGS and not hidden and not article:
                articles += 1
                article = articles
            if tag in RAW_TAGS:  # no markup inside: text up to the closing tag
                close = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                if not hidden and tag != "title":
                    parts.append(html[at:close.start() if close else len(html)])
                at = close.start() if close else len(html)
        found = _MARKUP.search(html, at)
    if not hidden:
        parts.append(html[at:])
    end_line()

    running = [0] * len(around)
    for text, _, own in lines:
        running[own] += len(text) if len(text) * WINDOW >= DENSE else 0
    for own in range(len(around) - 1, 0, -1):
        running[around[own]] += running[own]
        titled[around[own]] |= titled[own]
    kept = [True] * len(around)
    for own in range(1, len(around)):
        kept[own] = kept[around[own]] and 10 * running[own] > (5 if titled[own] else 9) * running[0]
    return [(text, number) for text, number, own in lines if kept[own]]


def _to_edge(lines: list[tuple[str, int]], at: int, step: int) -> int:
    """The last line in that direction of the article element around a line; the line itself if there is none."""
    while lines[at][1] and 0 <= at + step < len(lines) and lines[at + step][1] == lines[at][1]:
        at += step
    return at


def main_text(html: str | None) -> str:
    """The page's article: its blocks joined by one space. Empty for null, empty or text-free pages."""
    lines = text_lines(html or "")
    if not lines:
        return ""
    lengths = [len(text) for text, _ in lines]
    sums = [0]
    for n in lengths:
        sums.append(sums[-1] + n)
    blocks = [sums[min(len(lines), i + WINDOW)] - sums[i] for i in range(len(lines))]
    low = min(DENSE, max(blocks) / 2)  # lower only on pages without long lines
    runs: list[list[int]] = []
    dense = [n >= low for n in blocks]
    # The window at a text's last line holds little else.
    for at in [i for i, n in enumerate(lengths) if dense[i] or i and dense[i - 1] and n * WINDOW >= low]:
        if runs and at <= runs[-1][1]:
            continue
        first = at
        while lengths[first] * WINDOW < low and first + 1 < min(len(lines), at + WINDOW) and dense[first + 1]:
            first += 1  # a window reaches ahead of the first long line
        last, begin = _to_edge(lines, first, 1), _to_edge(lines, first, -1)
        if runs and (at == runs[-1][1] + 1 or begin <= runs[-1][1] + 1 + BRIDGE):
            runs[-1][1] = last
        else:
            runs.append([begin, last])
    first, last = max(runs, key=lambda run: sums[run[1] + 1] - sums[run[0]])
    inside = 2 * sum(n for n, (_, own) in zip(lengths[first:last + 1], lines[first:last + 1], strict=True) if own) >= sums[last + 1] - sums[first]
    while (lines[first][1] > 0) != inside:
        first += 1
    while (lines[last][1] > 0) != inside:
        last -= 1
    return " ".join(text for text, _ in lines[first:last + 1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to each page, replacing a column of that name; null html gives an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py()) for html in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "main_text"])

    columns = [F.col(f"`{c}`") for c in pages.columns if c != "main_text"]
    rows = pages.select(F.struct(*columns).alias("row"), F.col("html").cast("string").alias("html"))
    return (rows.mapInArrow(extract, row_schema(rows, "main_text string"))
            .select("row.*", "main_text"))

"""Main text of web pages by block rules in two passes.

The first pass decides blocks by where they stand (menus, adverts, forms and the like by their tags and
names), by length, by the share of stop words and by the share of text inside links.  Short blocks stay
open; in the second pass they take the label of the nearest decided block of the same part of the page.
An article inside a wrapper named like an advert or a menu counts if the page has no other text as long,
and a page that lies in a form or the like as a whole is judged as if that weren't there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

SHORT = 70  # characters
LEAST_STOP_WORDS = 0.2
MOST_LINKED = 0.33
MOST_LINKED_PARAGRAPH = 0.9  # of a long block inside an article
#: A page with a smaller share of stop words is in a language that has none here; its sentences count instead.
KNOWN_LANGUAGE = 0.05
_SENTENCE = re.compile(r"[.!?…。！？।؟][\"'”’»)」』\]]*$")

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has in is it of on or that the this to was were will with "
    "au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui se sur un une "
    "auf das dem den der die ein eine für ich im ist mit nicht sich sie und von wie zu "
    "al como con del el ella es los las lo más no para por se su una y".split())

_UNSEEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "select", "textarea", "button"}
#: All that a head can hold; anything else ends one that is still open.
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
          "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_NAME = (r"(?:ad|ads|advert|adverts|advertisement|banner|breadcrumb|breadcrumbs|comment|comments|cookie|cookies|consent|disclaimer|"
         r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor|"
         r"sponsored|subscribe|toolbar|widget|contentinfo|complementary|alert)")
_ROLE = r"(?:area|articles|bar|block|body|bottom|box|buttons|form|item|items|links|list|main|posts|primary|secondary|section|signup|site|slot|text|top|unit|widgets)"
#: Names in class, id or role that mark what isn't the article: "sidebar" or "site-footer", but not "has-sidebar".
_NAMES = re.compile(rf"(?<!\S)(?:{_ROLE}[_-]+)*{_NAME}(?:[_-]+(?:{_NAME}|{_ROLE}|[0-9]+))*(?!\S)", re.IGNORECASE)
#: Names among these that also stand on what holds the whole text of a page, as a form does.
_FRAMES = re.compile(r"(?:\b|_)(?:modal|share|sharing|social|widget)(?:\b|_)", re.IGNORECASE)
#: Why a block stands aside: an element around it that often wraps a whole page, one that can, or one that can't.
_FRAMED, _WRAPPED, _APART = 1, 2, 3


class _Blocks(HTMLParser):
    """Cuts a page into blocks: text, characters inside links, whether and why it stands aside, and its article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, int, int]] = []  # tag, unseen, aside, article
        self.text: list[str] = []
        self.linked = self.links = self.articles = 0
        self.mains: set[int] = set()
        self.wrapped: dict[int, int] = {}  # articles inside wrappers that stand aside, and the one around each

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, _, aside, article = self.open[-1] if self.open else ("", False, 0, 0)
            self.blocks.append((text, self.linked, aside, article))
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.end_head()
        if tag in _BLOCK:
            self.end_block()
            if tag == "p" or tag == "li":  # these end an open one of their kind
                self.close_tag(tag, {"ul", "ol", "div", "article", "section", "td", "blockquote"})
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        _, unseen, aside, article = self.open[-1] if self.open else ("", False, 0, 0)
        names = [] if tag in ("html", "body", "main", "article") else [
            m[0] for k, v in attrs if k in ("class", "id", "role") and v for m in _NAMES.finditer(v)]
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if tag in ("article", "main") and (not aside or aside < _APART and (not article or article in self.mains)):
            self.articles += 1
            if aside and tag == "article":
                self.wrapped[self.articles], article = article, self.articles
            article, aside = article or self.articles, 0
            if tag == "main":
                self.mains.add(article)
        inside_header = tag == "header" and article  # an article's own headline
        apart = tag in _ASIDE and tag != "form" and not inside_header
        framed = _FRAMED if names or tag == "form" else 0
        aside = max(aside, _APART if apart else framed if all(map(_FRAMES.search, names)) else _WRAPPED)
        self.open.append((tag, unseen or tag in _UNSEEN or hidden, aside, article))
        self.links += tag == "a"

    def close_tag(self, tag: str, walls: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == tag:
                self.links -= sum(t[0] == "a" for t in self.open[i:])
                del self.open[i:]
                return
            if name in walls:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK:
            self.end_block()
        self.close_tag(tag, set() if tag in _BLOCK or tag in _UNSEEN else _BLOCK)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not (self.open and self.open[-1][1]):
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in order, joined by line breaks; empty if there is none."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    wrapped = parser.wrapped
    text = _chosen([(t, n, _WRAPPED, wrapped[part]) if part in wrapped else (t, n, aside, part) for t, n, aside, part in parser.blocks],
                   parser.articles > len(wrapped))
    if wrapped and (not text or parser.articles == len(wrapped)):
        inside: dict[int, list[tuple[str, int, int, int]]] = {part: [] for part in wrapped}
        for block in parser.blocks:
            if block[3] in inside:
                inside[block[3]].append(block)
        text = max(text, *(_chosen(blocks, True) for blocks in inside.values()), key=len)
    if not text:  # the page may lie in a form or the like as a whole
        text = _chosen([(t, n, 0 if aside == _FRAMED else aside, 0) for t, n, aside, _ in parser.blocks], False)
    return text


def _chosen(blocks: list[tuple[str, int, int, int]], articles: bool) -> str:
    """The blocks that are article text; if the page has `articles`, only blocks inside one can be."""
    # Of what can be text; inside articles length decides.
    shares = [(0, 0) if articles or aside or linked > MOST_LINKED * len(text) else _stop_words(text) for text, linked, aside, _ in blocks]
    foreign = sum(stops for stops, _ in shares) < KNOWN_LANGUAGE * sum(n for _, n in shares)
    labels: list[bool | None] = []
    for (text, linked, aside, article), (stops, n) in zip(blocks, shares, strict=True):
        most = MOST_LINKED_PARAGRAPH if article and len(text) >= SHORT else MOST_LINKED
        if aside or articles and not article or linked > most * len(text):
            labels.append(False)
        elif (len(text.encode("utf-8", "replace")) if foreign else len(text)) < SHORT:  # many scripts say more in a character
            labels.append(None)
        else:
            labels.append(bool(article) or stops >= LEAST_STOP_WORDS * n or foreign and bool(_SENTENCE.search(text)))
    return "\n".join(b[0] for b, keep in zip(blocks, _inherit(blocks, labels), strict=True) if keep)


def _stop_words(text: str) -> tuple[int, int]:
    """Number of stop words and of all words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words), len(words)


def _inherit(blocks: list[tuple[str, int, int, int]], labels: list[bool | None]) -> list[bool]:
    """Give open blocks the label of the nearest decided block of their part; the following one wins a tie."""
    def decided(order: range) -> list[tuple[int, bool] | None]:
        last: dict[int, tuple[int, bool]] = {}
        out: list[tuple[int, bool] | None] = [None] * len(blocks)
        for i in order:
            _, linked, aside, part = blocks[i]
            if labels[i] is None:
                out[i] = last.get(part)
            elif not aside and not (part and linked):  # adverts and link lists in an article say nothing on its lines
                last[part] = (i, labels[i])
        return out

    before, after = decided(range(len(blocks))), decided(range(len(blocks) - 1, -1, -1))
    out = []
    for i, label in enumerate(labels):
        if label is None:
            near = [(abs(x[0] - i), k, x[1]) for k, x in enumerate((after[i], before[i])) if x]
            label = min(near)[2] if near else bool(blocks[i][3])  # no long block: an article's lines are its text
        out.append(label)
    return out


def extract_main_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """Return `pages` without `html_col` and with the main text in column `to` (replaced if it exists).

    Null and empty pages, and pages that hold only menus and the like, have an empty text.  Repeated rows
    are each read.  Character references are decoded, white space inside a block is one space, blocks are
    joined by one line break.
    """
    kept = [c for c in pages.columns if c not in (html_col, to)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                text = pa.array([main_text(h.as_py()) for h in part.column(len(kept))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], text], names=[*kept, to])

    rows = pages.select(*kept, pages[html_col].cast("string").alias(to))
    return rows.mapInArrow(run, rows.schema)

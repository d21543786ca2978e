"""Main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page becomes a row of text blocks without markup.  Every block knows its
number of words and its link density, those of its neighbours, and whether it
lies in a part that names itself as article or as page furniture.  A decision
tree, trained on the small table of labelled blocks below, keeps the blocks
of the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that break the text into blocks.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main
    menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul""".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page.
HIDDEN = set("""head title script style noscript template iframe object svg canvas textarea select
    button audio video datalist""".split())
#: Elements that hold page furniture.
FURNITURE = set("nav header footer aside form menu dialog".split())
#: Words in class, id or role that name page furniture.
FURNITURE_NAMES = set("""ad ads adbox adsense advert adverts advertisement advertising banner breadcrumb
    breadcrumbs comment comments commentlist respond consent cookie cookies disclaimer disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice notification pagination pager popup
    promo promotion related replies reply search share sharing sidebar signup skip social sponsor
    sponsored subscribe subscription toolbar widget""".split())
#: Words that begin a layout's name: what follows (with-sidebar, no-ads) lies elsewhere on the page.
LAYOUT = set("with without no has layout".split())
#: Elements and names of furniture whose articles are comments, teasers or adverts.
CLOSED = set("nav footer aside menu dialog".split())
CLOSED_NAMES = set("""ad ads adbox adsense advert adverts advertisement advertising comment comments
    commentlist respond disqus related replies reply promo promotion sponsor sponsored""".split())
#: Elements that hold the main text.
MAIN = {"article", "main"}
#: Inside the main text, a header element belongs to the article.
ARTICLE_PARTS = {"header"}

#: Labelled blocks: words, link density, then both of the block before and after,
#: the part it lies in (1 main text, 0 unnamed, -1 furniture), and 1 if it is main text.
LABELLED = [
    # paragraphs, headlines and short lines of articles
    (60, 0.0, 8, 0.0, 45, 0.0, 1, 1), (2, 0.0, 80, 0.0, 60, 0.0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 1, 1),
    (8, 0.0, 6, 1.0, 60, 0.0, 1, 1), (5, 1.0, 40, 0.0, 3, 1.0, 1, 1), (30, 0.4, 50, 0.1, 9, 1.0, 1, 1),
    (3, 0.0, 20, 0.0, 0, 0.0, 1, 1), (400, 0.0, 0, 0.0, 0, 0.0, 1, 1), (12, 0.9, 1, 1.0, 2, 1.0, 1, 1),
    # menus, notices, adverts, forms, comments and footers that name themselves
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (12, 0.0, 1, 1.0, 60, 0.0, -1, 0), (9, 0.1, 70, 0.0, 0, 0.0, -1, 0),
    (80, 0.0, 60, 0.0, 50, 0.0, -1, 0), (3, 0.0, 2, 0.0, 2, 0.0, -1, 0), (300, 0.0, 4, 0.0, 4, 0.0, -1, 0),
    (25, 0.3, 90, 0.0, 20, 0.2, -1, 0), (2, 0.0, 40, 0.0, 40, 0.0, -1, 0),
    # prose in unnamed parts
    (55, 0.0, 40, 0.0, 62, 0.0, 0, 1), (24, 0.0, 7, 0.0, 51, 0.0, 0, 1), (90, 0.1, 3, 1.0, 2, 1.0, 0, 1),
    (18, 0.0, 33, 0.0, 41, 0.0, 0, 1), (7, 0.0, 45, 0.0, 38, 0.0, 0, 1), (3, 0.0, 52, 0.0, 64, 0.0, 0, 1),
    (6, 0.0, 2, 1.0, 70, 0.0, 0, 1), (34, 0.2, 28, 0.0, 5, 1.0, 0, 1), (2, 0.0, 35, 0.0, 30, 0.0, 0, 1),
    (40, 0.0, 0, 0.0, 0, 0.0, 0, 1), (5, 0.0, 0, 0.0, 60, 0.0, 0, 1), (16, 0.0, 60, 0.0, 0, 0.0, 0, 1),
    # paragraphs with many links in unnamed parts
    (45, 0.4, 50, 0.1, 60, 0.2, 0, 1), (120, 0.5, 30, 0.0, 80, 0.3, 0, 1), (60, 0.65, 70, 0.4, 40, 0.5, 0, 1),
    (35, 0.3, 2, 0.0, 4, 1.0, 0, 1), (28, 0.6, 3, 1.0, 35, 0.6, 0, 1), (12, 0.4, 50, 0.0, 40, 0.0, 0, 1),
    (9, 0.35, 14, 0.0, 11, 0.2, 0, 1), (200, 0.7, 60, 0.6, 5, 1.0, 0, 1), (22, 0.5, 9, 0.0, 0, 0.0, 0, 1),
    (45, 0.7, 60, 0.5, 40, 0.3, 0, 1), (30, 0.7, 20, 0.0, 25, 0.0, 0, 1),
    # headings and lines of dialogue beside short paragraphs in unnamed parts
    (2, 0.0, 12, 0.0, 9, 0.0, 0, 1), (4, 0.0, 7, 0.0, 8, 0.0, 0, 1), (3, 0.0, 30, 0.0, 12, 0.0, 0, 1),
    (1, 0.0, 8, 0.0, 9, 0.0, 0, 1), (5, 0.0, 14, 0.0, 10, 0.0, 0, 1), (3, 0.0, 2, 1.0, 12, 0.0, 0, 1),
    (2, 0.0, 0, 0.0, 9, 0.0, 0, 1), (70, 0.0, 90, 0.0, 3, 0.0, 0, 1), (14, 0.0, 40, 0.0, 2, 0.0, 0, 1),
    (9, 0.0, 3, 1.0, 4, 0.0, 0, 1), (38, 0.0, 75, 0.0, 5, 1.0, 0, 1), (11, 0.0, 2, 0.0, 1, 0.0, 0, 1),
    (8, 0.0, 66, 0.0, 2, 0.0, 0, 1), (26, 0.1, 5, 1.0, 2, 0.0, 0, 1), (7, 0.0, 1, 1.0, 1, 1.0, 0, 1),
    (20, 0.0, 30, 0.0, 6, 0.0, 0, 1), (31, 0.0, 12, 0.0, 6, 1.0, 0, 1), (13, 0.0, 9, 0.0, 7, 0.0, 0, 1),
    # link lists and stray lines in unnamed parts
    (60, 1.0, 2, 0.0, 3, 1.0, 0, 0), (150, 0.95, 70, 0.0, 4, 0.0, 0, 0), (25, 0.9, 3, 0.0, 30, 0.9, 0, 0),
    (2, 0.0, 60, 0.0, 5, 1.0, 0, 0), (8, 0.75, 50, 0.0, 6, 0.8, 0, 0), (12, 1.0, 45, 0.0, 50, 0.0, 0, 0),
    (1, 0.0, 1, 0.0, 1, 0.0, 0, 0), (1, 0.0, 2, 0.0, 0, 0.0, 0, 0), (1, 0.0, 40, 0.0, 2, 1.0, 0, 0),
    (1, 0.0, 0, 0.0, 1, 1.0, 0, 0), (2, 0.0, 3, 0.0, 7, 1.0, 0, 0),
    (1, 0.0, 30, 0.0, 9, 1.0, 0, 0), (2, 0.0, 3, 0.0, 12, 0.9, 0, 0), (3, 0.0, 50, 0.0, 20, 1.0, 0, 0),
    (4, 0.0, 8, 1.0, 11, 1.0, 0, 0), (5, 0.0, 2, 0.0, 40, 0.95, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 50, 0.0, 0, 0), (4, 0.9, 60, 0.0, 3, 1.0, 0, 0),
    (9, 0.8, 8, 1.0, 9, 0.7, 0, 0), (2, 0.0, 1, 1.0, 2, 1.0, 0, 0), (4, 0.0, 2, 0.9, 3, 0.0, 0, 0),
    (3, 0.0, 3, 0.0, 2, 0.0, 0, 0), (20, 0.7, 12, 0.9, 6, 1.0, 0, 0), (6, 0.6, 70, 0.0, 0, 0.0, 0, 0),
    (5, 0.0, 4, 1.0, 0, 0.0, 0, 0), (30, 0.9, 40, 0.0, 20, 0.0, 0, 0), (2, 1.0, 80, 0.0, 75, 0.0, 0, 0),
]


#: Inside the main text a list of links or a stray line is text too, and inside furniture prose is none.
LABELLED += [(*row[:6], 1, 1) for row in LABELLED if row[6:] == (0, 0)] + [
    (*row[:6], -1, 0) for row in LABELLED if row[6:] == (0, 1)]


def own_names(value: str) -> set[str]:
    """The words by which a class, id or role names its element, without those about the layout."""
    found = set()
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower().split():
        found.update(takewhile(lambda word: word not in LAYOUT, re.split(r"[^a-z]+", name)))
    return found


def grow_tree(rows: np.ndarray, kept: np.ndarray) -> tuple | bool:
    """A decision tree: True or False at a leaf, else (column, bound, tree up to it, tree above)."""
    if kept.all() or not kept.any():
        return bool(kept[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for bound in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= bound
            impurity = sum(len(k) * k.mean() * (1 - k.mean()) for k in (kept[low], kept[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, float(bound), low
    if best is None:  # equal rows with different labels
        return bool(kept.mean() >= 0.5)
    _, column, bound, low = best
    return column, bound, grow_tree(rows[low], kept[low]), grow_tree(rows[~low], kept[~low])


@lru_cache(maxsize=1)
def block_tree() -> tuple | bool:
    table = np.array(LABELLED, float)
    return grow_tree(table[:, :-1], table[:, -1] == 1)


class BlockParser(HTMLParser):
    """Collects (text, words, linked words, part) of every text block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.text: list[str] = []
        self.linked = 0
        self.links = 0
        self.stack: list[tuple[str, int, bool]] = []  # open element, part, hidden

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), max(self.part, -1)))
        self.text, self.linked = [], 0

    @property
    def part(self) -> int:
        """1 in main text, 0 in unnamed parts, -1 in furniture, -2 in furniture whose articles are no main text."""
        return self.stack[-1][1] if self.stack else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.links = 0
            if self.stack and self.stack[-1][0] == "p":  # a new block ends an open paragraph
                self.stack.pop()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links = 1
        if tag in VOID:
            return
        part, hidden = self.stack[-1][1:] if self.stack else (0, False)
        names = {n for key, value in attrs if key in ("class", "id", "role") and value for n in own_names(value)}
        if tag in MAIN:
            part = part if part < -1 and tag == "article" else 1
        elif tag not in ("html", "body") and (
                tag in FURNITURE and not (part > 0 and tag in ARTICLE_PARTS)
                or names & FURNITURE_NAMES and not (part > 0 and names & FURNITURE_NAMES <= {"header"})):
            part = -2 if part < -1 or tag in CLOSED or names & CLOSED_NAMES else -1
        if tag in BLOCKS or tag in HIDDEN or part != self.part or names & FURNITURE_NAMES:
            if part != self.part:
                self.end_block()
            self.stack.append((tag, part, hidden or tag in HIDDEN))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self.end_block()
                del self.stack[i:]
                break
            if tag not in BLOCKS and self.stack[i][0] in BLOCKS:
                break
        else:
            if tag in BLOCKS:
                self.end_block()

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.text.append(data)
            if self.links:
                self.linked += len(data.split())


def in_main_text(row: tuple) -> bool:
    """What the tree says of a block's words and link density, those of both neighbours, and its part."""
    node = block_tree()
    while not isinstance(node, bool):
        column, bound, low, high = node
        node = low if row[column] <= bound else high
    return node


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if there is none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    shape = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in blocks), (0, 0.0)]
    kept: list[str] = []
    # Short lines in unnamed parts belong to the text that they lead to, or that they end before furniture.
    short: list[str] = []
    follows = False
    for i, (text, words, linked, part) in enumerate(blocks):
        main = in_main_text((*shape[i + 1], *shape[i], *shape[i + 2], part))
        if not main and part == 0 and 2 * linked <= words:
            short.append(text)
            continue
        if main and part == 0 or part < 0 and follows:
            kept += short
        if main:
            kept.append(text)
        short, follows = [], main and part == 0
    return "\n".join(kept + short if follows else kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A null or empty page has an empty text.  Repeated rows and null ids or
    urls give a row each; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")

"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read as blocks: stretches of text between tags that start a new
line. Each block has a cost for being kept and one for being dropped. They
come from what the markup says of its surroundings (an article, a menu, an
advert) and from a logistic classifier of the text itself (length, share of
links, sentence end). Blocks that follow each other, and blocks that share an
element, are tied to one another, more strongly the closer they are in the
page. The cheapest division into content and boilerplate is a minimum cut,
found by maximum flow: a short line amid an article stays with the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.hashed_words import slices

#: Most pages from which the classifier learns.
SAMPLE_PAGES = 1_000

#: Elements that start and end a block; all others flow with the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split()
)
#: Elements whose content is no text of the page.
SILENT = frozenset("audio button canvas datalist iframe noscript object script select style svg template textarea title video".split())
#: Block elements that end where one of these starts; a paragraph ends at any.
ENDS_AT = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr", "tbody"},
    "th": {"td", "th", "tr", "tbody"},
}

CONTENT = frozenset(["article", "main"])
#: The header of an article is part of it, that of a page is not.
HEADERS = frozenset(["header", "masthead", "address"])
SIDE_TAGS = frozenset(["aside", "dialog", "footer", "menu", "nav", "search"])
#: Words in a class, id or role that name something beside the text.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr legal login menu modal nav navbar "
    "navigation newsletter notice notices overlay pager pagination popup promo promotion recommended related replies search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A tag, to its end: quoted values may hold an angle bracket. No part of it is tried twice.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>""")
NAMING = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)""", re.IGNORECASE)
SENTENCE_END = re.compile(r"[.!?…。！？:;\"'”’»)]$")

#: Evidence of the markup, and the ties between blocks, in hundredths of a unit of log-odds.
IN_ARTICLE, BESIDE = 450, -900
NEXT_TO, SAME_ELEMENT, WITHIN = 120, 80, 40

#: What the classifier sees: one, length, links, sentence end, heading, list item, copyright sign; and its weights before it learns.
FEATURES = 7
START_WEIGHTS = np.array([0.5, 2.0, -5.0, 1.0, 0.5, -0.5, -2.0])


class _Page:
    """Blocks of a page, and the tree of its block elements.

    ``parents`` and ``sides`` hold, per element, the element around it and
    what the markup says: 1 for text, -1 for boilerplate, -2 for boilerplate
    unless it wraps the page's main part, 0 for nothing. ``blocks`` holds
    text, characters in links, tag and element of each block.
    """

    def __init__(self, html: str):
        self.parents, self.tags, self.sides, self.wraps = [0], ["html"], [0], [False]
        self.open, self.blocks = [0], []
        self.unended: Counter[str] = Counter()
        self.in_link, self.pieces, self.linked = False, [], 0
        self.read(html)
        self.end_block()

    def read(self, html: str) -> None:
        """Take the page apart in one pass, as a browser would where tags are broken."""
        at, endless, broken = 0, set(), False
        while (tag_at := html.find("<", at)) >= 0:
            self.text(html[at:tag_at])
            tag = None if broken else TAG.match(html, tag_at)
            if tag:
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self.end_tag(name)
                elif name in SILENT and name not in endless:
                    end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                    if end:
                        at = end.start()
                    elif name in ("script", "style"):
                        return
                    else:
                        endless.add(name)
                else:
                    self.start_tag(name, tag[3])
                continue
            after = html[tag_at + 1 : tag_at + 2]
            if html.startswith("<!--", tag_at):
                end, at = html.find("-->", tag_at + 2), 3
            elif after.isalpha() or after in ("!", "?", "/"):
                end, at = html.find(">", tag_at), 1
                broken |= after.isalpha()
            else:
                self.text("<")
                end, at = tag_at, 1
            if end < 0:
                return
            at += end
        self.text(html[at:])

    def text(self, raw: str) -> None:
        if raw:
            self.pieces.append(unescape(raw) if "&" in raw else raw)
            self.linked += self.in_link and len(self.pieces[-1])

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.linked, self.tags[self.open[-1]], self.open[-1]))
        self.pieces, self.linked = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag not in BLOCKS:
            return
        self.end_block()
        if tag in ("html", "body", "hr"):
            return
        while tag in ENDS_AT.get(self.tags[self.open[-1]], ()):
            self.leave()
        if tag in ("main", "h1"):
            # A form or a class around the whole page says nothing of its parts.
            for element in reversed(self.open):
                if self.wraps[element]:
                    break
                self.wraps[element] = True
        around = self.open[-1]
        self.open.append(len(self.tags))
        self.unended[tag] += 1
        self.parents.append(around)
        self.tags.append(tag)
        self.sides.append(self.side(tag, attributes, self.sides[around] == 1))
        self.wraps.append(False)

    @staticmethod
    def side(tag: str, attributes: str, in_text: bool) -> int:
        named = {w.lower() for value in NAMING.findall(attributes) for w in NAMES.findall(value)} if attributes else set()
        if tag in HEADERS or named & HEADERS:
            return 0 if in_text else -1
        if tag in SIDE_TAGS or HIDDEN.search(attributes):
            return -1
        if tag == "form" or named & SIDE_WORDS:
            return -2
        return int(tag in CONTENT or bool(named & CONTENT))

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in BLOCKS:
            return
        self.end_block()
        if self.unended[tag]:
            while self.leave() != tag:
                pass

    def leave(self) -> str:
        tag = self.tags[self.open.pop()]
        self.unended[tag] -= 1
        return tag

    def evidence(self) -> list[int]:
        """Per element, whether it lies in an article (1), beside the text (-1) or neither (0)."""
        found = [0] * len(self.tags)
        for i in range(1, len(found)):
            own = self.sides[i]
            if own == -2:
                own = 0 if self.wraps[i] else -1
            found[i] = -1 if own == -1 or found[self.parents[i]] == -1 else own or found[self.parents[i]]
        return found


def _features(text: str, linked: int, tag: str) -> tuple[int, ...]:
    """What the classifier sees of a block, in steps so coarse that blocks can be counted by it."""
    return (
        1, min(max(len(text).bit_length() - 3, 0), 8), round(8 * min(linked / len(text), 1)), 8 * bool(SENTENCE_END.search(text)),
        8 * (tag in ("h1", "h2", "h3", "h4", "h5", "h6")), 8 * (tag == "li"), 8 * ("©" in text),
    )


def _scaled(features: np.ndarray) -> np.ndarray:
    return np.concatenate((features[:, :1], features[:, 1:] / 8), axis=1)


def minimum_cut(gains: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes to keep so that the least is lost.

    Dropping a node loses its gain if that is positive, keeping it loses the
    amount of a negative one, and a tie (node, node, strength) is lost if only
    one of its nodes is kept. Gains flow along ties to nodes with a negative
    gain until no way is left; nodes that still have gain, or are reached by
    it, are kept.
    """
    ends, room, out = [], [], [[] for _ in gains]
    for a, b, strength in ties:
        for x, y in ((a, b), (b, a)):
            out[x].append(len(ends))
            ends.append(y)
            room.append(strength)
    left = list(gains)
    while True:
        level = [0 if g > 0 else -1 for g in left]
        reached = [i for i, g in enumerate(left) if g > 0]
        starts, open_ends = len(reached), False
        for node in reached:
            open_ends |= left[node] < 0
            for edge in out[node]:
                if room[edge] and level[ends[edge]] < 0:
                    level[ends[edge]] = level[node] + 1
                    reached.append(ends[edge])
        if not open_ends:
            return [depth >= 0 for depth in level]
        tried = [0] * len(gains)
        for start in reached[:starts]:
            node, path = start, []
            while left[start] > 0:
                if left[node] < 0:
                    flow = min(left[start], -left[node], *(room[edge] for edge in path))
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    left[start] -= flow
                    left[node] += flow
                    node, path = start, []
                elif tried[node] < len(out[node]):
                    edge = out[node][tried[node]]
                    if room[edge] and level[ends[edge]] == level[node] + 1:
                        path.append(edge)
                        node = ends[edge]
                    else:
                        tried[node] += 1
                elif path:
                    node = ends[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break


def _ties(page: _Page) -> list[tuple[int, int, int]]:
    """Ties between blocks that follow each other and between elements and what they hold; elements come after the blocks."""
    n, ties = len(page.blocks), []
    deep = [0] * len(page.tags)
    for i in range(1, len(deep)):
        deep[i] = deep[page.parents[i]] + 1
    held = {element for *_, element in page.blocks}
    for i, (*_, element) in enumerate(page.blocks):
        ties.append((i, n + element, SAME_ELEMENT))
        if i:
            a, b, steps = page.blocks[i - 1][3], element, 1
            while a != b and steps < 8:
                a, b = (page.parents[a], b) if deep[a] >= deep[b] else (a, page.parents[b])
                steps += 1
            ties.append((i - 1, i, 2 * NEXT_TO // (1 + steps)))
    for element in range(len(deep) - 1, 0, -1):
        if element in held:
            held.add(page.parents[element])
            ties.append((n + element, n + page.parents[element], WITHIN))
    return ties


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The blocks of one page that belong to its text, in order, two line ends between them."""
    page = _Page(html or "")
    if not page.blocks:
        return ""
    seen = np.array([_features(*block[:3]) for block in page.blocks])
    odds = np.clip(100 * (_scaled(seen) @ weights), -400, 400).astype(int).tolist()
    evidence = page.evidence()
    gains = [o + (0, IN_ARTICLE, BESIDE)[evidence[block[3]]] for o, block in zip(odds, page.blocks, strict=True)]
    kept = minimum_cut(gains + [0] * len(page.tags), _ties(page))
    return "\n\n".join(block[0] for block, keep in zip(page.blocks, kept) if keep)


def _named_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of blocks of which the markup says whether they are text."""
    for batch in batches:
        for part in slices(batch, "html"):
            rows = []
            for html in part.column("html").to_pylist():
                page = _Page(html or "")
                evidence = page.evidence()
                rows += [(*_features(*b[:3]), evidence[b[3]]) for b in page.blocks if evidence[b[3]]]
            columns = np.array(rows, np.int64).reshape(-1, FEATURES + 1).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*(f"f{i}" for i in range(FEATURES)), "side"])


def learn_blocks(pages: DataFrame, most_pages: int = SAMPLE_PAGES) -> np.ndarray:
    """Weights of the classifier, learned from pages whose markup names their parts.

    About ``most_pages`` pages are used, drawn by a hash of their ids; only
    counts of equal features reach the driver. The weights stay near their
    start where the pages say little, so without pages they are the start.
    """
    share = most_pages / max(pages.count(), 1)
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("html")
    names = [f"f{i}" for i in range(FEATURES)]
    schema = ", ".join(f"{name} long" for name in [*names, "side"])
    cells = drawn.mapInArrow(_named_blocks, schema).groupBy(*names, "side").agg(F.count("*").alias("n")).collect()
    weights = START_WEIGHTS.copy()
    if not cells:
        return weights
    table = np.array([tuple(c) for c in cells], float)
    seen, is_text, n = _scaled(table[:, :FEATURES]), table[:, -2] == 1, table[:, -1]
    for side in (is_text, ~is_text):
        n[side] *= 50 / max(n[side].sum(), 1)
    for _ in range(20):
        chance = 1 / (1 + np.exp(-seen @ weights))
        slope = seen.T @ (n * (chance - is_text)) + (weights - START_WEIGHTS)
        curve = (seen.T * (n * chance * (1 - chance))) @ seen + np.eye(FEATURES)
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def page_texts(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each row of ``pages``.

    White space within a block becomes one space, and blocks are joined by two
    line ends. Null and empty pages, and pages of boilerplate alone, have an
    empty text. Every row gives a row, repeated ones too; other columns are
    ignored. Without ``weights`` the classifier learns from ``pages``.
    """
    weights = learn_blocks(pages) if weights is None else weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html, weights) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
                )

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")

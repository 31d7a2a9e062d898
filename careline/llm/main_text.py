"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a variable that is either main text or not.  Features of
the element (tag, how the words of its class and id begin, length of its own text, share of links) say
how likely each is by itself, and a potential on every parent-child pair says how likely
they agree.  One pass of messages from the leaves to the root and one back give the exact
marginal of each element.  The weights are fitted to labelled pages by following the
gradient of the likelihood, for which the same messages are passed.

The text of an element with a marginal above one half is kept.  Character references are
decoded, white space within a block becomes one space, and blocks are joined in page order
by an empty line.

Defined results: a null or empty page, and a page without main text, give an empty text;
markup that is not closed ends with the element around it, hidden elements included; nothing is cut off, however long
a page is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that form blocks; all others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("script style title noscript template textarea select button svg iframe object math canvas".split())
#: An element on the left ends when one on the right begins inside it, up to the nearest other element.
ENDED_BY = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"},
            "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}}
#: Hidden elements that end where another of them begins.
NEVER_NESTED = frozenset("button select".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

STEPS, STEP_SIZE, DECAY = 500, 0.03, 0.05
LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")


class Page(HTMLParser):
    """A page's block elements in order, each with its parent, features and text blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marks = [-1], ["html"], [()], [None]
        self.words, self.linked = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.open, self.in_link, self.pieces = [0], False, []
        self.opened = Counter(["html"])
        # What is open of a hidden element: itself, and elements inside it.
        self.hidden: list[str] = []
        self.feed(html)
        self.close()
        self._end_text()

    def _end_text(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.texts.append((self.open[-1], text))
        self.pieces = []

    def _close(self, at: int) -> None:
        """End an open element and all inside it."""
        self.opened.subtract(self.tags[i] for i in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.hidden:
            if tag in BLOCKS or tag in HIDDEN and not (tag in NEVER_NESTED and tag in self.hidden):
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            self.hidden = [tag]
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "hr", "img"):
            self.pieces.append(" ")
        elif tag in BLOCKS:
            self._end_text()
            while len(self.open) > 1 and tag in ENDED_BY.get(self.tags[self.open[-1]], ()):
                self._close(-1)
            known = dict(attributes)
            named = " ".join(known.get(k) or "" for k in ("class", "id", "role"))
            self.parents.append(self.open[-1])
            self.tags.append(tag)
            self.names.append(tuple({x.lower().rstrip("s")[:4] for x in _NAME.findall(named)}))
            self.marks.append("data-main" in known if "data-main" in known or "data-rest" in known else None)
            self.words.append(0)
            self.linked.append(0)
            self.open.append(len(self.tags) - 1)
            self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
                return
            if not self.opened[tag]:
                return
            # The element around the hidden one ends, and with it the hidden one.
            self.hidden = []
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS and self.opened[tag] and tag != "html":
            self._end_text()
            self._close(next(i for i in range(len(self.open) - 1, 0, -1) if self.tags[self.open[i]] == tag))

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attributes)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        self.pieces.append(data)
        n = data.count(" ") + 1 if not data.isspace() else 0
        self.words[self.open[-1]] += n
        self.linked[self.open[-1]] += n * self.in_link

    def features(self, node: int) -> list[str]:
        n = self.words[node]
        size = ["few" if n < 5 else "some" if n < 15 else "many"] if n else []
        links = ["links"] if 2 * self.linked[node] > n else []
        return ["any", f"tag {self.tags[node]}", *size, *links, *(f"name {x}" for x in self.names[node])]

    def labels(self) -> list[int]:
        """The marks of a labelled page: each holds for all below it."""
        out: list[int] = []
        for parent, mark in zip(self.parents, self.marks):
            out.append(int(mark) if mark is not None else out[parent] if parent >= 0 else 0)
        return out


class TreeModel:
    """Weights of features, and log potentials of (parent, child) being (0, 0), (0, 1), (1, 0), (1, 1)."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.pairs = [0.0, 0.0, 0.0, 0.0]

    def scores(self, page: Page) -> list[float]:
        """By itself, the log-odds of each element to be main text."""
        get = self.weights.get
        return [sum(get(f, 0.0) for f in page.features(i)) for i in range(len(page.tags))]

    def messages(self, page: Page) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of each element from itself and below; its message upward; the log-odds from above."""
        below, upward = self.scores(page), [0.0] * len(page.tags)
        above = [0.0] * len(page.tags)
        neither, child, parent, both = (math.exp(x) for x in self.pairs)
        for i in range(len(below) - 1, 0, -1):
            odds = math.exp(max(-30.0, min(30.0, below[i])))
            upward[i] = math.log((parent + both * odds) / (neither + child * odds))
            below[page.parents[i]] += upward[i]
        for i in range(1, len(below)):
            up = page.parents[i]
            odds = math.exp(max(-30.0, min(30.0, below[up] + above[up] - upward[i])))
            above[i] = math.log((child + both * odds) / (neither + parent * odds))
        return below, upward, above

    def marginals(self, page: Page) -> list[float]:
        below, _, above = self.messages(page)
        return [1 / (1 + math.exp(-max(-30.0, min(30.0, a + b)))) for a, b in zip(below, above)]

    def fit(self, pages: list[Page]) -> TreeModel:
        """Follow the gradient: what the labels show, less what the model expects."""
        for _ in range(STEPS):
            change: dict[str, float] = {}
            pair_change = [0.0] * 4
            for page in pages:
                labels, (below, upward, above) = page.labels(), self.messages(page)
                for i, label in enumerate(labels):
                    miss = label - 1 / (1 + math.exp(-max(-30.0, min(30.0, below[i] + above[i]))))
                    for f in page.features(i):
                        change[f] = change.get(f, 0.0) + miss
                    if i:
                        up = page.parents[i]
                        rest = below[up] + above[up] - upward[i]
                        joint = [math.exp(min(30.0, self.pairs[2 * a + b] + a * rest + b * below[i]))
                                 for a in (0, 1) for b in (0, 1)]
                        for k in range(4):
                            pair_change[k] += (k == 2 * labels[up] + label) - joint[k] / sum(joint)
            for f, x in change.items():
                old = self.weights.get(f, 0.0)
                self.weights[f] = old + STEP_SIZE * (x - DECAY * old)
            self.pairs = [old + STEP_SIZE * (x - DECAY * old)
                          for old, x in zip(self.pairs, pair_change)]
        return self


def labelled_pages(html: str) -> list[Page]:
    """Pages of a labelled file, each beginning with a doctype."""
    return [Page(p) for p in html.split("<!doctype html>")[1:]]


@lru_cache
def default_model() -> TreeModel:
    """The model fitted to the pages that come with this package."""
    return TreeModel().fit(labelled_pages(LABELLED_PAGES.read_text(encoding="utf-8")))


def extract(html: str | None, model: TreeModel) -> str:
    if not html:
        return ""
    page = Page(html)
    main = model.marginals(page)
    return "\n\n".join(text for node, text in page.texts if main[node] > 0.5)


def main_text(html: Column, model: TreeModel | None = None) -> Column:
    """The main text of a column of pages."""
    model = model or default_model()

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py(), model) for p in pages], pa.string())

    return F.arrow_udf(run, "string")(html)

"""Main text of web pages, by a tree-structured graphical model over the page's blocks.

Every block element and every run of text is a node that is either content or
surroundings. A node's tag, its class and id words, and the shape of its text
speak for one of the two; parent-child potentials say how often a child is
what its parent is. Sum-product messages, first from the leaves to the root
and then back, give each text's exact probability of being content. All
potentials are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.labelled_pages import labelled_pages
from costscope.llm.tables import read

BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
NEVER_SHOWN = frozenset("script style title noscript template iframe object svg select textarea button openbutton "
                        "head".split())
#: Stands for a button that nothing closes. Its label ends with the next block, as what follows is shown.
OPEN_BUTTON = "openbutton"
BUTTON = re.compile(r"(?i)(<(?:/(?=button))?)button\b")
NO_END_TAG = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an opening tag of the same group ends, unless one of the containers lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table", "menu", "dir"}
WORD = re.compile("[a-z]+")
#: Names of elements that only arrange others; content and surroundings lie side by side in them.
ARRANGING = {f"named:{w}" for w in "wrapper wrap container page site layout row col column root app outer inner".split()}


@dataclass
class Node:
    parent: int
    signs: list[str]
    text: str | None = None
    main: bool | None = None
    #: An element like one before it at the same place, or a text in one. A long list or many short paragraphs are one
    #: decision of the page's author, so their signs count once.
    again: bool = False


def kind(nodes: list[Node], i: int) -> int:
    """Which potential links a node to its parent: 0 below an arranging element, 1 below another, 2 for a text."""
    if nodes[i].text is not None:
        return 2
    signs = nodes[nodes[i].parent].signs
    return int(signs[0].split(":")[-1] not in ("root", "html", "body", "div") or not ARRANGING.issuperset(signs[1:]))


@dataclass
class _Open:
    tag: str
    node: int
    main: bool | None
    #: The elements met at this place, each with those met inside it.
    seen: dict = field(default_factory=dict)


def with_open_buttons(html: str) -> str:
    """``html`` with each button that is not closed before the next one named ``OPEN_BUTTON``."""
    text, *tags = BUTTON.split(html)
    marks = tags[::2] + ["<"]
    out = [text]
    for k, rest in enumerate(tags[1::2]):
        left_open = marks[k] == "<" and marks[k + 1] == "<"
        out += [marks[k], OPEN_BUTTON if left_open else "button", rest]
    return "".join(out)


class Page(HTMLParser):
    """Reads a page into ``nodes``, parents before children and texts in page order. Never fails on bad markup."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ["root"])]
        self.stack = [_Open("", 0, None)]
        self.hidden = ""
        self.run: list[str] = []
        self.linked = 0
        self.in_link = False
        self.feed(with_open_buttons(html or ""))
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            block = self.stack[-1]
            words = text.count(" ") + 1
            share = self.linked / max(1, sum(map(len, self.run)))
            signs = ["text", f"words:{min(words.bit_length(), 6)}", f"links:{(share > 0) + (share > 0.5)}",
                     f"sentence:{text[-1] in '.!?…:'}"]
            self.nodes.append(Node(block.node, signs, text, block.main, self.nodes[block.node].again))
        self.run, self.linked = [], 0

    def _pop_to(self, at: int) -> None:
        self._end_run()
        del self.stack[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and not (self.hidden in ("head", OPEN_BUTTON) and tag in BLOCKS):
            return
        self.hidden = ""
        if tag == "br":
            self.run.append(" ")
        if tag in NEVER_SHOWN:
            self.hidden = tag
        if tag == "a":
            self.in_link = True
        if tag not in BLOCKS:
            return
        self._end_run()
        self.in_link = False
        if self.stack[-1].tag == "p":
            self._pop_to(-1)
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag in CONTAINERS or tag not in ENDS:
                break
            if self.stack[at].tag in ENDS[tag]:
                self._pop_to(at)
        if tag in NO_END_TAG:
            return
        given = dict(attrs)
        named = " ".join(given.get(a) or "" for a in ("class", "id", "role")).lower()
        names = {f"named:{w}" for w in WORD.findall(named)}
        # A tag without names speaks for itself.
        signs = [f"tag:{tag}" if names else f"plain:{tag}", *sorted(names)]
        main = {"1": True, "0": False}.get(given.get("data-main"), self.stack[-1].main)
        above, like = self.stack[-1], " ".join(signs)
        self.nodes.append(Node(above.node, signs, None, main, like in above.seen))
        self.stack.append(_Open(tag, len(self.nodes) - 1, main, above.seen.setdefault(like, {})))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden == OPEN_BUTTON and tag in BLOCKS:
            self.hidden = ""
        if self.hidden:
            if tag == self.hidden:
                self.hidden = ""
            return
        if tag == "a":
            self.in_link = False
        if tag in BLOCKS:
            for at in range(len(self.stack) - 1, 0, -1):
                if self.stack[at].tag == tag:
                    self._pop_to(at)
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.in_link:
                self.linked += len(data)


@dataclass
class PageModel:
    """``signs``: how much likelier each sign is on content than on surroundings.

    ``same[k][p]`` is the probability that a child of a content (``p`` = 1) or
    surroundings (0) node is content, with ``k`` from ``kind``.
    """

    signs: dict[str, float] = field(default_factory=dict)
    same: list[list[float]] = field(default_factory=lambda: [[0.5, 0.5]] * 3)

    def probabilities(self, nodes: list[Node]) -> list[float]:
        """Probability of being content for each node, by one upward and one downward pass."""
        n = len(nodes)
        own = []
        for node in nodes:
            ratio = 1.0
            for sign in () if node.again else node.signs:
                ratio *= self.signs.get(sign, 1.0)
            own.append(ratio)
        below = [1.0] * n      # ratio of the evidence in and under a node, without its own signs
        sent = [1.0] * n       # ratio of a node's message to its parent
        for i in range(n - 1, 0, -1):
            ratio = min(max(own[i] * below[i], 1e-30), 1e30)
            from_0, from_1 = self.same[kind(nodes, i)]
            sent[i] = (from_1 * ratio + 1 - from_1) / (from_0 * ratio + 1 - from_0)
            below[nodes[i].parent] = min(max(below[nodes[i].parent] * sent[i], 1e-30), 1e30)
        belief = [1.0] * n
        belief[0] = below[0]
        for i in range(1, n):
            rest = belief[nodes[i].parent] / sent[i]
            from_0, from_1 = self.same[kind(nodes, i)]
            above = (rest * from_1 + from_0) / (rest * (1 - from_1) + 1 - from_0)
            belief[i] = min(max(above * own[i] * below[i], 1e-30), 1e30)
        return [b / (1 + b) for b in belief]


def train(pages: Iterable[str]) -> PageModel:
    """Count the potentials on pages whose elements carry ``data-main="1"`` (content) or ``"0"`` (surroundings)."""
    seen, kinds = (Counter(), Counter()), Counter()
    pairs = Counter()
    for html in pages:
        nodes = Page(html).nodes
        for i, node in enumerate(nodes[1:], 1):
            label = bool(node.main)
            if not node.again and node.main is not None:
                kinds[label, node.text is not None] += 1
                seen[label].update(node.signs)
            pairs[kind(nodes, i), bool(nodes[node.parent].main), label] += 1
    ratio = {}
    for sign in {*seen[0], *seen[1]}:
        text = sign.split(":")[0] in ("text", "words", "links", "sentence")
        ratio[sign] = ((seen[1][sign] + 0.05) / (kinds[True, text] + 0.1)) / ((seen[0][sign] + 0.05) / (kinds[False, text] + 0.1))
    same = [[(pairs[k, p, True] + 0.5) / (pairs[k, p, True] + pairs[k, p, False] + 1) for p in (False, True)]
            for k in range(3)]
    return PageModel(ratio, same)


def main_text(html: str | None, model: PageModel) -> str:
    """The page's content blocks in page order, one per line; white space inside a block is one space."""
    nodes = Page(html).nodes
    return "\n".join(n.text for n, p in zip(nodes, model.probabilities(nodes)) if n.text and p >= 0.5)


def with_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; empty if there is none, or for a null or empty page.

    A column of that name is replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, model) for p in pages], dtype=object)

    return pages.withColumn("text", extract("html"))


def page_texts(spark, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    return with_main_text(read(spark, folder, "pages"), train(labelled_pages())).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

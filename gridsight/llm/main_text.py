"""Main text of web pages from a graphical model on the page's element tree.

Every block element is a node that is part of the page's frame, the article, or
something else (menu, advert, comments).  A node's tag, names, text and links
speak for one of these, and potentials between parent and child carry evidence
along the tree.  Sum-product message passing, from the leaves up and back down,
gives each node's probability of being article.  The weights are learned from
labelled pages by maximum likelihood.  All pages of a batch form one forest, and
messages pass level by level in it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gridsight.llm.common import corpus
from gridsight.llm.labelled_pages import training_pages

FRAME, ARTICLE, OTHER = range(3)
BLOCKS = set("""address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select
summary table tbody td tfoot th thead title tr ul""".split())
# An opening tag ends an open element of these, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
ENDS_PARAGRAPH = BLOCKS - {"button", "label", "option", "legend", "caption", "title"}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
TAGS = ["article", "aside", "blockquote", "body", "button", "div", "footer", "form", "h1", "h2", "h3", "head", "header",
        "html", "label", "li", "main", "nav", "ol", "p", "pre", "section", "select", "table", "td", "title", "tr", "ul"]
# What class, id and role names say, by the beginnings of their words.
NAMES = ["nav menu breadcrumb toolbar topbar", "ad ads advert adsense sponsor promo", "side widget rail complementary",
         "foot copyright contentinfo legal", "head masthead banner logo", "cookie consent gdpr notice alert popup modal",
         "comment reply replies discuss disqus respond", "share social related recommend tags",
         "newsletter subscri signup login search form", "content article post entry story main text body"]
NAME_OF = [re.compile(r"(?<![a-z])(?:" + "|".join(
    w + (r"(?![a-z])" if len(w) < 4 else "") for w in group.split()) + ")") for group in NAMES]
N_FEATURES = 1 + len(TAGS) + len(NAMES) + 9
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([*!]?[a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACES = re.compile(r"\s+")


class Page:
    """A page's block elements (parent, tag, names, letters, linked letters) and its pieces of text."""

    def __init__(self, source: str):
        self.parent, self.tag, self.names, self.letters, self.linked = [-1], ["html"], [""], [0], [0]
        self.pieces: list[tuple[int, str]] = []  # block and text; (-1, "") where a block begins or ends
        stack, links, last = [0], 0, 0
        for token in TOKEN.finditer(source):
            self._text(stack[-1], source[last:token.start()], links)
            last = token.end()
            closing, tag = token[2], (token[3] or "").lower()
            mark, tag = (tag[0], tag[1:]) if tag[:1] in ("*", "!") else ("", tag)
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                self.pieces.append((-1, ""))
            elif tag in BLOCKS:
                self.pieces.append((-1, ""))
                links = 0
                if closing:
                    for k in range(len(stack) - 1, 0, -1):
                        if self.tag[stack[k]] == tag:
                            del stack[k:]
                            break
                    continue
                if tag in ("html", "hr"):
                    continue
                ends, holds = ENDS.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set()), HOLDS.get(tag, ())
                for k in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[k]] in holds:
                        break
                    if self.tag[stack[k]] in ends:
                        del stack[k:]
                        break
                    if self.tag[stack[k]] in ("div", "section", "article", "blockquote"):
                        break
                names = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(token[4])) if token[4] else ""
                self.parent.append(stack[-1])
                self.tag.append(tag)
                self.names.append(mark + names.lower())
                self.letters.append(0)
                self.linked.append(0)
                stack.append(len(self.tag) - 1)
        self._text(stack[-1], source[last:], links)

    def _text(self, block: int, text: str, links: int) -> None:
        if text:
            self.pieces.append((block, text))
            size = len(text) if not text.isspace() else 0
            self.letters[block] += size
            self.linked[block] += size * links

    def text(self, chosen: np.ndarray) -> str:
        """The text of the chosen blocks: references decoded, white space and block ends as one space."""
        return " ".join(SPACES.sub(" ", html.unescape("".join(
            " " if b < 0 else t for b, t in self.pieces if b < 0 or chosen[b]))).split())


@cache
def _name_features(names: str) -> tuple[int, ...]:
    return tuple(1 + len(TAGS) + k for k, found in enumerate(NAME_OF) if found.search(names))


class Forest:
    """The element trees of several pages, level by level, with the features of their nodes."""

    def __init__(self, pages: list[Page]):
        sizes = np.array([len(p.tag) for p in pages])
        self.first = np.cumsum(sizes) - sizes
        self.parent = np.concatenate([np.where(np.array(p.parent) < 0, -1, np.array(p.parent) + f)
                                      for p, f in zip(pages, self.first)])
        depth = np.zeros(len(self.parent), int)
        inner = np.flatnonzero(self.parent >= 0)
        while len(inner):  # a node is one deeper than its parent; repeat until nothing moves
            deeper = depth[self.parent[inner]] + 1
            inner, moved = inner[deeper != depth[inner]], deeper[deeper != depth[inner]]
            depth[inner] = moved
            inner = np.flatnonzero((self.parent >= 0) & (depth != depth[self.parent] + 1))
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]
        letters = np.concatenate([p.letters for p in pages]).astype(float)
        linked = np.concatenate([p.linked for p in pages]).astype(float)
        below, linked_below = letters.copy(), linked.copy()
        for level in reversed(self.levels):
            np.add.at(below, self.parent[level], below[level])
            np.add.at(linked_below, self.parent[level], linked_below[level])
        self.features = x = np.zeros((len(self.parent), N_FEATURES))
        x[:, 0] = 1
        at = 0
        for page in pages:
            for tag, names in zip(page.tag, page.names):
                if tag in _TAG_AT:
                    x[at, _TAG_AT[tag]] = 1
                for k in _name_features(names) if names else ():
                    x[at, k] = 1
                at += 1
        density = linked_below / np.maximum(below, 1)
        more = [density > 0.3, density > 0.7, below == 0, below > 40, below > 200, letters > 0, letters > 40,
                letters > 120, letters > 300]
        x[:, -9:] = np.stack(more, 1)

    def marginals(self, node: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each node's states, and the expected number of each pair (parent, child)."""
        own = np.exp(self.features @ node)
        pair = np.exp(edge)
        up, message = own.copy(), np.ones_like(own)
        for level in reversed(self.levels):
            message[level] = up[level] @ pair.T
            message[level] /= message[level].sum(1, keepdims=True)
            np.multiply.at(up, self.parent[level], message[level])
            above = np.unique(self.parent[level])
            up[above] /= up[above].sum(1, keepdims=True)
        belief = up / up.sum(1, keepdims=True)
        pairs = np.zeros((3, 3))
        for level in self.levels:
            rest = belief[self.parent[level]] / np.maximum(message[level], 1e-300)
            joint = rest[:, :, None] * pair * up[level][:, None, :]
            joint /= joint.sum((1, 2), keepdims=True)
            belief[level] = joint.sum(1)
            pairs += joint.sum(0)
        return belief, pairs


_TAG_AT = {tag: 1 + k for k, tag in enumerate(TAGS)}


def _states(page: Page) -> np.ndarray:
    """True states of a labelled page, from its marks, which are taken out."""
    state = np.full(len(page.tag), OTHER)
    for k, names in enumerate(page.names):
        above = state[page.parent[k]] if k else FRAME
        state[k] = ARTICLE if names[:1] == "*" else OTHER if names[:1] == "!" else above if above != FRAME else OTHER
        page.names[k] = names.lstrip("*!")
    for k in range(len(state) - 1, 0, -1):  # what holds an article from outside is frame
        if state[k] != OTHER and state[page.parent[k]] == OTHER:
            state[page.parent[k]] = FRAME
    return state


def train(pages: list[str], steps: int = 400, rate: float = 2.0, shrink: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Node and edge weights that make the labelled pages likeliest."""
    parsed = [Page(p) for p in pages]
    truth = np.eye(3)[np.concatenate([_states(p) for p in parsed])]
    forest = Forest(parsed)
    inner = np.flatnonzero(forest.parent >= 0)
    seen_pairs = truth[forest.parent[inner]].T @ truth[inner]
    node, edge = np.zeros((N_FEATURES, 3)), np.zeros((3, 3))
    for _ in range(steps):
        belief, pairs = forest.marginals(node, edge)
        node += rate * (forest.features.T @ (truth - belief) / len(truth) - shrink * node)
        edge += rate * ((seen_pairs - pairs) / len(truth) - shrink * edge)
    return node, edge


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` for every page.

    The text is that of all blocks that are more likely article than not, in page
    order.  Null, empty or unreadable html gives an empty text.  Repeated pages
    are treated alike.
    """
    node, edge = train(labelled or training_pages())

    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 256):
                part = frame.iloc[start:start + 256]
                parsed = [Page(h or "") for h in part["html"]]
                forest = Forest(parsed)
                chosen = forest.marginals(node, edge)[0][:, ARTICLE] > 0.5
                texts = [p.text(chosen[f:f + len(p.tag)]) for p, f in zip(parsed, forest.first)]
                yield part[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(corpus(spark, folder, "pages"))

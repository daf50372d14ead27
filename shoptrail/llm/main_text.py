"""Main text of web pages by tag-path ratios.

Each piece of text lies on a path of tags from the root; a class, id or role
that names a usual side part, such as an advert, is part of the path. For every
path of a page, the length and the punctuation of its texts are summed and
divided by its number of texts: running prose scores high, menus and labels
low. The ratios are smoothed over the page's order, so a short paragraph shares
the score of its neighbours, fused into one score, and weighed by what the path
says of itself. Paths above a threshold hold the content. The article is what
lies around them: headings and short paragraphs are kept, while side parts stay
out unless their own ratio passes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from shoptrail.llm.texts import from_texts

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset("article main section div td body html blockquote".split())
#: Tags whose text is never shown as prose.
_NEVER = frozenset("head title script style noscript template form button select option textarea iframe svg object dialog".split())
#: Tags for what surrounds an article, and the weight of their texts.
_AROUND, _AROUND_WEIGHT = frozenset("nav header footer aside menu".split()), 0.1
#: Words in class, id or role that name side parts, and others that may as well be an article's own subject.
_SIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|sponsor\w*|sidebar|aside|menu|nav\w*|breadcrumbs?|footer|comments?|disqus|repl(?:y|ies)"
    r"|cookies?|consent|popup|modal|newsletter|subscribe|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
_PERHAPS_SIDE = re.compile(r"(?:^|[\s_-])(?:banner|header|notice|alert|share|social|related|widget)(?:$|[\s_-])", re.IGNORECASE)
_SIDE_WEIGHT, _PERHAPS_WEIGHT = 0.2, 0.6
_PUNCTUATION = re.compile(r"[.,;:!?¿¡…。，、！？]")


class _Element:
    """An open tag: its path, whether its text is never shown, its weight, and the part of the page around it."""

    __slots__ = ("tag", "path", "hidden", "weight", "part", "article")

    def __init__(self, tag: str, path: int, hidden: bool, weight: float, part: int, article: bool) -> None:
        self.tag, self.path, self.hidden, self.weight, self.part, self.article = tag, path, hidden, weight, part, article


class _Page(HTMLParser):
    """Collects texts by block: path, weight, part of the page, and text. Takes time in proportion to the page, however deep its tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("", 0, False, 1.0, 0, False)
        self.open: list[_Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open tags of each name
        self.paths: dict[tuple[int, str, float], int] = {}
        self.parts = 0
        self.blocks: list[tuple[int, float, int, list[str]]] = []
        self.fresh = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Any ``<![`` is a comment up to the next ``>``, as browsers have it."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.fresh = True
            self._close("p", ("article", "table", "body"))  # a block ends an open paragraph
            if tag in ("li", "td", "th", "tr", "dd", "dt"):
                self._close(tag, ("ul", "ol", "table", "dl"))
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        around = self.open[-1] if self.open else self.root
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        own = _AROUND_WEIGHT if tag in _AROUND else 1.0
        if marks and tag not in ("html", "body", "article", "main"):
            if _SIDE.search(marks):
                own = min(own, _SIDE_WEIGHT)
            elif _PERHAPS_SIDE.search(marks):
                own = min(own, _PERHAPS_WEIGHT if around.article else _SIDE_WEIGHT)
        hidden = around.hidden or tag in _NEVER or any(k == "hidden" for k, _ in attrs)
        path = around.path if tag not in _BLOCKS and own == 1.0 else self.paths.setdefault((around.path, tag, own), len(self.paths) + 1)
        part, article = around.part, around.article
        if tag in _CONTAINERS and not article:  # an article with all that it holds is one part
            self.parts += 1
            part, article = self.parts, tag in ("article", "main")
        self.places[tag].append(len(self.open))
        self.open.append(_Element(tag, path, hidden, min(around.weight, own), part, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.fresh = True
        self._close(tag, ("article", "table", "body"))

    def _close(self, tag: str, within: tuple[str, ...]) -> None:
        """End the innermost open ``tag`` with all tags in it, unless one of ``within`` lies between."""
        at = self.places[tag][-1] if self.places[tag] else -1
        if at < 0 or any(self.places[w] and self.places[w][-1] > at for w in within):
            return
        while len(self.open) > at:
            self.places[self.open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        around = self.open[-1] if self.open else self.root
        if around.hidden:
            return
        if self.fresh or not self.blocks:
            if not data.strip():
                return
            self.blocks.append((around.path, around.weight, around.part, []))
            self.fresh = False
        self.blocks[-1][3].append(data)


def _scores(paths: np.ndarray, weights: np.ndarray, texts: list[str], reach: int = 2) -> np.ndarray:
    """The fused, smoothed and weighed path ratio of each block; side parts gain nothing from their neighbours."""
    _, own = np.unique(paths, return_inverse=True)
    texts_on = np.bincount(own)
    ratios = np.stack([np.bincount(own, values) / texts_on for values in ([len(t) for t in texts], [len(_PUNCTUATION.findall(t)) for t in texts])], axis=1)[own]
    near = np.exp(-0.5 * np.arange(-reach, reach + 1) ** 2)
    padded = np.pad(ratios, ((reach, reach), (0, 0)), mode="edge")
    smooth = sum(w * padded[k : k + len(ratios)] for k, w in enumerate(near)) / near.sum()
    own, smooth = (np.sqrt(r[:, 0] * (1 + r[:, 1])) for r in (ratios, smooth))
    return np.where(weights < 1, np.minimum(own, smooth), smooth) * weights


def main_text(html: str | None, threshold: float = 0.3) -> str:
    """The article of a page: its blocks in order, joined by two line feeds; empty if there is none.

    ``threshold`` is the share of the page's best score from which a path holds content.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    blocks = [(*about, text) for *about, parts in page.blocks if (text := " ".join("".join(parts).split()))]
    if all(weight <= _SIDE_WEIGHT for _, weight, _, _ in blocks):  # a page of side parts has no article
        return ""
    paths, weights, parts, texts = zip(*blocks)
    scores = _scores(np.array(paths), np.array(weights), texts)
    content = scores >= threshold * scores.max()
    chosen = {part for part, holds in zip(parts, content) if holds}
    return "\n\n".join(text for text, part, weight, holds in zip(texts, parts, weights, content) if part in chosen and (holds or weight == 1))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page; null, empty and textless pages give an empty text."""
    return from_texts(pages, lambda texts: [(main_text(html),) for html in texts], "text string", ("page_id", "url"), "html")

"""Block elements of a page as a tree, and what tells main text from the rest."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

#: Never text for a reader.
UNSEEN = frozenset("head title script style noscript template svg iframe object select button textarea".split())
#: Those in which other elements may stand; the rest hold text up to their end tag.
MAY_STAY_OPEN = frozenset("head noscript template svg object select button".split())
IN_HEAD = frozenset("title script style noscript template object base link meta head html".split())
#: Part of the text around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends an open element of the same group, up to one that may hold it.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDS = frozenset("ul ol dl table body html".split())

TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "p", "li", "table", "body")
GROUPS = {"heading": "h1 h2 h3 h4 h5 h6", "list": "ul ol dl", "box": "div section td", "quoted": "blockquote pre figure figcaption"}
#: Words in class, id and role by what they tend to mark.
MARKS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toc",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner adsense",
    "comments": "comment comments reply replies discussion disqus respond feedback",
    "footer": "footer copyright colophon legal bottom contentinfo",
    "header": "header masthead topbar logo branding",
    "side": "sidebar side aside widget related recommended rail complementary more teaser",
    "notice": "cookie cookies consent notice alert newsletter subscribe subscription popup modal overlay paywall gdpr signup message",
    "social": "share sharing social follow login search tools meta tags",
    "text": "content article post entry story body main text page",
}
NUMBERS = ("chars", "link_share", "stop_share", "blocks", "chars_per_block", "depth", "place", "siblings", "alike_siblings", "share_of_parent", "chars_before", "parent_text_mark", "apart", "apart_above")
FEATURES = (*TAGS, *GROUPS, *MARKS, *NUMBERS)

_TAG_AT = {t: i for i, t in enumerate(TAGS)} | {t: len(TAGS) + i for i, g in enumerate(GROUPS.values()) for t in g.split()}
_MARK_AT = {w: len(TAGS) + len(GROUPS) + i for i, g in enumerate(MARKS.values()) for w in g.split()}
_TEXT_MARK = _MARK_AT["content"]
#: Tags and marks of what stands apart from the main text.
_APART = [*map(TAGS.index, ("nav", "header", "footer", "aside", "form")), *(k for k in sorted({*_MARK_AT.values()}) if k != _TEXT_MARK)]
_WORD = re.compile(r"[a-z]+")
_END = re.compile(r"</([a-zA-Z]+)")
_STOPS = re.compile(r"[.,;:!?]")


class Page(HTMLParser):
    """Reads a page into ``parent``, ``tag`` and ``marks`` of its blocks and the ``parts`` of text in page order."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.marks = [-1], ["html"], [()]
        self.parts: list[tuple[int, str, bool]] = []  # block, text, whether in a link
        self.open = [0]
        self.unseen: list[str] = []
        self.inside: list[str] = []  # what is open inside of the unseen
        self.ends = Counter(x.lower() for x in _END.findall(html or ""))  # end tags still to come
        self.links = 0
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen and (tag == "body" or self.unseen == ["head"] and tag not in IN_HEAD):
            self._see()  # a head without its end
        if tag in UNSEEN and (self.ends[tag] or tag == "head" or tag not in MAY_STAY_OPEN):
            self.unseen.append(tag)
        if self.unseen:
            if tag not in EMPTY and tag not in UNSEEN:
                self.inside.append(tag)
            return
        if tag in UNSEEN:
            return  # without an end, it would hide the rest of the page
        if tag in EMPTY:
            if tag != "wbr":
                self.parts.append((self.open[-1], " ", False))
        elif tag in INLINE:
            self.links += tag == "a"
        elif tag != "html":
            self._end_before(tag)
            words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            if words:
                words = re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower()
            self.open.append(len(self.parent))
            self.parent.append(self.open[-2])
            self.tag.append(tag)
            self.marks.append(tuple({_MARK_AT[w] for w in _WORD.findall(words) if w in _MARK_AT}))
            self.links = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:  # as <svg/>, which has no content
            self.handle_starttag(tag, attrs)

    def _see(self) -> None:
        self.unseen.clear()
        self.inside.clear()

    def _end_before(self, tag: str) -> None:
        """Ends what a start tag ends by itself: an open paragraph, or a list item or cell before the next."""
        if self.tag[self.open[-1]] == "p":
            self.open.pop()
        for k in range(len(self.open) - 1, 0, -1):
            name = self.tag[self.open[k]]
            if tag not in CLOSES or name in HOLDS:
                break
            if name in CLOSES[tag]:
                del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        self.ends[tag] -= 1
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag) :]
                if not self.unseen:
                    self.inside.clear()
                return
            if tag in self.inside:
                while self.inside.pop() != tag:
                    pass
                return
            if all(self.tag[k] != tag for k in self.open[1:]):
                return
            self._see()  # the element around it ends, and so does what was left open
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag not in EMPTY:
            for k in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[k]] == tag:
                    del self.open[k:]
                    self.links = 0
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append((self.open[-1], data, self.links > 0))

    def text(self, kept: np.ndarray) -> str:
        """The text of the ``kept`` blocks; white space becomes one space, and so does the step to another block."""
        out, last = [], -1
        for block, text, _ in self.parts:
            if kept[block]:
                out.append(text if block == last else " " + text)
                last = block
            elif text.strip():
                last = -1
        return " ".join("".join(out).split())

    def features(self) -> np.ndarray:
        """`FEATURES` of each block; numbers of text are over all that is inside it."""
        n = len(self.parent)
        parent = np.array(self.parent)
        own = np.zeros((4, n))  # characters, those in links, stops, blocks with text
        before = np.zeros(n)
        for block, text, link in self.parts:
            size = len(text.strip())
            if size:
                own[0, block] += size
                own[1, block] += size * link
                own[2, block] += len(_STOPS.findall(text))
        own[3] = own[0] > 0
        inside = own.copy()
        depth, place, children = [0] * n, [0] * n, [0] * n
        alike: dict[tuple[int, str], int] = {}
        for i in range(1, n):
            up = self.parent[i]
            depth[i], place[i] = depth[up] + 1, children[up]
            children[up] += 1
            key = up, self.tag[i]
            alike[key] = alike.get(key, 0) + 1
        total = inside.T.tolist()
        for i in range(n - 1, 0, -1):
            up, mine = total[self.parent[i]], total[i]
            for k in range(4):
                up[k] += mine[k]
        inside = np.array(total).T
        before = np.concatenate([[0], np.cumsum(own[0])[:-1]])
        x = np.zeros((n, len(FEATURES)))
        for i, (tag, marks) in enumerate(zip(self.tag, self.marks)):
            if tag in _TAG_AT:
                x[i, _TAG_AT[tag]] = 1
            for k in marks:
                x[i, k] = 1
        chars = np.maximum(inside[0], 1)
        up = np.maximum(parent, 0)
        apart = x[:, _APART].sum(1)
        above = [0.0] * n
        for i in range(1, n):
            above[i] = above[self.parent[i]] + apart[self.parent[i]]
        numbers = [
            np.log1p(inside[0]), inside[1] / chars, 100 * inside[2] / chars, np.log1p(inside[3]), np.log1p(inside[0] / np.maximum(inside[3], 1)),
            depth, np.minimum(place, 8), np.minimum(np.array(children)[up], 20), np.minimum([alike.get((p, t), 1) for p, t in zip(self.parent, self.tag)], 9),
            inside[0] / chars[up], before / chars[0], x[up, _TEXT_MARK], apart, above,
        ]
        x[:, -len(NUMBERS) :] = np.column_stack(numbers)
        return x


def decoded(parent: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The most probable choice of blocks in which none is kept inside one that is left out."""
    worth = log_odds.tolist()
    for i in range(len(parent) - 1, 0, -1):
        if worth[i] > 0:
            worth[parent[i]] += worth[i]
    kept = np.zeros(len(parent), bool)
    kept[0] = True  # the page itself
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and worth[i] > 0
    return kept

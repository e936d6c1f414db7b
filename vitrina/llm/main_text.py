"""The main text of web pages.

Gradient-boosted trees judge each block of a page by its tag, the words in its attributes, how
much text and how many links it holds, its depth and its siblings. The judgements are then
reconciled along the tree, so that nothing is kept inside a block that is left out.

The trees learn from pages laid out at random by `layout`: articles in many kinds of
markup among menus, notices, adverts, forms, sidebars and readers' comments.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import boosting
from vitrina.llm.common import slices
from vitrina.llm.page_tree import Page, decoded
from vitrina.plans.base import table

#: Pages that the trees learn from.
LAYOUTS = 800
#: Begins each piece of main text on a page to learn from.
_MAIN = "\u2063"


_WORDS = ["aeiou"[i % 5] + "lnrstdm"[i % 7] * (i % 2) + "ano" * (i % 4) + "ie" * (i % 3) for i in range(420)]


def _sentence(r: random.Random, most: int = 25) -> str:
    return " ".join(r.choices(_WORDS, k=r.randint(1 if r.random() < 0.2 else min(3, most), most))).capitalize() + r.choice(("", ",", "")) + r.choice(".....!?")


def _paragraph(r: random.Random, mark: str = "") -> str:
    text = " ".join(_sentence(r) for _ in range(r.choice((1, 1, 2, 3, 5, 8))))
    if r.random() < 0.2:
        text = text.replace(" ", f' <a href="/x">{_sentence(r, 4)}</a> ', 1)
    if r.random() < 0.15:
        text = text.replace(".", "").replace(",", "")
    return mark + text


def _links(r: random.Random, most: int = 9) -> str:
    items = [f'<a href="/{i}">{_sentence(r, 4).strip(".,!?")}</a>' for i in range(r.randint(2, most))]
    return r.choice(("<ul><li>" + "</li><li>".join(items) + "</li></ul>", " | ".join(items), "<div>" + "</div><div>".join(items) + "</div>"))


def _article(r: random.Random) -> str:
    m = _MAIN
    blocks = [f"<h1>{m}{_sentence(r, 9)}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.choice((1, 2, 3, 5, 8, 14, 40))):
        kind = r.random()
        if kind < 0.72:
            blocks.append(f"<p>{_paragraph(r, m)}" + "</p>" * (r.random() < 0.9))
        elif kind < 0.8:
            blocks.append(f"<h2>{m}{_sentence(r, 6)}</h2>")
        elif kind < 0.87:
            blocks.append("<ul>" + "".join(f"<li>{m}{_sentence(r, 12)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.91:
            blocks.append(f"<blockquote>{_paragraph(r, m)}</blockquote>")
        elif kind < 0.94:
            blocks.append(f"<pre>{m}{_sentence(r)}</pre>")
        elif kind < 0.96:
            blocks.append("<table>" + "".join(f"<tr><td>{m}{_sentence(r, 3)}<td>{m}{_sentence(r, 3)}</tr>" for _ in range(3)) + "</table>")
        else:
            blocks.append(f"<div>{_paragraph(r, m)}</div>")
        if r.random() < 0.06:
            blocks.append(_rest(r, r.choice(("advert", "side", "social", "notice"))))
    inner = "".join(blocks)
    names = r.choice(("content", "article-body", "post", "entry-content", "story", "main", "text", "c1", "x7"))
    inner = r.choice((inner, inner, f'<div class="{names}">{inner}</div>'))
    return r.choice((f"<article>{inner}</article>", f"<article>{inner}</article>", f"<main>{inner}</main>", f'<div class="{names}">{inner}</div>', f'<section id="{names}">{inner}</section>'))


def _rest(r: random.Random, kind: str) -> str:
    """A part of a page that isn't its main text."""

    def box(names: str, inner: str, tags: str = "div") -> str:
        tag = r.choice(tags.split())
        name = r.choice(names.split())
        return f'<{tag} {r.choice(("class", "id"))}="{name}{r.choice(("", "", "-box", " c2"))}">{inner}</{tag}>' if r.random() < 0.9 or tag in ("div", "section", "ul", "p") else f"<{tag}>{inner}</{tag}>"

    few = _paragraph(r) if r.random() < 0.5 else _sentence(r)
    if kind == "menu":
        return r.choice((f"<nav>{_links(r)}</nav>", box("menu nav breadcrumbs pagination navbar", _links(r), "div ul nav")))
    if kind == "advert":
        return box("ad ads advert sponsored promo banner", r.choice((few, _links(r, 3), f"<p>{few}</p>")))
    if kind == "side":
        return r.choice((f"<aside>{few}{_links(r)}</aside>", box("sidebar widget related side", r.choice((f"<h3>{_sentence(r, 4)}</h3>{_links(r)}", f"<p>{few}</p>")), "div aside section")))
    if kind == "notice":
        return box("cookie-notice consent notice alert newsletter popup", r.choice((few, f"<p>{few}</p>", f"{few}<button>ok</button>")), "div section p")
    if kind == "form":
        return f'<form action="/s"><label>{_sentence(r, 4)}</label><input name="q"><p>{few}</p></form>'
    if kind == "social":
        return box("share social tags meta tools", _links(r, 5))
    if kind == "comments":
        each = [r.choice((f'<div class="comment"><b>{_sentence(r, 2)}</b><p>{_paragraph(r)}</p></div>', f"<li><p>{_paragraph(r)}</p></li>", f'<article class="comment"><p>{_paragraph(r)}</p></article>')) for _ in range(r.randint(1, 6))]
        return box("comments discussion replies comment-list", f"<h3>{_sentence(r, 3)}</h3>" + "".join(each), "div section")
    if kind == "header":
        return r.choice((f"<header>{_sentence(r, 5)}{_links(r) if r.random() < 0.5 else ''}</header>", box("header masthead topbar logo", f"{r.choice(('<h2>', '<p>', ''))}{_sentence(r, 5)}")))
    return r.choice((f"<footer>&copy; {few}</footer>", f"<footer><p>{few}</p>{_links(r)}</footer>", box("footer copyright legal", few)))


def layout(r: random.Random) -> str:
    """A made-up page; each piece of its main text begins with an invisible mark."""
    before = [_rest(r, k) for k in ("header", "menu", "notice", "advert", "form", "side") if r.random() < 0.45]
    after = [_rest(r, k) for k in ("comments", "social", "side", "form", "advert", "notice", "menu", "footer") if r.random() < 0.4]
    r.shuffle(before)
    middle = _article(r)
    if r.random() < 0.3:
        middle = f'<div class="{r.choice(("wrapper", "container", "page", "row"))}">{middle}{after.pop(0) if after else ""}</div>'
    html = f"{''.join(before)}{middle}{''.join(after)}"
    if r.random() < 0.75:
        html = f"<html><head><title>{_sentence(r, 6)}</title></head><body>{html}</body></html>"
    return html[: r.randint(len(html) // 2, len(html))] if r.random() < 0.1 else html


@lru_cache(1)
def learned(layouts: int = LAYOUTS) -> boosting.Trees:
    """Trees that tell blocks with main text inside from those without."""
    r, x, y = random.Random(7), [], []
    for _ in range(layouts):
        page = Page(layout(r))
        main = [False] * len(page.parent)
        for block, text, _ in page.parts:
            main[block] |= _MAIN in text
        for i in range(len(main) - 1, 0, -1):
            main[page.parent[i]] |= main[i]
        x.append(page.features()[1:])
        y += main[1:]
    return boosting.fit(np.concatenate(x), np.array(y, float))


def with_main_text(pages: DataFrame, trees: boosting.Trees) -> DataFrame:
    """``pages`` with text, its main text, and n_chars, that text's code points, instead of html.

    ``pages`` holds html and any other columns; those named like a new one are replaced. A null or empty
    page, or one without main text, has an empty text. The whole page is read.
    """
    rest = [f for f in pages.schema if f.name not in ("html", "text", "n_chars")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "text string, n_chars bigint"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            read = [Page(html) for html in batch.column("html").to_pylist()]
            odds = np.split(trees.log_odds(np.concatenate([p.features() for p in read])), np.cumsum([len(p.parent) for p in read])[:-1])
            texts = [p.text(decoded(p.parent, o)) for p, o in zip(read, odds)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*(f.name for f in rest), "text", "n_chars"])

    return pages.select(*(F.col(f"`{f.name}`") for f in rest), "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"), learned())

"""Extraction from parsed pages.

Every function takes a DataFrame produced by ``with_page_tree`` (one row per
page with ``texts`` and ``elements``) and works inside each row with array
expressions, so nothing here shuffles: a page is bounded in size and all of
its extraction happens where it was parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina import SITE_BASE
from vitrina.functions.cards import card_pattern
from vitrina.functions.html import (
    descendants,
    element_by_idx,
    element_text,
    first_element,
    has_class,
    is_descendant,
    page_text,
)
from vitrina.functions.profiles import DEFAULT_PROFILE, SiteProfile, selector_matches
from vitrina.functions.text import normalize_text, price_value, strip_ws
from vitrina.functions.urls import resolve_url
from vitrina.operators.common import explode_positions

# Tags searched by the keyword fallback.
KEYWORD_TAGS = ["div", "section", "article", "li"]
# Header selectors, tried in order: project name, then address.
NAME_SELECTORS = [("tag", "h1"), ("desc", ("h1", "span")), ("class", "project-title"), ("class", "titulo")]
ADDRESS_SELECTORS = [
    ("testid", "project-address"),
    ("class", "direccion"),
    ("class", "address"),
    ("class", "project-address"),
]

def _selector_pred(kind: str, value):
    if kind == "class":
        return lambda e: has_class(e, value)
    if kind == "testid":
        return lambda e: F.coalesce(e["attrs"]["data-testid"] == F.lit(value), F.lit(False))
    if kind == "tag":
        return lambda e: e["tag"] == F.lit(value)
    raise ValueError(kind)


def _first_descendant_match(outer: str, inner: str) -> Column:
    """First element (document order) with tag ``inner`` inside an element with tag ``outer``."""
    inside_outer = F.flatten(
        F.transform(
            F.filter("elements", lambda a: a["tag"] == F.lit(outer)),
            lambda a: F.transform(F.filter(descendants(a), lambda d: d["tag"] == F.lit(inner)), lambda d: d["idx"]),
        )
    )
    return element_by_idx(F.try_element_at(F.array_sort(inside_outer), F.lit(1)))


def _first_by_selectors(selectors) -> Column:
    """Element text of the first element of the first selector that matches any."""
    found = [
        _first_descendant_match(*v) if k == "desc" else first_element(_selector_pred(k, v)) for k, v in selectors
    ]
    return F.coalesce(*[F.when(f.isNotNull(), element_text(f)) for f in found])


def with_project_header(pages: DataFrame) -> DataFrame:
    """Add ``nombre`` and ``direccion`` from the page header, normalised; null when absent."""
    nombre = _first_by_selectors(NAME_SELECTORS)
    direccion = _first_by_selectors(ADDRESS_SELECTORS)
    return pages.withColumn("nombre", F.when(nombre.isNotNull(), normalize_text(nombre))).withColumn(
        "direccion", F.when(direccion.isNotNull(), normalize_text(direccion))
    )


def project_header(pages: DataFrame) -> DataFrame:
    """Project name and address per page."""
    return with_project_header(pages).select("capture_id", "nombre", "direccion")


def with_page_price(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``moneda`` and ``precio_desde`` from the page text's first price after the price label."""
    pattern = rf"(?iU){profile.labels.pattern('price')}\s*(S/|US\$)\s*([\d.,]+)"
    staged = pages.withColumn("_page_text", normalize_text(page_text()))
    moneda = F.nullif(F.regexp_extract("_page_text", pattern, 1), F.lit(""))
    amount = F.regexp_extract("_page_text", pattern, 2)
    return staged.withColumn("moneda", moneda).withColumn(
        "precio_desde", F.when(F.col("moneda").isNotNull(), price_value(amount))
    ).drop("_page_text")


def with_cards(pages: DataFrame, innermost_only: bool = False, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``card_selector`` and ``card_texts``: the unit-type card texts of each page.

    The profile's first card selector matching at least two elements gives the cards, in
    document order, texts not deduplicated. Without one, every div, section,
    article or li whose text holds all card keywords is a card, ancestors
    included, first occurrence of each text kept. ``innermost_only`` keeps
    only keyword blocks with no other keyword block inside them, so an offer
    is not repeated by its ancestors.
    """
    selectors = profile.card_selectors
    counts = [F.size(F.filter("elements", selector_matches(s))).alias(f"_n{i}") for i, s in enumerate(selectors)]
    staged = pages.select("*", *counts)
    chosen = F.lit(None).cast("int")
    for i in reversed(range(len(selectors))):
        chosen = F.when(F.col(f"_n{i}") >= 2, F.lit(i)).otherwise(chosen)
    staged = staged.withColumn("_sel", chosen)

    def chosen_pred(e: Column) -> Column:
        pred = F.lit(False)
        for i, selector in enumerate(selectors):
            pred = F.when(F.col("_sel") == i, selector_matches(selector)(e)).otherwise(pred)
        return pred

    by_selector = F.transform(F.filter(F.col("elements"), chosen_pred), lambda e: element_text(e))

    def has_keywords(t: Column) -> Column:
        cond = t != F.lit("")
        for word in profile.keywords:
            cond = cond & t.contains(word)
        return cond

    blocks = F.filter(
        F.transform(
            F.filter(F.col("elements"), lambda e: e["tag"].isin(*KEYWORD_TAGS)),
            lambda e: F.struct(e["idx"].alias("idx"), e["last_idx"].alias("last_idx"), element_text(e).alias("t")),
        ),
        lambda b: has_keywords(b["t"]),
    )
    staged = staged.withColumn("_blocks", F.when(F.col("_sel").isNull(), blocks))
    kept = F.col("_blocks")
    if innermost_only:
        kept = F.filter(
            kept,
            lambda b: ~F.exists(F.col("_blocks"), lambda c: (c["idx"] > b["idx"]) & (c["idx"] <= b["last_idx"])),
        )
    by_keyword = F.array_distinct(F.transform(kept, lambda b: b["t"]))
    selector_name = F.lit(None).cast("string")
    for i, name in enumerate(selectors):
        selector_name = F.when(F.col("_sel") == i, F.lit(name)).otherwise(selector_name)
    found = F.struct(
        F.when(F.col("elements").isNotNull(), F.coalesce(selector_name, F.lit("keyword"))).alias("card_selector"),
        F.when(F.col("_sel").isNotNull(), by_selector).otherwise(by_keyword).alias("card_texts"),
    )
    # Produced by a one-row generator: a later filter on the cards then stays above it. Pushed
    # below, it would choose the page's selector anew for every element.
    return staged.select(*[F.col(f"`{c}`") for c in pages.columns], F.inline(F.array(found)))


def card_matches(t: Column) -> Column:
    """True when a card text (before normalisation) matches the card grammar."""
    raw = normalize_text(t)
    return raw.rlike(card_pattern())


def with_parse_stats(carded: DataFrame) -> DataFrame:
    """Add per-page card counts from ``card_texts``: rows, parsed, rejected, debug count."""
    n = F.coalesce(F.size("card_texts"), F.lit(0)).cast("bigint")
    ok = F.coalesce(F.size(F.filter("card_texts", card_matches)), F.lit(0)).cast("bigint")
    staged = carded.withColumn("tipologias_rows", n).withColumn("parse_ok_rows", ok)
    return staged.withColumn("parse_fail_rows", F.col("tipologias_rows") - F.col("parse_ok_rows")).withColumn(
        "extracted_cards_count", F.nullif(F.col("tipologias_rows"), F.lit(0))
    )


def explode_elements(pages: DataFrame) -> DataFrame:
    """One row per element: capture_id, idx, tag, parent_idx, attrs, text."""
    elements = F.transform(
        "elements",
        lambda e: F.struct(
            e["idx"].alias("idx"),
            e["tag"].alias("tag"),
            e["parent_idx"].alias("parent_idx"),
            e["attrs"].alias("attrs"),
            element_text(e).alias("text"),
        ),
    )
    rows = explode_positions(pages, ["capture_id"], elements, "_pos", "e")
    return rows.select("capture_id", "e.*")


def embedded_json(pages: DataFrame) -> DataFrame:
    """The page's embedded application state from its ``__NEXT_DATA__`` script."""
    script = first_element(lambda e: (e["tag"] == "script") & F.coalesce(e["id"] == "__NEXT_DATA__", F.lit(False)))
    content = strip_ws(script["content"])
    variant = F.when(content != "", F.coalesce(F.try_parse_json(content), F.try_parse_json(script["json"])))
    staged = pages.select("capture_id", variant.alias("_v"))
    pid = F.try_variant_get("_v", "$.props.pageProps.projectId", "variant")
    is_int = F.schema_of_variant(pid).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "LONG", "BYTE", "SHORT")
    return staged.select(
        "capture_id",
        F.to_json("_v").alias("next_data"),
        F.when(is_int, F.try_variant_get("_v", "$.props.pageProps.projectId", "bigint")).alias("project_id"),
    )


def json_ld_blocks(pages: DataFrame) -> DataFrame:
    """Every non-empty JSON-LD block of each page; invalid ones as {"_raw": text}."""
    blocks = F.filter(
        F.transform(
            F.filter("elements", lambda e: (e["tag"] == "script") & F.coalesce(
                e["attrs"]["type"] == "application/ld+json", F.lit(False))),
            lambda e: F.struct(strip_ws(e["content"]).alias("content"), e["json"].alias("json")),
        ),
        lambda s: F.coalesce(s["content"], F.lit("")) != "",
    )
    rows = explode_positions(pages, ["capture_id"], blocks, "block_pos", "_block")
    parsed = F.coalesce(F.try_parse_json("_block.content"), F.try_parse_json("_block.json"))
    return rows.select(
        "capture_id",
        F.col("block_pos").cast("int"),
        F.when(parsed.isNotNull(), F.to_json(parsed))
        .otherwise(F.to_json(F.struct(F.substring("_block.content", 1, 2000).alias("_raw"))))
        .alias("json"),
        parsed.isNotNull().alias("valid"),
    )


def page_profile(pages: DataFrame) -> DataFrame:
    """Title, first heading, meta description and element counts per page."""

    def count(pred) -> Column:
        return F.size(F.filter("elements", pred)).cast("bigint")

    title = first_element(lambda e: e["tag"] == "title")
    h1 = first_element(lambda e: e["tag"] == "h1")
    meta = first_element(
        lambda e: (e["tag"] == "meta") & F.coalesce(e["attrs"]["name"] == "description", F.lit(False))
    )
    meta_content = strip_ws(meta["attrs"]["content"])
    return pages.select(
        "capture_id",
        F.when(title.isNotNull(), element_text(title, "")).alias("title"),
        F.when(h1.isNotNull(), element_text(h1, "")).alias("h1"),
        F.nullif(meta_content, F.lit("")).alias("meta_description"),
        count(lambda e: e["tag"] == "a").alias("a_links"),
        count(lambda e: e["tag"] == "img").alias("images"),
        count(lambda e: e["tag"] == "script").alias("scripts"),
        count(lambda e: (e["tag"] == "script") & F.coalesce(
            e["attrs"]["type"] == "application/ld+json", F.lit(False))).alias("json_ld"),
        count(lambda e: e["tag"] == "table").alias("tables"),
        count(lambda e: e["tag"] == "form").alias("forms"),
    )


def dynamic_page_signals(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Client-side rendering hints; needs the raw ``html`` column kept."""
    low = F.lower("html")
    scripts = F.size(F.filter("elements", lambda e: e["tag"] == "script"))
    return pages.select(
        "capture_id",
        *keep,
        (low.contains("react") | low.contains("__next_data__")).alias("has_react"),
        F.col("html").contains("__NEXT_DATA__").alias("has_nextjs_data"),
        (low.contains("__nuxt__") | low.contains("vue")).alias("has_vue"),
        (low.contains("angular") | low.contains("ng-version")).alias("has_angular"),
        (scripts > 25).alias("many_scripts"),
        (F.length(page_text()) < 800).alias("few_text"),
    )


def _path_step(e: Column) -> Column:
    classes = F.slice(e["classes"], 1, 3)
    with_classes = F.concat(e["tag"], F.lit("."), F.array_join(classes, "."))
    return (
        F.when(F.coalesce(e["id"], F.lit("")) != "", F.concat(e["tag"], F.lit("#"), e["id"]))
        .when(F.size(classes) > 0, with_classes)
        .otherwise(e["tag"])
    )


def text_locator(pages: DataFrame, needle: str = "precio", max_matches: int = 20) -> DataFrame:
    """Elements whose text contains ``needle`` (any case), with preview and path."""
    low_needle = F.lower(F.lit(needle))
    located = F.transform(
        F.col("elements"), lambda e: F.struct(e.alias("e"), element_text(e).alias("text"))
    )
    hits = F.slice(F.filter(located, lambda x: (x["text"] != "") & F.lower(x["text"]).contains(low_needle)), 1,
                   max_matches)

    def with_path(x: Column) -> Column:
        ancestors = F.filter(
            "elements", lambda a: (a["idx"] <= x["e"]["idx"]) & (a["last_idx"] >= x["e"]["idx"])
        )
        return F.struct(
            x["e"]["tag"].alias("tag"),
            F.array_join(F.transform(ancestors, _path_step), " > ").alias("path"),
            F.substring(x["text"], 1, 160).alias("preview"),
        )

    rows = explode_positions(pages, ["capture_id"], F.transform(hits, with_path), "match_pos", "h")
    return rows.select("capture_id", F.col("match_pos").cast("int"), "h.tag", "h.path", "h.preview")


def page_links(pages: DataFrame, max_links: int = 30) -> DataFrame:
    """Anchors with text, raw href and absolute URL; first per URL, first ``max_links``."""
    anchors = F.transform(
        F.filter("elements", lambda e: (e["tag"] == "a") & (F.coalesce(e["attrs"]["href"], F.lit("")) != "")),
        lambda e: F.struct(
            F.substring(element_text(e), 1, 80).alias("text"),
            e["attrs"]["href"].alias("href"),
            resolve_url(F.col("url"), e["attrs"]["href"]).alias("full_url"),
        ),
    )
    staged = pages.select("capture_id", anchors.alias("_a"))
    # Keep an anchor only when no earlier anchor of the page has the same URL.
    indexed = F.transform("_a", lambda a, i: F.struct(a.alias("a"), i.alias("i")))
    first_only = F.filter(
        indexed,
        lambda x: ~F.exists(
            F.slice(F.col("_a"), 1, x["i"]), lambda y: y["full_url"] == x["a"]["full_url"]
        ),
    )
    kept = F.slice(F.transform(first_only, lambda x: x["a"]), 1, max_links)
    return explode_positions(staged, ["capture_id"], kept, "link_pos", "l").select(
        "capture_id", F.col("link_pos").cast("int"), "l.text", "l.href", "l.full_url"
    )


# Related-projects carousel classes.
CAROUSEL_CARD = "carousel-extra-section-otros-card"
CAROUSEL_BTN = "carousel-extra-section-otros-btn"
CAROUSEL_SHARE = "carousel-extra-section-otros-share"
CAROUSEL_TITLE = "carousel-extra-section-otros-title"
CAROUSEL_PRICE = "carousel-extra-section-otros-price"
CAROUSEL_BADGE = "carousel-extra-section-otros-badge"


def related_projects(pages: DataFrame, base_url: str = SITE_BASE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Related-project carousel cards: URL, project id, title, price text, badge.

    First card per URL within a page; ``link_pos`` counts kept cards. Columns
    named in ``keep`` are carried through from the page rows.
    """
    from vitrina.functions.text import normalize_url, url_project_id

    def inside(card: Column, pred) -> Column:
        return F.try_element_at(F.filter(descendants(card), pred), F.lit(1))

    def card_struct(c: Column) -> Column:
        btn = inside(c, lambda d: (d["tag"] == "a") & has_class(d, CAROUSEL_BTN)
                     & F.map_contains_key(d["attrs"], "href"))
        share = inside(c, lambda d: (d["tag"] == "div") & has_class(d, CAROUSEL_SHARE)
                       & F.map_contains_key(d["attrs"], "data-url"))
        title = inside(c, lambda d: (d["tag"] == "h3") & has_class(d, CAROUSEL_TITLE))
        price = inside(c, lambda d: (d["tag"] == "div") & has_class(d, CAROUSEL_PRICE))
        badge = inside(c, lambda d: (d["tag"] == "div") & has_class(d, CAROUSEL_BADGE))
        return F.struct(
            strip_ws(btn["attrs"]["href"]).alias("href"),
            strip_ws(share["attrs"]["data-url"]).alias("share_url"),
            F.when(title.isNotNull(), element_text(title, "")).alias("title"),
            F.when(price.isNotNull(), element_text(price)).alias("price_text"),
            F.when(badge.isNotNull(), element_text(badge)).alias("badge"),
        )

    cards = F.transform(
        F.filter("elements", lambda e: (e["tag"] == "div") & has_class(e, CAROUSEL_CARD)), card_struct
    )
    # Card fields are materialised first, so link resolution reads plain fields.
    found = pages.select("capture_id", *keep, cards.alias("_raw"))

    def with_url(c: Column) -> Column:
        href = F.coalesce(c["href"], F.lit(""))
        from_btn = F.when(href != "", resolve_url(F.lit(base_url), href))
        return c.withField("raw_url", F.coalesce(F.nullif(from_btn, F.lit("")), c["share_url"]))

    resolved = found.select("capture_id", *keep, F.transform("_raw", with_url).alias("_r"))
    usable = F.filter("_r", lambda c: F.coalesce(c["raw_url"], F.lit("")) != "")
    staged = resolved.select(
        "capture_id",
        *keep,
        F.transform(usable, lambda c: c.withField("url", normalize_url(c["raw_url"]))).alias("_c"),
    )
    indexed = F.transform("_c", lambda c, i: F.struct(c.alias("c"), i.alias("i")))
    first_only = F.filter(
        indexed, lambda x: ~F.exists(F.slice(F.col("_c"), 1, x["i"]), lambda y: y["url"] == x["c"]["url"])
    )
    rows = explode_positions(staged, ["capture_id", *keep], F.transform(first_only, lambda x: x["c"]), "link_pos", "r")
    return rows.select(
        "capture_id",
        *keep,
        F.col("link_pos").cast("int"),
        F.col("r.url").alias("url"),
        url_project_id(F.col("r.url")).alias("project_id"),
        "r.title",
        "r.price_text",
        "r.badge",
    )


# Developer listing pages: the results container, result cards and link rules.
RESULTS_CONTAINER = ("SearchResult-projects", "scrollNormal")
RESULT_CARD = "SearchResult-project-data"
PROJECT_LINK_PATTERN = r"^/proyecto/venta-de-departamento-\d+-"
SITE_PROJECT_MARKER = "www.depaportal.example/proyecto/"


def developer_project_links(pages: DataFrame, base_url: str = SITE_BASE) -> DataFrame:
    """Sorted distinct project links shown in a developer page's search results."""
    scope = first_element(
        lambda e: (e["tag"] == "div") & has_class(e, RESULTS_CONTAINER[0]) & has_class(e, RESULTS_CONTAINER[1])
    )
    staged = pages.withColumn("_scope", scope)

    def in_scope(d: Column) -> Column:
        return F.when(F.col("_scope").isNull(), F.lit(True)).otherwise(is_descendant(d, F.col("_scope")))

    anchors_in_scope = F.filter(
        "elements", lambda d: (d["tag"] == "a") & F.map_contains_key(d["attrs"], "href") & in_scope(d)
    )

    # Anchors with href inside an h2 inside a result card, found by walking down
    # from each card; an anchor reached twice only repeats a link, which the
    # final distinct removes.
    heading_anchors = F.flatten(
        F.transform(
            F.filter("elements", lambda c: (c["tag"] == "div") & has_class(c, RESULT_CARD)),
            lambda c: F.flatten(
                F.transform(
                    F.filter(descendants(c), lambda h: h["tag"] == "h2"),
                    lambda h: F.filter(
                        descendants(h),
                        lambda a: (a["tag"] == "a") & F.map_contains_key(a["attrs"], "href") & in_scope(a),
                    ),
                )
            ),
        )
    )
    heading_hrefs = F.transform(heading_anchors, lambda a: strip_ws(a["attrs"]["href"]))
    counted = F.filter(
        F.transform(
            heading_hrefs,
            lambda h: F.when(h.startswith("/"), F.when(h.rlike(PROJECT_LINK_PATTERN), resolve_url(F.lit(base_url), h)))
            .when(h.contains(SITE_PROJECT_MARKER), h),
        ),
        lambda u: u.isNotNull(),
    )
    fallback = F.transform(
        F.filter(
            F.transform(anchors_in_scope, lambda a: strip_ws(a["attrs"]["href"])),
            lambda h: h.startswith("/proyecto/"),
        ),
        lambda h: resolve_url(F.lit(base_url), h),
    )
    staged = staged.withColumn("_hits", counted)
    links = F.when(F.size("_hits") > 0, F.col("_hits")).otherwise(fallback)
    return staged.select("capture_id", F.array_sort(F.array_distinct(links)).alias("links"))

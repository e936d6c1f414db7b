"""URL lists, URL attributes and the related-project link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.html import with_page_tree
from vitrina.functions.text import (
    normalize_url,
    storage_key,
    strip_ws,
    url_district,
    url_project_id,
    url_slug,
)
from vitrina.operators.common import global_rank
from vitrina.operators.ledger import newest_capture_per
from vitrina.operators.pages import related_projects

EDGE_COLUMNS = ["seed_url", "other_url", "other_project_id", "other_title", "other_price_text", "other_badge"]


def list_entries(url_lines: DataFrame) -> DataFrame:
    """Usable lines of URL lists: trimmed, without blanks and '#' comments."""
    trimmed = url_lines.select("list_name", "line_no", strip_ws("line").alias("entry"))
    return trimmed.filter((F.col("entry") != "") & ~F.col("entry").startswith("#"))


def url_list_lines(url_lines: DataFrame) -> DataFrame:
    """Every usable line normalised, empty results dropped, repeats kept."""
    rows = list_entries(url_lines).select("list_name", "line_no", normalize_url("entry").alias("url"))
    return rows.filter(F.col("url") != "")


def url_list_scan(url_lines: DataFrame) -> DataFrame:
    """Ordered, normalised, duplicate-free URL lists: (list_name, pos, url)."""
    firsts = url_list_lines(url_lines).groupBy("list_name", "url").agg(F.min("line_no").alias("pos"))
    return firsts.select("list_name", "pos", "url")


def raw_list_urls(url_lines: DataFrame, list_name: str) -> DataFrame:
    """One list's URLs as written (trimmed only), first occurrence: (pos, url)."""
    rows = list_entries(url_lines.filter(F.col("list_name") == list_name))
    return rows.groupBy(F.col("entry").alias("url")).agg(F.min("line_no").alias("pos")).select("pos", "url")


def url_normalize_table(texts: DataFrame) -> DataFrame:
    """(input, url) for every distinct input text."""
    return texts.select(F.col("input")).distinct().select("input", normalize_url("input").alias("url"))


def url_storage_keys(urls: DataFrame, n: int = 80) -> DataFrame:
    """Storage key (last ``n`` chars of the dashed URL) of each distinct URL."""
    return urls.select("url").distinct().select("url", storage_key("url", n).alias("storage_key"))


def url_attributes(urls: DataFrame) -> DataFrame:
    """District, slug and project id of each distinct URL, null for shapes without them."""
    return urls.select("url").distinct().select(
        "url",
        url_district("url").alias("distrito"),
        url_slug("url").alias("slug"),
        url_project_id("url").alias("project_id"),
    )


def seed_pages(seeds: DataFrame, captures: DataFrame) -> DataFrame:
    """For each seed, its newest fetched static page (matched on the normalised URL).

    Returns (seed_url, pos, capture_id, url, html). Only small columns go
    through the matching aggregation; the html is fetched by capture_id after.
    """
    fetched = captures.filter(
        (F.col("capture_mode") == "static") & (F.col("http_status") == 200) & F.col("html").isNotNull()
    )
    keyed = fetched.select("capture_id", "scraped_at", normalize_url("url").alias("seed_url"))
    matched = keyed.join(seeds.select("seed_url"), "seed_url", "left_semi")
    chosen = newest_capture_per(matched, ["seed_url"])
    pages = fetched.select("capture_id", "url", "html").join(chosen, "capture_id")
    return pages.join(seeds, "seed_url")


def link_edges(seeds: DataFrame, captures: DataFrame) -> DataFrame:
    """One discovery hop: each seed page's related-project cards as edges.

    ``seeds`` has (seed_url, pos). Returns the edge columns plus seed_pos and
    link_pos for ordering.
    """
    pages = seed_pages(seeds, captures)
    tree = with_page_tree(pages.select("capture_id", "seed_url", F.col("pos").alias("seed_pos"), "html"))
    edges = related_projects(tree, keep=("seed_url", "seed_pos"))
    return edges.select(
        "seed_url",
        F.col("url").alias("other_url"),
        F.col("project_id").alias("other_project_id"),
        F.col("title").alias("other_title"),
        F.col("price_text").alias("other_price_text"),
        F.col("badge").alias("other_badge"),
        "seed_pos",
        "link_pos",
    )


def discovered_urls(edges: DataFrame) -> DataFrame:
    """Distinct targets in order of first discovery (seed position, then card position)."""
    first = edges.groupBy(F.col("other_url").alias("url")).agg(
        F.min(F.struct("seed_pos", "link_pos", "seed_url")).alias("_f")
    )
    first = first.withColumn("_position", F.col("_f.seed_pos"))
    ranked = global_rank(first, "_position", [F.col("_f.link_pos"), F.col("url")])
    return ranked.select("url", "rank", F.col("_f.seed_url").alias("first_seed_url"))


def normalized_edges(links: DataFrame) -> DataFrame:
    """Distinct (seed_url, other_url) pairs with both ends normalised."""
    return links.select(
        normalize_url("seed_url").alias("seed_url"), normalize_url("other_url").alias("other_url")
    ).distinct()


def crawl_backlog(url_lines: DataFrame, links: DataFrame, captures: DataFrame) -> DataFrame:
    """URLs known from lists or links of which no page was fetched, with where they are known from.

    Every mention and every capture is a row of counts, and one grouping by URL adds them up.
    """

    def mentions(rows: DataFrame, url: str, **counts) -> DataFrame:
        zero = {"n_lists": F.lit(0), "n_seeds": F.lit(0), "n_failed": F.lit(0), "known": F.lit(True), "fetched": F.lit(False)}
        return rows.select(F.col(url).alias("url"), *[c.alias(name) for name, c in (zero | counts).items()])

    edges = normalized_edges(links)
    fetched = F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("html").isNotNull()
    tries = captures.select(normalize_url("url").alias("url"), fetched.alias("ok"))
    rows = mentions(url_list_scan(url_lines), "url", n_lists=F.lit(1))
    rows = rows.unionByName(mentions(edges, "other_url", n_seeds=F.lit(1))).unionByName(mentions(edges, "seed_url"))
    rows = rows.unionByName(mentions(tries, "url", n_failed=F.lit(1), known=F.lit(False), fetched=F.col("ok")))
    found = rows.filter(F.col("url") != "").groupBy("url").agg(
        *[F.sum(c).alias(c) for c in ("n_lists", "n_seeds", "n_failed")], F.bool_or("known").alias("known"), F.bool_or("fetched").alias("fetched")
    )
    return found.filter(F.col("known") & ~F.col("fetched")).select("url", "n_lists", "n_seeds", "n_failed")


def related_in_degree(links: DataFrame) -> DataFrame:
    """Per target: distinct seeds linking to it and the smallest non-null title."""
    titled = links.select(
        normalize_url("seed_url").alias("seed_url"), normalize_url("other_url").alias("other_url"), "other_title"
    )
    return titled.groupBy("other_url").agg(
        F.count_distinct("seed_url").alias("n_seeds"), F.min("other_title").alias("first_title")
    )


def frontier_hop(edges: DataFrame, bank: DataFrame, known: DataFrame) -> DataFrame:
    """Next bank: targets of edges leaving ``bank`` that are not yet ``known``."""
    targets = edges.join(bank.select(F.col("url").alias("seed_url")), "seed_url", "left_semi")
    fresh = targets.select(F.col("other_url").alias("url")).distinct()
    return fresh.join(known, "url", "left_anti")

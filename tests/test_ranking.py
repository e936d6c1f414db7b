"""Link scores equal a plain solution of their equations."""

import random
import re
from pathlib import Path

import numpy as np
import pytest

from tests.conftest import data_dir, scratch_dir
from vitrina.plans.base import table
from vitrina.plans.ranking import frontier_priority, link_scores


def solved(urls: list[str], links: set[tuple[str, str]]) -> dict[str, float]:
    """The scores by solving the linear equations directly."""
    place = {u: i for i, u in enumerate(urls)}
    n = len(urls)
    move = np.zeros((n, n))
    for a, b in links:
        move[place[b], place[a]] = 1 / sum(x == a for x, _ in links)
    move[:, move.sum(axis=0) == 0] = 1 / n
    return dict(zip(urls, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def graph(kind: str) -> set[tuple[str, str]]:
    random.seed(3)
    names = [f"u{i}" for i in range(14)]
    if kind == "random":
        return {(random.choice(names), random.choice(names[:9])) for _ in range(40)}
    if kind == "two sides":  # visits swing between them
        return {(a, b) for a in names[:3] for b in names[3:]} | {(b, names[0]) for b in names[3:]}
    return {("u0", "u0"), ("u1", "u0"), ("u2", "u3"), ("u3", "u2"), ("u4", "u5")}


@pytest.mark.parametrize("kind", ["random", "two sides", "separate parts"])
def test_scores_solve_the_equations(spark, kind):
    links = graph(kind)
    urls = sorted({u for pair in links for u in pair})
    rows = spark.createDataFrame(sorted(links), "seed_url string, other_url string")
    got = {r["url"]: r["score"] for r in link_scores(rows, spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    wanted = solved(urls, links)
    assert got.keys() == wanted.keys()
    assert all(abs(got[u] - wanted[u]) <= 1e-3 * wanted[u] for u in urls)


def test_known_urls_are_ranked_and_listed(spark):
    tables = data_dir("sf0.01")

    def plain(url: str) -> str:
        return re.sub("/$", "", url.strip().split("#")[0].strip())

    links = {(plain(r["seed_url"]), plain(r["other_url"])) for r in table(spark, tables, "related_links").collect()}
    wanted = solved(sorted({u for pair in links for u in pair}), links)
    fetched = {plain(r["url"]) for r in table(spark, tables, "captures").filter("http_status = 200 AND html IS NOT NULL").select("url").collect()}
    out = scratch_dir(spark)
    got = frontier_priority(spark, tables, out).collect()
    assert {r["url"] for r in got} == wanted.keys() and len(got) == len(wanted)
    assert all(abs(r["score"] - wanted[r["url"]]) <= 1e-3 * wanted[r["url"]] and r["captured"] == (r["url"] in fetched) for r in got)
    listed = [line for part in sorted(Path(out).glob("part-*")) for line in part.read_text().splitlines()]
    assert listed == [r["url"] for r in sorted(got, key=lambda r: (-r["score"], r["url"])) if not r["captured"]]


def test_no_links(spark):
    none = spark.createDataFrame([], "seed_url string, other_url string")
    assert link_scores(none, none.selectExpr("seed_url AS url")).count() == 0

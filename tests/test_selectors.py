"""Learned card selectors find the cards of new pages, whatever the classes are called."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, scratch_dir
from vitrina.functions.html import with_page_tree
from vitrina.functions.profiles import DEFAULT_PROFILE
from vitrina.operators import selectors as C
from vitrina.plans import pages
from vitrina.plans.base import table


@pytest.fixture(scope="module")
def captures(spark):
    """Captures of two scales, so that there are some of each layout."""
    path = scratch_dir(spark)
    table(spark, data_dir("sf0.1"), "captures").select("capture_id", "html").filter("html IS NOT NULL").write.parquet(f"{path}/captures.parquet")
    return path


def test_learned_selectors_find_cards_of_held_out_pages(spark, captures):
    trees = with_page_tree(table(spark, captures, "captures"))
    known = C.selected_elements(trees, DEFAULT_PROFILE.card_selectors).select("capture_id", "selector", F.transform("selected", lambda e: e["idx"]).alias("marks")).collect()
    often = {}
    for r in known:
        if r["capture_id"] % 2 == 0:
            often[r["selector"]] = often.get(r["selector"], 0) + 1
    got = {(r["capture_id"], r["idx"]) for r in pages.selector_induction(spark, captures).collect()}
    held_out = [r for r in known if r["capture_id"] % 2]
    judged = [r for r in held_out if r["selector"] and often.get(r["selector"], 0) >= 3]
    cards = {(r["capture_id"], i) for r in judged for i in r["marks"]}
    of_judged = {x for x in got if x[0] in {r["capture_id"] for r in judged}}
    assert len(cards) > 100
    assert len(cards & got) >= 0.9 * len(cards)
    assert len(cards & of_judged) >= 0.9 * len(of_judged)
    without = {r["capture_id"] for r in held_out if not r["selector"]}
    assert len({c for c, _ in got} & without) <= 0.1 * len(without)


def layout(n: int, card: str, other: str) -> str:
    """A made-up page: two notes and n cards, told apart by one class; both have a further class in common."""
    notes = f"<p class='box {other}'>note</p>" * 2
    return notes + "".join(f"<li class='box {card}' data-n='{i}'>card {i}</li>" for i in range(n))


@pytest.mark.parametrize("names", [("offer", "aside"), ("aside", "offer"), ("z-1", "a_2")])
def test_names_do_not_matter(spark, names):
    rows = [(i, layout(2 + i % 3, *names)) for i in range(6)] + [(6, None), (7, ""), (8, "<p>one")]
    trees = with_page_tree(spark.createDataFrame(rows, "capture_id bigint, html string"))
    marks = F.transform(F.filter("elements", lambda e: e["tag"] == "li"), lambda e: e["idx"])
    learned = C.learn_selectors(C.selector_evidence(trees.filter("capture_id < 4").withColumn("marks", marks)))
    assert learned == [f".{names[0]}"]
    found = C.element_rows(C.selected_elements(trees, learned)).filter("capture_id >= 4").collect()
    assert sorted((r["capture_id"], r["text"]) for r in found) == [(4, "card 0"), (4, "card 1"), (4, "card 2"), (5, "card 0"), (5, "card 1"), (5, "card 2"), (5, "card 3")]


def test_nothing_marked_teaches_nothing(spark):
    none = with_page_tree(spark.createDataFrame([(1, "<p>a")], "capture_id bigint, html string")).withColumn("marks", F.array(F.lit(0))).limit(0)
    assert C.learn_selectors(C.selector_evidence(none)) == []
    assert C.element_rows(C.selected_elements(none, [])).count() == 0

"""Portals described by profiles: one more needs values only."""

import pytest
from pyspark.sql import functions as F

from vitrina.functions.html import with_page_tree
from vitrina.functions.profiles import DEFAULT_PROFILE, SiteProfile, selector_matches
from vitrina.operators.silver import portal_typologies

# Made-up pages of two portals with the same offers in other words; the second one's cards have no element of their own.
CARD = "Plano Sol 3 unidades disponibles Desde S/ 412,350 Modelo B2 61.25 m² Pisos 4 al 12 2 dorms. 1 baño"
OTHER = "3 flats left from US$ 99,000 Type A-1 70 m2 Floor 2 to 5 3 beds 2 baths"
PROFILE = {
    "source": "flats",
    "card_selectors": ["li.offer[data-kind='flat']"],
    "keywords": ["Type", "left"],
    "labels": {
        "opening": ["Plan"], "units": ["flats", "flat"], "available": ["left"], "price": ["from"], "model": ["Type"],
        "floors": ["Floor"], "floor_range": ["to"], "bedrooms": ["bed"], "bathrooms": ["bath"],
    },
}


def test_each_portal_is_read_by_its_own_profile(spark):
    pages = [
        ("depaportal", f"<h1>One</h1><div class='card'>{CARD}</div><div class='card'>{OTHER}</div>"),
        ("flats", f"<h1>Two</h1><ul><li class='offer new' data-kind='flat'>New {OTHER}</li><li class='offer' data-kind='flat'>{CARD}</li><li class='offer'>x</li></ul>"),
        ("flats", f"<h1>Three</h1><p>x</p><div>New {OTHER}</div>"),
        ("unknown", f"<div class='card'>{CARD}</div><div class='card'>{CARD}</div>"),
    ]
    rows = [(i, portal, f"https://a.example/{i}", html, 200) for i, (portal, html) in enumerate(pages)]
    captures = spark.createDataFrame(rows, "capture_id bigint, portal string, url string, html string, http_status int").withColumn("scraped_at", F.current_timestamp())
    found = portal_typologies(captures, [DEFAULT_PROFILE, SiteProfile.from_dict(PROFILE)])
    got = {(r["capture_id"], r["card_pos"]): (r["fuente"], r["proyecto"], r["parse_ok"], r["modelo"], r["precio_desde"], r["unidades_disponibles"], r["piso_max"], r["dormitorios"], r["banos"]) for r in found.collect()}
    other = (True, "A-1", 99000.0, 3, 5, 3, 2)
    assert got.pop((0, 1))[:3] == ("depaportal", "One", False) and got.pop((1, 1))[:3] == ("flats", "Two", False)
    assert got == {(0, 0): ("depaportal", "One", True, "B2", 412350.0, 3, 12, 2, 1), (1, 0): ("flats", "Two", *other), (2, 0): ("flats", "Three", *other)}


def test_profiles_with_mistakes_are_refused(spark):
    for wrong in ({"sources": "x"}, {"labels": {"prize": ["from"]}}):
        with pytest.raises(ValueError, match="a profile has no"):
            SiteProfile.from_dict(wrong)
    with pytest.raises(ValueError, match="same source"):
        portal_typologies(spark.range(1), [DEFAULT_PROFILE, SiteProfile()])
    with pytest.raises(ValueError, match="not a selector"):
        selector_matches("ul > li")


@pytest.mark.parametrize("selector, found", [(".a", [1, 2]), ("p.a", [2]), (".a.b", [2]), ("[data-x='1 2']", [1]), ("p", [2, 3]), ("P[data-x='3'].b", [])])
def test_selectors(spark, selector, found):
    page = "<div class='a' data-x='1 2'></div><p class='b a'></p><p data-x='3'></p>"
    tree = with_page_tree(spark.createDataFrame([(1, page)], "capture_id bigint, html string"))
    own = tree.select(F.filter("elements", lambda e: e["tag"].isin("div", "p")).alias("elements"))
    assert own.select(F.transform("elements", lambda e: F.coalesce(selector_matches(selector)(e), F.lit(False))).alias("hit")).first()["hit"] == [i in found for i in (1, 2, 3)]

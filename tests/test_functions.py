"""Column functions on small hand-made rows, odd ones included, against plain Python."""

from urllib.parse import urljoin

import pytest
from vitrina.functions import text as T
from vitrina.functions.urls import resolve_url

# Made-up texts for the test with their normal form, price and area.
TEXTS = [
    (None, "", None, None), ("   ", "", None, None), (" Desde S/ 412,350 ", "Desde S/ 412,350", 412350.0, 412.35),
    ("Ãrea 61,25 mÂ²", None, 6125.0, 61.25), ("tab\there\nnew\x1cline", "tab here new line", None, None),
    ("NÃ¡poles", "Nápoles", None, None), ("1,234.50", "1,234.50", 123450.0, 1.234),
    ("sin números", "sin números", None, None), ("007", "007", 7.0, 7.0), ("Ã", "Ã", None, None),
]


def test_normalize_text_and_numbers(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(TEXTS)], "i int, t string")
    for r in df.select("i", T.normalize_text("t").alias("n"), T.price_value("t").alias("p"), T.area_value("t").alias("a")).collect():
        _, normal, price, area = TEXTS[r["i"]]
        assert normal is None or r["n"] == normal
        assert (r["p"], r["a"]) == (price, area), TEXTS[r["i"]]


URLS = [
    "https://www.depaportal.example/departamentos/x/y-1/", " https://h.example/a#frag ", "https://h.example/",
    "https://h.example//", "short/", "12345678/", "123456789/", "", "#only", "a#b#c", "\thttps://t.example/p/\n",
    "https://h.example/proyecto/venta-de-departamento-10004-urbano?x=1#m",
]


BASES = ["https://www.depaportal.example", "https://h.example/a/b", "https://h.example/a/b/?q=1#f", " https://s.example/x"]
REFS = [
    "/proyecto/x-1-a", "foo", "./foo", "../foo", "../../../x", "?z=2", "#frag", "//o.example/p", "https://o.example/a/../b",
    "mailto:a@b", "javascript:void(0)", "", " ", "foo/../bar/", "a//b", "/a/./b/../c/", ".", "..", "foo?x#y", "/p?",
    "tel:1", "HTTPS://X.example", " https://lead.example/space ", "\t/tab\n/path", "/trailing#", "https:rel",
]


@pytest.mark.parametrize("base", BASES)
def test_resolve_url_matches_urljoin(spark, base):
    df = spark.createDataFrame([(base, r) for r in REFS], "b string, r string")
    for row in df.select("r", resolve_url("b", "r").alias("u")).collect():
        assert row["u"] == urljoin(base, row["r"]), (base, row["r"])


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        ts = dt.datetime(2026, 1, 1, 4, 30, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(ts,)], "ts timestamp").select(
            T.utc_date("ts").alias("d"), T.utc_wall_clock("ts").alias("w")
        ).first()
        assert row["d"] == dt.date(2026, 1, 1)
        assert row["w"] == dt.datetime(2026, 1, 1, 4, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_budget_bucket_bounds(spark):
    prices = [None, float("nan"), 0.0, 90000.0, 90000.01, 120000.0, 160000.0, 160000.5]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = [r["b"] for r in df.select(T.budget_bucket("p").alias("b")).collect()]
    assert got == ["NA", "NA", "<=90k", "<=90k", "<=120k", "<=120k", "<=160k", ">160k"]


def test_day_ids_spell_null_parts(spark):
    import hashlib
    import datetime as dt

    df = spark.createDataFrame([("u", None, dt.date(2026, 2, 3)), ("u", "", dt.date(2026, 2, 3))],
                               "url string, modelo string, d date")
    got = [r["t"] for r in df.select(T.typology_day_id("url", "modelo", "d").alias("t")).collect()]
    assert got == [hashlib.sha1(b"u|None|2026-02-03").hexdigest(), hashlib.sha1(b"u||2026-02-03").hexdigest()]


def test_everyday_values(spark):
    # Made-up listing snippets for the test, including text decoded with the wrong charset.
    df = spark.createDataFrame(
        [("Desde S/ 327,550", "57.04 m²", "NÃ¡poles"), ("US$ 120,500", "44,63 m²", "Ã")],
        "price string, area string, name string",
    )
    got = df.select(T.price_value("price").alias("p"), T.area_value("area").alias("a"),
                    T.normalize_text("name").alias("n")).collect()
    assert [(r["p"], r["a"]) for r in got] == [(327550.0, 57.04), (120500.0, 44.63)]
    assert got[0]["n"] == "Nápoles" and got[1]["n"] == "Ã"

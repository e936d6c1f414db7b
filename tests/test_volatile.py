"""Numbers that change without saying anything about the offer are found."""

import datetime as dt

from vitrina.operators.volatile import volatile_texts


def test_counters_are_volatile_and_prices_are_not(spark):
    # Made-up captures of one page and of another; (id, url, day, html).
    def page(views, price, fixed=7, more=""):
        return f"<p>Seen {views} times</p><p>Desde S/ {price}</p><p>Lot {fixed}</p><p># 5</p>{more}"

    rows = [
        (5, "u", 1, page("1,204", "350,000")),
        (3, "u", 2, page("1,310", "352,000", more="<p>Ref 1</p><p>Ref 2</p>")),
        (9, "u", 2, page("1,310", "352,000", more="<p>Ref 3</p>")),
        (4, "u", 3, page("9", "360,000", fixed=8, more="<p>Ref 4</p><p>#</p>")),
        (1, "v", 1, page(1, 2)),
        (2, "w", 1, ""),
    ]
    pages = spark.createDataFrame([(i, u, dt.datetime(2026, 1, d), h) for i, u, d, h in rows], "capture_id bigint, url string, scraped_at timestamp, html string")
    got = {(r["url"], r["pattern"]): (r["n_pairs"], r["n_changed"], r["is_volatile"]) for r in volatile_texts(pages).collect()}
    assert got == {
        ("u", "Seen # times"): (3, 2, True),
        ("u", "Desde S/ #"): (3, 2, False),
        ("u", "Lot #"): (3, 1, False),
        ("u", "# #"): (3, 0, False),
        ("u", "Ref #"): (1, 1, True),
    }
    assert volatile_texts(pages.limit(0)).count() == 0

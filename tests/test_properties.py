"""Properties over generated input: text functions agree with plain Python; results ignore layout."""

from urllib.parse import urljoin

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tests.conftest import data_dir
from vitrina.functions import text as T
from vitrina.functions.urls import resolve_url

# Characters that exercise white space, encoding repair, numbers and URL parts.
ALPHABET = list("aZ09.,#/?:-_ ") + ["\t", "\n", "\xa0", " ", "\x1c", "\x85", "　", "Ã", "±", "Â", "²",
                                      "©", "ñ", "é", "​", "%", "$"]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


PATHS = st.lists(st.text(alphabet=list("ab./?#: "), max_size=12), min_size=1, max_size=40)


@SETTINGS
@given(PATHS)
@example([" b:", "b: #", " //x", "b:?"])
def test_link_resolution_agrees_with_urljoin(spark, refs):
    base = "https://h.example/a/b/c?q=1"
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    for row in df.select("r", resolve_url(F.lit(base), "r").alias("u")).collect():
        assert row["u"] == urljoin(base, row["r"]), row["r"]


def test_results_ignore_partitioning(spark):
    from vitrina.operators import silver

    rows = spark.read.parquet(f"{data_dir('sf0.01')}/typology_rows.parquet")
    one = sorted(map(tuple, silver.typology_dedupe(rows.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, silver.typology_dedupe(rows.repartition(13)).collect()), key=repr)
    assert one == many
    again = sorted(map(tuple, silver.typology_dedupe(silver.typology_dedupe(rows)).collect()), key=repr)
    assert again == one


TOKENS = ["<div>", "</div>", '<div class="card x">', "<li>", "</li>", "<p>", "</p>", "</span>", "<br>", "<img src=a>",
          "<script>var a = '<p>';</script>", "<style>p{}</style>", "<!-- note -->", "Modelo", " Desde ", "m²", "text",
          " ", "&amp;", "<h1>", "</h1>", "<section>", "<b/>", "<meta name=description content=x>"]
PAGES = st.lists(st.lists(st.sampled_from(TOKENS), max_size=25).map("".join), min_size=1, max_size=15)

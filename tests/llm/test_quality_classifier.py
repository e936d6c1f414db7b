"""The quality score on made-up documents: what it learns, and how much a site counts."""

import random

from pyspark.sql import functions as F

from vitrina.llm import quality_classifier

SCHEMA = "doc_id bigint, text string, host string, path string, score string"


def text(r: random.Random, good: bool) -> str:
    words = ["".join(r.choices("abcdeilmnorstu", k=r.randint(2, 8))) for _ in range(80)]
    return " ".join(x if good or r.random() < 0.6 else "##|" for x in words) + "."


def test_held_out_documents_are_told_apart(spark):
    r = random.Random(1)
    rows = [(i, text(r, i % 3 > 0), "h", "p", "x") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id bigint, quality int")
    found = quality_classifier.scored(docs, quality_classifier.document_model(docs, labels), "host", "path").where("doc_id >= 200")
    kept = {x["doc_id"]: x["kept"] for x in found.collect()}
    assert len(kept) == 100 and sum(kept[i] == (i % 3 > 0) for i in kept) >= 97


def test_sparse_sites_lean_on_all_documents(spark):
    """The evidence is 2 for long texts and -2 for short ones; sites differ in how many they have."""
    hosts = {"good": (90, 10), "poor": (10, 90), "one": (0, 1), None: (1, 0)}
    rows = [("a b c" if k < long else "a", host) for host, (long, short) in hosts.items() for k in range(long + short)]
    rows += [(None, "good"), ("", None)]
    docs = spark.createDataFrame([(i, t, h, None, "x") for i, (t, h) in enumerate(rows)], SCHEMA)
    model = F.when(F.col("n_words") > 2, 2.0).otherwise(-2.0)
    got = {x["doc_id"]: x for x in quality_classifier.scored(docs, model, "host", "path").collect()}
    assert sorted(got) == list(range(len(rows)))
    assert all(0 <= x["score"] <= 1 for x in got.values())
    rate = {rows[i][1]: x["site_rate"] for i, x in got.items()}
    # A single document says little: its site stays nearer to the middle than the large ones.
    assert rate["poor"] < rate["one"] < rate["good"] and abs(rate["one"] - 0.5) < abs(rate["poor"] - 0.5)
    score = {(t, h): got[i]["score"] for i, (t, h) in enumerate(rows)}
    assert score["a b c", "good"] > score["a b c", "poor"] and score["a", "good"] > score["a", "poor"]
    assert score[None, "good"] == score["", None] == 0


def test_no_documents_or_labels(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = quality_classifier.document_model(none, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert quality_classifier.scored(none, model, "host", "path").count() == 0

"""Cases that small regular tables don't show: clock changes, repeated JSON keys, fewer hops, published versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import scratch_dir
from vitrina.functions.html import with_page_tree
from vitrina.functions.text import text_date, text_time, utc_wall_clock
from vitrina.operators.pages import embedded_json, json_ld_blocks
from vitrina.sources.published import Change, publish, published


def test_wall_clock_at_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp'2025-11-02 06:30:00.25Z' AS t").select(utc_wall_clock("t").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["t"] == dt.datetime(2025, 11, 2, 6, 30, 0, 250000)


def test_text_times_keep_the_shown_date(spark):
    texts = ["2026-01-18T22:30:00.000000-05:00", "2026-01-19T04:30:00.000000Z", "2026/01/19 05:30:00.000000", "none", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_date("t").cast("string"), F.unix_seconds(text_time("t"))).collect()
    noon = int(dt.datetime(2026, 1, 19, tzinfo=dt.timezone.utc).timestamp())
    assert [tuple(r) for r in rows] == [("2026-01-18", noon + 12600), ("2026-01-19", noon + 16200), ("2026-01-19", noon + 19800), (None, None), (None, None)]


def test_repeated_json_keys_keep_the_last_value(spark):
    page = (
        '<script id="__NEXT_DATA__">{"props": {"pageProps": {"projectId": 1, "projectId": 7}}}</script>'
        '<script type="application/ld+json">{"a": 1, "a": 2}</script><script type="application/ld+json">{"a": }</script>'
    )
    tree = with_page_tree(spark.createDataFrame([(1, page)], "capture_id bigint, html string"))
    assert embedded_json(tree).first()["project_id"] == 7
    assert [(r["json"], r["valid"]) for r in json_ld_blocks(tree).orderBy("block_pos").collect()] == [('{"a":2}', True), ('{"_raw":"{\\"a\\": }"}', False)]


def test_publishing_replaces_keys_and_leaves_other_days(spark):
    path = scratch_dir(spark)

    def rows(*values):
        return spark.createDataFrame(values, "id int, day string, x int").withColumn("day", F.to_date("day"))

    def now(name="kept"):
        return published(spark, path, name, "id int, day date, x int")

    def seen(name="kept"):
        return sorted((r["id"], r["x"]) for r in now(name).collect())

    assert seen() == []
    publish(path, [Change("kept", rows((1, "2026-01-01", 1), (2, "2026-01-02", 1), (3, "2026-01-02", 1)), ("id",), day="day")])
    old, files = now(), set(now().inputFiles())
    for i in range(2):
        sent = rows((2, "2026-01-02", 5), (4, None, 5))
        changes = [Change("kept", sent, ("id",), day="day"), Change("added", sent, day="day"), Change("best", sent.withColumn("x", F.lit(9 - i)), ("id",), (F.col("x"),), "day")]
        publish(path, changes)
        assert seen() == [(1, 1), (2, 5), (3, 1), (4, 5)]
        assert seen("added") == sorted([(2, 5), (4, 5)] * (i + 1)) and seen("best") == [(2, 9), (4, 9)]
    assert sorted(r["x"] for r in old.collect()) == [1, 1, 1]
    assert len(files & set(now().inputFiles())) == 1
    # A run that fails in its second table changes none.
    with pytest.raises(Exception, match="made up"):
        publish(path, [Change("kept", rows((1, "2026-01-01", 7)), ("id",), day="day"), Change("added", sent.withColumn("x", F.raise_error(F.lit("made up")).cast("int")), day="day")])
    assert seen() == [(1, 1), (2, 5), (3, 1), (4, 5)]


def test_pages_are_parsed_a_few_at_a_time():
    """A batch of many pages never becomes trees all at once; each page gives the same tree as alone."""
    import pyarrow as pa

    from vitrina.functions import html

    pages = [f"<p>{i}</p>" + "x" * 300_000 for i in range(10)] + [None, "<b>end"]
    batch = pa.RecordBatch.from_pydict({"capture_id": list(range(12)), "html": pa.array(pages, pa.string())})
    out = list(html._tree_batches([batch], "html", ["capture_id"]))
    assert max(x.num_rows for x in out) <= 5
    rows = pa.Table.from_batches(out).to_pylist()
    assert [r["capture_id"] for r in rows] == list(range(12))
    assert [r["texts"] for r in rows] == [None if p is None else html.build_tree(p)[0] for p in pages]


def test_small_files_of_a_stream_are_taken_in_together(spark):
    from tests.conftest import scratch_dir
    from vitrina.plans import streams

    folder = scratch_dir(spark)
    rows = [(f"r{i % 3}", f"u{i}", "ok") for i in range(12)]
    results = spark.createDataFrame(rows, "run_id string, url string, status string").selectExpr("*", "timestamp'2024-01-01' AS created_at")
    results.repartition(6).write.parquet(f"{folder}/url_results.parquet")
    batches = []
    stream = streams._stream(spark, folder, "url_results").writeStream.foreachBatch(lambda df, i: batches.append(df.count()))
    stream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert batches == [12]

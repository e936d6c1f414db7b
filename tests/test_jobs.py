"""Jobs without reference SQL: checked against plain Python, round trips or their own properties."""

import json

import pyarrow.parquet as pq
from tests.conftest import data_dir, scratch_dir


def _rank_ok(values, q, got, tol=0.01):
    """The value's rank among the sorted values lies within (q +- tol) * n.

    When that window holds no whole rank (small groups), the rank nearest q * n
    is the one allowed.
    """
    s = sorted(values)
    n = len(s)
    ranks = [i for i, v in enumerate(s) if v == got]
    lo, hi = (q - tol) * n, (q + tol) * n
    if any(lo <= i <= hi for i in range(n)):
        return any(lo <= i <= hi for i in ranks)
    return min(n - 1, int(q * n + 0.5)) in ranks


def test_price_quartiles_rank_error(spark):
    from vitrina.plans import silver

    tables = data_dir("sf0.1")
    rows = silver.typology_dedupe(spark, tables).collect()
    groups = {}
    from vitrina.functions.text import _DISTRICT_SLUG  # the district pattern of the jobs
    import re

    for r in rows:
        if r["parse_ok"] and r["precio_desde"] is not None and r["area_m2"] is not None and r["area_m2"] > 0:
            m = re.search(_DISTRICT_SLUG, r["url"])
            groups.setdefault((m.group(1) if m else None, r["moneda"]), []).append(r["precio_desde"] / r["area_m2"])
    got = silver.district_price_quantiles(spark, tables).collect()
    assert len(got) == len(groups)
    for g in got:
        values = groups[(g["distrito"], g["moneda"])]
        assert g["n"] == len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(values, q, g[col]), (g["distrito"], col)


def test_latency_quantiles_rank_error(spark):
    from vitrina.plans import ledger

    tables = data_dir("sf0.1")
    latest = ledger.ledger_latest(spark, tables).collect()
    per_run = {}
    for r in latest:
        if r["duration_ms"] is not None:
            per_run.setdefault(r["run_id"], []).append(r["duration_ms"])
    for g in ledger.fetch_latency_quantiles(spark, tables).collect():
        values = per_run[g["run_id"]]
        assert g["n"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, q, g[col]), (g["run_id"], col)


def test_fingerprint_equal_exactly_for_equal_multisets(spark):
    from vitrina.plans import silver

    tables = data_dir("sf0.01")
    fields = ["modelo", "area_m2", "precio_desde", "moneda", "unidades_disponibles", "piso_min", "piso_max",
              "dormitorios", "banos", "parse_ok"]
    typ = pq.read_table(f"{tables}/typology_rows.parquet").to_pylist()
    for r in typ:
        r["scraped_at"] = r["scraped_at"].replace(tzinfo=None)
    per = {}
    seen = set()
    for r in typ:
        key = (r["url"], r["scraped_at"], r["card_pos"])
        if key in seen:
            continue
        seen.add(key)
        per.setdefault((r["url"], r["scraped_at"]), []).append(tuple(r[f] for f in fields))
    got = {(r["url"], r["scraped_at"]): r for r in silver.content_fingerprint(spark, tables).collect()}
    classes = {}
    for k, g in got.items():
        rows = per.get(k, [])
        assert g["n_rows"] == len(rows)
        classes.setdefault(tuple(sorted(rows, key=repr)), set()).add(g["fingerprint"])
    prints = [next(iter(v)) for v in classes.values()]
    assert all(len(v) == 1 for v in classes.values())
    assert len(set(prints)) == len(prints)
    assert classes.get((), {"e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"}) == {
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"}


def test_streams_equal_batch(spark):
    from vitrina.plans import ledger, pages, silver, streams

    tables = data_dir("sf0.01")
    cols = ["capture_id", "card_pos", "modelo", "precio_desde", "parse_ok", "url", "scraped_at"]
    batch = sorted(tuple(r) for r in pages.silver_typologies(spark, tables).select(*cols).collect())
    streamed = sorted(tuple(r) for r in streams.captures_stream_to_silver(spark, tables).select(*cols).collect())
    assert streamed == batch
    cols = ["block_id", "modelo", "area_m2", "precio_desde", "unidades_disponibles", "parse_ok"]
    batch = sorted(tuple(r) for r in silver.parsed_card_dumps(spark, tables).select(*cols).collect())
    streamed = sorted(tuple(r) for r in streams.card_dumps_stream_parse(spark, tables).select(*cols).collect())
    assert streamed == batch
    cols = ["run_id", "url", "status", "created_at"]
    batch = sorted(tuple(r) for r in ledger.ledger_latest(spark, tables).select(*cols).collect())
    streamed = sorted(tuple(r) for r in streams.url_results_stream_latest(spark, tables).select(*cols).collect())
    assert [(r[0], r[1], r[3]) for r in streamed] == [(r[0], r[1], r[3]) for r in batch]


def test_csv_and_url_list_round_trips(spark):
    import csv
    import glob

    from vitrina.operators.links import url_list_lines
    from vitrina.sources.sinks import write_edges_csv, write_url_lists

    out = scratch_dir(spark) + "/roundtrip"
    # Made-up edges for the test: commas, quotes, line breaks, nulls and empty text.
    rows = [("s1", "o1", None, 'a "quoted", title', "S/ 1,000", ""), ("s1", "o1", "7", "two\nlines", None, "x")]
    edges = spark.createDataFrame(rows, "seed_url string, other_url string, other_project_id string, "
                                        "other_title string, other_price_text string, other_badge string")
    assert write_edges_csv(edges, out + "/edges")
    files = glob.glob(out + "/edges/*.csv")
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as f:
        back = list(csv.reader(f))
    assert back[0] == edges.columns
    assert back[1:] == [[v or "" for v in r] for r in rows]
    assert not write_edges_csv(edges.limit(0), out + "/none")
    assert not glob.glob(out + "/none*")

    lines = url_list_lines(spark.read.parquet(f"{data_dir('sf0.01')}/url_lines.parquet"))
    write_url_lists(lines, out + "/lists")
    for name in [r[0] for r in lines.select("list_name").distinct().collect()]:
        expected = [r["url"] for r in lines.filter(lines.list_name == name).orderBy("line_no").collect()]
        written = []
        for path in sorted(glob.glob(f"{out}/lists/list_name={name}/part-*")):
            written += open(path, encoding="utf-8").read().splitlines()
        assert written == expected


def test_page_archive_hashes_and_sizes(spark):
    import hashlib

    from vitrina.plans import pages

    tables = data_dir("sf0.01")
    caps = {c["capture_id"]: c for c in pq.read_table(f"{tables}/captures.parquet").to_pylist() if c["html"]}
    got = pages.page_archive(spark, tables).collect()
    assert len(got) == len(caps)
    for g in got:
        raw = caps[g["capture_id"]]["html"].encode("utf-8")
        assert (g["html_bytes"], g["html_sha256"]) == (len(raw), hashlib.sha256(raw).hexdigest())


def test_silver_scan_reads_drifted_files(spark):
    import pyarrow as pa
    import pytest as _pytest

    from vitrina.sources.silver import TYPOLOGY_SCHEMA, read_silver

    folder = scratch_dir(spark) + "/drifted"
    import os

    os.makedirs(folder, exist_ok=True)
    # Made-up silver files for the test: one with whole doubles in integer columns, one missing columns.
    pq.write_table(pa.table({"url": ["u1", "u1"], "modelo": ["A", ""], "piso_min": [3.0, None],
                             "dormitorios": [2.0, 2.5], "parse_ok": [True, False], "card_pos": [0, 1]}),
                   f"{folder}/a__tipologias.parquet")
    pq.write_table(pa.table({"url": ["u2"], "modelo": ["B"], "piso_min": [4], "parse_ok": [True], "card_pos": [0]}),
                   f"{folder}/b__tipologias.parquet")
    rows = read_silver(spark, [f"{folder}/*__tipologias.parquet"], TYPOLOGY_SCHEMA)
    assert rows.schema == TYPOLOGY_SCHEMA
    got = sorted((r["url"], r["modelo"], r["piso_min"], r["dormitorios"], r["banos"]) for r in rows.collect())
    assert got == [("u1", "", None, None, None), ("u1", "A", 3, 2, None), ("u2", "B", 4, None, None)]
    with _pytest.raises(FileNotFoundError):
        read_silver(spark, [f"{folder}/none-*.parquet"], TYPOLOGY_SCHEMA)


def test_loose_pages_and_file_manifest(spark):
    import hashlib
    import os

    from vitrina.sources.files import file_manifest, loose_pages

    folder = scratch_dir(spark) + "/loose"
    os.makedirs(folder, exist_ok=True)
    # Made-up archived pages for the test, one with non-ASCII text.
    pages = {"https-site-a-1__raw.html": "<h1>Ágata</h1>", "https-site-b-2.html": "<p>x</p>"}
    for name, html in pages.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(html)
    got = {r["storage_key"]: r for r in loose_pages(spark, folder).collect()}
    assert set(got) == {"https-site-a-1", "https-site-b-2"}
    assert got["https-site-a-1"]["html"] == "<h1>Ágata</h1>"
    assert got["https-site-a-1"]["html_sha256"] == hashlib.sha256("<h1>Ágata</h1>".encode()).hexdigest()

    spark.range(5).write.parquet(folder + "/table")
    manifest = file_manifest(spark, folder + "/table").collect()
    assert sum(r["rows"] for r in manifest) == 5
    for r in manifest:
        local = r["path"].replace("file://", "").replace("file:", "")
        data = open(local, "rb").read()
        assert (r["bytes"], r["sha256"]) == (len(data), hashlib.sha256(data).hexdigest())


def test_options_valid_only_and_innermost(spark):
    from vitrina.functions.html import with_page_tree
    from vitrina.operators import metrics, pages as P
    from vitrina.plans import silver

    tables = data_dir("sf0.01")
    rows = silver.typology_dedupe(spark, tables)
    valid = metrics.global_metrics(rows, valid_only=True).first()
    assert valid["n_parse_fail"] == 0 and valid["n_rows"] == rows.filter("parse_ok").count()
    # Made-up page for the test: one wrapper holding two offers, each with an inner block.
    html = ("<div>Intro <div>Modelo A Desde S/ 1 m² <span>x</span></div>"
            "<div>Modelo B Desde S/ 2 m² <li>Modelo B Desde S/ 2 m² inner</li></div></div>")
    df = with_page_tree(spark.createDataFrame([(1, html)], "capture_id long, html string"))
    every = P.with_cards(df).first()["card_texts"]
    inner = P.with_cards(df, innermost_only=True).first()["card_texts"]
    assert len(every) == 4
    assert inner == ["Modelo A Desde S/ 1 m² x", "Modelo B Desde S/ 2 m² inner"]


def test_resume_processes_only_pending_urls(spark):
    from vitrina.plans import ledger

    tables = data_dir("sf0.01")
    out = scratch_dir(spark) + "/resume-ledger"
    full = {r["url"]: r for r in ledger.capture_batch_run(spark, tables, run_id="r9", ledger_dir=out).collect()}
    # A run stopped midway: keep the outcomes of only two of its URLs, as a fresh ledger.
    stopped = out + "-stopped"
    kept = sorted(full)[:2]
    results = spark.read.parquet(f"{out}/url_results/run_id=r9")
    results.filter(results.url.isin(kept)).write.parquet(f"{stopped}/url_results/run_id=r9")
    spark.read.parquet(f"{out}/runs/run_id=r9").write.parquet(f"{stopped}/runs/run_id=r9")
    resumed = {r["url"]: r for r in ledger.resume_batch_run(spark, tables, "r9", stopped).collect()}
    ok_kept = {u for u in kept if full[u]["status"] == "ok"}
    assert set(resumed) == set(full) - ok_kept
    assert all(resumed[u]["status"] == full[u]["status"] for u in resumed)
    results = spark.read.parquet(f"{stopped}/url_results/run_id=r9")
    assert {r["url"] for r in results.collect()} == set(full)
    run = spark.read.parquet(f"{stopped}/runs/run_id=r9").first()
    if all(r["status"] == "ok" for r in full.values()):
        assert run["ok_count"] == len(full)


def test_ledger_stream_survives_restart_with_late_rows(spark):
    import os

    from pyspark.sql import functions as F

    from vitrina.operators.ledger import ledger_latest
    from vitrina.streaming import jobs as J

    tables = data_dir("sf0.01")
    results = spark.read.parquet(f"{tables}/url_results.parquet")
    folder = scratch_dir(spark) + "/stream-restart"
    inbox, out = f"{folder}/inbox", f"{folder}/out"
    os.makedirs(inbox, exist_ok=True)
    import datetime as dt

    import pyarrow as pa
    import pyarrow.compute as pc

    table = pq.read_table(f"{tables}/url_results.parquet")
    median = results.agg(F.percentile_approx("created_at", 0.5)).first()[0].replace(tzinfo=dt.timezone.utc)
    cut = pa.scalar(median, type=table.schema.field("created_at").type)
    # Newer rows arrive first; older (late) rows arrive after the restart.
    pq.write_table(table.filter(pc.greater_equal(table["created_at"], cut)), f"{inbox}/a.parquet")
    schema = results.schema

    def run_once():
        stream = J.read_stream(spark, inbox, schema, max_files=1)
        J.wait(J.ledger_latest_stream(stream, out, f"{folder}/checkpoint", available_now=True))

    run_once()
    pq.write_table(table.filter(pc.less(table["created_at"], cut)), f"{inbox}/b.parquet")
    run_once()
    got = sorted((r["run_id"], r["url"], r["created_at"]) for r in J.current_from_updates(spark, out).collect())
    expected = sorted((r["run_id"], r["url"], r["created_at"]) for r in ledger_latest(results).collect())
    assert got == expected

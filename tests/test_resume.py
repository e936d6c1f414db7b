"""Stopped runs are finished with all outputs; stopping and resuming again changes nothing."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, scratch_dir
from vitrina.plans import pages, resume
from vitrina.plans.base import table
from vitrina.sources.published import published

TABLES = {
    "url_results": resume.OUTCOMES,
    "silver_projects": "capture_id bigint, url string, n_tipologias bigint",
    "silver_typologies": "capture_id bigint, card_pos int, modelo string, precio_desde double",
    "artifacts": "run_id string, url string, sha256 string, rows bigint, created_at timestamp",
    "diffs": "run_id string, url string, diff_status string, cur_sha256 string, prev_sha256 string",
    "runs": "run_id string, ok_count bigint, fail_count bigint, ended_at timestamp",
}


def stored(spark, path: str) -> dict[str, list]:
    return {name: sorted(map(repr, published(spark, path, name, schema).collect())) for name, schema in TABLES.items()}


def card_contents(spark, tables: str) -> dict[int, list]:
    """The typed fields of each fetched page's cards, in any order."""
    found = {}
    fields = ["modelo", "area_m2", "precio_desde", "moneda", "unidades_disponibles", "piso_min", "piso_max", "dormitorios", "banos", "parse_ok"]
    for r in pages.silver_typologies(spark, tables).collect():
        found.setdefault(r["capture_id"], []).append(repr([r[c] for c in fields]))
    return {k: sorted(v) for k, v in found.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pending_pairs_equal_a_plain_reading(spark, scale):
    tables = data_dir(scale)
    newest, ok = {}, set()
    for r in table(spark, tables, "url_results").collect():
        newest.setdefault((r["run_id"], r["url"]), []).append((r["created_at"], r["status"]))
    for pair, writes in newest.items():
        if any(s == "ok" for at, s in writes if at == max(writes)[0]):
            ok.add(pair)
    captures = table(spark, tables, "captures").filter("capture_mode = 'static'").select("*", F.expr("http_status = 200 AND html IS NOT NULL").alias("good")).drop("html").collect()
    captures.sort(key=lambda r: (r["scraped_at"], r["capture_id"]))
    pages_of = {(r["run_id"], r["url"]): r for r in captures if (r["run_id"], r["url"]) not in ok}
    outcomes = {(r["run_id"], r["url"]): r for r in pages.url_results(spark, tables).collect()}
    cards = card_contents(spark, tables)
    wanted = {}
    for pair, r in pages_of.items():
        o, diff = outcomes[pair], None
        if o["status"] == "ok":
            good = [c["capture_id"] for c in captures if c["url"] == r["url"] and c["good"] and (c["scraped_at"], c["capture_id"]) < (r["scraped_at"], r["capture_id"])]
            diff = "new_url" if not good else "no_change" if cards.get(good[-1]) == cards.get(r["capture_id"]) else "changed"
        wanted[pair] = (r["capture_id"], o["status"], o["error_type"], o["tipologias_rows"], o["parse_ok_rows"], o["parse_fail_rows"], diff)
    got = resume.resume_stopped_runs(spark, tables).collect()
    assert len(got) == len(wanted) > 0
    assert {(r["run_id"], r["url"]): tuple(r)[2:] for r in got} == wanted


def test_resuming_in_parts_gives_the_same_tables(spark):
    captures, results = (table(spark, data_dir("sf0.01"), n) for n in ("captures", "url_results"))
    whole, parts = scratch_dir(spark), scratch_dir(spark)
    found = resume.resume(captures, results, whole)
    asked = stored(spark, whole)
    failed = found.filter("status = 'fail'").count()
    assert resume.resume(captures, results, whole).count() == failed
    assert stored(spark, whole) == asked
    # The first session handles some runs only, as if it had stopped then.
    resume.resume(captures.filter("crc32(run_id) % 2 = 0"), results, parts)
    resume.resume(captures, results, parts)
    again = stored(spark, parts)
    assert {k: v for k, v in again.items() if k != "diffs"} == {k: v for k, v in asked.items() if k != "diffs"}
    assert len(again["diffs"]) == len(asked["diffs"]) > 0


def test_nothing_to_resume(spark):
    captures, results = (table(spark, data_dir("sf0.001"), n).limit(0) for n in ("captures", "url_results"))
    path = scratch_dir(spark)
    assert resume.resume(captures, results, path).count() == 0
    assert not any(stored(spark, path).values())

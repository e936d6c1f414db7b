"""The run ledger: outcomes per run and URL, artifacts, fingerprints and diffs.

The ledger is append-only; the current value of a key is its newest write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.operators.common import latest_per_key, quantiles
from vitrina.operators.pages import with_cards, with_parse_stats
from vitrina.functions.html import with_page_tree

TYPOLOGY_ARTIFACT = "tipologias_parquet"


def ledger_latest(results: DataFrame) -> DataFrame:
    """Current outcome per (run_id, url): the newest write wins."""
    return latest_per_key(results, ["run_id", "url"], [F.col("created_at")])


def artifacts_latest(artifacts: DataFrame) -> DataFrame:
    """Current artifact per (run_id, path): the newest write wins."""
    return latest_per_key(artifacts, ["run_id", "path"], [F.col("created_at")])


def run_summary(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Run metadata with ok, fail and pending counts and the span of its outcomes."""
    per_run = ledger_latest(results).groupBy("run_id").agg(
        F.count_if(F.col("status") == "ok").alias("ok_count"),
        F.count_if(F.col("status") == "fail").alias("fail_count"),
        F.count(F.lit(1)).alias("n_results"),
        F.min("created_at").alias("first_result_at"),
        F.max("created_at").alias("last_result_at"),
    )
    joined = runs.select("run_id", "source", "started_at", "urls_count").join(per_run, "run_id", "left")
    return joined.select(
        "run_id",
        "source",
        "started_at",
        "urls_count",
        F.coalesce("ok_count", F.lit(0)).cast("bigint").alias("ok_count"),
        F.coalesce("fail_count", F.lit(0)).cast("bigint").alias("fail_count"),
        F.coalesce("n_results", F.lit(0)).cast("bigint").alias("n_results"),
        F.greatest(F.col("urls_count") - F.coalesce("n_results", F.lit(0)), F.lit(0)).cast("bigint").alias(
            "pending_count"
        ),
        "first_result_at",
        "last_result_at",
    )


def artifact_manifest(artifacts: DataFrame) -> DataFrame:
    """Per run and artifact type: files, bytes, rows and files without a hash."""
    return artifacts_latest(artifacts).groupBy("run_id", "artifact_type").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("sha256").isNull()).alias("n_without_hash"),
    )


def success_pairs(results: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Ok outcomes joined to the typology file their run wrote for the URL."""
    ok = ledger_latest(results).filter(F.col("status") == "ok").select("run_id", "url", "created_at")
    files = artifacts_latest(artifacts).filter(F.col("artifact_type") == TYPOLOGY_ARTIFACT).select(
        "run_id", "url", "sha256", F.col("created_at").alias("artifact_created_at"), "path"
    )
    return ok.join(files, ["run_id", "url"], "inner")


def _pick_latest_pair(pairs: DataFrame, keys: list[str]) -> DataFrame:
    order = F.struct("created_at", "run_id", "artifact_created_at", "path")
    return pairs.groupBy(*keys).agg(
        F.max_by(F.struct("run_id", "sha256", "created_at"), order).alias("_p")
    )


def last_success(results: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Per URL: run and content hash of its newest successful outcome with a typology file."""
    picked = _pick_latest_pair(success_pairs(results, artifacts), ["url"])
    return picked.select(
        "url", "_p.run_id", "_p.sha256", F.col("_p.created_at").alias("result_created_at")
    )


def _diff_json(cur, prev, is_new):
    with_prev = F.to_json(F.struct(cur.alias("cur_sha256"), prev.alias("prev_sha256")), {"ignoreNullFields": "false"})
    only_cur = F.to_json(F.struct(cur.alias("cur_sha256")), {"ignoreNullFields": "false"})
    return F.when(is_new, only_cur).otherwise(with_prev)


def _diff_status(cur, prev, is_new):
    same = cur.isNotNull() & prev.isNotNull() & (cur == prev)
    return F.when(is_new, F.lit("new_url")).when(same, F.lit("no_change")).otherwise(F.lit("changed"))


def change_detect(results: DataFrame, artifacts: DataFrame, run_id: str) -> DataFrame:
    """For one run: each successful URL labelled new, unchanged or changed.

    The comparison is the URL's newest successful pair from other runs whose
    result is older than this run's result.
    """
    pairs = success_pairs(results, artifacts)
    current = _pick_latest_pair(pairs.filter(F.col("run_id") == run_id), ["url"]).select(
        "url", F.col("_p.sha256").alias("cur_sha256"), F.col("_p.created_at").alias("cur_at")
    )
    earlier = pairs.filter(F.col("run_id") != run_id).join(current.select("url", "cur_at"), "url")
    earlier = earlier.filter(F.col("created_at") < F.col("cur_at"))
    prev = _pick_latest_pair(earlier, ["url"]).select(
        "url", F.col("_p.run_id").alias("compare_to_run_id"), F.col("_p.sha256").alias("prev_sha256")
    )
    joined = current.join(prev, "url", "left")
    is_new = F.col("compare_to_run_id").isNull()
    cur, prv = F.col("cur_sha256"), F.col("prev_sha256")
    return joined.select(
        F.lit(run_id).alias("run_id"),
        "url",
        "compare_to_run_id",
        _diff_status(cur, prv, is_new).alias("diff_status"),
        _diff_json(cur, prv, is_new).alias("diff_json"),
    )


def change_history(results: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Every successful outcome of every URL labelled against its previous success."""
    ok = ledger_latest(results).filter(F.col("status") == "ok").select("run_id", "url", "created_at")
    files = artifacts_latest(artifacts).filter(F.col("artifact_type") == TYPOLOGY_ARTIFACT)
    hashes = files.groupBy("run_id", "url").agg(
        F.max_by("sha256", F.struct("created_at", "path")).alias("cur_sha256")
    )
    outcomes = ok.join(hashes, ["run_id", "url"], "left")
    w = Window.partitionBy("url").orderBy("created_at", "run_id")
    staged = outcomes.withColumn("compare_to_run_id", F.lag("run_id").over(w)).withColumn(
        "prev_sha256", F.lag("cur_sha256").over(w)
    ).withColumn("_first", F.row_number().over(w) == 1)
    cur, prv = F.col("cur_sha256"), F.col("prev_sha256")
    return staged.select(
        "run_id",
        "url",
        "created_at",
        _diff_status(cur, prv, F.col("_first")).alias("diff_status"),
        "compare_to_run_id",
        "cur_sha256",
        "prev_sha256",
    )


def run_failure_breakdown(results: DataFrame) -> DataFrame:
    """Per run and error type: failed URLs and their share of the run's results."""
    latest = ledger_latest(results)
    totals = latest.groupBy("run_id").agg(F.count(F.lit(1)).alias("_total"))
    fails = latest.filter(F.col("status") == "fail").groupBy("run_id", "error_type").agg(
        F.count(F.lit(1)).alias("n_fail")
    )
    return fails.join(totals, "run_id").select(
        "run_id", "error_type", "n_fail", (F.col("n_fail") / F.col("_total")).alias("share")
    )


def fetch_latency_quantiles(results: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile fetch time per run."""
    latest = ledger_latest(results).select("run_id", "duration_ms")
    q = quantiles(latest, ["run_id"], "duration_ms", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("run_id", "n", *[F.col(c).cast("bigint").alias(c) for c in ["p50", "p90", "p99"]])


def url_current_status(results: DataFrame) -> DataFrame:
    """Per URL: latest outcome, last success time and the failures since then."""
    latest = ledger_latest(results).select("run_id", "url", "status", "created_at")
    per_url = latest.groupBy("url").agg(
        F.max_by(F.struct("status", "run_id", "created_at"), F.struct("created_at", "run_id")).alias("_last"),
        F.max(F.when(F.col("status") == "ok", F.col("created_at"))).alias("last_ok_at"),
    )
    streak = (
        latest.filter(F.col("status") == "fail")
        .join(per_url.select("url", "last_ok_at"), "url")
        .filter(F.col("last_ok_at").isNull() | (F.col("created_at") > F.col("last_ok_at")))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("fail_streak"))
    )
    return per_url.join(streak, "url", "left").select(
        "url",
        F.col("_last.status").alias("last_status"),
        F.col("_last.run_id").alias("last_run_id"),
        F.col("_last.created_at").alias("last_at"),
        "last_ok_at",
        F.coalesce("fail_streak", F.lit(0)).cast("bigint").alias("fail_streak"),
    )


def newest_capture_per(captures: DataFrame, keys: list[str]) -> DataFrame:
    """capture_id of the newest capture per ``keys`` (ties: larger capture_id)."""
    return captures.groupBy(*keys).agg(
        F.max_by("capture_id", F.struct("scraped_at", "capture_id")).alias("capture_id")
    )


def page_parse_stats(pages: DataFrame) -> DataFrame:
    """Per page with html: card rows, parsed, rejected, and the debug card count."""
    tree = with_page_tree(pages.select("capture_id", "html"))
    return with_parse_stats(with_cards(tree)).select(
        "capture_id", "tipologias_rows", "parse_ok_rows", "parse_fail_rows", "extracted_cards_count"
    )


def outcome_columns():
    """Outcome of a fetch: (ok flag, error type: no_response, http_error or empty_page)."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    error_type = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .otherwise(F.lit("empty_page"))
    )
    return ok, error_type


OUTCOME_COLUMNS = [
    "run_id", "url", "status", "error_type", "http_status", "duration_ms", "html_sha256",
    "tipologias_rows", "parse_ok_rows", "parse_fail_rows", "extracted_cards_count",
]


def url_results_from_captures(captures: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """One outcome per run and URL from its newest static capture, and ``created_at``, when that was taken.

    ``stats`` holds the parse counts per capture_id if the pages are parsed already. Pages
    stay out of the shuffle: only their hashes and counts are compared and joined.
    """
    static = captures.filter(F.col("capture_mode") == "static")
    ok, error_type = outcome_columns()
    if stats is None:
        stats = page_parse_stats(static.filter(ok))
    outcomes = static.select(
        "capture_id", "run_id", "url", "http_status", "duration_ms", F.col("scraped_at").alias("created_at"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("fail")).alias("status"),
        error_type.alias("error_type"),
        F.when(ok, F.sha2("html", 256)).alias("html_sha256"),
    )
    newest = latest_per_key(outcomes, ["run_id", "url"], [F.col("created_at"), F.col("capture_id")])
    return newest.join(stats, "capture_id", "left").select(*OUTCOME_COLUMNS, "created_at")

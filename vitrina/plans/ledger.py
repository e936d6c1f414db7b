"""Ledger jobs: outcomes, run summaries, fingerprints, diffs, resume and batch runs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.html import with_page_tree
from vitrina.operators import ledger as L
from vitrina.operators import silver as S
from vitrina.operators.links import raw_list_urls
from vitrina.operators.pages import with_cards, with_parse_stats
from vitrina.plans.base import default_list, default_run, latest_capture_time, table, work_dir


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "url_results")


def _artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "artifacts")


def ledger_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current outcome per (run_id, url): the newest write of the append-only results log."""
    rows = L.ledger_latest(_results(spark, tables_dir))
    return rows.select(
        "run_id", "url", "status", "error_type", "error_msg", "duration_ms", "tipologias_rows",
        "parse_ok_rows", "parse_fail_rows", "created_at",
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: its metadata, ok/fail/pending counts and the span of its outcomes."""
    return L.run_summary(table(spark, tables_dir, "runs"), _results(spark, tables_dir))


def artifact_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and artifact type: files written, bytes, rows and files without a hash."""
    return L.artifact_manifest(_artifacts(spark, tables_dir))


def last_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: run and content hash of its newest successful outcome that wrote a typology file."""
    return L.last_success(_results(spark, tables_dir), _artifacts(spark, tables_dir))


def change_detect(spark: SparkSession, tables_dir: str, run_id: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """For one run (default: the latest started): each successful URL as new, unchanged or changed.

    The rows are added to the diff log in ``ledger_dir``, where a rerun replaces its run's.
    """
    run_id = run_id or default_run(spark, tables_dir)
    found = L.change_detect(_results(spark, tables_dir), _artifacts(spark, tables_dir), run_id)
    log = f"{ledger_dir or work_dir(spark, 'ledger')}/diffs/run_id={run_id}"
    found.drop("run_id").write.mode("overwrite").parquet(log)
    return spark.read.parquet(log).select(F.lit(run_id).alias("run_id"), *[c for c in found.columns if c != "run_id"])


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful outcome of every URL labelled against its previous successful outcome."""
    return L.change_history(_results(spark, tables_dir), _artifacts(spark, tables_dir))


def run_failure_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and error type: failed URLs and their share of the run's outcomes."""
    return L.run_failure_breakdown(_results(spark, tables_dir))


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: median, 90th and 99th percentile fetch time of its current outcomes."""
    return L.fetch_latency_quantiles(_results(spark, tables_dir))


def url_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: latest outcome, last success and the failures since that success."""
    return L.url_current_status(_results(spark, tables_dir))


def pending_urls(url_lines: DataFrame, results: DataFrame, list_name: str, run_id: str) -> DataFrame:
    """URLs of a list still lacking an ok outcome in a run, in list order."""
    urls = raw_list_urls(url_lines, list_name)
    latest = L.ledger_latest(results.filter(F.col("run_id") == run_id)).select(
        "url", F.col("status").alias("last_status")
    )
    joined = urls.join(latest, "url", "left")
    return joined.filter(F.col("last_status").isNull() | (F.col("last_status") != "ok")).select(
        "pos", "url", "last_status"
    )


def batch_resume_pending(
    spark: SparkSession, tables_dir: str, list_name: str | None = None, run_id: str | None = None
) -> DataFrame:
    """URLs of a list still lacking an ok outcome in a run, in list order, to resume it."""
    list_name = list_name or default_list(spark, tables_dir)
    run_id = run_id or default_run(spark, tables_dir)
    return pending_urls(table(spark, tables_dir, "url_lines"), _results(spark, tables_dir), list_name, run_id)


def batch_outcomes(url_lines: DataFrame, captures: DataFrame, list_name: str, cut: dt.datetime,
                   urls: DataFrame | None = None) -> DataFrame:
    """One outcome per listed URL from its newest static capture at or before ``cut``.

    Returns url, status, capture_id, card counts and the page columns needed
    to write silver rows for the ok ones. ``urls`` (pos, url) restricts the
    list, as when a stopped run resumes.
    """
    urls = raw_list_urls(url_lines, list_name) if urls is None else urls
    static = captures.filter((F.col("capture_mode") == "static") & (F.col("scraped_at") <= F.lit(cut)))
    candidates = static.select("capture_id", "url", "scraped_at").join(urls.select("url"), "url", "left_semi")
    chosen = L.newest_capture_per(candidates, ["url"])
    picked = captures.select("capture_id", "http_status", "html").join(chosen, "capture_id")
    rows = urls.join(picked, "url", "left")
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    staged = rows.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("fail")))
    tree = with_parse_stats(with_cards(with_page_tree(staged, keep_html=True)))
    is_ok = F.col("status") == "ok"
    return tree.select(
        "pos", "url", "status", "capture_id", "http_status", "html",
        *[F.when(is_ok, F.col(c)).alias(c) for c in ["tipologias_rows", "parse_ok_rows", "parse_fail_rows"]],
    )


def capture_batch_run(
    spark: SparkSession,
    tables_dir: str,
    list_name: str | None = None,
    run_id: str | None = None,
    cut: dt.datetime | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """One batch run over a URL list, with its silver rows, ledger rows and diffs.

    Every table of the run is written under ``<ledger_dir>/<table>/run_id=<R>``
    with overwrite, so rerunning the same run id replaces its rows: the run row
    (opened with urls_count, closed with ok and fail counts), silver projects
    and typologies of the ok URLs, one url_results row per URL, one typology
    artifact with a content hash per ok URL, and one diff row per ok URL
    against the rest of the ledger. An empty list is an error.
    """
    url_lines = table(spark, tables_dir, "url_lines")
    list_name = list_name or default_list(spark, tables_dir)
    run_id = run_id or str(uuid.uuid5(uuid.NAMESPACE_URL, f"vitrina:{list_name}"))
    cut = cut or latest_capture_time(spark, tables_dir)
    urls = raw_list_urls(url_lines, list_name)
    if urls.isEmpty():
        raise ValueError(f"URL list {list_name!r} has no URLs")
    ledger = ledger_dir or work_dir(spark, "ledger")

    def path(name: str) -> str:
        return f"{ledger}/{name}/run_id={run_id}"

    started = dt.datetime.now(dt.timezone.utc)
    start_ts = F.lit(started).cast("timestamp")
    urls.agg(F.count(F.lit(1)).alias("urls_count")).select(
        F.lit("depaportal").alias("source"), start_ts.alias("started_at"), "urls_count",
        F.lit(None).cast("bigint").alias("ok_count"), F.lit(None).cast("bigint").alias("fail_count"),
        F.lit(None).cast("timestamp").alias("ended_at"),
    ).write.mode("overwrite").parquet(path("runs"))

    captures = table(spark, tables_dir, "captures")
    batch_outcomes(url_lines, captures, list_name, cut).write.mode("overwrite").parquet(path("_outcomes"))
    staged = spark.read.parquet(path("_outcomes"))

    ok_pages = staged.filter(F.col("status") == "ok").select("capture_id", "url", "html")
    extracted = S.extract_pages(ok_pages.join(captures.select("capture_id", "scraped_at"), "capture_id"))
    S.silver_projects(extracted).write.mode("overwrite").parquet(path("silver_projects"))
    S.silver_typologies(extracted).write.mode("overwrite").parquet(path("silver_typologies"))

    now = F.current_timestamp()
    staged.select(
        "url", "status", "http_status",
        F.when(F.col("status") == "ok", F.lit(None).cast("string"))
        .when(F.col("capture_id").isNull(), F.lit("no_capture"))
        .when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .otherwise(F.lit("empty_page")).alias("error_type"),
        F.lit(None).cast("string").alias("error_msg"), F.lit(None).cast("bigint").alias("duration_ms"),
        F.when(F.col("status") == "ok", F.sha2("html", 256)).alias("html_sha256"),
        F.lit(None).cast("bigint").alias("extracted_cards_count"),
        "tipologias_rows", "parse_ok_rows", "parse_fail_rows", now.alias("created_at"),
    ).write.mode("overwrite").parquet(path("url_results"))

    typologies = spark.read.parquet(path("silver_typologies"))
    projects = spark.read.parquet(path("silver_projects"))
    S.content_fingerprint(projects, typologies).select(
        "url", F.lit(L.TYPOLOGY_ARTIFACT).alias("artifact_type"),
        F.concat(F.lit(path("silver_typologies") + "#"), F.col("url")).alias("path"),
        F.col("fingerprint").alias("sha256"), F.lit(None).cast("bigint").alias("bytes"),
        F.col("n_rows").alias("rows"), now.alias("created_at"),
    ).write.mode("overwrite").parquet(path("artifacts"))

    this_run = F.lit(run_id).alias("run_id")
    mine_results = spark.read.parquet(path("url_results")).select(this_run, "*")
    mine_artifacts = spark.read.parquet(path("artifacts")).select(this_run, "*")
    results = _results(spark, tables_dir).filter(F.col("run_id") != run_id).unionByName(mine_results)
    artifacts = _artifacts(spark, tables_dir).filter(F.col("run_id") != run_id).unionByName(mine_artifacts)
    L.change_detect(results, artifacts, run_id).drop("run_id").write.mode("overwrite").parquet(path("diffs"))

    staged.agg(
        F.count(F.lit(1)).alias("urls_count"),
        F.count_if(F.col("status") == "ok").alias("ok_count"),
        F.count_if(F.col("status") == "fail").alias("fail_count"),
    ).select(
        F.lit("depaportal").alias("source"), start_ts.alias("started_at"), "urls_count", "ok_count", "fail_count",
        now.alias("ended_at"),
    ).write.mode("overwrite").parquet(path("runs"))
    return staged.select("url", "status", "capture_id", "tipologias_rows", "parse_ok_rows", "parse_fail_rows")


def resume_batch_run(
    spark: SparkSession,
    tables_dir: str,
    run_id: str,
    ledger_dir: str,
    list_name: str | None = None,
    cut: dt.datetime | None = None,
) -> DataFrame:
    """Resume a stopped batch run: process only the URLs still lacking an ok outcome.

    New outcomes are appended to the run's own url_results folder (no new run
    is opened); the run row gets its final ok and fail counts only when no URL
    of the list is pending afterwards. Returns the outcomes of this resume.
    """
    url_lines = table(spark, tables_dir, "url_lines")
    list_name = list_name or default_list(spark, tables_dir)
    cut = cut or latest_capture_time(spark, tables_dir)
    results_path = f"{ledger_dir}/url_results/run_id={run_id}"
    run_results = spark.read.parquet(results_path).select(F.lit(run_id).alias("run_id"), "*")
    pending = pending_urls(url_lines, run_results, list_name, run_id).select("pos", "url")
    outcomes = batch_outcomes(url_lines, table(spark, tables_dir, "captures"), list_name, cut, urls=pending)
    staged_path = f"{ledger_dir}/_resume/run_id={run_id}"
    outcomes.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.select(
        "url", "status", "http_status",
        F.when(F.col("status") == "ok", F.lit(None).cast("string"))
        .when(F.col("capture_id").isNull(), F.lit("no_capture"))
        .when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .otherwise(F.lit("empty_page")).alias("error_type"),
        F.lit(None).cast("string").alias("error_msg"), F.lit(None).cast("bigint").alias("duration_ms"),
        F.when(F.col("status") == "ok", F.sha2("html", 256)).alias("html_sha256"),
        F.lit(None).cast("bigint").alias("extracted_cards_count"),
        "tipologias_rows", "parse_ok_rows", "parse_fail_rows", F.current_timestamp().alias("created_at"),
    ).write.mode("append").parquet(results_path)

    after = spark.read.parquet(results_path).select(F.lit(run_id).alias("run_id"), "*")
    if pending_urls(url_lines, after, list_name, run_id).isEmpty():
        latest = L.ledger_latest(after)
        runs_path = f"{ledger_dir}/runs/run_id={run_id}"
        opened = spark.read.parquet(runs_path).select("source", "started_at", "urls_count")
        counts = latest.agg(
            F.count_if(F.col("status") == "ok").alias("ok_count"),
            F.count_if(F.col("status") == "fail").alias("fail_count"),
        ).first()
        row = opened.first()
        spark.createDataFrame(
            [(row["source"], row["started_at"], row["urls_count"], counts["ok_count"], counts["fail_count"],
              dt.datetime.now(dt.timezone.utc))],
            "source string, started_at timestamp, urls_count bigint, ok_count bigint, fail_count bigint, "
            "ended_at timestamp",
        ).write.mode("overwrite").parquet(runs_path)
    return staged.select("url", "status", "capture_id", "tipologias_rows", "parse_ok_rows", "parse_fail_rows")

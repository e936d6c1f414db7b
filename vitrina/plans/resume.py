"""Finishing batch runs that stopped midway, with all outputs of a normal run.

The outputs are tables of a store, published together and keyed by what they describe. All values follow from the
captures and the earlier log, so however often resuming stops and starts again, the tables end up the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.functions.text import utc_date
from vitrina.operators import ledger as L
from vitrina.operators import silver as S
from vitrina.operators.pages import with_parse_stats
from vitrina.plans.base import table, work_dir
from vitrina.sources.published import Change, publish, published

OUTCOMES = (
    "run_id string, url string, status string, error_type string, http_status int, duration_ms bigint, html_sha256 string, tipologias_rows bigint, "
    "parse_ok_rows bigint, parse_fail_rows bigint, extracted_cards_count bigint, created_at timestamp, capture_date date"
)
RESUMED = ["run_id", "url", "capture_id", "status", "error_type", "tipologias_rows", "parse_ok_rows", "parse_fail_rows", "diff_status"]


def pending_pages(captures: DataFrame, results: DataFrame) -> DataFrame:
    """The newest static capture of each run and URL whose newest outcomes in ``results`` aren't ok.

    ``last_at`` is when the pair's last outcome was logged, null if it has none.
    """
    static = captures.filter("capture_mode = 'static'")
    newest = L.newest_capture_per(static, ["run_id", "url"])
    logged = results.groupBy("run_id", "url").agg(
        F.max("created_at").alias("last_at"), F.max(F.when(F.col("status") == "ok", F.col("created_at"))).alias("ok_at"),
    )
    pairs = newest.join(logged, ["run_id", "url"], "left")
    return pairs.filter("ok_at IS NULL OR ok_at < last_at").select("run_id", "url", "capture_id", "last_at")


def last_good_before(captures: DataFrame, pending: DataFrame) -> DataFrame:
    """For each capture of ``pending`` the URL's last good static page before it, of any run, as ``prev_capture_id``.

    Only ids and times of URLs with a pending page are sorted, never pages.
    """
    good = (F.col("http_status") == 200) & F.col("html").isNotNull()
    static = captures.filter("capture_mode = 'static'").select("url", "capture_id", "scraped_at", F.when(good, F.col("capture_id")).alias("good_id"))
    before = Window.partitionBy("url").orderBy("scraped_at", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = static.join(pending.select("url").distinct(), "url", "left_semi").withColumn("prev_capture_id", F.last("good_id", ignorenulls=True).over(before))
    return seen.join(pending.select("capture_id"), "capture_id", "left_semi").select("capture_id", "prev_capture_id")


def resume(captures: DataFrame, results: DataFrame, destination: str) -> DataFrame:
    """Process every pending page of every run and publish its outputs to the store in ``destination``.

    Outcomes go to the run that stopped, with its silver rows, a hash of each ok page's unit types, how they
    differ from the URL's last good page, and the run's closing counts. Returns one row per pair that was pending.
    """
    spark = captures.sparkSession
    stage = work_dir(spark, "resume")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{stage}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{stage}/{name}")

    resumed = published(spark, destination, "url_results", OUTCOMES)
    done = resumed.filter("status = 'ok'").select("run_id", "url")
    pending = pending_pages(captures, results).join(done, ["run_id", "url"], "left_anti")
    pending = kept("pending", pending)
    pending = kept("compared", pending.join(last_good_before(captures, pending), "capture_id"))

    needed = pending.select("capture_id").union(pending.filter("prev_capture_id IS NOT NULL").select("prev_capture_id")).distinct()
    pages = S.extract_pages(S.fetched_pages(captures).join(needed, "capture_id", "left_semi"))
    pages = kept("pages", pages)
    typologies = kept("typologies", S.silver_typologies(pages))
    hashes = kept("hashes", S.fingerprints(pages.select("capture_id"), typologies, ["capture_id"]))

    mine = captures.join(pending.select("capture_id"), "capture_id", "left_semi")
    stats = with_parse_stats(pages.select("capture_id", "card_texts")).drop("card_texts")
    outcomes = L.url_results_from_captures(mine, stats).join(pending.select("run_id", "url", "capture_id", "last_at", "prev_capture_id"), ["run_id", "url"])
    # The log's newest write counts, so an outcome is never older than the one it replaces.
    later = F.timestamp_micros(F.unix_micros("last_at") + 1)
    outcomes = outcomes.withColumn("created_at", F.greatest("created_at", later)).withColumn("capture_date", utc_date("created_at"))
    before = hashes.select(F.col("capture_id").alias("prev_capture_id"), F.col("fingerprint").alias("prev_sha256"))
    outcomes = outcomes.join(hashes.withColumnRenamed("fingerprint", "cur_sha256"), "capture_id", "left").join(before, "prev_capture_id", "left")
    change = F.when(F.col("prev_capture_id").isNull(), "new_url").when(F.col("cur_sha256") == F.col("prev_sha256"), "no_change").otherwise("changed")
    outcomes = kept("outcomes", outcomes.withColumn("diff_status", F.when(F.col("status") == "ok", change)))

    ok = outcomes.filter("status = 'ok'")
    silver = {"silver_projects": S.silver_projects(pages), "silver_typologies": typologies}
    silver = {name: S.with_capture_date(rows.join(ok.select("capture_id"), "capture_id", "left_semi")) for name, rows in silver.items()}
    columns = [c.split()[0] for c in OUTCOMES.split(", ")]
    artifacts = ok.select("run_id", "url", F.lit(L.TYPOLOGY_ARTIFACT).alias("artifact_type"), F.col("cur_sha256").alias("sha256"), F.col("n_rows").alias("rows"), "created_at", "capture_date")
    diffs = ok.select("run_id", "url", "diff_status", "prev_capture_id", "cur_sha256", "prev_sha256", "capture_date")

    log = ["run_id", "url", "status", "created_at"]
    runs = outcomes.select("run_id").distinct()
    earlier = results.select(log).unionByName(resumed.select(log)).join(runs, "run_id", "left_semi")
    closed = L.ledger_latest(earlier.unionByName(outcomes.select(log))).groupBy("run_id").agg(
        F.count_if(F.col("status") == "ok").alias("ok_count"), F.count_if(F.col("status") == "fail").alias("fail_count"), F.max("created_at").alias("ended_at"),
    )
    publish(destination, [
        Change("silver_projects", silver["silver_projects"], ("capture_id",), day="capture_date"),
        Change("silver_typologies", silver["silver_typologies"], ("capture_id", "card_pos"), day="capture_date"),
        Change("url_results", outcomes.select(columns), ("run_id", "url"), day="capture_date"),
        Change("artifacts", artifacts, ("run_id", "url"), day="capture_date"),
        Change("diffs", diffs, ("run_id", "url"), day="capture_date"),
        Change("runs", closed.withColumn("part", F.lit("all")), ("run_id",), day="part"),
    ])
    return outcomes.select(RESUMED)


def resume_stopped_runs(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Finish all runs of which a fetched page has no ok outcome yet, into ``destination`` (a new folder if none is given)."""
    return resume(table(spark, tables_dir, "captures"), table(spark, tables_dir, "url_results"), destination or work_dir(spark, "resumed_runs"))

"""Ranking URLs by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import normalize_url
from vitrina.operators.silver import fetched_pages
from vitrina.plans.base import table, work_dir


STATE = "url string, visits double, before double, total double"


def _tail(sent: dict, follow: float) -> tuple[float, float]:
    """The visits still to come as a multiple of a step's visits, and a bound of the relative error of the scores.

    If no URL's visits grew by more than ``high`` or less than ``low`` times in a step, they won't in any later one,
    so the rest lies between two geometric series. All visits together shrink by ``follow`` at least, which bounds the rest too.
    """
    low, high = sent["low"] or 0.0, sent["high"] or 0.0
    plain = sent["all"] * follow / (1 - follow)
    if high >= 1:
        return 0.0, plain
    least, most = low / (1 - low), high / (1 - high)
    between = (most - least) / 2 * sent["part"]
    return ((least + most) / 2, between) if between < plain else (0.0, plain)


def link_scores(links: DataFrame, urls: DataFrame, follow: float = 0.85, error: float = 2e-4) -> DataFrame:
    """The share of visits each URL gets from a reader who follows links with probability ``follow``, else starts anywhere.

    ``links`` are distinct (seed_url, other_url); a reader on a URL without links starts anywhere too. That only
    scales all scores alike, so visits are counted without it and divided by their sum at the end. Each
    step passes on the visits of the step before and is stored, until what is still on its way is known to within ``error`` of every
    URL's visits. Visits to a much-linked URL are summed before the shuffle, and a URL with very many links is split by adaptive execution.
    """
    spark = links.sparkSession
    stage = work_dir(spark, "link_scores")
    share = links.groupBy("seed_url").agg((F.lit(follow) / F.count("*")).alias("share"))
    links.join(share, "seed_url").write.parquet(f"{stage}/links")
    links = spark.read.schema("seed_url string, other_url string, share double").parquet(f"{stage}/links")
    none = F.lit(0.0)
    state = urls.select("url", F.lit(1.0).alias("visits"), none.alias("before"), F.lit(1.0).alias("total"))
    step = 0
    while True:
        growth = F.when(F.col("before") > 0, F.col("visits") / F.col("before"))
        sent = Observation()
        watched = [F.min(growth).alias("low"), F.max(growth).alias("high"), F.coalesce(F.max(F.col("visits") / F.col("total")), none).alias("part"), F.coalesce(F.sum("visits"), none).alias("all")]
        state.observe(sent, *watched).write.parquet(f"{stage}/step={step}")
        state = spark.read.schema(STATE).parquet(f"{stage}/step={step}")
        rest, bound = _tail(sent.get, follow)
        if (step or not sent.get["all"]) and bound <= error:
            break
        passed = links.join(state, links["seed_url"] == state["url"]).select(F.col("other_url").alias("url"), (F.col("visits") * F.col("share")).alias("visits"), none.alias("before"), none.alias("total"))
        held = state.select("url", none.alias("visits"), F.col("visits").alias("before"), "total")
        sums = passed.unionByName(held).groupBy("url").agg(*[F.sum(c).alias(c) for c in ("visits", "before", "total")])
        state = sums.withColumn("total", F.col("total") + F.col("visits"))
        step += 1
    counted = state.select("url", (F.col("total") + F.col("visits") * rest).alias("total"))
    everything = counted.agg(F.sum("total").alias("everything"))
    return counted.join(F.broadcast(everything)).select("url", (F.col("total") / F.col("everything")).alias("score"))


def frontier_priority(spark: SparkSession, tables_dir: str, list_dir: str | None = None) -> DataFrame:
    """All known project URLs with their link score and whether a page of them was captured.

    Those without a page are written to ``list_dir`` (a new folder if none is given) as the next crawl's
    URL list: text files that, in the order of their names, start with the highest score.
    """
    out = work_dir(spark, "frontier_priority")
    related = table(spark, tables_dir, "related_links").select(normalize_url("seed_url").alias("seed_url"), normalize_url("other_url").alias("other_url"))
    urls = related.select(F.explode(F.array("seed_url", "other_url")).alias("url")).filter("url != ''").distinct()
    scores = link_scores(related.filter("seed_url != '' AND other_url != ''").distinct(), urls)
    captured = fetched_pages(table(spark, tables_dir, "captures")).select(normalize_url("url").alias("url"), F.lit(True).alias("captured")).distinct()
    ranked = scores.join(captured, "url", "left").select("url", "score", F.coalesce("captured", F.lit(False)).alias("captured"))
    ranked.write.parquet(f"{out}/scores")
    ranked = spark.read.schema(ranked.schema).parquet(f"{out}/scores")
    ranked.filter("NOT captured").orderBy(F.desc("score"), "url").select("url").write.mode("overwrite").text(list_dir or f"{out}/list")
    return ranked

"""Document quality with what is known about its site.

A logistic model of the text's statistics gives each document's own evidence.
The expected share of good documents of a site, and of each section of it, is
estimated by empirical Bayes: a section with few documents is drawn towards
its site, and a site with few documents towards all documents. How strongly
depends on how much sites, or sections, differ from each other, which the grouped
moments tell. The document's odds are then its own evidence times its section's prior odds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import labelled_sample, settled
from vitrina.llm.text_stats import SHARES, share, with_counts
from vitrina.plans.base import table

#: Labelled documents that the document model is fitted on, at most.
SAMPLE = 20_000
#: Good documents of a group are never taken for rarer or commoner than this.
EDGE = 0.001


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (the first for the constant) of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (good - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def document_model(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Column:
    """The log-odds that a document is good, over the columns of `with_counts`.

    Each statistic enters as its value and its square, both after scaling.
    Without labelled documents the log-odds are 0.
    """
    sample = with_counts(labelled_sample(documents, labels, "quality", most))
    rows = sample.select("doc_id", "label", *(share(x).alias(x) for x in SHARES), F.log1p("n_words").alias("log_words"))
    rows = rows.toPandas().sort_values("doc_id")
    names = [*SHARES, "log_words"]
    if not len(rows):
        return F.lit(0.0)
    x = rows[names].to_numpy(float)
    middle, scale = x.mean(0), np.maximum(x.std(0), 1e-6)
    z = np.clip((x - middle) / scale, -5, 5)
    w = fit_logistic(np.column_stack([z, z * z]), (rows["label"] > 0).to_numpy(float))
    out = F.lit(float(w[0]))
    for i, name in enumerate(names):
        value = share(name) if name in SHARES else F.log1p("n_words")
        scaled = F.greatest(F.lit(-5.0), F.least(F.lit(5.0), (value - float(middle[i])) / float(scale[i])))
        out = out + scaled * (float(w[1 + i]) + scaled * float(w[1 + len(names) + i]))
    return out


def shrunk(groups: DataFrame, parent: str, out: str) -> DataFrame:
    """``groups`` (n, good: sums over documents; ``parent``: the rate above) with the shrunken rate ``out``.

    The rate is (good + k * parent) / (n + k). k comes from how far the groups' own rates
    lie from their parents', beyond what chance alone gives: alike groups lean on the parent fully.
    """
    rate, above = F.col("good") / F.col("n"), F.col(parent)
    spread = F.sum(F.col("n") * (rate - above) ** 2)
    moments = groups.agg(spread.alias("spread"), F.sum(above * (1 - above)).alias("chance"), F.sum("n").alias("n")).first()
    between = max(0.0, (moments["spread"] or 0.0) - (moments["chance"] or 0.0)) / max(moments["n"] or 1.0, 1.0)
    k = F.least(F.lit(1e6), above * (1 - above) / (between + 1e-9))
    return groups.withColumn(out, (F.col("good") + k * above) / (F.col("n") + k))


def odds(rate: Column) -> Column:
    rate = F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), rate))
    return F.log(rate / (1 - rate))


def scored(documents: DataFrame, model: Column, site: str, section: str) -> DataFrame:
    """Each document's score (the probability that it is good) and kept (0.5 or more).

    ``documents`` holds doc_id, text, ``site`` and ``section``. A null site or section is a
    group like any other. Groups are summed in each task before they are shuffled, so
    a site may hold any share of the rows. Empty texts are not kept.
    """
    own = documents.select("doc_id", "text", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"))
    own = settled(with_counts(own).select("doc_id", "site", "section", "n_words", model.alias("evidence")))
    good = 1 / (1 + F.exp(-F.col("evidence")))
    sections = own.groupBy("site", "section").agg(F.count("*").cast("double").alias("n"), F.sum(good).alias("good"))
    total = sections.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("all", F.lit(float(total)))
    sites = shrunk(sites, "all", "site_rate").select("site", "site_rate")
    sections = shrunk(sections.join(sites, "site"), "site_rate", "section_rate")
    prior = sections.select("site", "section", "site_rate", "section_rate")
    both = F.col("evidence") + odds(F.col("section_rate")) - odds(F.lit(float(total)))
    found = own.join(prior, ["site", "section"]).withColumn("score", F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-both))).otherwise(0.0))
    return found.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"), "evidence", "site_rate", "section_rate")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored with their source as site and their language as its section."""
    documents = table(spark, tables_dir, "documents")
    return scored(documents, document_model(documents, table(spark, tables_dir, "labels")), "source", "lang")

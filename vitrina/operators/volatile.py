"""Texts of a page whose numbers change from capture to capture without saying anything about the offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.functions.html import with_page_tree
from vitrina.operators.common import explode_positions

#: A text with one of these is about the offer, however often its numbers change.
OFFER_WORDS = ("S/", "$", "m²", "m2", "unidad", "Modelo", "Piso", "dorm", "bañ")


def volatile_texts(pages: DataFrame, offer_words: tuple[str, ...] = OFFER_WORDS) -> DataFrame:
    """Per URL and text pattern: comparisons of successive captures, how many differ, and ``is_volatile``.

    A pattern is a text node with ``#`` for each number. It is compared where both captures have it exactly
    once. ``pages`` has capture_id, url, scraped_at and html. Captures are put in order by their
    ids and times alone; each text then meets only its counterpart of the next capture.
    """
    in_order = Window.partitionBy("url").orderBy("scraped_at", "capture_id")
    order = pages.select("capture_id", "url", "scraped_at").withColumn("place", F.row_number().over(in_order)).select("capture_id", "url", "place")
    nodes = explode_positions(with_page_tree(pages.select("capture_id", "html")), ["capture_id"], "texts", "_pos", "text")
    patterns = nodes.withColumn("pattern", F.regexp_replace("text", r"[0-9][0-9.,]*", "#")).filter(F.col("pattern").contains("#"))
    once = patterns.groupBy("capture_id", "pattern").agg(F.count("*").alias("n"), F.min("text").alias("text")).filter((F.col("n") == 1) & F.col("text").rlike("[0-9]"))
    placed = once.join(order, "capture_id").select("url", "pattern", "text", F.explode(F.array("place", F.col("place") + 1)).alias("place"))
    pairs = placed.groupBy("url", "pattern", "place").agg(F.count("*").alias("n"), (F.min("text") != F.max("text")).alias("changed")).filter("n = 2")
    found = pairs.groupBy("url", "pattern").agg(F.count("*").alias("n_pairs"), F.count_if("changed").alias("n_changed"))
    about_offer = F.lit(False)
    for word in offer_words:
        about_offer = about_offer | F.col("pattern").contains(word)
    return found.withColumn("is_volatile", (2 * F.col("n_changed") >= F.col("n_pairs")) & ~about_offer)

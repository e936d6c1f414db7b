"""Learning CSS selectors of cards from pages where the cards are marked.

A selector is learned from what the marked elements have in common, and judged by what it would pick on all marked
pages. The result is an ordered list for `SiteProfile.card_selectors`: a page uses the first one that matches
two or more of its elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.html import element_text
from vitrina.functions.profiles import selector_matches
from vitrina.operators.common import explode_positions

#: Attributes whose values belong to one element or page, or are split into tokens of their own.
OWN_ATTRIBUTES = ("class", "id", "style", "href", "src")


def selected_elements(pages: DataFrame, selectors: Sequence[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed pages with ``selector``, the first that matches two or more elements, and these elements as ``selected``.

    Pages on which none does have null in both.
    """
    staged = pages.select("capture_id", *keep, "texts", "elements", *[F.filter("elements", selector_matches(s)).alias(f"_m{i}") for i, s in enumerate(selectors)])
    enough = [F.when(F.size(f"_m{i}") >= 2, F.struct(F.lit(s).alias("selector"), F.col(f"_m{i}").alias("selected"))) for i, s in enumerate(selectors)]
    nothing = F.when(F.lit(False), F.struct(F.lit("").alias("selector"), F.col("elements").alias("selected")))
    return staged.withColumn("_first", F.coalesce(*enough, nothing)).select("capture_id", *keep, "texts", "elements", "_first.*")


def _tests(e: Column) -> Column:
    """The selectors of one test that an element passes, each also with its tag, in the order of its markup."""
    classes = F.transform(F.filter(e["classes"], lambda c: c.rlike(r"^[\w-]+$")), lambda c: F.concat(F.lit("."), c))
    usable = F.filter(
        F.map_entries(e["attrs"]),
        lambda a: ~a["key"].isin(*OWN_ATTRIBUTES) & a["key"].rlike(r"^[\w-]+$") & (a["value"] != "") & ~a["value"].rlike(r"['\]]"),
    )
    attributes = F.transform(usable, lambda a: F.concat(F.lit("["), a["key"], F.lit("='"), a["value"], F.lit("']")))
    single = F.array_distinct(F.concat(classes, attributes))
    tagged = F.when(e["tag"].rlike(r"^[a-z][\w-]*$"), F.transform(single, lambda s: F.concat(e["tag"], s)))
    return F.concat(single, F.coalesce(tagged, F.array().cast("array<string>")))


def selector_evidence(marked: DataFrame) -> DataFrame:
    """Per marked page and selector: whether it picks exactly the marked elements.

    ``marked`` holds parsed pages with their marked element numbers as ``marks``. Only selectors that
    match two or more elements of the page are listed, as others aren't used there. ``place`` is where
    the selector first occurs; it decides ties, so that names never do.
    """
    elements = F.transform("elements", lambda e: F.struct(e["idx"].alias("idx"), _tests(e).alias("tests")))
    rows = marked.select("capture_id", F.size("marks").alias("n_marks"), "marks", F.explode_outer(elements).alias("e"))
    rows = rows.select("capture_id", "n_marks", F.array_contains("marks", F.col("e.idx")).alias("hit"), "e.idx", F.posexplode_outer("e.tests").alias("pos", "selector"))
    pages = rows.filter("selector IS NOT NULL").groupBy("capture_id", "selector").agg(
        F.count("*").alias("n"), F.count_if("hit").alias("hits"), F.any_value("n_marks").alias("n_marks"), F.min(F.struct("idx", "pos")).alias("first"),
    )
    exact = (F.col("hits") == F.col("n")) & (F.col("hits") == F.col("n_marks"))
    return pages.filter("n >= 2").select("capture_id", "selector", exact.alias("exact"), F.struct("capture_id", "first").alias("place"))


def learn_selectors(evidence: DataFrame, min_pages: int = 3, min_right: float = 0.9) -> list[str]:
    """An ordered list of selectors from stored `selector_evidence`, by sequential covering.

    Each step takes the selector most often right where it would be used, then leaves out the pages that it
    decides. A selector must be right on ``min_pages`` pages and on the share ``min_right`` of those left. There
    are as many steps as layouts to tell apart, and each brings one row to the driver.
    """
    learned: list[str] = []
    while True:
        decided = evidence.filter(F.col("selector").isin(learned)).select("capture_id").distinct()
        left = evidence.join(decided, "capture_id", "left_anti") if learned else evidence
        judged = left.groupBy("selector").agg(F.count_if("exact").alias("right"), F.count("*").alias("used"), F.min("place").alias("place"))
        judged = judged.filter((F.col("right") >= min_pages) & (F.col("right") >= min_right * F.col("used")))
        # One added page of each outcome keeps selectors of few pages behind those well proven.
        best = judged.orderBy(((F.col("right") + 1) / (F.col("used") + 2)).desc(), "place").select("selector").first()
        if best is None:
            return learned
        learned.append(best[0])


def element_rows(selected: DataFrame) -> DataFrame:
    """One row per selected element with its number and text."""
    found = F.transform("selected", lambda e: F.struct(e["idx"].alias("idx"), element_text(e).alias("text")))
    return explode_positions(selected, ["capture_id", "selector"], found, "_pos", "e").select("capture_id", "e.idx", "selector", "e.text")
